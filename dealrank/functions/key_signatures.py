"""Bit signatures of fuzzy keys, which rule out most pairs below a weighted ratio of 90 without scoring them.

A signature holds the letters of a key and, in two words with different
hashes, the letter pairs inside its tokens.  Neither depends on the order or
the repetition of tokens, so they bound every comparison of the weighted ratio:

* two keys of similar length reach 90 through at most ``(|a| + |b|) / 10``
  inserted or deleted characters, or half of that share once tokens are
  sorted or compared as sets.  Each changes one letter and up to three pairs;
* else one key, but for short leftover tokens, is contained in the other, and
  so are its letter pairs.

Pairs that may only reach 90 by their plain characters are settled by their
common subsequence, computed bit-parallel for many pairs at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

# Letter pairs that one inserted or deleted character changes: at most, and in most typos.
EDIT_CHANGES = 3
TYPICAL_CHANGES = 2

_WORD = 64  # characters of a left key that fit the common subsequence
_WIDTH = 80  # a key this much longer than _WORD is no partner by plain characters
_LEFTS = 256
_OPEN_PAIRS = 1 << 18


def _letter_bit(ch: str) -> int:
    """One of 64 bits, with a bit of its own for each ASCII letter and digit."""
    code = ord(ch)
    return 1 << (code % 39 if code < 128 else 39 + code % 25)


@lru_cache(maxsize=1 << 16)
def _pair_bits(pair: str) -> tuple[int, int]:
    code = zlib.crc32(pair.encode("utf-8", "surrogatepass"))
    return 1 << (code % 64), 1 << ((code >> 8) % 64)


def _signature(key: str) -> tuple[int, int, int]:
    letters = pairs = more = 0
    for token in set(key.split()):
        for ch in token:
            letters |= _letter_bit(ch)
        for i in range(len(token) - 1):
            one, two = _pair_bits(token[i : i + 2])
            pairs |= one
            more |= two
    return letters, pairs, more


def signature_udf():
    """A vectorised UDF ``key -> struct(letters, pairs, more_pairs)``."""

    @F.pandas_udf("letters long, pairs long, more_pairs long")
    def signature(keys: pd.Series) -> pd.DataFrame:
        words = np.array([_signature(k) for k in keys], dtype=np.uint64).reshape(-1, 3)
        return pd.DataFrame(words.view(np.int64), columns=["letters", "pairs", "more_pairs"])

    return signature.asNondeterministic()  # else it is evaluated once per field


class KeyBlock:
    """Keys of one side with their signatures as arrays, shortest first."""

    def __init__(self, rows: pd.DataFrame) -> None:
        lengths = rows["k"].str.len().to_numpy(dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        self.keys = rows["k"].to_numpy(dtype=object)[order]
        self.n = lengths[order]
        self.letters, self.pairs, self.more = (
            rows[c].to_numpy(dtype=np.int64)[order].view(np.uint64) for c in ("letters", "pairs", "more_pairs")
        )

    def characters(self, width: int) -> np.ndarray:
        """The first ``width`` code points of each key, padded with 0."""
        return np.array(self.keys, dtype=f"U{width}").view(np.uint32).reshape(len(self.keys), width)


def _common_subsequence(masks: np.ndarray, n: np.ndarray, i: np.ndarray, j: np.ndarray, codes: np.ndarray, longest: int) -> np.ndarray:
    """Length of the longest common subsequence of each pair (i, j).

    ``masks[i, c]`` marks the places of character c in left key i, ``n`` is the
    length of left keys and ``codes[p, j]`` the character at place p of right key j.
    """
    flat, base = masks.ravel(), i * masks.shape[1]
    v = np.full(len(i), np.uint64(2**64 - 1))
    for place in codes[:longest]:
        u = v & flat[base + place[j]]
        v = (v + u) | (v - u)
    own = np.uint64(2**64 - 1) >> (_WORD - n[i]).astype(np.uint64)
    return n[i] - np.bitwise_count(v & own)


def close_candidates(left: KeyBlock, right: KeyBlock, changes: int = EDIT_CHANGES) -> Iterator[list[tuple[int, int]]]:
    """Batches of positions (i, j) of all pairs that may reach 90, each pair once.

    With ``changes`` below ``EDIT_CHANGES``, pairs whose edits change more letter pairs than that are missed.
    """
    if not len(left.n) or not len(right.n):
        return
    lefts, rights = left.characters(_WORD), right.characters(_WIDTH)
    alphabet = np.unique(np.concatenate([[0], np.unique(lefts), np.unique(rights)]))
    lefts = np.searchsorted(alphabet, lefts)
    codes = np.ascontiguousarray(np.searchsorted(alphabet, rights).T)
    scratch = np.empty(len(right.n), dtype=np.uint64)
    # Letter pairs in leftover tokens; right keys before ``plain`` have none.
    right_over = np.maximum(0, right.n // 10 - 2)
    plain = int(np.searchsorted(right_over, 1))
    length, start = -1, 0
    sure: list[tuple[int, np.ndarray]] = []
    open_: list[tuple[int, np.ndarray]] = []
    n_open = 0

    def settled(start: int, end: int) -> list[tuple[int, int]]:
        """The candidates of left keys start to end, those by plain characters only if they reach 90."""
        found = {(i, j) for i, js in sure for j in js.tolist()}
        if n_open:
            i = np.repeat([i for i, _ in open_], [len(js) for _, js in open_]) - start
            j = np.concatenate([js for _, js in open_])
            masks = np.zeros((end - start, len(alphabet)), dtype=np.uint64)
            for place in range(_WORD):
                masks[np.arange(end - start), lefts[start:end, place]] |= np.uint64(1 << place)
            masks[:, 0] = 0
            n = left.n[start:end]
            common = _common_subsequence(masks, np.minimum(n, _WORD), i, j, codes, int(right.n[j].max()))
            near = 200 * common.astype(np.int64) >= 90 * (n[i] + right.n[j])
            found.update(zip((i[near] + start).tolist(), j[near].tolist()))
        return sorted(found)

    for i in range(len(left.n)):
        n, letters, pairs, more = int(left.n[i]), left.letters[i], left.pairs[i], left.more[i]
        if n != length:  # bounds that depend on the two lengths alone
            length = n
            near = slice(int(np.searchsorted(right.n, 2 * n // 3)), int(np.searchsorted(right.n, -(-3 * n // 2), "right")))
            total = n + right.n[near]
            edits, token_edits, apart = total // 10, total // 19, np.abs(right.n[near] - n)
            few = np.minimum(edits, 64).astype(np.uint8)
            shorter = slice(int(np.searchsorted(right.n, -(-n // 8))), near.stop)
            longer = slice(near.start, int(np.searchsorted(right.n, 8 * n, "right")))
            left_over = max(0, n // 10 - 2)

        # Similar length, few edits.
        by_letters = np.bitwise_count(np.bitwise_xor(right.letters[near], letters, out=scratch[: len(few)]))
        e = np.flatnonzero(by_letters <= few)
        changed = np.bitwise_count(right.pairs[near][e] ^ pairs)
        keep = changed <= changes * edits[e]
        e, changed = e[keep], changed[keep]
        changed = np.maximum(changed, np.bitwise_count(right.more[near][e] ^ more))
        by_tokens = (changed <= changes * token_edits[e]) & (by_letters[e] <= token_edits[e])
        by_characters = ~by_tokens & (changed <= changes * edits[e]) & (apart[e] <= edits[e])
        sure.append((i, e[by_tokens] + near.start))
        (open_ if n <= _WORD else sure).append((i, e[by_characters] + near.start))
        n_open += int(by_characters.sum()) if n <= _WORD else 0

        # The left key contained in the right one, then the reverse.
        if left_over:
            inside = np.flatnonzero(np.bitwise_count(~right.pairs[longer] & pairs) <= left_over)
        else:
            inside = np.flatnonzero(np.bitwise_and(right.pairs[longer], pairs, out=scratch[longer]) == pairs)
        inside = inside + longer.start
        sure.append((i, inside[np.bitwise_count(~right.more[inside] & more) <= left_over]))
        around = [np.flatnonzero(np.bitwise_and(right.pairs[shorter], ~pairs, out=scratch[shorter]) == 0) + shorter.start]
        if shorter.stop > plain:
            rest = slice(max(plain, shorter.start), shorter.stop)
            around.append(np.flatnonzero(np.bitwise_count(right.pairs[rest] & ~pairs) <= right_over[rest]) + rest.start)
        around = np.concatenate(around)
        sure.append((i, around[np.bitwise_count(right.more[around] & ~more) <= right_over[around]]))

        if i + 1 - start >= _LEFTS or n_open >= _OPEN_PAIRS or i + 1 == len(left.n):
            yield settled(start, i + 1)
            sure, open_, n_open, start = [], [], 0, i + 1

"""Text probability from a lattice of subwords, summed over all segmentations.

A word can be spelled by the pieces of an existing vocabulary in many ways.
Its lattice has an arc for every piece that fits (and one for every single
byte, so that no word is impossible); a forward recursion in log space adds up
all paths.  Piece weights start from the vocabulary's scores and are refined on the
training words by expectation maximisation.  A word seen in training also has an
arc of its own, weighted by its count; how much weight the pieces get beside it
is chosen by leaving each training word out once.  A word that stood earlier in the
same text gains weight too, so a text is judged by its own language and subject.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import lgamma, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealrank.llm.bytewords import FOLDED, NOT_SPACE, Words, hash_words, mix, split, text_slices
from dealrank.llm.storage import written
from dealrank.session import ship_package

#: Refinements of the piece weights.
ROUNDS = 2
#: The most frequent words, sent to every task (24 bytes each); the others are joined.
FREQUENT_WORDS = 1 << 18
#: Words that a task counts before it hands the counts on.
MAX_COUNTED = 1_000_000
#: Weights tried for the pieces, as shares of the number of training tokens.
SHARES = [10 ** (k / 4) for k in range(-20, 1)]
#: How many words of a text weigh as much as all that was learned before it.
MEMORY = 1000
#: The share of probability that single bytes start with.
BYTE_SHARE = 0.01

_FILTER = np.uint64((1 << 20) - 1)


@dataclass
class Pieces:
    """Hashes of the pieces, the bytes as the last 256 entries, with their log weights and the log odds of a word's end."""

    hashes: np.ndarray
    longest: int
    weights: np.ndarray
    go_on: float = np.log(0.7)
    stop: float = np.log(0.3)

    def __post_init__(self):
        self.place = np.full(int(_FILTER) + 1, -1, np.int32)
        self.next = np.full(len(self.hashes), -1, np.int32)  # pieces that share a place
        for i, at in enumerate((self.hashes & _FILTER).astype(np.int64).tolist()):
            self.next[i], self.place[at] = self.place[at], i

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The index of each hash, or -1."""
        found = self.place[(hashes & _FILTER).astype(np.int64)]
        while len(wrong := np.flatnonzero((found >= 0) & (self.hashes[found] != hashes))):
            found[wrong] = self.next[found[wrong]]
        return found


def load_pieces(model_path: str) -> Pieces:
    """Pieces of a ``sentencepiece`` model; its scores are negative merge ranks, read as a Zipf law."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=model_path)
    weights: dict[bytes, float] = {}
    for i in range(vocabulary.get_piece_size()):
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)):
            text = vocabulary.id_to_piece(i).replace("▁", "").encode().lower()
            if text:
                weights[text] = weights.get(text, 0) + 1 / (10 - vocabulary.get_score(i))
    names = list(weights)
    hashes = [_hash_all(names), FOLDED[:256] ^ np.uint64(1)]
    p = np.array([weights[n] for n in names])
    log_p = np.log(np.concatenate([p / p.sum() * (1 - BYTE_SHARE), np.full(256, BYTE_SHARE / 256)]))
    return Pieces(np.concatenate(hashes), max(map(len, names)), log_p)


def _bounds(words: list[bytes]) -> tuple[np.ndarray, Words]:
    body = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    return body, Words(ends - np.fromiter(map(len, words), np.int64, len(words)), ends, ends)


def _hash_all(words: list[bytes]) -> np.ndarray:
    return hash_words(*_bounds(words))


def lattice(words: list[bytes], pieces: Pieces, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each (non-empty) word over all its segmentations.

    With ``counts``, also how often each piece is expected in so many words,
    and as the last entry the number of pieces in all.
    """
    body, bounds = _bounds(words)
    owner_end = np.repeat(bounds.ends, bounds.ends - bounds.starts)
    offset = np.arange(len(body)) - np.repeat(bounds.starts, bounds.ends - bounds.starts)
    arcs = [(np.arange(len(body)), np.ones(len(body), np.int64), len(pieces.hashes) - 256 + body.astype(np.int64))]
    for length in range(1, pieces.longest + 1):
        at = np.flatnonzero(np.arange(len(body)) + length <= owner_end)
        found = pieces.find(hash_words(body, Words(at, at + length, at)))
        hit = found >= 0
        arcs.append((at[hit], np.full(int(hit.sum()), length), found[hit].astype(np.int64)))
    start, length, piece = (np.concatenate(x) for x in zip(*arcs))
    order = np.lexsort((length, offset[start]))
    start, length, piece = start[order], length[order], piece[order]
    # Arcs of one offset, length and kind end in different places, so they can be added at once.
    byte = piece >= len(pieces.hashes) - 256
    key = offset[start] * (2 * pieces.longest + 2) + 2 * length + byte
    order = np.argsort(key, kind="stable")
    start, length, piece, key = start[order], length[order], piece[order], key[order]
    steps = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
    weight = pieces.weights[piece] + pieces.go_on
    # One place before each word's first byte and one after each byte.
    shift = np.repeat(np.arange(len(words)), bounds.ends - bounds.starts)
    begin = start + shift[start]
    end = begin + length
    first, last = bounds.starts + np.arange(len(words)), bounds.ends + np.arange(len(words))
    forward = np.full(len(body) + len(words), -np.inf)
    forward[first] = 0
    for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
        forward[end[a:b]] = np.logaddexp(forward[end[a:b]], forward[begin[a:b]] + weight[a:b])
    total = forward[last]
    log_p = total - pieces.go_on + pieces.stop
    if counts is None:
        return log_p, None
    backward = np.full(len(forward), -np.inf)
    backward[last] = 0
    for a, b in zip(steps[-2::-1].tolist(), steps[:0:-1].tolist()):
        backward[begin[a:b]] = np.logaddexp(backward[begin[a:b]], backward[end[a:b]] + weight[a:b])
    share = np.exp(forward[begin] + weight + backward[end] - total[shift[start]]) * counts[shift[start]]
    expected = np.bincount(piece, share, len(pieces.hashes))
    return log_p, np.append(expected, expected.sum())


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, n``: counts in training texts; words of the others come with 0."""
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        held = batch.column(1).to_pylist()
        for at, _, body, offsets in text_slices(batch.column(0)):
            body = body.tobytes().lower()
            for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist()), at):
                found = body[start:end].split()
                if held[row]:
                    for word in set(found):
                        counts.setdefault(word, 0)
                else:
                    counts.update(found)
            if len(counts) >= MAX_COUNTED:
                yield rows()
                counts.clear()
    if counts:
        yield rows()


def _in_parts(batch: pa.RecordBatch, most: int = 1 << 19) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of a batch of words, of similar length and limited total size."""
    batch = batch.take(pa.array(np.argsort(pc.binary_length(batch.column(0)).to_numpy(zero_copy_only=False), kind="stable")))
    words = batch.column(0).to_pylist()
    at = size = 0
    for i, word in enumerate(words):
        size += len(word)
        if size >= most or i == len(words) - 1:
            yield batch.slice(at, i + 1 - at), words[at : i + 1]
            at, size = i + 1, 0


def refine(words: DataFrame, pieces: Pieces) -> Pieces:
    """One round of expectation maximisation over all training words ``(word, n)``.

    Each distinct word counts once, because new words resemble rare ones.
    """
    held = words.sparkSession.sparkContext.broadcast(pieces)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(held.value.hashes) + 1)
        for batch in batches:
            for part, spelled in _in_parts(batch):
                total += lattice(spelled, held.value, np.ones(len(spelled)))[1]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    seen = words.where("n > 0").select("word", "n")
    found = seen.mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    expected = np.zeros(len(pieces.hashes) + 1)
    expected[found.column("piece").to_numpy()] = found.column("n").to_numpy()
    if not expected[-1]:
        return pieces
    stop = min(0.99, seen.count() / expected[-1])
    smoothed = expected[:-1] + 0.01
    return Pieces(pieces.hashes, pieces.longest, np.log(smoothed / smoothed.sum()), float(np.log(1 - stop)), float(np.log(stop)))


def earlier(row: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How often each word stood before in its own row."""
    key = words.view(np.uint64) + mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(key)]
    place = np.arange(len(key))
    out = np.empty(len(key), np.int64)
    out[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return out


def held_out(id_col: Column) -> Column:
    """A fifth of the ids, by checksum, from which nothing is learned."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def score_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every row's text: ``score`` by the lattice, ``base_score`` by smoothed word counts.

    Words are lower-cased (A-Z) and stand between ASCII white space; each text
    ends with one more token.  ``n_tokens`` counts both, ``n_known`` those seen
    in training, ``train_tokens`` all tokens of training texts.  Null texts are
    empty and have their end alone.  A row without an id is used for training.
    Ids may repeat; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), held_out(F.col(id_col)).alias("held_out"))
    words = docs.select("text", "held_out").mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = written(words, "word-counts")
    n_texts = docs.where("NOT held_out").count()
    n, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)) + n_texts, F.count_if(F.col("n") > 0) + int(n_texts > 0)).first()

    pieces = load_pieces(model_path)
    for _ in range(ROUNDS):
        pieces = refine(words, pieces)
    shared = spark.sparkContext.broadcast(pieces)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, spelled in _in_parts(batch):
                arrays = [pa.array(_hash_all(spelled).view(np.int64)), part.column(1), pa.array(lattice(spelled, shared.value)[0])]
                yield pa.RecordBatch.from_arrays(arrays, ["word", "n", "spelled"])

    words = written(words.mapInArrow(spell, "word long, n long, spelled double"), "spelled-words")
    left_out = [F.sum(F.col("n") * F.log((F.col("n") - 1 + share * n * F.exp("spelled")) / (n + share * n))) for share in SHARES]
    fits = words.where("n > 0").agg(*left_out).first() if n else [None]
    extra = n * SHARES[int(np.argmax(fits))] if fits[0] is not None else 1.0

    unseen = n + 0.5 * (distinct + 1)
    base = F.log10((F.col("n") + 0.5) / unseen)
    score = F.log10(F.exp("spelled") * extra / (n + extra) + F.col("n") / (n + extra))
    # Far below the smallest double, a long word's probability is kept as its logarithm.
    score = F.when((F.col("n") == 0), F.col("spelled") / np.log(10) + float(np.log10(extra / (n + extra)))).otherwise(score)
    words = words.select("word", (F.col("n") > 0).cast("int").alias("known"), base.alias("base"), score.alias("score"), "n")
    words = written(words, "word-scores")
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).drop("n").toArrow().sort_by("word")
    frequent = spark.sparkContext.broadcast([top.column(c).to_numpy() for c in ("word", "known", "base", "score")])
    end = float(np.log10((n_texts + 0.5) / unseen)), float(np.log10(MEMORY * max(n_texts, 0.5) / (n + extra)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row_id = TaskContext.get().partitionId() << 36
        keys, *values = frequent.value
        for batch in batches:
            for at, stop, body, offsets in text_slices(batch.column(1)):
                found = split(body, offsets, NOT_SPACE)
                own = hash_words(body, found).view(np.int64)
                place = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
                hit = keys[place] == own if len(keys) else np.zeros(len(own), bool)
                row = np.repeat(np.arange(stop - at), np.diff(found.first))
                again = earlier(row, own)
                known, base, score = (v[place[hit]] for v in values)
                # A long word's probability may be below the smallest double, so it stays a logarithm.
                score = np.where(again[hit] > 0, np.log10(MEMORY * 10**score + np.maximum(again[hit], 1)), score + np.log10(MEMORY))
                known, base, score = (np.bincount(row[hit], v, stop - at) for v in (known, base, score))
                left = np.append(0, np.cumsum(np.bincount(row[~hit], minlength=stop - at)))
                rare = pa.StructArray.from_arrays([pa.array(own[~hit]), pa.array(again[~hit])], ["word", "earlier"])
                rare = pa.ListArray.from_arrays(pa.array(left, pa.int32()), rare)
                length = np.diff(found.first) + 1
                score += end[1] - np.array([lgamma(MEMORY + n) - lgamma(MEMORY) for n in length.tolist()]) / log(10)
                columns = [np.arange(row_id, row_id + stop - at), length, known.astype(np.int64) + int(n_texts > 0), base + end[0], score]
                row_id += stop - at
                rows = [pa.array(c) for c in columns]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, stop - at), batch.column(2).slice(at, stop - at), *rows, rare], names)

    names = ["id", "held_out", "row", "n_tokens", "n_known", "base_score", "score", "rare"]
    texts = written(docs.select("id", "text", "held_out").mapInArrow(add, "id long, held_out boolean, row long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word:long,earlier:long>>"), "text-scores")
    rare = texts.select("row", F.inline("rare")).join(words, "word").groupBy("row")
    more = F.when(F.col("earlier") > 0, F.log10(MEMORY * F.pow(F.lit(10.0), "score") + F.col("earlier"))).otherwise(F.col("score") + float(np.log10(MEMORY)))
    rare = rare.agg(F.sum("known").alias("known"), F.sum("base").alias("base"), F.sum(more).alias("more"))
    both = texts.drop("rare").join(rare, "row", "left")
    both = both.na.fill(0, ["known", "base", "more"])
    return both.select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("known")).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("base")).alias("base_score"),
        (F.col("score") + F.col("more")).alias("score"),
    )

"""Divergence of sources against a plain count on small made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dealrank.llm.source_terms import pair_sums, radix_order, shares, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, value string"


def plain(rows, min_docs=3, top=200):
    """The same from Python counters."""
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)

        def p(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        own, whole = p(counts[lang, source]), p(sum((counts[g] for g in groups if g[0] == lang), Counter()))
        parts = {"pair": [], "term": []}
        for other in (s for l, s in groups if l == lang and s != source):
            q = p(counts[lang, other])
            parts["pair"].append((-sum((own[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()))
        for t in kept:
            if counts[lang, source][t] and own[t] > whole[t]:
                parts["term"].append((-((own[t] - whole[t]) ** 2 // whole[t]), t.encode()))
        for part, found in parts.items():
            for rank, (value, item) in enumerate(sorted(found), 1):
                if part == "pair" or rank <= top:
                    out.add((lang, source, part, item.decode(), -value, rank))
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented words of all lengths: 8, 16 and 17 bytes, letters beyond ASCII, ties, missing cells and repeated rows."""
    rng = np.random.default_rng(3)
    words = ["a", "B", "abcdefgh", "abcdefghi", "ABCDEFGHIJKLMNOP", "abcdefghijklmnopq", "é", "Éa", "ßx", "x" * 40, "x" * 41, "中文字", "😀"]
    words += ["".join(rng.choice(list("abcdeé"), int(n))) for n in rng.integers(1, 20, 60)]
    out = []
    for i in range(120):
        text = "".join(w + " .1_\n\x00-"[int(rng.integers(0, 8)) % 7] for w in rng.choice(words, int(rng.integers(1, 60))))
        out.append((i, text.replace("\x00", "@"), "en" if i % 3 else "de", f"s{int(rng.integers(0, 5))}", "t", 1, "v"))
    out += [(1, None, "en", "s9", None, None, None), (2, "", None, None, None, None, None), (3, "one two", "xx", "a", "", 0, "")]
    return [*out, *out[:5], (4, "1 2 3", "xx", "b", "", 0, ""), (5, "a b", "en", None, "", 0, ""), (6, "long" * 5000 + " a b " * 4000, "en", "s1", "", 0, "")]


def test_equals_a_plain_count(spark, rows):
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain(rows)


def test_terms_of_a_long_text_count_one_document(spark, rows, monkeypatch):
    import pyarrow as pa

    from dealrank.llm.source_terms import count_terms

    text = pa.array([rows[-1][1], "a b"])
    found = defaultdict(lambda: [0, 0])
    for batch in count_terms(text, np.array([0, 0]), 1000):
        for r in batch.to_pylist():
            found[r["term"]][0] += r["n"]
            found[r["term"]][1] += r["docs"]
    assert dict(found) == {"long" * 5000: [1, 1], "a": [4001, 2], "b": [4001, 2]}


def test_only_the_first_terms_are_listed(spark, rows):
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), top=3)
    assert {tuple(r) for r in got.collect()} == plain(rows, top=3)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_radix_order_is_stable():
    rng = np.random.default_rng(1)
    first, second = rng.integers(0, 3, 5000).astype(np.uint32), rng.integers(0, 1 << 62, 40).astype(np.uint64)[rng.integers(0, 40, 5000)]
    assert radix_order([first, second]).tolist() == np.lexsort([second, first]).tolist()


def test_shares_and_sums_are_exact():
    n, total = np.array([0, 5, 10**15, 3 * 10**15]), np.array([7, 6, 3 * 10**15 + 1, 3 * 10**15 + 1])
    assert shares(n, total).tolist() == [1 + 10**9 * (int(a) + 1) // int(b) for a, b in zip(n, total)]
    p = np.random.default_rng(2).integers(1, 10**9, (50, 4))
    want = [[sum((int(r[a]) - int(r[b])) ** 2 // int(r[b]) for r in p) for b in range(4)] for a in range(4)]
    assert pair_sums(p).tolist() == want

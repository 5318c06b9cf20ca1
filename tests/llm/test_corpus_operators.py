"""Corpus operators against brute force on small made-up texts, odd rows included."""

import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from dealrank.llm.block_names import exact_duplicates, text_names
from dealrank.llm.components import connected_components
from dealrank.llm.contamination import contaminated_documents
from dealrank.llm.lattice_model import Pieces, lattice, score_texts
from dealrank.llm.license_templates import Automaton, scan_licenses, word_hash
from dealrank.llm.piece_counts import PieceCounter, count_pieces
from dealrank.llm.quality import score_quality
from dealrank.llm.repeated_passages import repeated_passages
from dealrank.llm.sequence_packing import Encoder, pack_sequences, windows_within
from dealrank.llm.shingle_join import near_duplicates
from dealrank.llm.storage import written
from dealrank.llm.url_rules import judge_urls

SCHEMA = "doc_id long, text string, n long, id string, component string"


def words(rng, n):
    return [f"w{i}" for i in rng.integers(0, 400, n)]


@pytest.fixture(scope="module")
def texts():
    """Invented word sequences: copies, near copies, shared passages, short, blank and missing texts."""
    rng = np.random.default_rng(5)
    base = [words(rng, int(n)) for n in rng.integers(20, 120, 25)]
    passage = words(rng, 60)
    out = [" ".join(b) for b in base]
    for b in base[:12]:
        changed = list(b)
        changed[int(rng.integers(0, len(b)))] = "other"
        out += [" ".join(changed), "  ".join(b) + "\n", " ".join(words(rng, 8) + passage + words(rng, 9))]
    return [*out, None, "", " \t\n", "One", "one", "É ü 😀 x", "a b c d", "long" * 3000, " ".join(words(rng, 6000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, k=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + k]) for i in range(max(1, len(found) - k + 1))} if found else set()


def test_near_duplicates(docs, texts, empty):
    sets = [shingles(t) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), smallest[i]) for i, s in enumerate(sets)}
    assert near_duplicates(empty).count() == 0


def test_a_large_family_is_connected_without_listing_its_pairs(spark):
    rng = np.random.default_rng(1)
    core = words(rng, 150)
    rows = []
    for i in range(300):
        own = list(core)
        for at in rng.integers(0, 150, 3):
            own[at] = f"x{rng.integers(0, 99999)}"
        rows.append((i, " ".join(own), 1, "x", None))
    sets = [shingles(r[1]) for r in rows]
    linked = {frozenset((i, j)) for i, j in itertools.combinations(range(300), 2) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    expected = {}
    for i in range(300):
        if i not in expected:
            pending = [i]
            while pending:
                x = pending.pop()
                if x not in expected:
                    expected[x] = i
                    pending += [y for y in range(300) if frozenset((x, y)) in linked]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected


def test_a_large_family_of_long_texts_is_not_paired_with_itself(spark, monkeypatch):
    """Invented near copies, each with several hundred shingles."""
    rng = np.random.default_rng(2)
    core = [f"c{i}" for i in range(600)]
    rows = []
    for i in range(200):
        own = list(core)
        for at in rng.integers(0, 600, 3):
            own[at] = f"x{i}-{at}"
        rows.append((i, " ".join(own), 1, "x", None))
    counts = {}

    def counted(df, name):
        out = written(df, name)
        counts[name] = out.count()
        return out

    monkeypatch.setattr("dealrank.llm.shingle_join.written", counted)
    for most in (1 << 20, 8):
        monkeypatch.setattr("dealrank.llm.shingle_join.MAX_FREQUENT", most)
        assert {r.component_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()} == {0}
        # There are 19,900 pairs; only those that share a shingle held by few prefixes are listed.
        assert counts["pairs"] < 2000


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(21)}, 40: 40, 50: 40}


def test_exact_duplicates(docs, texts, empty):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", t or ""), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    for size in (16, 4096):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, block_bytes=size).collect()}
        assert got == expected
    assert exact_duplicates(empty).count() == 0


def test_blocks_with_equal_hashes_are_told_apart(spark):
    from pyspark.sql import functions as F

    bodies = ["aaaabbbb", "aaaabbbc", "aaaabbbb", "bbbbaaaa", ""]
    rows = spark.createDataFrame(list(enumerate(bodies)), "key long, body string").withColumn("body", F.col("body").cast("binary"))
    got = {r.key: (r.blocks, r.name) for r in text_names(rows, 4, lambda block: F.lit(1).cast("long")).collect()}
    assert [[got[i] == got[j] for j in range(5)] for i in range(5)] == [[bodies[i] == bodies[j] for j in range(5)] for i in range(5)]


def test_contained_items(spark, docs, texts, empty):
    items = [(1, " ".join(texts[0].split()[3:18])), (2, "never seen words stand here today"), (3, "a b"), (4, None)]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = set()
    for item, text in items[:2]:
        wanted = shingles(text)
        expected |= {(i, item) for i, t in enumerate(texts) if 100 * len(wanted & shingles(t)) >= 80 * len(wanted)}
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(docs, table).collect()} == expected
    assert contaminated_documents(empty, table).count() == 0


def test_repeated_passages(docs, texts, empty):
    spans = repeated_passages(docs).collect()
    found = {r.doc_id for r in spans}
    shared = [i for i, t in enumerate(texts) if t and i >= 25 and (i - 25) % 3 == 2 and i < 61]
    assert found >= set(shared[1:]) and not found & set(range(25))
    for r in spans:
        assert texts[r.doc_id][r.start : r.start + 20] == texts[r.first_doc_id][r.first_start : r.first_start + 20]
    assert repeated_passages(empty).count() == 0


def test_repeated_passages_of_fifty_words(spark):
    """Every document that shares 50 words with an earlier one is found, and no other."""
    rng = np.random.default_rng(11)
    letters = list("abcdefghijklmnopqrstuvwxyz")

    def prose(n, longest):
        return " ".join("".join(rng.choice(letters, int(k))) for k in rng.integers(2, longest, n))

    rows, want = [], set()
    for i in range(0, 600, 2):
        passage = prose(int(rng.integers(50, 61)), 4 + i % 9)
        rows += [(i + k, f"{prose(int(rng.integers(0, 30)), 9)} {passage} {prose(int(rng.integers(0, 30)), 9)}") for k in (0, 1)]
        want.add(i + 1)
    line = prose(60, 8)
    rows += [(700, f"{line}\n{line}\n{line}"), (701, prose(300, 8)), (702, " ".join([prose(12, 8), *rows[0][1].split()[:10]]))]
    rows += [(800, "x" * 5000), (801, prose(20, 8) + "x" * 5000), (802, "la " * 80), (803, prose(9, 8) + " " + "la " * 80)]
    table = spark.createDataFrame([*rows, *rows[:40], rows[-1], (None, line)], "doc_id long, text string").repartition(5)
    spans, texts = repeated_passages(table).collect(), dict(rows)
    assert {r.doc_id for r in spans} == want | {801, 803}
    for r in spans:
        span = texts[r.doc_id][r.start : r.start + r.length]
        assert len(span) == r.length and span[:30] == texts[r.first_doc_id][r.first_start :][:30]
        assert r.doc_id > 800 or span in texts[r.first_doc_id]


def test_packing_is_a_round_trip(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = pack_sequences(docs, path).collect()
    encode = Encoder(path)
    ids = {i: np.append(encode(t or ""), 0).astype("<u4") for i, t in enumerate(texts)}
    for i, own in ids.items():
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert sum(n for _, n, _ in pieces) == len(own)
        assert all(zlib.crc32(own[s : s + n].tobytes()) == crc for s, n, crc in pieces)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 1024
    assert pack_sequences(empty, path).count() == 0


def test_fast_encoder_gives_the_same_ids(texts):
    encode = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in [*filter(None, texts), "a<|endoftext|>b", "  it's 12,5\r\n\n x  "]:
        assert encode(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_windows_hold_every_block_once():
    sizes = np.array([700, 600, 500, 400, 300, 200, 100, 1024])
    windows = windows_within(sizes, 1024)
    assert sorted(i for w in windows for i in w) == list(range(8))
    assert max(sizes[w].sum() for w in windows) <= 1024


def test_piece_counts_are_greedy(docs, texts, empty):
    pieces = ["▁", "▁a", "▁ab", "▁abc", "b", "c", "bcd", "cde", "d", "x"]
    counter = PieceCounter(pieces)
    for n in range(1, 6):
        for word in map("".join, itertools.product("abcdex", repeat=n)):
            rest, count = "▁" + word, 0
            while rest:
                best = max((p for p in pieces if rest.startswith(p)), key=len, default=None)
                if best is None:
                    count = 1
                    break
                rest, count = rest[len(best) :], count + 1
            assert counter.count("▁" + word) == count, word
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r.n_words for r in count_pieces(docs, path).collect()}
    assert got == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    assert count_pieces(empty, path).count() == 0


def test_licenses(spark):
    rows = [
        (1, "x. Licensed under the Apache License, Version 2.0."),
        (2, "Licensed under the Apache License 2.0; all rights RESERVED, all rights reserved"),
        (3, "licensed under the apache software license 2.0"),
        (4, None),
        (5, "all rights"),
        (6, "reserved"),
    ]
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    nothing = (0, None, None, "", "")
    assert got == {1: (0, None, None, "", "apache-2.0"), 2: (2, 7, 10, "reserved", "apache-2.0,reserved"), 3: nothing, 4: nothing, 5: nothing, 6: nothing}


def test_template_regions():
    automaton = Automaton("by [the] {2} end")
    match = lambda text: automaton.matches([word_hash(w) for w in text.split()])
    assert [match(t) for t in ("by the x end", "by x y end", "by x y z end", "by end", "x by a end")] == [4, 4, 0, 0, 0]


def test_lattice_adds_all_segmentations():
    from dealrank.llm.bytewords import FOLDED
    from dealrank.llm.lattice_model import _hash_all

    names = [b"a", b"ab", b"b", b"ba"]
    weights = np.log(np.concatenate([[0.2, 0.3, 0.1, 0.2], np.full(256, 0.2 / 256)]))
    pieces = Pieces(np.concatenate([_hash_all(names), FOLDED ^ np.uint64(1)]), 2, weights)

    def brute(word):
        if not word:
            return 1.0
        total = 0.2 / 256 * 0.7 * brute(word[1:])
        return total + sum(np.exp(weights[i]) * 0.7 * brute(word[len(n) :]) for i, n in enumerate(names) if word.startswith(n))

    spelled = [b"a", b"abab", b"xba", b"bbbbb"]
    assert np.allclose(lattice(spelled, pieces)[0], [np.log(brute(w) / 0.7 * 0.3) for w in spelled])


def test_text_scores(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    n, distinct = sum(counts.values()), len(counts)
    for r in score_texts(docs, path).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (distinct + 1))) for w in own))
        assert r.score < 0 and np.isfinite(r.score)
    assert score_texts(empty, path).count() == 0


def test_a_long_unseen_word_has_a_finite_score(spark):
    """The word is made up; the text with it is held out from training."""
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 1)
    odd = "".join(np.random.default_rng(4).choice(list("qxzjk0123456789"), 3000))
    rows = [(i, f"{odd} a {odd}" if i == held else "a b c") for i in range(held + 3)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()}
    assert np.isfinite(list(scores.values())).all() and scores[held] < -308


def test_quality_is_learned(spark, empty):
    """Invented good texts mix words; bad ones shout or repeat themselves."""
    rng = np.random.default_rng(3)
    rows, labels = [(10_000, None), (10_001, ""), (None, "a b")], []
    for i in range(600):
        own = words(rng, 40)
        bad = i % 3 == 0
        rows.append((i, " ".join([own[0]] * 40 if i % 2 else [w.upper() + "!!" for w in own]) if bad else " ".join(own)))
        labels.append((i, 0 if bad else 1))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    scored = score_quality(table, known).collect()
    assert len(scored) == 603 and all(0 <= r.score <= 1 for r in scored)
    truth = dict(labels)
    held = [r.predicted == truth[r.doc_id] for r in scored if r.held_out and r.doc_id in truth]
    assert np.mean(held) > 0.95
    assert {r.score for r in score_quality(table, known.limit(0)).collect()} == {0.5}
    repeated = table.union(table.where("doc_id < 30")).union(table.where("doc_id < 30"))
    first = {r.doc_id: r.score for r in scored}
    assert all(abs(r.score - first[r.doc_id]) < 1e-4 for r in score_quality(repeated, known).collect())


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")], "host string, path string, verdict string")
    urls = {1: "https://WWW.Example.com/en/x?q", 2: "http://a.example.com/en/", 3: "http://a.com", 4: None, 5: "x", 6: "http://notexample.com/en/#a"}
    rows = [*urls.items(), (2, urls[2]), (None, urls[2])]
    got = sorted((r.page_id or 0, r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect())
    blocked = ("a.example.com", "/en/", "example.com/en/", "block")
    assert got == [
        (0, *blocked),
        (1, "www.example.com", "/en/x", "www.example.com/en/", "allow"),
        (2, *blocked),
        (2, *blocked),
        (3, "a.com", "", None, "allow"),
        (4, "", "", None, "allow"),
        (5, "", "", None, "allow"),
        (6, "notexample.com", "/en/", "com/", "allow"),
    ]

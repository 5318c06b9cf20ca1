"""The toxicity network: exact gradients, held-out accuracy on made-up texts, and odd rows."""

import numpy as np
import pyarrow as pa
import pytest

from dealrank.llm import toxicity
from dealrank.llm.toxicity import Network, read_words, score_toxicity, windows

LABELS = "doc_id long, toxic int, score string"


@pytest.fixture(scope="module")
def examples():
    """Invented words; a third of the texts hold one of two made-up stems with an ending of its own, deep in the text."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdeilmnorst"), int(n))) for n in rng.integers(2, 9, 300)]
    out = []
    for i in range(600):
        text = list(rng.choice(words, int(rng.integers(5, 200))))
        if i % 3 == 0:
            text.insert(int(rng.integers(0, len(text))), rng.choice(["zugga", "Vrekko"]) + rng.choice(words))
        out.append((i, " ".join(text), int(i % 3 == 0)))
    return out


def test_held_out_accuracy(spark, examples):
    docs = spark.createDataFrame([(i, t, 1.5, "x") for i, t, _ in examples], "doc_id long, text string, score double, predicted string")
    got = {r.doc_id: r for r in score_toxicity(docs, spark.createDataFrame([(i, y, "") for i, _, y in examples], LABELS)).collect()}
    held = [(got[i].predicted, y) for i, _, y in examples if got[i].held_out]
    assert len(got) == 600 and 150 < len(held) < 250
    assert np.mean([p == y for p, y in held]) > 0.93
    assert all(r.predicted == (r.score >= 0.7) for r in got.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " .\n"), (None, "a b"), (4, "long " * 50_000), (4, "a"), (5, "x" * 300_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, ""), (4, None, ""), (None, 1, ""), (4, 1, ""), (99, 0, "")], LABELS)
    got = score_toxicity(docs, labels).collect()
    assert sorted((r.doc_id or 0, r.score) for r in got) == [(0, 0.5), (1, 0.0), (2, 0.0), (3, 0.0), (4, 0.5), (4, 0.5), (5, 0.5)]
    assert score_toxicity(docs.limit(0), labels.limit(0)).count() == 0


def test_gradients_equal_differences():
    rng, net = np.random.default_rng(1), Network()
    net.w = {k: v.astype(float) for k, v in net.w.items()}
    x, label = rng.standard_normal((5, 3, toxicity.DIMENSIONS)), np.array([1.0, 0.0, 1.0])
    inside = (np.arange(5)[:, None] < np.array([5, 2, 1])).astype(float)

    def loss():
        logit = net.pooled(net.states(x, inside), inside)[0]
        return np.logaddexp(0, np.where(label == 1, -logit, logit)).mean()

    grads, to_x = net.gradients(x, inside, label)
    for name, weights, grad in [*((k, net.w[k], g) for k, g in grads.items()), ("x", x, to_x)]:
        for at in rng.integers(0, weights.size, 6):
            place = np.unravel_index(at, weights.shape)
            kept = weights[place]
            weights[place] = kept + 1e-2
            high = loss()
            weights[place] = kept - 1e-2
            low = loss()
            weights[place] = kept
            assert grad[place] == pytest.approx((high - low) / 2e-2, abs=2e-5), name


def test_windows_overlap_and_cover_every_word():
    first = np.array([0, 0, 1, 33, 66, 400])
    starts, lengths, owner = windows(first)
    for i in range(5):
        spans = [(s, s + n) for s, n, o in zip(starts, lengths, owner) if o == i]
        assert {w for s, e in spans for w in range(s, e)} == set(range(first[i], first[i + 1]))
        assert all(a[1] > b[0] for a, b in zip(spans, spans[1:]))


def test_a_word_reads_the_same_wherever_it_stands():
    body = np.frombuffer(b"one Two, two", np.uint8)
    hashes, grams, begin, place, first = read_words(body, np.array([0, 7, 12]))
    assert place[1] == place[2] != place[0] and first.tolist() == [0, 2, 3]
    alone = read_words(np.frombuffer(b"TWO", np.uint8), np.array([0, 3]))
    own = grams[begin[place[1]] : begin[place[1] + 1]]
    assert alone[1].tolist() == own.tolist() and alone[0][0] == hashes[place[1]]

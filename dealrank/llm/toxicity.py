"""Toxicity of documents: a bidirectional gated recurrent network over all overlapping windows of words.

A word enters as the sum of two learned vectors, one of the word itself and one
averaged over its character trigrams, so that unseen forms of a known stem
still count.  Gated recurrent layers read each window in both directions,
attention pools their states, and a logistic unit scores the window.  A
document is as toxic as its worst window.

Labels are given for documents, not for windows.  The network therefore learns
from the worst window of each document, and from random windows of documents
without the label.  The worst window is at first the one with a word or trigram
that toxic documents hold most out of proportion, later the one that the network
scores highest.  In the end the scores are calibrated on whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealrank.llm.bytewords import ALNUM, FOLDED, hash_words, mix, split, text_slices
from dealrank.llm.quality import held_out
from dealrank.llm.storage import written
from dealrank.session import ship_package

#: Words in a window, and from one window to the next.
WINDOW, STRIDE = 32, 24
#: Rows of the word and trigram tables; vector length; hidden units in each direction.
WORD_ROWS, GRAM_ROWS = 1 << 16, 1 << 15
DIMENSIONS, HIDDEN = 12, 12
#: Labelled documents that are read to fit the network, half of them toxic if there are enough, and windows of one of them.
MAX_SAMPLE, MAX_WINDOWS = 4_000, 64
#: How often the worst windows are found anew, steps in all, windows in a step, and the first step size.
ROUNDS, STEPS, BATCH, RATE = 8, 640, 128, 0.01
#: Words and trigrams get vectors if the share of toxic ones among their documents is off by so many standard
#: deviations; others would only mark single documents of the sample.
EVIDENCE = 2
#: Windows that are scored at once.
CHUNK = 512
#: Scores from here on predict label 1.
THRESHOLD = 0.7
SEED = 11


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def read_words(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of some texts by hash, with their trigram rows, and the place of each text's words among them.

    Returns hashes, trigram rows, the first trigram of each distinct word
    (with the total at the end), the distinct word of each word, and the first
    word of each text (with the total at the end).  A word has a trigram at
    each of its bytes: that byte and its neighbours, blank beyond the word.
    """
    words = split(body, offsets, ALNUM)
    hashes = hash_words(body, words, FOLDED) if len(words.starts) else np.empty(0, np.uint64)
    distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    starts, lengths = words.starts[first], (words.ends - words.starts)[first]
    begin = np.append(0, np.cumsum(lengths))
    at = np.arange(begin[-1]) + np.repeat(starts - begin[:-1], lengths)
    value = FOLDED[body[at]] if len(at) else np.empty(0, np.uint64)
    before, after = np.append(np.uint64(0), value[:-1])[: len(value)], np.append(value[1:], np.uint64(0))[: len(value)]
    before[begin[:-1][lengths > 0]] = 0
    after[begin[1:][lengths > 0] - 1] = 0
    grams = mix(value + before * np.uint64(3) + after * np.uint64(7)) & np.uint64(GRAM_ROWS - 1)
    return distinct, grams.astype(np.int32), begin, place, words.first


def word_rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(WORD_ROWS - 1)).astype(np.int64)


def spans_of(own: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the trigrams of the words ``own``, one word after the other, and where each word's begin (with the total)."""
    spans = np.diff(begin)[own]
    edges = np.append(0, np.cumsum(spans))
    return np.arange(edges[-1]) + np.repeat(begin[own] - edges[:-1], spans), edges


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of the windows that cover each text's words, every ``STRIDE`` words."""
    n = np.diff(first)
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(n)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = first[:-1][owner] + step * STRIDE
    return starts, np.minimum(WINDOW, first[1:][owner] - starts), owner


def laid_out(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of windows by step and window, and 1 where the step lies in the window, else 0."""
    steps = np.arange(int(lengths.max()))[:, None]
    return words[starts + np.minimum(steps, lengths - 1)], (steps < lengths).astype(np.float32)


class Network:
    """Weights by name, and the passes through them.  Gates are in the order reset, update, candidate; windows are the last axis."""

    def __init__(self, seed: int = SEED):
        rng = np.random.default_rng(seed)
        h, d = HIDDEN, DIMENSIONS

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.w = {
            "words": np.zeros((WORD_ROWS, d), np.float32),
            "grams": np.zeros((GRAM_ROWS, d), np.float32),
            "in": normal(2, 3 * h, d, scale=d**-0.5),
            "bias": np.zeros((2, 3 * h, 1), np.float32),
            "gates": normal(2, 2 * h, h, scale=h**-0.5),
            "cell": normal(2, h, h, scale=h**-0.5),
            "attention": normal(2 * h, scale=0.3),
            "out": normal(2 * h, scale=0.3),
            "offset": np.zeros(1, np.float32),
        }

    def vectors(self, hashes: np.ndarray, grams: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Input vectors of distinct words."""
        out = self.w["words"][word_rows(hashes)]
        for at in range(0, len(hashes), 1 << 14):
            edges = begin[at : at + (1 << 14) + 1]
            own = np.add.reduceat(self.w["grams"][grams[edges[0] : edges[-1]]], edges[:-1] - edges[0])
            out[at : at + (1 << 14)] += own / np.diff(edges)[:, None].astype(np.float32)
        return out

    def states(self, x: np.ndarray, inside: np.ndarray, kept: list | None = None) -> np.ndarray:
        """Hidden states ``[step, unit, window]`` of both directions for input vectors ``x[step, window, d]``.

        Steps beyond the end of a window leave the state as it is.  The
        backward direction reads the steps from the last to the first.
        ``kept`` receives what learning needs of each step.
        """
        h, (steps, n, d) = HIDDEN, x.shape
        out = np.empty((steps, 2 * h, n), np.float32)
        for way in (0, 1):
            z = (self.w["in"][way] @ x.reshape(-1, d).T + self.w["bias"][way]).reshape(3 * h, steps, n)
            state = np.zeros((h, n), np.float32)
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                gates = self.w["gates"][way] @ state
                gates += z[: 2 * h, t]
                np.exp(np.negative(gates, out=gates), out=gates)
                gates += 1
                np.reciprocal(gates, out=gates)
                new = self.w["cell"][way] @ (gates[:h] * state)
                new += z[2 * h :, t]
                np.tanh(new, out=new)
                if kept is not None:
                    kept.append((way, t, state, gates[:h], gates[h:], new))
                state = state + gates[h:] * inside[t] * (new - state)
                out[t, way * h : (way + 1) * h] = state
        return out

    def pooled(self, out: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, pooled states ``[unit, window]`` and attention weights ``[step, window]``."""
        score = self.w["attention"] @ out + np.where(inside > 0, np.float32(0), np.float32(-1e9))
        weight = np.exp(score - score.max(0))
        weight /= weight.sum(0)
        pool = (weight[:, None] * out).sum(0)
        return self.w["out"] @ pool + self.w["offset"], pool, weight

    def logits(self, x: np.ndarray, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Logits of all windows over ``words``, which are rows of the word vectors ``x``."""
        found = np.empty(len(starts), np.float32)
        for at in range(0, len(starts), CHUNK):
            place, inside = laid_out(words, starts[at : at + CHUNK], lengths[at : at + CHUNK])
            found[at : at + CHUNK] = self.pooled(self.states(x[place], inside), inside)[0]
        return found

    def gradients(self, x: np.ndarray, inside: np.ndarray, label: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean log loss: of the dense weights, and of the input vectors ``x[step, window, d]``."""
        h, kept = HIDDEN, []
        out = self.states(x, inside, kept)
        logit, pool, weight = self.pooled(out, inside)
        off = ((sigmoid(logit) - label) / len(label)).astype(np.float32)
        grads = {name: np.zeros_like(w) for name, w in self.w.items() if name not in ("words", "grams")}
        grads["out"], grads["offset"] = pool @ off, off.sum(keepdims=True)
        to_pool = self.w["out"][:, None] * off
        to_score = weight * ((out * to_pool).sum(1) - (pool * to_pool).sum(0))
        grads["attention"] = np.einsum("tn,tkn->k", to_score, out)
        to_out = weight[:, None] * to_pool + to_score[:, None] * self.w["attention"][:, None]
        to_x, back, last = np.zeros_like(x), None, None
        for way, t, state, reset, gate, new in reversed(kept):
            back = to_out[t, way * h : (way + 1) * h] + (back if way == last else 0)
            last, update = way, gate * inside[t]
            to_new = back * update * (1 - new * new)
            through = self.w["cell"][way].T @ to_new
            to_gates = np.vstack([through * state * reset * (1 - reset), back * (new - state) * inside[t] * gate * (1 - gate)])
            to_in = np.vstack([to_gates, to_new])
            grads["cell"][way] += to_new @ (reset * state).T
            grads["gates"][way] += to_gates @ state.T
            grads["in"][way] += to_in @ x[t]
            grads["bias"][way] += to_in.sum(1, keepdims=True)
            to_x[t] += to_in.T @ self.w["in"][way]
            back = back * (1 - update) + through * reset + self.w["gates"][way].T @ to_gates
        return grads, to_x


class Adam:
    """Adaptive steps for the dense weights, and for those rows of the tables that a batch uses."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}
        self.steps = 0

    def step(self, name: str, grad: np.ndarray, rate: float, rows: np.ndarray | slice = slice(None)) -> None:
        first = self.first[name][rows] = 0.9 * self.first[name][rows] + 0.1 * grad
        second = self.second[name][rows] = 0.99 * self.second[name][rows] + 0.01 * grad * grad
        size = rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        self.w[name][rows] -= size * first / (np.sqrt(second) + 1e-6)


def _table_gradient(rows: np.ndarray, grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the gradients by table row."""
    order = np.argsort(rows, kind="stable")
    used, first = np.unique(rows[order], return_index=True)
    return used, np.add.reduceat(grads[order], first)


def _read_sample(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """What ``read_words`` gives for all texts, and how telling each row of the word and trigram tables is.

    That is by how many standard deviations too many of the texts with the row are toxic.
    """
    parts, found = [], np.zeros((2, 2, max(WORD_ROWS, GRAM_ROWS)))
    for at, end, body, offsets in text_slices(texts):
        hashes, grams, begin, place, first = read_words(body, offsets)
        doc = np.repeat(np.arange(at, end), np.diff(first))
        pairs = np.unique(doc * len(hashes) + place) if len(place) else place
        own, doc = pairs % max(len(hashes), 1), pairs // max(len(hashes), 1)
        places, edges = spans_of(own, begin)
        for kind, rows, docs in ((0, word_rows(hashes)[own], doc), (1, grams[places], np.repeat(doc, np.diff(edges)))):
            pairs = np.unique(docs * found.shape[2] + rows)
            for k, weight in enumerate((None, labels[pairs // found.shape[2]])):
                found[kind, k] += np.bincount(pairs % found.shape[2], weight, found.shape[2])
        parts.append((hashes, grams, np.diff(begin), place, np.diff(first)))
    if not parts:
        parts = [(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 4)]
    hashes, grams, spans, places, counts = ([p[k] for p in parts] for k in range(5))
    distinct, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    starts = np.cumsum([0, *map(len, hashes)])
    words = np.concatenate([place[p + start] for p, start in zip(places, starts)])
    at, begin = spans_of(first, np.append(0, np.cumsum(np.concatenate(spans))))
    expected = found[:, 0] * (labels.mean() if len(labels) else 0)
    evidence = (found[:, 1] - expected) / np.sqrt(expected + 1)
    return distinct, np.concatenate(grams)[at], begin, words, np.append(0, np.cumsum(np.concatenate(counts))), *evidence


def calibrated(score: np.ndarray, label: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Factor and offset that make logits of documents fit their labels, both labels counting alike.

    Newton's method, with a slight pull to 0.
    """
    x, weights = np.stack([score, np.ones(len(score))], 1), np.zeros(2)
    share = np.where(label, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    for _ in range(steps):
        p = sigmoid(x @ weights)
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        weights -= np.linalg.solve(bend, x.T @ (share * (p - label)) + 0.1 * weights)
    return max(float(weights[0]), 0.0), float(weights[1])


def _most(value: np.ndarray, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The greatest value of a word in each window."""
    return np.maximum.reduce([value[words[starts + np.minimum(t, lengths - 1)]] for t in range(WINDOW)])


def fit(texts: pa.Array, labels: np.ndarray, rounds: int = ROUNDS, steps: int = STEPS) -> Network:
    """Fit a network to labelled texts.  Texts without words are left out; without both labels every score is 0.5."""
    net, rng = Network(), np.random.default_rng(SEED)
    hashes, grams, begin, words, first, word_evidence, gram_evidence = _read_sample(texts, labels)
    rows = word_rows(hashes)
    starts, lengths, owner = windows(first)
    if len(set(labels[np.unique(owner)].tolist())) < 2:
        net.w["out"][:] = 0
        return net
    evidence = np.maximum(word_evidence[rows], np.maximum.reduceat(gram_evidence[grams], begin[:-1]))
    order = rng.permutation(len(owner))  # the windows of a very long text are drawn at random
    order = order[np.argsort(owner[order], kind="stable")]
    order = order[np.arange(len(owner)) - np.searchsorted(owner, owner) < MAX_WINDOWS]
    starts, lengths, owner = starts[order], lengths[order], owner[order]
    begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    counts = np.diff(np.append(begins, len(owner)))
    toxic = labels[owner[begins]] == 1
    adam = Adam(net.w)
    for step in range(steps):
        if step % (steps // rounds) == 0:
            score = net.logits(net.vectors(hashes, grams, begin), words, starts, lengths) if step else _most(evidence, words, starts, lengths)
            worst = np.lexsort([score, owner])[begins + counts - 1]
        clean = rng.choice(np.flatnonzero(~toxic), BATCH // 2)
        drawn = begins[clean] + (rng.random(len(clean)) * counts[clean]).astype(np.int64)
        batch = np.concatenate([worst[rng.choice(np.flatnonzero(toxic), BATCH // 2)], np.where(rng.random(len(clean)) < 0.5, worst[clean], drawn)])
        place, inside = laid_out(words, starts[batch], lengths[batch])
        own, at = np.unique(place, return_inverse=True)
        places, edges = spans_of(own, begin)
        spans, own_grams = np.diff(edges), grams[places]
        keep = (rng.random((len(own), 2, 1)) < 0.7).astype(np.float32) / 0.7  # each input must do without the other at times
        keep[:, 0, 0] *= np.abs(word_evidence[rows[own]]) >= EVIDENCE
        by_gram = np.add.reduceat(net.w["grams"][own_grams], edges[:-1]) / spans[:, None]
        x = (net.w["words"][rows[own]] * keep[:, 0] + by_gram * keep[:, 1]).astype(np.float32)
        grads, to_x = net.gradients(x[at.reshape(place.shape)], inside, labels[owner[batch]])
        _, to_own = _table_gradient(at.ravel(), to_x.reshape(-1, DIMENSIONS))
        adam.steps += 1
        rate = RATE * (1 - step / steps)
        for name, grad in grads.items():
            adam.step(name, grad, rate)
        used, grad = _table_gradient(rows[own], to_own * keep[:, 0])
        adam.step("words", grad, rate, used)
        used, grad = _table_gradient(own_grams, np.repeat(to_own * keep[:, 1] / spans[:, None], spans, 0))
        telling = np.abs(gram_evidence[used]) >= EVIDENCE
        adam.step("grams", grad[telling], rate, used[telling])
    score = np.maximum.reduceat(net.logits(net.vectors(hashes, grams, begin), words, starts, lengths), begins)
    factor, offset = calibrated(score.astype(float), toxic)
    net.w["out"] *= np.float32(factor)
    net.w["offset"] = (net.w["offset"] * factor + offset).astype(np.float32)
    return net


def score_texts(net: Network, texts: pa.Array) -> np.ndarray:
    """The probability of the worst window of each text; a text without words has 0."""
    out = np.zeros(len(texts))
    for at, end, body, offsets in text_slices(texts):
        if not len(body):
            continue
        hashes, grams, begin, words, first = read_words(body, offsets)
        starts, lengths, owner = windows(first)
        if len(owner):
            logits = net.logits(net.vectors(hashes, grams, begin), words, starts, lengths)
            filled, begins = np.unique(owner, return_index=True)
            out[at + filled] = sigmoid(np.maximum.reduceat(logits, begins).astype(float))
    return out


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    The score is the probability of label 1 for the worst passage of the whole
    text; ``predicted`` is 1 from ``THRESHOLD`` on.  Texts that are null, empty
    or without letters and digits score 0.  Labels that are null or belong to
    no document are ignored, and so are those of held-out ids.  Of an id that
    repeats, the largest label and one of its texts are used.  Without usable
    labels of both kinds, all texts with words score 0.5.  At most
    ``MAX_SAMPLE`` labelled documents are read to fit the network.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    known = known.where(~held_out(F.col("id"))).groupBy("id").agg(F.max("label").alias("label"))
    halves = [known.where(F.col("label") == kind).orderBy(F.xxhash64("id")).limit(MAX_SAMPLE // 2) for kind in (0, 1)]
    chosen = written(halves[0].unionByName(halves[1]), "toxicity-labels")  # bounded by MAX_SAMPLE
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    seen = sample.groupBy("id").agg(F.max("label").alias("label"), F.max("text").alias("text")).orderBy("id").toArrow()
    net = spark.sparkContext.broadcast(fit(seen.column("text"), seen.column("label").to_numpy().astype(np.float32)).w)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ready = Network()
        ready.w = net.value
        for text in batches:
            yield pd.Series(score_texts(ready, pa.array(text, pa.string(), from_pandas=True)))

    scored = docs.select(F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"), F.pandas_udf(score, "double")(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

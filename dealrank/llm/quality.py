"""Document quality: random-indexing word vectors and a small neural network with calibrated probabilities.

Every word has a fixed sparse random index vector.  Its word vector adds the
index vectors of its neighbours over a sample of labelled documents, so words
used alike become alike.  A document is the mean and the spread of its word
vectors over the whole text; a two-layer network turns these into a score, and
a temperature fitted on rows kept from the training makes the scores
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealrank.llm.bytewords import ALNUM, EXACT, NOT_SPACE, Words, hash_words, mix, text_slices
from dealrank.llm.storage import written
from dealrank.session import ship_package

#: Vector length, and rows of the vector table; words share a row by hash.
DIMENSIONS = 32
ROWS = 1 << 14
#: Neighbours on either side that shape a word's vector.
REACH = 2
#: The most labelled documents that are read to fit the vectors and the network.
MAX_SAMPLE = 20_000
HIDDEN = 32
#: A vector that returns after so many words counts as repeated.
LAGS = (1, 2, 3, 4)
WIDTH = 2 * DIMENSIONS + len(LAGS) + 1
SEED = 7

_CLASS = NOT_SPACE.astype(np.int8) + ALNUM


def _tokens(body: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters and digits, and runs of other signs, as words."""
    kind = _CLASS[body]
    change = np.ones(len(body) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    filled = kind[starts] > 0
    starts, ends = starts[filled], ends[filled]
    return Words(starts, ends, np.searchsorted(starts, offsets))


def _table_rows(body: np.ndarray, words: Words) -> np.ndarray:
    return (hash_words(body, words, EXACT) & np.uint64(ROWS - 1)).astype(np.int64)


def index_vectors() -> np.ndarray:
    """Four entries of +1 or -1 in each row, the rest 0."""
    vectors = np.zeros((ROWS, DIMENSIONS), np.float32)
    rows = np.arange(ROWS)
    for i in range(4):
        bits = mix(np.arange(ROWS, dtype=np.uint64) * np.uint64(4) + np.uint64(i + 1))
        vectors[rows, (bits % np.uint64(DIMENSIONS)).astype(np.int64)] += np.where(bits >> np.uint64(63), 1, -1)
    return vectors


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per task: for each table row, the summed index vectors of its neighbours."""
    index, total = index_vectors(), np.zeros((ROWS, DIMENSIONS))
    for batch in batches:
        for _, _, body, offsets in text_slices(batch.column(0)):
            if not len(body):
                continue
            words = _tokens(body, offsets)
            rows = _table_rows(body, words)
            owner = np.searchsorted(words.first, np.arange(len(rows)), "right")
            for step in range(1, REACH + 1):
                together = owner[step:] == owner[:-step]
                x, y = rows[:-step][together], rows[step:][together]
                pairs, n = np.unique(np.concatenate([x * ROWS + y, y * ROWS + x]), return_counts=True)
                np.add.at(total, pairs // ROWS, index[pairs % ROWS] * n[:, None])
    yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["total"])


def word_vectors(total: np.ndarray) -> np.ndarray:
    """Index vector plus direction of the summed contexts, for every table row."""
    size = np.linalg.norm(total, axis=1, keepdims=True)
    return (index_vectors() / 2 + total / np.maximum(size, 1e-9)).astype(np.float32)


def features(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text: mean and deviation of its word vectors, shares of repeats, and length on a log scale; zeros without words."""
    out = np.zeros((len(column), WIDTH), np.float32)
    for at, end, body, offsets in text_slices(column, 1 << 18):
        if not len(body):
            continue
        words = _tokens(body, offsets)
        n = np.diff(words.first)
        filled = np.flatnonzero(n)
        if not len(filled):
            continue
        rows = _table_rows(body, words)
        own = vectors[rows]
        owner = np.repeat(np.arange(len(n)), n)
        again = np.zeros((len(rows), len(LAGS)), np.float32)
        for i, lag in enumerate(LAGS):
            again[lag:, i] = (rows[lag:] == rows[:-lag]) & (owner[lag:] == owner[:-lag])
        first, count = words.first[:-1][filled], n[filled, None].astype(np.float32)
        mean = np.add.reduceat(own, first) / count
        spread = np.sqrt(np.maximum(np.add.reduceat(own * own, first) / count - mean * mean, 0))
        out[at + filled] = np.hstack([mean, spread, np.add.reduceat(again, first) / count, np.log1p(count) / 10])
    return out


@dataclass
class Network:
    """One hidden layer, an output unit and a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0) @ self.w2 + self.b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x).astype(float) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 256, rate: float = 3e-3) -> Network:
    """Adam on the log loss; a fifth of the rows only fits the temperature.  Without rows every score is 0.5."""
    rng = np.random.default_rng(SEED)
    wide = x.shape[1]
    mean = x.mean(0) if len(x) else np.zeros(wide)
    scale = x.std(0) + 1e-3 if len(x) else np.ones(wide)
    net = Network(mean, scale, rng.normal(0, wide**-0.5, (wide, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1))
    if not len(x):
        return net
    order = rng.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    z = (x - mean) / scale
    weights = [net.w1, net.b1, net.w2, net.b2]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // batch)):
            a, t = z[rows], y[rows]
            hidden = np.maximum(a @ net.w1 + net.b1, 0)
            off = (1 / (1 + np.exp(-np.clip(hidden @ net.w2 + net.b2, -30, 30))) - t) / len(rows)
            back = np.outer(off, net.w2) * (hidden > 0)
            grads = [a.T @ back + 1e-4 * net.w1, back.sum(0), hidden.T @ off, off.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = net.logits(x[held])
        options = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, np.where(y[held] == 1, -logits, logits) / t).mean() for t in options]
        net.temperature = float(options[int(np.argmin(loss))])
    return net


def held_out(id_col: Column) -> Column:
    """A third of the ids, by checksum, never seen in training."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", keep_columns: bool = False) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (after its other columns, if asked for; own ones of these names are replaced).

    The score is the probability of label 1, from the text alone.  Null, empty
    and blank texts share one score.  Labels that are null or belong to no
    document are ignored; a repeated id counts once, with its highest label and
    its text that sorts first.  Without usable labels every score is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label")).where(f"`{id_col}` IS NOT NULL AND `{label_col}` IS NOT NULL")
    known = known.where(~held_out(F.col(id_col))).groupBy(id_col).agg(F.max("label").alias("label")).orderBy(F.xxhash64(id_col)).limit(MAX_SAMPLE)
    chosen = written(known, "quality-labels")  # bounded by MAX_SAMPLE
    sample = docs.select(id_col, F.struct(F.col(text_col).alias("text")).alias("own")).join(F.broadcast(chosen), id_col)
    sample = sample.groupBy(id_col).agg(F.min("own").alias("own"), F.first("label").alias("label"))
    sample = written(sample.select("own.text", "label"), "quality-sample")
    totals = sample.select("text").coalesce(8).mapInArrow(_contexts, "total binary").toArrow().column("total").to_pylist()
    total = sum((np.frombuffer(t, np.float32).reshape(ROWS, DIMENSIONS) for t in totals), np.zeros((ROWS, DIMENSIONS)))
    vectors = spark.sparkContext.broadcast(word_vectors(total))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch.column(0), vectors.value)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), batch.column(1)], ["x", "label"])

    seen = sample.mapInArrow(describe, "x binary, label int").toArrow()
    x = np.frombuffer(b"".join(seen.column("x").to_pylist()), np.float32).reshape(-1, WIDTH)
    net = fit_network(x.astype(float), seen.column("label").to_numpy().astype(float))

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(net.scores(features(pa.array(text, pa.string(), from_pandas=True), vectors.value)))

    scored = docs.withColumns({"held_out": held_out(F.col(id_col)), "score": score(F.col(text_col))})
    scored = scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    return scored if keep_columns else scored.select(id_col, "held_out", "score", "predicted")

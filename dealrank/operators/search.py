"""Seeded random search over boosted-tree settings, scored by cross-validated average precision.

The grid is the product of six setting lists in nested order (the last list
varies fastest), 486 combinations in all.  A fixed list of 20 positions in
that product is searched.  Each candidate is fitted on two of three
stratified folds of the training rows and scored on the third; its score is
the mean average precision over the three folds.  The first candidate with
the highest mean wins and is refitted on all training rows.

Every fit is a distributed MLlib job; up to ``parallelism`` fits run at the
same time from driver threads (as ``CrossValidator`` does), and the driver
only holds settings and per-fold scores.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealrank.operators import evaluation, models
from dealrank.operators.training import stratified_folds

# Setting lists of the grid, in nested order: rounds, learning rate, depth,
# row sample, feature sample, positive-weight multiplier.
GRID = (
    ("rounds", (600, 800, 1000)),
    ("learning_rate", (0.03, 0.05, 0.07)),
    ("max_depth", (6, 8, 10)),
    ("row_sample", (0.8, 1.0)),
    ("feature_sample", (0.6, 0.8, 1.0)),
    ("weight_multiplier", (1, 2, 3)),
)

# Zero-based grid positions of the 20 searched candidates, in draw order.
CANDIDATE_POSITIONS = (327, 57, 12, 379, 140, 125, 114, 71, 377, 52, 346, 456, 279, 44, 302, 216, 16, 15, 47, 111)

N_FOLDS = 3


def grid_size() -> int:
    n = 1
    for _, values in GRID:
        n *= len(values)
    return n


def settings_at(position: int) -> dict:
    """The settings at a zero-based position of the nested grid product."""
    out = {}
    rest = position
    for name, values in reversed(GRID):
        rest, i = divmod(rest, len(values))
        out[name] = values[i]
    if rest:
        raise ValueError(f"position {position} is outside the grid of {grid_size()}")
    return {name: out[name] for name, _ in GRID}


def candidate_settings(positions: tuple[int, ...] = CANDIDATE_POSITIONS) -> list[models.TreeSettings]:
    base = models.BOOSTED
    return [replace(base, **settings_at(p)) for p in positions]


def _fold_score(train_folds: DataFrame, fold: int, s: models.TreeSettings) -> float:
    fit_rows = train_folds.where(F.col("fold") != fold).drop("fold")
    held_out = train_folds.where(F.col("fold") == fold).drop("fold")
    fitted = models.fit(fit_rows, s)
    scored = fitted.score(held_out)
    return evaluation.AveragePrecisionEvaluator(labelCol=models.LABEL, probabilityCol="probability").evaluate(scored)


def random_search(
    train: DataFrame,
    positions: tuple[int, ...] = CANDIDATE_POSITIONS,
    parallelism: int = 8,
    candidates: list[models.TreeSettings] | None = None,
) -> tuple[DataFrame, models.TreeSettings]:
    """Score every candidate on the same folds; returns the report and the winning settings.

    ``candidates`` replaces the grid settings at ``positions`` when given (one per position).
    """
    folds = stratified_folds(train, models.LABEL, N_FOLDS).select("orgnr", "year", "fold")
    train_folds = models.checkpointed(train.join(folds, ["orgnr", "year"]))
    cands = candidates if candidates is not None else candidate_settings(positions)
    if len(cands) != len(positions):
        raise ValueError("give one candidate per position")
    jobs = [(d, f) for d in range(len(cands)) for f in range(N_FOLDS)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(lambda job: _fold_score(train_folds, job[1], cands[job[0]]), jobs))
    scores: dict[int, list[float | None]] = {}
    for (d, _), value in zip(jobs, results):
        scores.setdefault(d, []).append(value)
    means = []
    for d in range(len(cands)):
        vals = [v if v is not None else 0.0 for v in scores[d]]
        means.append(sum(vals) / len(vals))
    best = max(range(len(cands)), key=lambda d: (means[d], -d))
    rows = []
    for d, (p, s) in enumerate(zip(positions, cands)):
        rows.append((d, p, s.rounds, float(s.learning_rate), s.max_depth, float(s.row_sample),
                     float(s.feature_sample), int(s.weight_multiplier), scores[d], means[d], d == best))
    schema = T.StructType(
        [
            T.StructField("draw", T.IntegerType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("rounds", T.IntegerType()),
            T.StructField("learning_rate", T.DoubleType()),
            T.StructField("max_depth", T.IntegerType()),
            T.StructField("row_sample", T.DoubleType()),
            T.StructField("feature_sample", T.DoubleType()),
            T.StructField("weight_multiplier", T.IntegerType()),
            T.StructField("fold_scores", T.ArrayType(T.DoubleType())),
            T.StructField("mean_score", T.DoubleType()),
            T.StructField("is_best", T.BooleanType()),
        ]
    )
    spark = SparkSession.getActiveSession() or train.sparkSession
    return spark.createDataFrame(rows, schema), cands[best]

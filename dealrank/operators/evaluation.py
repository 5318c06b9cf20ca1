"""Ranking evaluation: exact ROC / PR curves, confusion counts, capacity metrics and top-K lists.

Every function takes a DataFrame with a 0/1 label column and a numeric
score column and returns a DataFrame, so it works on any scored table.

The curves need, per distinct score in descending order, the running count of
positives and negatives.  A single window ordered by score would move every
row into one task, so the running sums are built in three steps instead:

1. aggregate to one row per distinct score (partial aggregation, one shuffle);
2. cut the score range into buckets at approximate quantiles (the number of
   buckets grows with the number of distinct scores, and each score finds its
   bucket by binary search); the bucket totals form a small table whose
   running sums are cheap, and these offsets are attached by an equi-join on
   the bucket id;
3. a window partitioned by bucket adds the running sum inside the bucket.

The result is exact; the quantiles only balance the buckets.
"""

from __future__ import annotations

import math

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasLabelCol, HasProbabilityCol
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = None
MIN_BUCKETS = 64
SCORES_PER_BUCKET = 1_000_000


def _score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row per distinct score: positives and negatives with that score."""
    return df.groupBy(F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )


def _with_bucket(counts: DataFrame, bounds: list[float]) -> DataFrame:
    """Adds ``bucket``: the number of cut points strictly above the score, so it grows as the score falls."""
    if not bounds:
        return counts.withColumn("bucket", F.lit(0))
    splits = [-math.inf, *bounds, math.inf]
    finder = Bucketizer(splits=splits, inputCol="score", outputCol="_asc", handleInvalid="keep")
    located = finder.transform(counts.withColumn("score", F.col("score").cast("double")))
    return located.withColumn("bucket", (F.lit(len(bounds)) - F.col("_asc")).cast("int")).drop("_asc")


def cumulative_counts(df: DataFrame, label: str, score: str, n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Per distinct score, descending: pos, neg, and tp / fp = positives / negatives scoring >= it.

    Also returns ``prev_tp`` / ``prev_fp``, the running counts of the next
    higher score (0 for the highest), and ``pos_total`` / ``neg_total``.
    ``n_buckets`` defaults to one bucket per million distinct scores, at
    least 64.
    """
    counts = _score_counts(df, label, score)
    if n_buckets is None:
        n_buckets = max(MIN_BUCKETS, -(-counts.count() // SCORES_PER_BUCKET))
    bounds: list[float] = []
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        bounds = sorted(set(counts.approxQuantile("score", probs, 0.001)))
    bucketed = _with_bucket(counts, bounds)
    totals = bucketed.groupBy("bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    # One row per bucket: a window over the whole table is cheap here.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(1))
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("bpos").over(before), F.lit(0)).cast("long").alias("opos"),
        F.coalesce(F.sum("bneg").over(before), F.lit(0)).cast("long").alias("oneg"),
        F.sum("bpos").over(whole).cast("long").alias("pos_total"),
        F.sum("bneg").over(whole).cast("long").alias("neg_total"),
    )
    inside = Window.partitionBy("bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    joined = bucketed.join(F.broadcast(offsets), "bucket")
    out = joined.select(
        "score",
        "pos",
        "neg",
        (F.col("opos") + F.sum("pos").over(inside)).alias("tp"),
        (F.col("oneg") + F.sum("neg").over(inside)).alias("fp"),
        "pos_total",
        "neg_total",
    )
    return out.withColumns({"prev_tp": F.col("tp") - F.col("pos"), "prev_fp": F.col("fp") - F.col("neg")})


def _precision(tp: Column, fp: Column) -> Column:
    return F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))


def _recall(tp: Column, total: Column) -> Column:
    return F.when(total > 0, tp.cast("double") / total.cast("double")).otherwise(F.lit(1.0))


def pr_curve(df: DataFrame, label: str = "label", score: str = "score", n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """One row per distinct score: threshold, tp, fp, precision, recall (1 when there are no positives)."""
    c = cumulative_counts(df, label, score, n_buckets)
    return c.select(
        F.col("score").cast("double").alias("threshold"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        _precision(F.col("tp"), F.col("fp")).alias("precision"),
        _recall(F.col("tp"), F.col("pos_total")).alias("recall"),
    )


def _area_terms(c: DataFrame) -> DataFrame:
    """Per curve point: ROC, trapezoid-PR and step-PR contributions."""
    p, pt = F.col("pos_total"), F.col("neg_total")
    prec = _precision(F.col("tp"), F.col("fp"))
    prev_prec = F.when(F.col("prev_tp") + F.col("prev_fp") == 0, F.lit(1.0)).otherwise(
        _precision(F.col("prev_tp"), F.col("prev_fp"))
    )
    gain = F.try_divide(F.col("pos").cast("double"), p.cast("double"))
    return c.select(
        "pos_total",
        "neg_total",
        (F.col("neg").cast("double") * (F.col("prev_tp").cast("double") + F.col("pos") / 2.0)).alias("roc_term"),
        (gain * (prec + prev_prec) / 2.0).alias("pr_term"),
        (gain * prec).alias("ap_term"),
    ).withColumn("_pt", pt)


def ranking_metrics(df: DataFrame, label: str = "label", score: str = "score", n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """One row: n_rows, n_positive, roc_auc (ties half), pr_auc (trapezoid from (0, 1)), average_precision.

    AUC values are NULL when a class is absent (PR values when there are no positives).
    """
    terms = _area_terms(cumulative_counts(df, label, score, n_buckets))
    agg = terms.agg(
        F.max("pos_total").alias("P"),
        F.max("neg_total").alias("N"),
        F.sum("roc_term").alias("roc"),
        F.sum("pr_term").alias("pr"),
        F.sum("ap_term").alias("ap"),
    )
    P = F.coalesce(F.col("P"), F.lit(0))
    N = F.coalesce(F.col("N"), F.lit(0))
    return agg.select(
        (P + N).cast("long").alias("n_rows"),
        P.cast("long").alias("n_positive"),
        F.when((P > 0) & (N > 0), F.col("roc") / (P * N).cast("double")).alias("roc_auc"),
        F.when(P > 0, F.col("pr")).alias("pr_auc"),
        F.when(P > 0, F.col("ap")).alias("average_precision"),
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    return ranking_metrics(df, label, score).select("n_rows", "n_positive", "roc_auc")


def pr_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    return ranking_metrics(df, label, score).select("pr_auc")


def average_precision(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    return ranking_metrics(df, label, score).select("average_precision")


def _confusion_counts(df: DataFrame, label: str, predicted: Column) -> DataFrame:
    actual = F.col(label) == 1
    return df.agg(
        F.count(F.when(~actual & ~predicted, 1)).alias("tn"),
        F.count(F.when(~actual & predicted, 1)).alias("fp"),
        F.count(F.when(actual & ~predicted, 1)).alias("fn"),
        F.count(F.when(actual & predicted, 1)).alias("tp"),
    )


def confusion_matrix(df: DataFrame, label: str = "label", score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Four rows (actual, predicted, n) for predicted = score >= threshold; empty cells are 0."""
    c = _confusion_counts(df, label, F.col(score) >= threshold)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    structs = [
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).cast("long").alias("n"))
        for a, p, n in cells
    ]
    return c.select(F.inline(F.array(*structs)))


def classification_report(
    df: DataFrame, label: str = "label", score: str = "score", threshold: float = 0.5
) -> DataFrame:
    """Rows 0, 1, macro avg, weighted avg, accuracy with precision, recall, f1, support; 0/0 is 0."""
    c = _confusion_counts(df, label, F.col(score) >= threshold)
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    total = s0 + s1
    base = c.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1_"), s1.alias("s1"),
        total.alias("n"), ratio(tp + tn, total).alias("acc"),
    )

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    P0, R0, F0, S0 = F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")
    P1, R1, F1, S1 = F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")
    N = F.col("n")
    rows = [
        row("0", P0, R0, F0, S0),
        row("1", P1, R1, F1, S1),
        row("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1) / 2, N),
        row("weighted avg", ratio(P0 * S0 + P1 * S1, N), ratio(R0 * S0 + R1 * S1, N), ratio(F0 * S0 + F1 * S1, N), N),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), N),
    ]
    return base.select(F.inline(F.array(*rows)))


def capacity_metrics(df: DataFrame, label: str = "label", score: str = "score", k: int = 500) -> DataFrame:
    """Results when only the K best-scored rows can be contacted, ties at the cut included.

    The threshold is the min(K, n)-th highest score: a top-K (planned as
    TakeOrderedAndProject, K rows per task) fed to the main aggregate as a
    scalar subquery, so no row leaves the executors.
    """
    threshold = df.select(score).orderBy(F.desc(score)).limit(k).agg(F.min(score)).scalar()
    chosen = F.col(score) >= threshold
    positive = F.col(label) == 1
    agg = df.agg(
        F.count(F.when(chosen, 1)).alias("selected"),
        F.count(F.when(chosen & positive, 1)).alias("captured"),
        F.count(F.when(positive, 1)).alias("n_positive"),
        F.min(F.when(chosen, F.col(score))).alias("threshold"),
    )
    return agg.select(
        F.lit(k).cast("int").alias("k"),
        F.col("threshold").cast("double").alias("threshold"),
        F.col("selected").cast("long").alias("selected"),
        F.col("captured").cast("long").alias("captured"),
        F.when(F.col("selected") > 0, F.col("captured") / F.col("selected")).otherwise(0.0).alias("precision"),
        F.when(F.col("n_positive") > 0, F.col("captured") / F.col("n_positive")).otherwise(0.0).alias("recall"),
        F.col("n_positive").cast("long").alias("n_positive"),
    )


def top_k(df: DataFrame, score: str, k: int, tie_break: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """The K best rows by score descending then ``tie_break`` ascending, with rank 1..K.

    The limit runs first (a per-task top-K merged into one), so the rank
    window only ever sees K rows.
    """
    order = [F.desc(score), *[F.asc(c) for c in tie_break]]
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns)


def top_k_leads(df: DataFrame, score: str = "score", k: int = 500, entity: str = "orgnr") -> DataFrame:
    """The K best-scored entity-years, ties by entity then year."""
    return top_k(df, score, k, (entity, "year"), (entity, "company_name", "year", score))


def distinct_company_leads(df: DataFrame, score: str = "score", k: int = 500, entity: str = "orgnr") -> DataFrame:
    """The K best entities, each with its best row (highest score, earliest year on ties)."""
    best = df.groupBy(entity).agg(
        F.min(F.struct((-F.col(score)).alias("neg"), F.col("year"), F.col("company_name"))).alias("b")
    ).select(
        entity,
        F.col("b.company_name").alias("company_name"),
        F.col("b.year").alias("year"),
        (-F.col("b.neg")).alias(score),
    )
    return top_k(best, score, k, (entity,), (entity, "company_name", "year", score))


def list_overlap(first: DataFrame, second: DataFrame, first_name: str, second_name: str, entity: str = "orgnr") -> DataFrame:
    """One row comparing two lead lists of (entity, year): their sizes, rows and entities in both, and the
    shared share of the shorter list (0 when a list is empty).  One join of two bounded lists."""
    a, b = first.select(entity, "year").distinct(), second.select(entity, "year").distinct()
    both = a.join(b, [entity, "year"])
    parts = [
        a.agg(F.count(F.lit(1)).alias(f"n_{first_name}")),
        b.agg(F.count(F.lit(1)).alias(f"n_{second_name}")),
        both.agg(F.count(F.lit(1)).alias("n_shared"), F.count_distinct(entity).alias("n_shared_companies")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    names = [f"n_{first_name}", f"n_{second_name}", "n_shared", "n_shared_companies"]
    one = stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in names])
    shorter = F.least(F.col(names[0]), F.col(names[1]))
    return one.withColumn(
        "shared_share", F.coalesce(F.try_divide(F.col("n_shared"), shorter).cast("double"), F.lit(0.0))
    )


def capacity_report(scored: DataFrame, label: str, score: str, k: int) -> DataFrame:
    """Capacity columns as one row: threshold, selected, precision, recall and deals captured."""
    cap = capacity_metrics(scored, label, score, k)
    return cap.select(
        F.col("threshold").alias("capacity_threshold"),
        F.col("selected").alias("capacity_selected"),
        F.col("precision").alias("capacity_precision"),
        F.col("recall").alias("capacity_recall"),
        F.col("captured").alias("deals_captured"),
    )


class AveragePrecisionEvaluator(Evaluator, HasLabelCol, HasProbabilityCol):
    """Exact average precision of a scored DataFrame, usable wherever MLlib takes an ``Evaluator``.

    The score is the positive-class entry of ``probabilityCol`` when it is a
    vector (as MLlib classifiers output), else the column itself.  A dataset
    without positives evaluates to 0.
    """

    def __init__(self, labelCol: str = "label", probabilityCol: str = "probability"):
        super().__init__()
        self._setDefault(labelCol="label", probabilityCol="probability")
        self._set(labelCol=labelCol, probabilityCol=probabilityCol)

    def _evaluate(self, dataset: DataFrame) -> float:
        label, prob = self.getLabelCol(), self.getProbabilityCol()
        column = F.col(prob)
        if isinstance(dataset.schema[prob].dataType, VectorUDT):
            column = vector_to_array(prob).getItem(1)
        scored = dataset.select(F.col(label).alias("label"), column.alias("score"))
        value = average_precision(scored).first()["average_precision"]
        return float(value) if value is not None else 0.0

    def isLargerBetter(self) -> bool:
        return True

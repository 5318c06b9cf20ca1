"""Model inputs from a company-year training table: typed load, finite features, split, weights, folds.

The training table has one row per (orgnr, year), a 0/1 label, sixteen
numeric features and a text industry code.  Everything here is a narrow
projection or a small aggregate; the only shuffles are the de-duplication by
(orgnr, year) and the fold assignment.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealrank.functions.numeric import finite_or_zero, non_finite_to_null
from dealrank.functions.text import strip
from dealrank.operators.panel import METRICS

log = logging.getLogger("dealrank")

SPLIT_YEAR = 2021
SEED = 42
MIN_FOLD_BUCKETS = 256
ROWS_PER_FOLD_BUCKET = 1_000_000

FEATURES = (
    "board_changes_last_year",
    *[f"{m}_slog" for m in METRICS],
    *[f"{m}_yoy" for m in METRICS],
    "profit_margin",
)

TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("orgnr", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("deal_next_year", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        *[T.StructField(f, T.DoubleType()) for f in FEATURES],
        T.StructField("nace", T.StringType()),
    ]
)


def typed_training_table(raw: DataFrame, label: str = "deal_next_year") -> DataFrame:
    """Cast a raw training table to the fixed schema (by column name), label renamed to deal_next_year."""
    cols = []
    for field in TRAINING_SCHEMA.fields:
        source = label if field.name == "deal_next_year" else field.name
        cols.append(F.col(source).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def load_training_table(raw: DataFrame, label: str = "deal_next_year", report: bool = True) -> DataFrame:
    """One row per (orgnr, year); non-finite numbers as NULL; nace stripped and kept as text.

    Rows with equal (orgnr, year) are copies, so any one of them may stand
    for the group.  The number of repeated rows removed is logged (one count
    of each side) when ``report`` is set.
    """
    typed = typed_training_table(raw, label)
    unique = typed.dropDuplicates(["orgnr", "year"])
    cleaned = unique.select(
        "orgnr",
        "company_name",
        "deal_next_year",
        "year",
        *[non_finite_to_null(F.col(f)).alias(f) for f in FEATURES],
        strip("nace").alias("nace"),
    )
    if report:
        n_raw, n_unique = typed.count(), unique.count()
        log.info("training table: %d rows, %d repeated company-year rows removed", n_raw, n_raw - n_unique)
    return cleaned


def finite_features(table: DataFrame) -> DataFrame:
    """The sixteen features with NULL, NaN and +/-infinity as 0; other values unchanged."""
    return table.select("orgnr", "year", *[finite_or_zero(f).alias(f) for f in FEATURES])


def split_column(year: str = "year", split_year: int = SPLIT_YEAR):
    return F.when(F.col(year) < split_year, F.lit("train")).otherwise(F.lit("test"))


def time_split(table: DataFrame, split_year: int = SPLIT_YEAR) -> DataFrame:
    return table.select("orgnr", "year", split_column("year", split_year).alias("split"))


def class_balance(table: DataFrame, label: str = "deal_next_year", split_year: int = SPLIT_YEAR) -> DataFrame:
    """Rows, positives and positive share overall and per split (three rows: all, train, test).

    A warning is logged when the test split has no positives.
    """
    with_split = table.select(split_column("year", split_year).alias("split"), F.col(label).alias("_y"))
    per = with_split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("_y") == 1, 1)).alias("n_positive")
    )
    # Fill absent splits and add the total from the (at most two) per-split rows.
    agg = per.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("split") == s, F.col(c))), F.lit(0)).alias(f"{s}_{c}")
            for s in ("train", "test")
            for c in ("n_rows", "n_positive")
        ]
    )
    rows = []
    for name in ("all", "train", "test"):
        if name == "all":
            n, p = F.col("train_n_rows") + F.col("test_n_rows"), F.col("train_n_positive") + F.col("test_n_positive")
        else:
            n, p = F.col(f"{name}_n_rows"), F.col(f"{name}_n_positive")
        rows.append(
            F.struct(
                F.lit(name).alias("split"),
                n.cast("long").alias("n_rows"),
                p.cast("long").alias("n_positive"),
                F.when(n > 0, p / n).otherwise(F.lit(0.0)).cast("double").alias("positive_share"),
            )
        )
    result = agg.select(F.inline(F.array(*rows)))
    return result


def warn_if_no_test_positives(table: DataFrame, label: str = "deal_next_year", split_year: int = SPLIT_YEAR) -> int:
    """Count test positives and log a warning when there are none; returns the count."""
    n = table.where((F.col("year") >= split_year) & (F.col(label) == 1)).count()
    if n == 0:
        log.warning("the test split (year >= %d) has no positive rows; test metrics are undefined", split_year)
    return n


def nace_categories(table: DataFrame, split_year: int = SPLIT_YEAR) -> DataFrame:
    """Distinct non-NULL stripped nace codes of train rows, position 0.. in text order, with train counts.

    The code list is one row per code, so sorting it for the positions touches
    only distinct codes, never the rows.
    """
    train = table.where(F.col("year") < split_year).select(strip("nace").alias("nace")).where(F.col("nace").isNotNull())
    counts = train.groupBy("nace").agg(F.count(F.lit(1)).alias("n_train_rows"))
    w = Window.orderBy("nace")
    return counts.select(
        "nace", (F.row_number().over(w) - 1).cast("int").alias("position"), F.col("n_train_rows").cast("long")
    )


def class_weights(table: DataFrame, label: str = "deal_next_year", split_year: int = SPLIT_YEAR) -> DataFrame:
    """One row of train counts, balanced class weights n / (2 * class rows) and negatives / max(1, positives)."""
    train = table.where(F.col("year") < split_year)
    agg = train.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(label) == 1, 1)).alias("p"))
    n, p = F.col("n"), F.col("p")
    neg = n - p
    return agg.select(
        n.cast("long").alias("n_train"),
        p.cast("long").alias("n_positive"),
        neg.cast("long").alias("n_negative"),
        F.when(neg > 0, n / (2.0 * neg)).alias("weight_negative"),
        F.when(p > 0, n / (2.0 * p)).alias("weight_positive"),
        (neg / F.greatest(p, F.lit(1))).cast("double").alias("scale_pos_weight"),
    )


def stratified_folds(
    table: DataFrame,
    label: str = "deal_next_year",
    n_folds: int = 3,
    seed: int = SEED,
    n_buckets: int | None = None,
) -> DataFrame:
    """Assign each row a fold 0..n_folds-1 so that, per label, fold sizes differ by at most one.

    Rows are ordered within their label by a seeded hash of (orgnr, year), so
    the assignment depends on nothing but the data and the seed.  The
    position in that order is built without a window over a whole label: the
    hash range is cut into ``n_buckets`` equal parts, their sizes give offsets (a table
    of ``2 * n_buckets`` rows), and a window partitioned by (label, bucket)
    adds the position inside the bucket.  fold = position mod n_folds.
    ``n_buckets`` defaults to one part per million rows, at least 256; folds
    are the same for any number of parts.
    """
    if n_buckets is None:
        n_buckets = max(MIN_FOLD_BUCKETS, -(-table.count() // ROWS_PER_FOLD_BUCKET))
    h = F.xxhash64(F.lit(seed), F.col("orgnr"), F.col("year"))
    keyed = table.select("orgnr", "year", F.col(label).alias(label)).withColumns(
        {"_h": h, "_b": F.floor((h / F.lit(2.0**64) + 0.5) * n_buckets).cast("int")}
    )
    sizes = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(label, "_b").orderBy("_h", "orgnr", "year")
    positioned = keyed.join(offsets, [label, "_b"]).withColumn(
        "_pos", F.col("_off") + F.row_number().over(inside) - 1
    )
    return positioned.select(
        "orgnr", "year", label, F.pmod(F.col("_pos"), F.lit(n_folds)).cast("int").alias("fold")
    )

"""Company-year panel: reshape wide accounts, attach lagged events and the chosen deal, derive features.

The wide sheet has one column per metric and year (``revenue_2019``).  The
reshape is a single narrow ``inline(array(struct(...)))`` over the columns
found in the schema, so it needs no shuffle and no chain of outer joins.
Growth uses one window partitioned by orgnr and ordered by year; every other
feature is a per-row expression.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealrank.functions.numeric import growth_pct, margin_pct, nan_to_null, signed_log

# The seven account metrics, in their sheet order.
METRICS = ("revenue", "operating_result", "cogs", "payroll", "depreciation", "other_opex", "total_opex")

_HEADER = re.compile(r"^(?P<metric>.+)_(?P<year>\d{4})$")


def metric_headers(columns: list[str], metrics: tuple[str, ...] = METRICS) -> list[tuple[str, int, str, int]]:
    """(metric, year, column, position) for every ``<metric>_<yyyy>`` column; the leftmost wins a year.

    A column whose suffix after the last underscore is not four digits is
    ignored.  A metric with no column gives no entries.
    """
    found: dict[tuple[str, int], tuple[str, int]] = {}
    for position, name in enumerate(columns):
        m = _HEADER.match(name)
        if not m or m.group("metric") not in metrics:
            continue
        key = (m.group("metric"), int(m.group("year")))
        if key not in found:
            found[key] = (name, position)
    return sorted(
        ((metric, year, col, pos) for (metric, year), (col, pos) in found.items()),
        key=lambda r: (metrics.index(r[0]), r[1]),
    )


def metric_header_catalog(spark: SparkSession, wide: DataFrame, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """The discovered metric columns of a wide table as a DataFrame."""
    schema = T.StructType(
        [
            T.StructField("metric", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(metric_headers(wide.columns, metrics), schema)


def unpivot_metrics(
    wide: DataFrame, id_cols: tuple[str, ...] = ("orgnr",), metrics: tuple[str, ...] = METRICS
) -> DataFrame:
    """One row per entity and header year with the metrics side by side; NaN becomes NULL.

    Every entity gets every header year, also when all its metrics are NULL.
    A metric with no column for a year is NULL there.
    """
    headers = metric_headers(wide.columns, metrics)
    by_year: dict[int, dict[str, str]] = {}
    for metric, year, col, _ in headers:
        by_year.setdefault(year, {})[metric] = col
    structs = []
    for year in sorted(by_year):
        fields = [F.lit(year).cast("int").alias("year")]
        for metric in metrics:
            col = by_year[year].get(metric)
            value = nan_to_null(F.col(f"`{col}`").cast("double")) if col else F.lit(None).cast("double")
            fields.append(value.alias(metric))
        structs.append(F.struct(*fields))
    if not structs:
        schema = [F.lit(None).cast("int").alias("year")] + [F.lit(None).cast("double").alias(m) for m in metrics]
        return wide.select(*id_cols, *schema).where(F.lit(False))
    return wide.select(*id_cols, F.inline(F.array(*structs)))


def events_per_year(events: DataFrame, entity: str = "orgnr", year: str = "appointed_year") -> DataFrame:
    """Rows per (entity, year), both non-NULL; repeats count.  Partial aggregation absorbs a hot entity."""
    return (
        events.where(F.col(entity).isNotNull() & F.col(year).isNotNull())
        .groupBy(entity, year)
        .agg(F.count(F.lit(1)).alias("n_changes"))
    )


def attach_lagged_counts(
    panel: DataFrame,
    counts: DataFrame,
    entity: str = "orgnr",
    count_year: str = "appointed_year",
    out: str = "board_changes_last_year",
) -> DataFrame:
    """Attach the count of the previous year (0 when none) to each panel row.

    The counts are shifted to ``year + 1`` so the attach is a plain equi-join;
    both sides are aggregates or reshaped rows, never the raw events.
    """
    shifted = counts.select(
        F.col(entity).alias(entity),
        (F.col(count_year) + 1).cast("int").alias("year"),
        F.col("n_changes").alias("_n"),
    )
    return panel.join(shifted, [entity, "year"], "left").withColumn(
        out, F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    ).drop("_n")


def yoy_growth(panel: DataFrame, metrics: tuple[str, ...] = METRICS, entity: str = "orgnr") -> DataFrame:
    """Adds ``<metric>_yoy``: growth in percent against the same entity's value in year - 1.

    0 when either value is NULL, the previous is 0, or there is no previous
    year.  One window, partitioned by entity and ordered by year, serves all
    metrics.
    """
    w = Window.partitionBy(entity).orderBy("year")
    prev_year = F.lag("year").over(w)
    out = panel.withColumn("_prev_year", prev_year)
    for m in metrics:
        previous = F.when(F.col("_prev_year") == F.col("year") - 1, F.lag(m).over(w))
        out = out.withColumn(f"{m}_yoy", growth_pct(F.col(m), previous))
    return out.drop("_prev_year")


def profit_margin(panel: DataFrame, result: str = "operating_result", revenue: str = "revenue") -> DataFrame:
    """Adds ``profit_margin`` = result / revenue * 100 on raw values, 0 when undefined."""
    return panel.withColumn("profit_margin", margin_pct(result, revenue))


def signed_log_metrics(panel: DataFrame, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """Adds ``<metric>_slog`` = sign(x) * ln(1 + |x|), NULL x as 0."""
    return panel.withColumns({f"{m}_slog": signed_log(m) for m in metrics})


def pre_event_panel(
    panel: DataFrame, events: DataFrame, entity: str = "orgnr", event_year: str = "deal_year"
) -> DataFrame:
    """Attach the chosen event year and keep rows with no event or a year before it."""
    joined = panel.join(events.select(entity, event_year), entity, "left")
    kept = joined.where(F.col(event_year).isNull() | (F.col("year") < F.col(event_year)))
    return kept.withColumn("has_deal", F.col(event_year).isNotNull())


def next_year_label(panel: DataFrame, event_year: str = "deal_year", out: str = "label") -> DataFrame:
    """1 when the event falls in the following year, else 0 (also without an event)."""
    return panel.withColumn(out, F.coalesce((F.col(event_year) == F.col("year") + 1).cast("int"), F.lit(0)))

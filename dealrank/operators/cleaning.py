"""Cleaning of the raw source tables: dated deals, board appointments, companies.

All steps are narrow (no shuffle) except ``company_master`` (one aggregation
by orgnr) and the audits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealrank.functions.dates import is_blank, parse_date_text
from dealrank.functions.text import strip


def parsed_transactions(deals: DataFrame) -> DataFrame:
    """Every deal with parsed dates, the announced date else the completed one, and a stripped target."""
    announced = parse_date_text("announced_date")
    completed = parse_date_text("completed_date")
    parsed = deals.select(
        "src_file",
        "src_row",
        strip("target_company").alias("target_company"),
        announced.alias("announced"),
        completed.alias("completed"),
    ).withColumn("deal_date", F.coalesce("announced", "completed"))
    return parsed.withColumn("deal_year", F.year("deal_date"))


def clean_transactions(deals: DataFrame) -> DataFrame:
    """Dated deals: parse both dates, take announced else completed, drop undated rows, strip targets.

    Repeated deals (the same deal in two export files) stay separate rows.
    """
    return parsed_transactions(deals).where(F.col("deal_date").isNotNull())


def clean_board_changes(board: DataFrame) -> DataFrame:
    """Board appointments with parsed dates and stripped names; every row kept for counting.

    orgnr is copied as written: a spaced form is a different key.
    """
    appointed = parse_date_text("appointed_date")
    return board.select(
        "announcement_id",
        "orgnr",
        strip("company_name").alias("company_name"),
        "role",
        appointed.alias("appointed"),
        parse_date_text("resigned_date").alias("resigned"),
        F.year(appointed).alias("appointed_year"),
        "registered_at",
    )


def company_master(companies: DataFrame, order_col: str = "row_no") -> DataFrame:
    """One row per non-NULL orgnr: the first source row by ``order_col`` (unique per row).

    The first position per orgnr is a two-column aggregate (combined map-side,
    so a repeated orgnr is reduced before the shuffle); a semi-join on
    (orgnr, position) then keeps those rows.  Later projections prune the
    scan to the columns they use, which matters for the wide accounts table,
    and the join keys spread a repeated orgnr's rows over partitions.
    """
    keyed = companies.where(F.col("orgnr").isNotNull())
    first = keyed.groupBy("orgnr").agg(F.min(order_col).alias("_first")).withColumnRenamed("orgnr", "_orgnr")
    cond = (F.col("orgnr") == F.col("_orgnr")) & (F.col(order_col) == F.col("_first"))
    return keyed.join(first, cond, "left_semi")


def preview(df: DataFrame, n: int = 5, order_col: str = "row_no") -> DataFrame:
    """The first ``n`` rows in source order (a top-n, planned as TakeOrderedAndProject)."""
    return df.orderBy(order_col).limit(n)


def date_parse_audit(columns: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per (table, date column): rows, blank values, parsed values, failures and the parsed range.

    ``columns`` maps a table name to its DataFrame and the date columns to audit.
    One aggregation per table computes all of its columns at once.
    """
    parts = []
    for table_name, (df, cols) in columns.items():
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in cols:
            parsed = parse_date_text(c)
            aggs += [
                F.sum(is_blank(c).cast("long")).alias(f"{c}__null"),
                F.count(parsed).alias(f"{c}__parsed"),
                F.min(parsed).alias(f"{c}__min"),
                F.max(parsed).alias(f"{c}__max"),
            ]
        n_rows = F.col("n_rows")
        rows = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                n_rows.alias("n_rows"),
                F.coalesce(f"{c}__null", F.lit(0)).alias("n_null"),
                F.col(f"{c}__parsed").alias("n_parsed"),
                (n_rows - F.coalesce(f"{c}__null", F.lit(0)) - F.col(f"{c}__parsed")).alias("n_failed"),
                F.col(f"{c}__min").alias("min_date"),
                F.col(f"{c}__max").alias("max_date"),
            )
            for c in cols
        ]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


def duplicate_audit(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per table: rows, rows with a NULL key, distinct keys among the rest, and repeats.

    ``tables`` maps a table name to its DataFrame and key columns; the first
    key column is the one whose NULL marks a row as keyless.  Other NULL key
    fields compare equal to each other, as ``count(distinct struct)`` does.
    """
    parts = []
    for table_name, (df, keys) in tables.items():
        lead = keys[0]
        # One shuffle: count rows per key (NULLs group together), then fold the groups.
        groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        keyless = F.col(lead).isNull()
        summary = groups.agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(keyless, F.col("n")).otherwise(0)).alias("n_null_key"),
            F.count(F.when(~keyless, F.lit(1))).alias("n_distinct_keys"),
        )
        parts.append(
            summary.select(
                F.lit(table_name).alias("table_name"),
                F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                F.coalesce(F.col("n_null_key"), F.lit(0)).cast("long").alias("n_null_key"),
                F.col("n_distinct_keys").cast("long").alias("n_distinct_keys"),
            ).withColumn("n_repeated", F.col("n_rows") - F.col("n_null_key") - F.col("n_distinct_keys"))
        )
    return reduce(DataFrame.unionByName, parts)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; a column absent from a table is NULL there.

    A column whose type differs between tables is cast to text in all of
    them first, so the union never fails on a type conflict at run time.
    """
    if not frames:
        raise ValueError("nothing to combine")
    types: dict[str, set[str]] = {}
    for df in frames:
        for name, dtype in df.dtypes:
            types.setdefault(name, set()).add(dtype)
    conflicts = {name for name, ts in types.items() if len(ts) > 1}

    def aligned(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).cast("string").alias(c) if c in conflicts else F.col(c) for c in df.columns])

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [aligned(df) for df in frames])

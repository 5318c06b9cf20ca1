"""A large CSV file with quoted line breaks, read in parallel.

Spark's ``multiLine`` option reads a file in one task, as a line break may stand
inside quotes.  Here each part of the file counts the quotes of its own lines.
Whether a part begins inside quotes then follows from the parts before it, which
are few, and with that every line knows its record.  Only records of several
lines are put together by a shuffle.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record, value``: the records of one CSV file as text, numbered from 0 in file order.

    A record ends at a line break outside double quotes; a carriage return
    before it is dropped.  A blank line outside quotes is a record.  If the
    last quote is never closed, the rest of the file is one record.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"),
    )
    so_far = Window.partitionBy("part").orderBy("line")
    before = F.coalesce(F.sum("quotes").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    lines = lines.withColumn("odd", before)
    upto = so_far.rowsBetween(Window.unboundedPreceding, 0)
    # Records that have begun in this part, if it begins outside quotes and if it begins inside.
    lines = lines.withColumns({"begun_0": F.sum(1 - F.col("odd")).over(upto), "begun_1": F.sum("odd").over(upto)})

    parts = lines.groupBy("part").agg(F.sum("quotes").alias("quotes"), F.max("begun_0").alias("begun_0"), F.max("begun_1").alias("begun_1"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part of the file
    parts = parts.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("inside") == 0, F.col("begun_0")).otherwise(F.col("begun_1"))
    parts = parts.select("part", "inside", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("first"))

    placed = lines.join(parts, "part").withColumn("record", F.col("first") + begun - 1)
    alone = (F.col("odd") == F.col("inside")) & (F.col("quotes") % 2 == 0)
    pieces = placed.where(~alone).groupBy("record").agg(F.array_sort(F.collect_list(F.struct("part", "line", "value"))).alias("pieces"))
    joined = pieces.select("record", F.array_join("pieces.value", "\n").alias("value"))
    records = placed.where(alone).select("record", "value").unionByName(joined)
    return records.withColumn("value", F.regexp_replace("value", "\r$", ""))


def read_csv_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``position`` and the named columns of a CSV file as text; positions count from 0 in file order.

    Columns are found by header, whatever its case and outer white space; the
    header must be on one line.  Values keep their white space, leading zeros
    and words like ``NA``; empty ones are NULL.
    """
    first = spark.read.option("lineSep", "\n").text(path).where("_metadata.file_block_start = 0").first()
    header = next(csv.reader([first.value.lstrip("﻿").rstrip("\r")])) if first else []
    places = {name.strip().lower(): i for i, name in reversed(list(enumerate(header)))}
    missing = [c for c in columns if c.lower() not in places]
    if missing:
        raise ValueError(f"missing column(s) {missing}; available columns: {header}")
    schema = ", ".join(f"c{i} string" for i in range(len(header)))
    options = {"escape": '"', "maxColumns": str(len(header) + 1), "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows = csv_records(spark, path).where("record > 0").select((F.col("record") - 1).alias("position"), F.from_csv("value", schema, options).alias("row"))
    return rows.select("position", *[F.nullif(F.col(f"row.c{places[c.lower()]}"), F.lit("")).alias(c) for c in columns])

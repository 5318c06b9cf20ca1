"""Scans and sinks for the named tables of a data folder.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Scans are
lazy, so column pruning and filters reach the Parquet reader.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMPANIES = "companies"
DEALS = "deals"
BOARD_CHANGES = "board_changes"
REGISTRY = "registry"
DEAL_WORKBOOKS = "deal_workbooks"
DEAL_TRAINING = "deal_training"
REVIEWED_LINKS = "reviewed_links"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one named table."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table, replacing an earlier one at the same path."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet (replacing) and return a scan of what was written.

    This cuts the lineage: later actions read the written files instead of
    recomputing the plan, and a lost executor only costs a re-read.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def new_version(path: str) -> str:
    """A folder below ``path`` for the next version of the table that ``path`` names."""
    return os.path.join(path, "versions", uuid.uuid4().hex)


def publish(spark: SparkSession, path: str, folder: str) -> None:
    """Make ``folder`` the version that ``path`` stands for, once all of it is written.

    The switch is one appended row, so readers see the earlier version or the
    new one, and frames that read an earlier version stay usable.
    """
    row = spark.createDataFrame([(time.time_ns(), os.path.relpath(folder, path))], _SWITCHES)
    row.coalesce(1).write.mode("append").parquet(os.path.join(path, "current"))


def latest_version(spark: SparkSession, path: str) -> str:
    """The folder that was last published for ``path``."""
    switches = spark.read.schema(_SWITCHES).parquet(os.path.join(path, "current"))
    return os.path.join(path, switches.orderBy(F.desc("switched_at")).first()["folder"])


_SWITCHES = "switched_at long, folder string"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new content of the named table ``path`` and return a scan of what was written.

    ``read_latest`` reads the table by its name.  Earlier versions stay on
    disk for those who still read them; expire them by your storage policy.
    """
    folder = new_version(path)
    table = write_and_reload(df, folder)
    publish(df.sparkSession, path, folder)
    return table


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The latest content of a table written by ``replace_table``."""
    return spark.read.parquet(latest_version(spark, path))


def write_small_csv(df: DataFrame, path: str) -> None:
    """Write a bounded result (a lead list) as one CSV file with a header, replacing."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with a header, binding columns by header name and casting to ``schema``.

    A CSV schema binds by position, so every column is read as text and then
    selected by name; a column missing from the file is NULL.  Values that do
    not parse as the target type become NULL instead of failing the job.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    names = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        source = names.get(field.name.lower())
        value = F.col(f"`{source}`") if source is not None else F.lit(None)
        cols.append(value.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)

"""Written intermediates and size-checked joins shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealrank.session import output_path

#: The most keys that are sent to every executor; beyond that both sides are shuffled.
MAX_BROADCAST_KEYS = 1_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder, in a folder of its own, and return a scan of it.

    The scan replaces the plan behind it, so later steps read files that every
    executor can reach instead of computing anew.
    """
    path = output_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in the distinct, already written ``keys``.

    Few keys are broadcast, after counting them; many are joined by shuffling.
    """
    few = keys.count() <= MAX_BROADCAST_KEYS
    return df.join(F.broadcast(keys) if few else keys.hint("merge"), key, "left_semi")

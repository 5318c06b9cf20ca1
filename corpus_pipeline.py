"""Cleaning of a document table into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; its
result is written before the next stage reads it.  The first stage numbers the
rows, and later ones decide by that number, as ids may repeat or be missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealrank.llm.block_names import exact_duplicates
from dealrank.llm.contamination import contaminated_documents
from dealrank.llm.quality import score_quality
from dealrank.llm.queries import tokenizer_file
from dealrank.llm.sequence_packing import pack_sequences
from dealrank.llm.shingle_join import near_duplicates
from dealrank.llm.storage import written
from dealrank.sources.tables import read_table


#: The column with a row's number; a table that has one of this name gets it replaced.
ROW = "pipeline_row_no"


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, with their row numbers."""
    numbered = docs.withColumn(ROW, F.monotonically_increasing_id())
    # The whole row travels in one column, where the names of the scores can't clash with its own.
    rows = numbered.select("doc_id", "text", F.struct("*").alias("row"))
    scores = score_quality(rows, read_table(spark, data_dir, "labels"), keep_columns=True)
    return scores.where("predicted = 1").select("row.*")


def _one_of_each(docs: DataFrame, classes: DataFrame, *order: Column) -> DataFrame:
    """One row of each class in ``classes(ROW, class)``: the first by ``order``, then by id, a null id last."""
    place = F.struct(*order, F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW).alias("place")
    rows = written(docs.select(ROW, place).join(classes, ROW), "classes")
    first = rows.groupBy("class").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    extra = rows.join(first, "class").where(f"{ROW} <> first.{ROW}").select(ROW)
    return docs.join(extra, ROW, "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of exact copies, the longest with its white space."""
    found = exact_duplicates(docs, ROW).select(ROW, F.col("keep_id").alias("class"))
    return _one_of_each(docs, found, (-F.coalesce(F.length("text"), F.lit(0))).alias("short"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each class of near duplicates."""
    return _one_of_each(docs, near_duplicates(docs, ROW).select(ROW, F.col("component_id").alias("class")))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = contaminated_documents(docs, read_table(spark, data_dir, "benchmark"), ROW)
    return docs.join(found.select(ROW), ROW, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The places of all document pieces in training sequences."""
    return pack_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "stage")
    return docs

"""Exact duplicates by deterministic naming of text blocks.

Each text, without ASCII white space, is cut into blocks of fixed length.
Distinct blocks are sorted and named by integers in that order; then adjacent
names are paired and the distinct pairs are sorted and named in turn, until
each text has one name.  Equal names mean equal texts: blocks are compared by
content, pairs by the exact names of their parts.

Blocks travel once, as keys of one aggregation.  Their rows are looked up by a
64-bit hash, and the aggregation keeps the content of the rare blocks that
share a hash with another, so that those are told apart by content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealrank.llm.storage import written

BLOCK_BYTES = 4096

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def _sorted_names(distinct: DataFrame, *keys: str) -> DataFrame:
    """Number distinct keys in sorted order within each partition; unique over all partitions, and written to stay so."""
    return written(distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id()), "names")


def text_names(texts: DataFrame, block_bytes: int = BLOCK_BYTES, block_hash=F.xxhash64) -> DataFrame:
    """``(key, blocks, name)`` for each ``(key, body)`` with a binary body; equal ``(blocks, name)`` mean equal bodies.

    ``key`` may repeat only with equal bodies.  ``block_hash`` only finds
    blocks; its collisions are resolved by content.
    """
    count = F.greatest(F.lit(1), F.ceil(F.length("body") / block_bytes)).cast("int")
    cut = texts.select("key", "body", count.alias("blocks"))
    cut = cut.select("key", "blocks", "body", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("pos"))
    cut = cut.select("key", "blocks", "pos", F.substring("body", F.col("pos") * block_bytes + 1, F.lit(block_bytes)).alias("block"))
    cut = cut.withColumn("hash", block_hash("block"))

    found = cut.groupBy("hash").agg(F.collect_set("block").alias("same"))
    found = found.select("hash", F.explode(F.when(F.size("same") > 1, F.array_sort("same")).otherwise(F.array(F.lit(None).cast("binary")))).alias("content"))
    names = _sorted_names(found, "hash", "content")
    shared = names.where("content IS NOT NULL").select("hash").distinct()
    if shared.isEmpty():
        parts = cut.select("key", "blocks", "pos", "hash").join(names.select("hash", "name"), "hash")
    else:
        told = cut.join(shared.withColumn("shared", F.lit(True)), "hash", "left").withColumn("content", F.when(F.col("shared"), F.col("block")))
        told = told.select("key", "blocks", "pos", "hash", "content").alias("t")
        same = (F.col("t.hash") == F.col("n.hash")) & F.col("t.content").eqNullSafe(F.col("n.content"))
        parts = told.join(names.alias("n"), same).select("key", "blocks", "pos", "name")
    parts = written(parts.select("key", "blocks", "pos", "name"), "named-blocks")

    done = parts.where("blocks = 1").select("key", "blocks", "name")
    parts, width = parts.where("blocks > 1"), 1
    longest = parts.agg(F.max("blocks")).first()[0] or 1
    while width < longest:
        left, right = (F.max(F.when(F.col("pos") % 2 == odd, F.col("name"))) for odd in (0, 1))
        pairs = parts.groupBy("key", "blocks", F.expr("pos div 2").cast("int").alias("pos"))
        pairs = written(pairs.agg(left.alias("left"), F.coalesce(right, F.lit(-1)).alias("right")), "pairs")
        names = _sorted_names(pairs.select("left", "right").distinct(), "left", "right")
        parts = written(pairs.join(names, ["left", "right"]).select("key", "blocks", "pos", "name"), "named-pairs")
        width *= 2
        done = done.unionByName(parts.where((F.col("blocks") <= width) & (F.col("blocks") > width // 2)).select("key", "blocks", "name"))
        parts = parts.where(F.col("blocks") > width)
    return done.distinct()


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty.  Of equal texts the one with the most characters stays,
    then the one with the smallest id; a null id comes last.  Where rows with
    the same id and equally long equal texts repeat, all of them count in
    ``group_size`` and all are marked as kept.  Other columns are ignored.
    """
    body = without_white_space(F.col(text_col)).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.length(text_col), F.lit(0)).alias("chars"), body.alias("body"))
    rows = rows.withColumn("sha", F.sha2("body", 256))
    named = text_names(rows.select(F.struct("id", "sha").alias("key"), "body"), block_bytes)
    named = named.select(F.col("key.id").alias("id"), F.col("key.sha").alias("sha"), "blocks", "name")
    # The scan is repeated without the texts: only ids, lengths and digests are joined.
    rows = rows.select("id", "chars", "sha").alias("r")
    same = F.col("r.id").eqNullSafe(F.col("n.id")) & (F.col("r.sha") == F.col("n.sha"))
    rows = written(rows.join(named.alias("n"), same).select("r.id", "r.sha", "chars", "blocks", "name"), "named-texts")
    best = F.min(F.struct((-F.col("chars")).alias("short"), F.col("id").isNull().alias("unnamed"), "id"))
    groups = rows.groupBy("blocks", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
    groups = written(groups.select("blocks", "name", "best", "group_size"), "equal-texts")
    rows = rows.join(groups, ["blocks", "name"])
    kept = F.col("id").eqNullSafe(F.col("best.id")) & (F.col("chars") == -F.col("best.short"))
    return rows.select(F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size", kept.alias("kept"), F.col("sha").alias("text_sha256"))

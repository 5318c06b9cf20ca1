"""Finding short test items inside long documents by MinHash containment.

Items and documents are compared by their word shingles.  Items are
partitioned by size, and each is represented by its smallest shingle hashes,
as many as its size class needs: a document that contains at least the share
``t`` of an item misses at most ``(1 - t) * n`` of its ``n`` shingles, so one
more than that many smallest hashes always include a shingle of the document.
Only documents that hold one of these hashes are compared on all shingles.

Everything runs as DataFrame expressions; the size of the items' table decides
whether it is sent to the executors or joined by shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealrank.llm.storage import rows_with_keys, written

SHINGLE_WORDS = 5


def _shingles(df: DataFrame, text_col: str, k: int) -> DataFrame:
    """Replace a text column by ``shingles``, hashes of all runs of ``k`` lower-cased words in order."""
    words = F.split(F.lower(F.trim(F.regexp_replace(text_col, "[\\x09-\\x0D]", " "))), " +")
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def runs(h: Column) -> Column:
        starts = F.slice(h, 1, F.greatest(F.size(h) - (k - 1), F.lit(0)))
        return F.transform(starts, lambda first, at: F.xxhash64(first, *[F.get(h, at + i) for i in range(1, k)]))

    # The one-element array binds the hashes to a variable; as a column they would be computed for every run.
    return df.withColumn("shingles", F.transform(F.array(hashes), runs)[0]).drop(text_col)


def contaminated_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", k: int = SHINGLE_WORDS, percent: int = 80
) -> DataFrame:
    """One row per document and item it contains: ``doc_id, item_id, item_shingles, shared, containment``.

    A document contains an item when it has at least ``percent`` of the item's
    distinct shingles of ``k`` words.  Items shorter than ``k`` words are no
    evidence and never match; null texts match nothing.  Rows that repeat an id
    count as one document (or item), rows without an id are skipped, and
    other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL AND text IS NOT NULL")
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    wanted = _shingles(items, "text", k).select("item", F.explode("shingles").alias("shingle")).distinct()
    wanted = wanted.groupBy("item").agg(F.array_sort(F.collect_list("shingle")).alias("shingles"), F.count("*").alias("n"))
    wanted = written(wanted, "item-shingles")
    size_class = F.pow(F.lit(2), F.ceil(F.log2("n")))
    length = (F.floor(size_class * (100 - percent) / 100) + 1).cast("int")
    sketch = written(wanted.select("item", F.explode(F.slice("shingles", 1, length)).alias("shingle")), "item-minhashes")

    probes = _shingles(docs, "text", k).select("doc", F.explode("shingles").alias("shingle"))
    found = written(probes.join(sketch, "shingle").select("doc", "item").distinct(), "candidates")
    near = rows_with_keys(docs, written(found.select("doc").distinct(), "candidate-documents"), "doc")
    near = _shingles(near, "text", k).select("doc", F.explode("shingles").alias("shingle"))
    full = written(wanted.select("item", "n", F.explode("shingles").alias("shingle")), "item-rows")
    shared = near.join(full, "shingle").groupBy("doc", "item").agg(F.first("n").alias("item_shingles"), F.countDistinct("shingle").alias("shared"))
    shared = shared.where(F.col("shared") * 100 >= F.col("item_shingles") * percent).join(found, ["doc", "item"], "left_semi")
    return shared.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "item_shingles", "shared", (F.col("shared") / F.col("item_shingles")).alias("containment"))

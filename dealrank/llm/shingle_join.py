"""Near-duplicate classes by an exact set-similarity self-join on word shingles (grouped prefix join).

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  All sets share one order of shingles, with frequent ones last.
Linked sets then share a shingle within their *prefixes*, the first
``n - ceil(t * n) + 1`` of ``n`` shingles, so only texts with a common prefix
shingle are compared.  Texts of equal size and equal prefix form one group and
enter the join once.  Pairs of groups are filtered by size and by how many
prefix shingles they share: beyond the prefixes two sets can share no more than
what is left of them.  Pairs that pass are expanded to their members.  Each member has a
bitmap of its shingles: a bit that only one of two members has stands for a
shingle that the other lacks, which rules out most pairs.  The others are
verified on their whole sets.

Frequent prefix shingles (and groups) would pair all their texts with each
other.  There each text is first verified against the key's smallest text only.
Keys whose texts this connects are done.  The texts of the others are compared
in blocks: a task gets two blocks of sets, counts all shared shingles by one matrix
product and returns only which texts hang together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealrank.llm.bytewords import shingle_sets
from dealrank.llm.components import connected_components
from dealrank.llm.storage import rows_with_keys, written
from dealrank.session import ship_package

#: Long texts count their shingles up to this hash, 5/16 of the range, within which most prefixes lie; ``late_frequent`` counts those beyond.
COUNTED_BELOW = 5 << 60
#: Texts with fewer shingles count all of them, as a few frequent ones can fill a good part of a short text.
SHORT_TEXT = 256
#: Texts on either side of a block of comparisons.
BLOCK = 256
#: Bytes of each hash that are compared when two sets are verified.
SENT_BYTES = 6
#: Low bits of a hash that the search for pairs leaves out, to move less; two shingles taken for one only add a pair to verify.
UNUSED_BITS = np.uint64(16)
#: Bits of each text's bitmap.
BITMAP_BITS = 512
#: A shingle in this many texts is frequent.
FREQUENT = 64
#: The most frequent shingles that every task is told of (16 bytes each); the rest keep their place in the order and are found by ``late_frequent``.
MAX_FREQUENT = 1 << 20


def _counts(k: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for _, shingles in shingle_sets(batch.column(0), k):
                short = len(shingles) < SHORT_TEXT
                held.append(shingles if short else shingles[: np.searchsorted(shingles, np.uint64(COUNTED_BELOW))])
                size += len(held[-1])
                if size >= 1 << 20:
                    yield _counted(held)
                    held, size = [], 0
            if size:
                yield _counted(held)

    return count


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    shingles, n = np.unique(np.concatenate(held) >> UNUSED_BITS, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], ["shingle", "n"])


def frequent_shingles(docs: DataFrame, text_col: str, k: int) -> np.ndarray:
    """The sorted, shortened hashes of frequent shingles, at most ``MAX_FREQUENT``; they only set the order of the join."""
    counts = docs.select(text_col).mapInArrow(_counts(k), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).toArrow()
    return np.sort(top.column("shingle").to_numpy().astype(np.int64).view(np.uint64))


def prefix_length(n: int, percent: int) -> int:
    """How many first shingles of a set of ``n`` must meet those of any linked set."""
    return n - -(-percent * n // 100) + 1


def _signatures(k: int, percent: int, frequent) -> object:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        for batch in batches:
            n, sets, groups, rare, often, bitmaps = [], [], [], [], [], []
            for _, shingles in shingle_sets(batch.column(1), k):
                size = len(shingles)
                n.append(size)
                sets.append(None)
                groups.append(None)
                rare.append(None)
                often.append(None)
                bitmaps.append(None)
                if not size:
                    continue
                want = prefix_length(size, percent)
                short = shingles >> UNUSED_BITS
                is_common = np.zeros(size, bool)
                if len(common):
                    is_common = common[np.minimum(np.searchsorted(common, short), len(common) - 1)] == short
                first = shingles[~is_common][:want]
                last = shingles[is_common][: want - len(first)]
                with np.errstate(over="ignore"):
                    weights = np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
                    whole = (int((shingles * weights).sum()), int((shingles ^ (shingles >> np.uint64(29))).sum()))
                    head = np.concatenate([first, last])
                    key = int((head * weights[: len(head)]).sum()) + size & (1 << 64) - 1
                sets[-1] = b"".join(x.to_bytes(8, "little") for x in (*whole, size))
                groups[-1] = key - (1 << 64) if key >> 63 else key
                bits = np.zeros(BITMAP_BITS, np.uint8)
                bits[short % np.uint64(BITMAP_BITS)] = 1
                bitmaps[-1] = np.packbits(bits).view(np.int64)
                rare[-1], often[-1] = (first >> UNUSED_BITS).view(np.int64), (last >> UNUSED_BITS).view(np.int64)
            arrays = [batch.column(0), pa.array(n, pa.int64()), pa.array(sets, pa.binary()), pa.array(groups, pa.int64())]
            arrays += [pa.array(x, pa.list_(pa.int64())) for x in (rare, often, bitmaps)]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n", "set_key", "group_key", "rare", "often", "bitmap"])

    return sign


def _sets(k: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, start = [], 0
            for row, shingles in shingle_sets(batch.column(1), k):
                held.append(shingles.view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES].tobytes())
                if len(held) == 256 or row == batch.num_rows - 1:
                    ids = batch.column(0).slice(start, len(held))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(held, pa.binary())], ["id", "shingles"])
                    held, start = [], row + 1

    return sets


def _received(sent: pa.BinaryScalar) -> np.ndarray:
    parts = np.frombuffer(sent.as_buffer(), np.uint8).reshape(-1, SENT_BYTES)
    wide = np.zeros((len(parts), 8), np.uint8)
    wide[:, :SENT_BYTES] = parts
    return wide.view(np.uint64).ravel()


def _similar(percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = _received(x), _received(y)
                shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y]))) if len(x) and len(y) else 0
                keep.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return similar


def late_frequent(signed: DataFrame, counted: bool, percent: int) -> DataFrame:
    """``(group_key, key, early)`` for frequent shingles among the ``rare`` ones of prefixes.

    With ``counted``, all shingles below ``COUNTED_BELOW`` are known to be rare.  The prefix of a
    text made mostly of frequent shingles reaches beyond that.
    """
    lowest = COUNTED_BELOW >> int(UNUSED_BITS) if counted else 0
    found = signed.select(F.explode(F.filter("rare", lambda shingle: shingle >= lowest)).alias("key"))
    found = written(found.groupBy("key").count().where(F.col("count") >= FREQUENT).select("key"), "late-frequent")
    held = signed.where(F.exists("rare", lambda shingle: shingle >= lowest)).select("group_key", "n", F.posexplode("rare").alias("pos", "key"))
    early = F.expr(f"pos <= n - ceil(2 * {percent} * n / {100 + percent})").alias("early")
    held = held.where(F.col("key") >= lowest).join(found, "key").select("group_key", "key", early)
    return written(held.groupBy("group_key", "key").agg(F.max("early").alias("early")), "late-keys")


def verified_links(docs: DataFrame, pairs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts in ``docs(id, text)`` reach the similarity, compared on whole sets."""
    ids = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    sets = rows_with_keys(docs, ids, "id").mapInArrow(_sets(k), "id long, shingles binary")
    sets = written(sets, "shingle-sets")
    both = pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "x"}), "a")
    both = both.join(sets.withColumnsRenamed({"id": "b", "shingles": "y"}), "b")
    return both.select("a", "b", "x", "y").mapInArrow(_similar(percent), "a long, b long").distinct()


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """``(a, b)`` for texts of a block that hang together by links; ``a`` is the smallest of them."""
    ids = table.column("id").to_numpy()
    sets = [_received(x) for x in table.column("shingles")]
    sizes = np.array([len(x) for x in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 1 << 13
    for start in range(0, int(column[-1]) + 1, width):
        a, b = np.searchsorted(column, [start, start + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        shared += holds @ holds.T
    linked = 100 * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - shared.astype(np.int64))
    lowest = ids.copy()
    while True:
        near = np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(1)
        if (near == lowest).all():
            break
        lowest = near
    moved = lowest != ids
    return pa.table({"a": lowest[moved], "b": ids[moved]})


def links_in_blocks(docs: DataFrame, families: DataFrame, k: int, percent: int) -> DataFrame:
    """Links between the texts of each family ``(node, component)`` that suffice to connect what hangs together.

    A family of ``m`` blocks is compared in ``m * (m + 1) / 2`` tasks of two blocks each.
    """
    families = written(families.select(F.col("node").alias("id"), F.col("component").alias("family")), "families")
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("id", "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    sets = rows_with_keys(docs, families.select("id"), "id").mapInArrow(_sets(k), "id long, shingles binary").where("length(shingles) > 0")
    return placed.join(sets, "id").groupBy("family", "i", "j").applyInArrow(lambda table: _linked(table, percent), "a long, b long")


def may_reach(percent: int) -> Column:
    """Whether ``x`` and ``y``, each with size ``n`` and ``bitmap``, can be similar enough by their bitmaps."""
    lacks = "aggregate(zip_with({0}.bitmap, {1}.bitmap, (p, q) -> bit_count(p & ~q)), 0, (total, bits) -> total + bits)"
    shared = f"least(x.n - {lacks.format('x', 'y')}, y.n - {lacks.format('y', 'x')})"
    return F.expr(f"{shared} * {100 + percent} >= {percent} * (x.n + y.n)")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable by links, the row's own
    included.  Texts without words (null and empty ones too) link with
    nothing.  Rows that repeat an id count as one node, a row without an id
    keeps a null component, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, "text", k))
    schema = "id long, n long, set_key binary, group_key long, rare array<long>, often array<long>, bitmap array<long>"
    signed = docs.mapInArrow(_signatures(k, percent, frequent), schema).withColumn("row", F.monotonically_increasing_id())
    signed = written(signed, "signatures")
    filled = signed.where("id IS NOT NULL AND n > 0")

    # Equal sets are one class, named by its smallest id; equal sizes and prefixes are one group, numbered by its first row.
    first = [F.first(c).alias(c) for c in ("group_key", "n", "bitmap")]
    classes = written(filled.groupBy("set_key").agg(F.min("id").alias("rep"), *first), "classes")
    groups = filled.groupBy("group_key")
    number = F.min("row").alias("no")
    late = late_frequent(filled, len(frequent.value) < MAX_FREQUENT, percent)
    rare = groups.agg(number, F.first("n").alias("n"), F.first("rare").alias("rare"), F.first(F.size("often")).alias("often"))
    rare = rare.join(written(late.groupBy("group_key").agg(F.collect_list("key").alias("late")), "late-lists"), "group_key", "left")
    plain = F.when(F.col("late").isNull(), F.col("rare")).otherwise(F.filter("rare", lambda shingle: ~F.array_contains("late", shingle)))
    rare = rare.select("no", "n", (F.col("often") + F.size("rare") - F.size(plain)).alias("often"), plain.alias("rare"))
    rare = rare.select(F.explode("rare").alias("shingle"), "no", "n", "often")
    close = F.expr(f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)")
    met = rare.alias("x").join(rare.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.no") < F.col("y.no")) & close)
    # Sets of x.n and y.n shingles link only if they share percent * (x.n + y.n) / (100 + percent) of them.
    rest = F.expr(f"least(x.often, y.often) + ceil({percent} * greatest(x.n, y.n) / 100) - 1").alias("rest")
    met = met.groupBy(F.col("x.no").alias("g"), F.col("y.no").alias("h"), rest, F.expr("x.n + y.n").alias("both"))
    met = met.count().where(f"(count + rest) * {100 + percent} >= {percent} * both").select("g", "h")
    members = classes.join(groups.agg(number), "group_key")
    members = [members.select(F.col("no").alias(g), F.struct("rep", "n", "bitmap").alias(c)) for g, c in ("gx", "hy")]
    pairs = met.join(members[0], "g").join(members[1], "h")
    pairs = pairs.where(may_reach(percent)).select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))

    # The smaller of two linked sets has a shared shingle even earlier than its prefix ends: those are marked early.
    early = F.expr(f"pos + rare <= n - ceil(2 * {percent} * n / {100 + percent})").alias("early")
    often = groups.agg(F.first("n").alias("n"), F.first(F.size("rare")).alias("rare"), F.first("often").alias("often"))
    often = often.select("group_key", "n", "rare", F.posexplode("often").alias("pos", "key")).select("group_key", "key", early)
    often = often.unionByName(late)
    keyed = often.join(classes.select("group_key", "rep", "n"), "group_key").select("key", "rep", "n", "early")
    keyed = written(keyed.unionByName(classes.select(F.col("group_key").alias("key"), "rep", "n", F.lit(True).alias("early"))), "frequent-keys")
    may_link = close & F.expr("x.n >= y.n AND y.early OR x.n <= y.n AND x.early")
    heads = keyed.groupBy("key").agg(F.min(F.struct("rep", "n", "early")).alias("y"), F.max("rep").alias("last")).where("y.rep < last")
    stars = keyed.alias("x").join(heads, "key").where(may_link).select(F.col("y.rep").alias("a"), F.col("x.rep").alias("b"))
    # One partner for each text first; most other pairs are then connected already and need no look.
    pairs = written(_ordered(pairs), "pairs")
    tried = written(_ordered(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b").unionByName(stars)), "first-pairs")
    links = written(verified_links(docs, tried, k, percent), "links")
    found = connected_components(links)
    part = F.coalesce("component", "node")
    at = [pairs.select(F.col(c).alias("node")).distinct().join(found, "node", "left").select(F.col("node").alias(c), part.alias(f"{c}_part")) for c in "ab"]
    others = pairs.join(at[0], "a").join(at[1], "b").where("a_part <> b_part").select("a", "b")
    others = written(others.join(tried, ["a", "b"], "left_anti"), "other-pairs")
    if not others.isEmpty():
        links = written(links.unionByName(verified_links(docs, others, k, percent)), "links")
        found = connected_components(links)

    placed = keyed.join(found, F.col("rep") == F.col("node"), "left").select("key", "rep", "early", F.coalesce("component", "rep").alias("part"))
    open_keys = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.max("early").alias("early"), F.min("rep").alias("b"))
    apart = written(placed.join(open_keys.where("early AND low < high").select("key", "b"), "key").select(F.col("rep").alias("a"), "b").distinct(), "open-keys")
    if not apart.isEmpty():
        found = connected_components(links.unionByName(links_in_blocks(docs, connected_components(apart), k, percent)))

    named = classes.join(found, F.col("rep") == F.col("node"), "left")
    named = written(named.select("set_key", F.coalesce("component", "rep").alias("component_id")), "named-classes")
    rows = signed.select("id", "n", "set_key").join(named, "set_key", "left")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

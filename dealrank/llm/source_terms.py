"""Which words set the sources of a language apart, and how far any two sources differ.

Each task counts the terms of its own texts.  A term of up to 8 bytes becomes
one 64-bit number and one of up to 16 bytes two, which are radix-sorted and
counted as runs; longer terms go to buckets of fixed widths that are sorted as
bytes.  Only counts per task, source and term leave the task.  Shares of terms
are whole numbers of billionths, so results do not depend on how the input is
divided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealrank.llm.bytewords import split, text_slices
from dealrank.llm.storage import written
from dealrank.session import ship_package

#: Terms are ASCII letters and every character beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of text that are counted at once.
PART_BYTES = 1 << 24
#: Shares are counted in billionths.
UNIT = 1_000_000_000
#: Cells of the table of shares that a task compares at once.
SLAB_CELLS = 1 << 20

_COUNTS = pa.schema([("owner", pa.int64()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """Stable order of rows by unsigned columns, the first one most significant, 16 bits at a time."""
    order = np.arange(len(columns[0]))
    for column in reversed(columns):
        for shift in range(0, column.itemsize * 8, 16):
            digit = (column >> column.dtype.type(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _eight_bytes(body: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to 8 bytes from each start as one number that sorts as the bytes do; ``body`` has 8 spare bytes at its end."""
    windows = np.ndarray(len(body) - 7, "<u8", body, strides=(1,))
    spare = (8 * (8 - np.clip(lengths, 0, 8))).astype(np.uint64)
    found = windows[starts].byteswap()
    return np.where(spare < 64, found >> np.minimum(spare, 63) << np.minimum(spare, 63), 0).astype(np.uint64)


def _runs(order: np.ndarray, keys: list[np.ndarray], owner: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, occurrences and documents of each run of equal owner and keys; documents ascend within a run."""
    new = np.ones(len(order), bool)
    new[1:] = False
    for column in [owner, *keys]:
        column = column[order]
        new[1:] |= column[1:] != column[:-1]
    first = np.flatnonzero(new)
    doc = doc[order]
    new[1:] |= doc[1:] != doc[:-1]
    return order[first], np.diff(np.append(first, len(order))), np.add.reduceat(new, first, dtype=np.int64)


def _counted(body: np.ndarray, offsets: np.ndarray, owners: np.ndarray) -> list[pa.RecordBatch]:
    """Occurrences and documents of each term by owner, for texts of ``body`` that begin at ``offsets``."""
    body = np.append(_LOWER[body], np.zeros(8, np.uint8))
    words = split(body[:-8], offsets, LETTER)
    lengths = words.ends - words.starts
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    owner = owners[doc].astype(np.uint32)
    width = np.where(lengths <= 8, 8, np.where(lengths <= 16, 16, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)))
    out = []
    for size in np.unique(width).tolist():
        rows = np.flatnonzero(width == size)
        starts, long = words.starts[rows], lengths[rows]
        if size <= 16:
            keys = [_eight_bytes(body, starts, long)]
            if size == 16:
                keys.append(_eight_bytes(body, starts + 8, long - 8))
            order = radix_order([owner[rows], *keys])
            text = np.stack(keys, 1).astype(">u8").view(f"S{size}")[:, 0]
        else:
            text = np.array([body[a : a + n].tobytes() for a, n in zip(starts.tolist(), long.tolist())], f"S{size}")
            by_text = np.argsort(text, kind="stable")
            order = by_text[radix_order([owner[rows][by_text]])]
            keys = [text]
        first, n, docs = _runs(order, keys, owner[rows], doc[rows])
        terms = pa.array(text[first].tolist(), pa.binary()).cast(pa.string())
        out.append(pa.record_batch([pa.array(owner[rows][first].astype(np.int64)), terms, pa.array(n), pa.array(docs)], _COUNTS))
    return out


def _parts(body: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """Cuts of one long text between terms, of about ``limit`` bytes."""
    at = 0
    while at < len(body):
        end = at + limit
        while end < len(body) and LETTER[body[end]]:
            gap = np.flatnonzero(~LETTER[body[end : end + limit]])
            end += int(gap[0]) if len(gap) else limit
        yield body[at:end]
        at = end


def count_terms(texts: pa.Array, owners: np.ndarray, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """``owner, term, n, docs`` for slices of the texts: occurrences of a term, and texts with it, by owner number.

    A text longer than ``limit`` bytes is counted in parts and then as one text.
    """
    for at, end, body, offsets in text_slices(texts, limit):
        if len(body) <= limit:
            yield from _counted(body, offsets, owners[at:end])
            continue
        parts = [b for part in _parts(body, limit) for b in _counted(part, np.array([0, len(part)]), owners[at:end])]
        if parts:
            whole = pa.Table.from_batches(parts).group_by(["owner", "term"]).aggregate([("n", "sum"), ("docs", "max")])
            yield from whole.rename_columns(_COUNTS.names).to_batches()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds = pa.table({"lang": batch.column(1), "source": batch.column(2)}).group_by(["lang", "source"]).aggregate([])
        place = {pair: i for i, pair in enumerate(zip(kinds["lang"].to_pylist(), kinds["source"].to_pylist()))}
        owners = np.array([place[p] for p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())], np.int64)
        for found in count_terms(batch.column(0), owners):
            own = kinds.take(found.column(0))
            columns = [own[name].combine_chunks() for name in ("lang", "source")]
            yield pa.record_batch([*columns, *found.columns[1:]], ["lang", "source", "term", "n", "docs"])


def _share(n: str, total: str) -> Column:
    """One more than the billionths of ``total`` that ``n + 1`` makes up, rounded down."""
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(10, 0)) * CAST({n} + 1 AS DECIMAL(20, 0))) div CAST({total} AS DECIMAL(20, 0))")


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same by long division in steps of a thousand, which stays within 64 bits for totals below 9 * 10**15."""
    left, out = n + 1, np.zeros_like(n)
    for _ in range(3):
        left = left * 1000
        out = out * 1000 + left // total
        left = left % total
    return 1 + out


def pair_sums(p: np.ndarray) -> np.ndarray:
    """For columns a, b of a table of shares: the sum over rows of ``(p_a - p_b)**2 / p_b``, each rounded down."""
    out = np.empty((p.shape[1],) * 2, np.int64)
    for a in range(p.shape[1]):
        gap = p[:, a, None] - p
        out[a] = (gap * gap // p).sum(0)
    return out


def _compare(groups: dict[str, tuple[list[str], np.ndarray]]):
    """Sums over this task's terms for all pairs of sources of a language."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                places = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                sources, totals = groups[lang]
                step = max(1, SLAB_CELLS // len(sources))
                for at in range(0, len(places), step):
                    slab = places.slice(at, step)
                    found = slab.flatten()
                    n = np.zeros((len(slab), len(sources)), np.int64)
                    column = pc.index_in(found.field("source"), value_set=pa.array(sources, pa.string())).to_numpy()
                    n[pc.list_parent_indices(slab).to_numpy(), column] = found.field("n").to_numpy()
                    sums[lang] = sums.get(lang, 0) + pair_sums(shares(n, totals))
        for lang, total in sums.items():
            sources = groups[lang][0]
            for i, source in enumerate(sources):
                names = [pa.array([x] * len(sources), pa.string()) for x in (lang, source)]
                yield pa.record_batch([*names, pa.array(sources, pa.string()), pa.array(total[i])], ["lang", "source", "item", "value"])

    return compare


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = 3, top: int = 200
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` gives the divergence of a source from each other source of
    its language, over all terms that at least ``min_docs`` documents of the
    language hold.  Part ``term`` gives the ``top`` terms that the source uses
    more than its language does.  Ranks start at 1 with the greatest value.

    Null texts, languages and sources read as empty ones.  A source whose
    texts hold no term is still compared; where a language has no such terms,
    all its pairs have the value 0.  Repeated rows count as documents of their
    own.  Other columns are ignored, and an empty table gives no rows.

    The pairs of sources are part of the result, so the names of all sources
    are few beside it; they alone are sent to every task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    found = rows.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    by_source = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("places"))
    terms = written(terms.where(F.col("docs") >= min_docs).drop("docs"), "terms")

    single = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("places"))
    totals = single.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = written(groups.na.fill(0), "sources")

    by_lang: dict[str, list] = {}
    for r in groups.orderBy("lang", "source").toLocalIterator():
        by_lang.setdefault(r.lang, []).append((r.source, r.total + r.kept))
    known = {lang: ([s for s, _ in own], np.array([t for _, t in own], np.int64)) for lang, own in by_lang.items()}
    sums = terms.select("lang", "places").mapInArrow(_compare(known), "lang string, source string, item string, value long")
    zeros = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    pairs = sums.unionByName(zeros).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = single.join(groups, ["lang", "source"]).withColumns({"p": _share("n", "total + kept"), "q": _share("lang_n", "lang_total + kept")})
    own = own.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    ranked = [
        part.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(name))
        for name, part in (("pair", pairs), ("term", own))
    ]
    result = ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
    return result.select("lang", "source", "part", "item", "value", "rank")

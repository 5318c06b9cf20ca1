"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the bytes of each text.  A chunk ends where the hash is
the smallest within a few bytes on either side, so the cuts depend on nearby
content alone: text inserted before a passage shifts its chunks but doesn't
change them.  Single chunks are short and recur by chance, so each is digested
together with the next few.  These windows are compared over all documents, and
repeated ones that overlap are joined into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealrank.llm.bytewords import EXACT, Words, hash_words, split, text_slices
from dealrank.llm.storage import written
from dealrank.session import ship_package

#: A cut has the smallest hash among so many bytes on either side; chunks have about twice as many bytes.
REACH = 10
#: Consecutive chunks that are compared as one.
CHUNKS = 4
#: The shortest passage that is reported, in words.
MIN_WORDS = 50
#: Spans of so many characters count with fewer words too, as some scripts don't separate words.
MIN_CHARS = 300

_GEAR = (EXACT >> np.uint64(32)).astype(np.uint32)


def gear_hashes(body: np.ndarray) -> np.ndarray:
    """The rolling hash at every byte: ``h = (h << 2) + gear[byte]`` in 32 bits, so the last 16 bytes count."""
    h = _GEAR[body]
    for step in (1, 2, 4, 8):
        shifted = h[:-step] << np.uint32(2 * step)
        h = h.copy()
        h[step:] += shifted
    return h


def _smallest(h: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        h = np.minimum(h[:-done], h[done:])
        done *= 2
    return np.minimum(h[: len(h) - (width - done)], h[width - done :]) if width > done else h


def cuts(body: np.ndarray) -> np.ndarray:
    """Byte positions where a chunk starts, within a text and never inside a character.

    Cuts closer than ``REACH`` have equal hashes, as in a run of one character
    or a short repeated pattern.  Of these, one per ``REACH`` bytes stays.
    """
    if len(body) <= 2 * REACH:
        return np.empty(0, np.int64)
    h = gear_hashes(body)
    low = _smallest(h, 2 * REACH + 1)
    at = np.flatnonzero(h[REACH : len(h) - REACH] == low) + REACH + 1
    if len(at):
        opens = np.diff(at, prepend=at[0] - REACH - 1) > REACH
        step = (at - at[opens][np.cumsum(opens) - 1]) // REACH
        at = at[opens | (np.diff(step, prepend=0) > 0)]
    for _ in range(3):
        inside = (body[np.minimum(at, len(body) - 1)] & 0xC0) == 0x80
        at = at + inside
    return np.unique(at[at < len(body)])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every ``CHUNKS`` consecutive chunks of a text: digest, bounds, and the words that a passage around them can reach.

    A passage covers its outer chunks in part, and the cuts next to its ends
    depend on the text around it.  So it can reach three chunks back and two ahead.
    """
    for batch in batches:
        for first, end, body, offsets in text_slices(batch.column(1)):
            if not len(body):
                continue
            found = cuts(body)
            # Cuts near the edge of a text would depend on its neighbour in the batch.
            row = np.searchsorted(offsets, found, "right") - 1
            found = found[(found - offsets[row] > REACH + 16) & (offsets[row + 1] - found >= REACH)]
            bounds = np.union1d(found, offsets)
            starts, ends = bounds[:-CHUNKS], bounds[CHUNKS:]
            row = np.searchsorted(offsets, starts, "right") - 1
            whole = ends <= offsets[row + 1]
            at, starts, ends, row = np.flatnonzero(whole), starts[whole], ends[whole], row[whole]
            digest = hash_words(body, Words(starts, ends, starts), EXACT) ^ (ends - starts).astype(np.uint64)
            chars = np.concatenate([[0], np.cumsum((body & 0xC0) != 0x80)])
            back = np.maximum(bounds[np.maximum(at - 3, 0)], offsets[row])
            ahead = np.minimum(bounds[np.minimum(at + CHUNKS + 2, len(bounds) - 1)], offsets[row + 1])
            words = split(body, offsets)
            places = [chars[x] - chars[offsets[row]] for x in (starts, ends)]
            places += [np.searchsorted(words.starts, x) - words.first[row] for x in (back, ahead)]
            ids = batch.column(0).slice(first, end - first).take(pa.array(row))
            arrays = [pa.array(digest.view(np.int64)), ids, *[pa.array(x.astype(np.int32)) for x in places]]
            yield pa.RecordBatch.from_arrays(arrays, ["digest", "doc", "start", "end", "from_word", "to_word"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per span that repeats text of documents with smaller ids.

    Columns: ``doc_id, start, length, first_doc_id, first_start``, places and
    lengths in characters.  The span's beginning stands at ``first_start`` of
    ``first_doc_id``, the rest there too or in other texts.  Taking all spans
    out of their texts leaves one copy of each passage, but for the part chunks
    at its ends.  Spans are reported where the passage may have ``min_words``
    words, these parts included, or where ``min_chars`` characters repeat.

    Text that repeats within one document only is left alone.  Null and empty
    texts have no spans, rows without an id are skipped, rows that repeat an id
    are read as one document, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL AND text IS NOT NULL")
    windows = docs.mapInArrow(_windows, "digest long, doc long, start int, end int, from_word int, to_word int")
    firsts = windows.groupBy("digest").agg(F.min(F.struct("doc", "start")).alias("first"), F.max("doc").alias("last_doc"))
    firsts = firsts.where("first.doc <> last_doc").select("digest", F.col("first.doc").alias("first_doc"), F.col("first.start").alias("first_start"))
    again = windows.join(written(firsts, "repeated-windows"), "digest").where("doc <> first_doc").drop("digest")
    order = Window.partitionBy("doc").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = again.withColumn("opens", F.when(F.col("start") < reached, 0).otherwise(1)).withColumn("span", F.sum("opens").over(order))
    spans = spans.groupBy("doc", "span").agg(
        F.min(F.struct("start", "first_doc", "first_start")).alias("f"),
        (F.max("end") - F.min("start")).cast("long").alias("length"),
        (F.max("to_word") - F.min("from_word")).alias("words"),
    )
    return spans.where((F.col("words") >= min_words) | (F.col("length") >= min_chars)).select(
        F.col("doc").alias(id_col),
        F.col("f.start").cast("long").alias("start"),
        "length",
        F.col("f.first_doc").alias(f"first_{id_col}"),
        F.col("f.first_start").cast("long").alias("first_start"),
    )

"""Which tokens of two tokenizers cover the same bytes, and which links between them are common.

Both tokenizers cut a text into pieces of bytes.  Where a piece of each ends at
the same byte, the text can be cut in both at once: the ends so far are the
keys of one dictionary for each tokenizer, their common keys cut both id lists
into groups, and within a group tokens are linked where their bytes overlap.
Neither tokenizer joins a word with a space that follows it, so words are
aligned one by one, and a word that recurs is aligned once.

How common a link is takes the whole corpus.  Each document's distinct links
are written beside its counts, then counted by document.  The most common ones
go to every task as a table of bounded size; documents with others are joined
with the rest by shuffling.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealrank.llm.sequence_packing import Encoder
from dealrank.llm.storage import written
from dealrank.session import ship_package

#: Links that are sent to every task at most.
MAX_FREQUENT = 1 << 20
#: Words that a worker remembers, beside those of one part of a text; then it starts anew.
MAX_WORDS = 1 << 18
#: Characters of a long text that are aligned at once.
PART = 1 << 20
#: A link is the first id times this, plus the second id.
BASE = 1 << 16

_CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)


def byte_level_table() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Groups and links of words under a byte-level BPE file and a sentencepiece model."""

    def __init__(self, first_path: str, second_path: str):
        import sentencepiece

        encoder = Encoder(first_path)
        encoder.tokenizer.encode_special_tokens = True
        self.first = encoder.fast.encode_ordinary if encoder.fast else lambda text: encoder.tokenizer.encode(text, add_special_tokens=False).ids
        table = byte_level_table()
        special = encoder.tokenizer.get_added_tokens_decoder()
        names = {i: token for token, i in encoder.tokenizer.get_vocab().items() if i not in special}
        self.first_bytes = {i: bytes(table[c] for c in token) for i, token in names.items()}
        model = sentencepiece.SentencePieceProcessor(model_file=second_path)
        self.second = model.encode
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if len(pieces) > BASE or any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the second vocabulary has too many pieces, or pieces that reach over the end of a word")
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.known: dict[str, tuple | None] = {}

    def align(self, words: list[str]) -> bool:
        """Remember tokens of both kinds, groups, the groups as text and the links of each word; False if bytes are lost.

        The words are read as one text, a space before each.  All but the last
        must end with a sign that is not white space.
        """
        text = " ".join(words)
        x, y = self.first(" " + text), self.second(text)
        x_bytes, y_bytes = [self.first_bytes[i] for i in x], [self.second_bytes[i] for i in y]
        if not b"".join(x_bytes) == b"".join(y_bytes) == (" " + text).encode():
            return False
        x_ends, y_ends = list(accumulate(map(len, x_bytes))), list(accumulate(map(len, y_bytes)))
        x_at, y_at = {end: i for i, end in enumerate(x_ends, 1)}, {end: i for i, end in enumerate(y_ends, 1)}
        stops = zip(words, accumulate(len(w.encode()) + 1 for w in words))
        word, stop = next(stops)
        groups, links, i, j, x_from, y_from = [], [], 0, 0, 0, 0
        common, x_names, y_names = sorted(x_at.keys() & y_at.keys()), list(map(str, x)), list(map(str, y))
        for end, x_to, y_to in zip(common, map(x_at.__getitem__, common), map(y_at.__getitem__, common)):
            if x_to - i == 1 == y_to - j:  # most groups
                links.append(x[i] * BASE + y[j])
                groups.append(x_names[i] + "|" + y_names[j])
                i, j = x_to, y_to
            else:
                groups.append(",".join(x_names[i:x_to]) + "|" + ",".join(y_names[j:y_to]))
                while i < x_to:
                    links.append(x[i] * BASE + y[j])
                    x_end, y_end = x_ends[i], y_ends[j]
                    i += x_end <= y_end
                    j += y_end <= x_end
            if end == stop:
                self.known[word] = i - x_from, j - y_from, len(groups), ";".join(groups), array("q", links).tobytes()
                groups, links, x_from, y_from = [], [], i, j
                word, stop = next(stops, ("", -1))
        return True

    def learn(self, words: set[str]) -> None:
        """Align new words, all at once where that changes none of their tokens."""
        together = [w for w in words if not w[-1:].isspace()]
        if together and not self.align(together):
            together = []
        for word in words.difference(together):
            if not self.align([word]):
                self.known[word] = None

    def text(self, text: str) -> tuple[list[int], str, np.ndarray, np.ndarray]:
        """Counts of tokens, groups and links, the digest of the groups, and the distinct links with their counts."""
        counts, digest, found, at = np.zeros(3, np.int64), hashlib.sha256(), [], 0
        while at < len(text):
            cut = _CUT.search(text, at + PART)
            end = cut.start() if cut else len(text)
            words = _CUT.split(text[at:end])
            if len(self.known) >= MAX_WORDS:
                self.known.clear()
            self.learn({w for w in words if w not in self.known})
            words = [self.known[w] for w in words]
            if None in words:
                return _NOTHING
            *numbers, groups, links = zip(*words)
            digest.update((";" * (at > 0) + ";".join(groups)).encode())
            counts += list(map(sum, numbers))
            found.append(np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True))
            at = end + 1
        if not found:
            return _NOTHING
        links, times = found[0]
        if len(found) > 1:
            links, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
            times = np.bincount(place, np.concatenate([f[1] for f in found])).astype(np.int64)
        return [*counts.tolist(), int(times.sum())], digest.hexdigest(), links, times


_NOTHING = [0, 0, 0, 0], "", np.empty(0, np.int64), np.empty(0, np.int64)


@lru_cache(1)
def _aligner(first_path: str, second_path: str) -> Aligner:
    """One aligner for each Python worker, whatever number of tasks it runs."""
    return Aligner(first_path, second_path)


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*parts, _NOTHING[2]]), kind))


def _align(first_path: str, second_path: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(first_path, second_path)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = [aligner.text(text.as_py() or "") for text in part.column(2)]
                counts = [pa.array([f[0][k] for f in found], pa.int64()) for k in range(4)]
                rest = [pa.array([f[1] for f in found], pa.string()), _lists([f[2] for f in found], pa.int64()), _lists([f[3] for f in found], pa.int32())]
                yield pa.record_batch([*part.columns[:2], *counts, *rest], [*_NAMES, "links", "times"])

    return align


_NAMES = ["row_no", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def _look_up(known: np.ndarray, docs: np.ndarray, best: np.ndarray):
    """Sums over the links of the broadcast table, and the links that it lacks."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column("links").offsets.to_numpy() - batch.column("links").offsets[0].as_py()
            links, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("links", "times"))
            place = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            hit = known[place] == links if len(known) else np.zeros(len(links), bool)
            sums = [np.append(0, np.cumsum(np.where(hit, times * of[place], 0) if len(known) else times * 0)) for of in (best, docs)]
            missed = np.append(0, np.cumsum(~hit))[offsets]
            rest = [pa.ListArray.from_arrays(pa.array(missed, pa.int32()), pa.array(x[~hit])) for x in (links, times)]
            columns = [batch.column(c) for c in _NAMES] + [pa.array(s[offsets[1:]] - s[offsets[:-1]]) for s in sums]
            yield pa.record_batch([*columns, *rest], [*_NAMES, "n_best", "count_sum", "links", "times"])

    return look_up


def token_links(
    docs: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text", max_frequent: int = MAX_FREQUENT
) -> DataFrame:
    """One row per document: how its tokens under two tokenizers align, and how common its links are.

    ``n_a`` and ``n_b`` count the tokens of a space and the text; ``n_groups``
    the shortest runs that both cut alike; ``n_links`` the pairs of tokens
    that share bytes.  A pair of ids counts once for each document that links
    it: ``count_sum`` adds these counts over the document's links and
    ``n_best`` counts the links that are the most common one of their first
    id, ties included.  ``groups_sha256`` is the digest of the groups, as in
    ``5,6|7;8|9``.

    Null and empty texts, and texts whose bytes a tokenizer changes, have no
    tokens: their numbers are 0 and their digest is empty.  Every row is a
    document of its own, whatever its id; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    base = "row_no long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    aligned = written(rows.mapInArrow(_align(first_path, second_path), f"{base}, links array<long>, times array<int>"), "aligned")

    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.expr(f"link div {BASE}")))  # one id has at most BASE links
    counts = written(counts.withColumn("best", (F.col("docs") == most).cast("int")), "links")
    level = F.floor(F.log2("docs")).cast("int")
    least, total = 64, 0
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):  # a row for each power of two
        total += r["count"]
        if total > max_frequent:
            break
        least = r.level
    known = counts.where(level >= least).orderBy("link").toArrow()
    table = [known.column(c).to_numpy().astype(np.int64) for c in ("link", "docs", "best")]

    sums = f"{base}, n_best long, count_sum long, links array<long>, times array<long>"
    found = written(aligned.mapInArrow(_look_up(*table), sums), "aligned")
    rest = found.select("row_no", F.inline(F.arrays_zip("links", "times"))).withColumnRenamed("links", "link")
    rest = rest.join(counts.where(level < least), "link").groupBy("row_no")
    rest = rest.agg(F.sum(F.expr("times * best")).alias("more_best"), F.sum(F.expr("times * docs")).alias("more"))
    added = {"n_best": F.expr("n_best + coalesce(more_best, 0)"), "count_sum": F.expr("count_sum + coalesce(more, 0)")}
    return found.join(rest, "row_no", "left").withColumns(added).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

"""Packing of tokenised documents into training sequences by Karmarkar-Karp differencing.

Documents are tokenised where they are read.  Each is cut into full sequences
and a remainder; remainders are cut once more into *blocks*, and groups of
blocks are spread over as few windows as can hold them.  Differencing starts
with one partial partition per block and keeps merging the two most uneven
ones, the fullest window of one with the emptiest of the other, until a single
nearly even partition is left.  If its largest window exceeds the capacity,
the group is partitioned anew with one more window.  Nothing is shuffled: each
task packs its own rows and only its last group may leave a window part empty.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealrank.session import ship_package

CAPACITY = 1024
#: The longest block of a remainder; shorter blocks even out better but cut documents more often.
BLOCK = 256
#: Blocks that are partitioned together.
GROUP = 384

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_FIELDS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def difference(sizes: np.ndarray, windows: int) -> list[list[int]]:
    """Split item indexes into ``windows`` lists of nearly equal total size (multiway differencing)."""
    if windows == 1:
        return [list(range(len(sizes)))]
    heap = []
    for i, size in enumerate(sizes.tolist()):
        loads = np.zeros(windows, np.int64)
        loads[-1] = size
        heap.append((-size, i, loads, [()] * (windows - 1) + [(i,)]))
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, x, x_items = heapq.heappop(heap)
        _, _, y, y_items = heapq.heappop(heap)
        loads = x + y[::-1]
        items = [a + b if b else a for a, b in zip(x_items, reversed(y_items))]
        order = np.argsort(loads, kind="stable")
        loads = loads[order]
        loads -= loads[0]
        heapq.heappush(heap, (-int(loads[-1]), made, loads, [items[i] for i in order.tolist()]))
        made += 1
    return [list(x) for x in heap[0][3]] if heap else [[] for _ in range(windows)]


def windows_within(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Near-equal windows of item indexes, none above ``capacity``; the count rises until all fit."""
    count = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        windows = difference(sizes, count)
        if max(int(sizes[w].sum()) for w in windows) <= capacity:
            return [w for w in windows if w]
        count += 1


class Encoder:
    """Token ids of a ``tokenizers`` byte-level BPE file, as that library gives them without added special tokens.

    The same merges run through ``tiktoken`` when its rank file lies beside
    the given one, which is several times faster.  Texts that spell a special
    token always take the first way, because only that library maps them to
    the token's own id.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = os.path.splitext(path)[0] + ".tiktoken"
        self.fast = None
        if os.path.exists(ranks):
            import base64

            import tiktoken

            with open(ranks, "rb") as lines:
                merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            self.fast = tiktoken.Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=merges, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if self.fast is None or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    """One encoder for each Python worker, whatever number of tasks it runs."""
    return Encoder(path)


def _packer(tokenizer_path: str, capacity: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 36
        placed: list[tuple] = []
        blocks: list[tuple] = []

        def flush() -> None:
            nonlocal sequence, blocks
            for window in windows_within(np.array([b[2] for b in blocks]), capacity):
                offset = 0
                for i in sorted(window):
                    placed.append((*blocks[i], sequence, offset))
                    offset += blocks[i][2]
                sequence += 1
            blocks = []

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.array(end_id, "<u4"))
                total = len(ids)
                full = total // capacity * capacity
                for start in range(0, full, capacity):
                    placed.append((doc_id, start, capacity, zlib.crc32(ids[start : start + capacity]), total, sequence, 0))
                    sequence += 1
                for start in range(full, total, BLOCK):
                    piece = ids[start : start + BLOCK]
                    blocks.append((doc_id, start, len(piece), zlib.crc32(piece), total))
                if len(blocks) >= GROUP:
                    flush()
                if len(placed) >= 10_000:
                    yield _rows(placed)
                    placed = []
        if blocks:
            flush()
        if placed:
            yield _rows(placed)

    return pack


def _rows(placed: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*placed)], _FIELDS)


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    Every token, ``end_id`` after each document included, is in exactly one
    piece.  Null and empty texts give one piece with the end token alone.
    Ids are passed through, so null and repeated ones are allowed; every row
    is packed as a document of its own.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_packer(tokenizer_path, capacity, end_id), SCHEMA)

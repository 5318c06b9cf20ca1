"""Token counts of greedy longest-match word pieces, in one pass over each word.

The vocabulary is a trie.  Every node also has a failure link, the place where
matching goes on when no edge fits the next character, and the number of pieces
that are complete by then.  A word's count is the sum of these numbers on its way
through the trie, so no character is read twice and no piece is built.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealrank.llm.bytewords import text_slices
from dealrank.session import ship_package

#: What a vocabulary puts before pieces that start a word.
WORD_START = "▁"
#: Distinct words whose counts a task remembers at a time.
MAX_REMEMBERED = 500_000


class PieceCounter(dict):
    """Maps a UTF-8 word to its number of pieces; words are counted when they are first asked for."""

    def __init__(self, pieces: list[str]):
        self.edges: list[dict[str, int]] = [{}]
        ends = [False]
        order = [(0, "", 0)]  # node, its last character, its parent: parents come first
        for piece in sorted(filter(None, pieces), key=len):
            node = 0
            for char in piece:
                after = self.edges[node].get(char)
                if after is None:
                    after = self.edges[node][char] = len(self.edges)
                    self.edges.append({})
                    ends.append(False)
                    order.append((after, char, node))
                node = after
            ends[node] = True
        # The root stands for "nothing pending"; -1 means that what is pending can't be cut into pieces.
        self.after_failure, self.popped = [-1] * len(ends), [0] * len(ends)
        for node, char, parent in sorted(order[1:], key=self._depth(order)):
            if ends[node]:
                self.after_failure[node], self.popped[node] = 0, 1
                continue
            count, at = self.popped[parent], self.after_failure[parent]
            while at >= 0 and char not in self.edges[at]:
                count += self.popped[at]
                at = self.after_failure[at]
            if at >= 0:
                self.after_failure[node], self.popped[node] = self.edges[at][char], count

    @staticmethod
    def _depth(order: list[tuple]):
        depth = {0: 0}
        for node, _, parent in order[1:]:
            depth[node] = depth[parent] + 1
        return lambda entry: depth[entry[0]]

    def count(self, word: str) -> int:
        """Pieces of a word with its start mark; 1, an unknown token, if the pieces can't spell it."""
        edges, after_failure, popped = self.edges, self.after_failure, self.popped
        node = total = 0
        for char in word:
            while (after := edges[node].get(char)) is None:
                total += popped[node]
                node = after_failure[node]
                if node < 0:
                    return 1
            node = after
        while node:
            total += popped[node]
            node = after_failure[node]
            if node < 0:
                return 1
        return total

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        found = self[word] = self.count(WORD_START + word.decode("utf-8", "replace"))
        return found


@lru_cache(1)
def _counter(model: bytes) -> PieceCounter:
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_proto=model)
    ids = range(vocabulary.get_piece_size())
    return PieceCounter([vocabulary.id_to_piece(i) for i in ids if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))])


def _count(model_path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(model_path, "rb") as file:
            pieces = _counter(file.read())
        for batch in batches:
            words, tokens = [], []
            for _, _, body, offsets in text_slices(batch.column(1)):
                body = body.tobytes()
                for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    found = body[start:end].split()
                    words.append(len(found))
                    tokens.append(sum(map(pieces.__getitem__, found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_words", "n_tokens"])

    return count


def count_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``docs``.

    Words stand between ASCII white space.  Each is cut from left to right
    into the longest piece that fits; a word that this way meets a character
    without a piece counts as one unknown token.  Null and empty texts
    have 0 tokens.  Ids may be null or repeat; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(_count(os.path.abspath(model_path)), "id long, n_words long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)

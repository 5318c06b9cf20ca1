"""Alignment of two tokenizers against whole texts encoded by the tokenizer libraries themselves."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from dealrank.llm import token_links as module
from dealrank.llm.token_links import byte_level_table, token_links

SCHEMA = "doc_id long, text string, links string, n_a long, row_no string"
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

#: Invented texts with white space of every kind, signs that lose bytes, and strings of special tokens.
TEXTS = [
    None, "", " ", "  ", "a", "a ", "a  ", " a", "The quick brown fox.", "The quick brown fox.", "tab\tand \n line\r\n  end\n", "a\n  b \n c",
    "a▁b", "x\x00y", "É über 中文字 😀😀 é ﬁ", "<|endoftext|> </s> <s> <0x0A> <unk>", "don't we'll 12345 !!! ??? ...", " x　y \x1c z\x85 q",
    "unbelievable antidisestablishmentarianism " * 40, "nospace" * 500, "the end of the the the", "\n\n\n", "a   b",
]


def plain(texts):
    """The same by comparing the byte ranges of all tokens of a whole text."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    table, rows, links = byte_level_table(), [], []
    for text in texts:
        own, groups, n = [], [], (0, 0)
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            a_bytes = [bytes(table[c] for c in first.id_to_token(i)) for i in a]
            b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                n = len(a), len(b)
                spans = []
                for ids, parts in ((a, a_bytes), (b, b_bytes)):
                    at, out = 0, []
                    for i, part in zip(ids, parts):
                        out.append((i, at, at + len(part)))
                        at += len(part)
                    spans.append(out)
                own = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
                start = 0
                for end in sorted({x[2] for x in spans[0]} & {y[2] for y in spans[1]}):
                    groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
                    start = end
        links.append(own)
        rows.append([*n, len(groups), len(own), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""])
    docs = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    return [(*r[:4], sum(docs[p] == most[p[0]] for p in own), sum(docs[p] for p in own), r[4]) for r, own in zip(rows, links)]


@pytest.mark.parametrize("max_frequent", [module.MAX_FREQUENT, 20, 0])
def test_equals_the_comparison_of_all_byte_ranges(spark, max_frequent):
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    got = token_links(docs, *FILES, max_frequent=max_frequent).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain(TEXTS)


def test_long_texts_are_aligned_in_parts(monkeypatch):
    text = " ".join(t for t in TEXTS if t and "▁" not in t)
    aligner = module.Aligner(*FILES)
    whole = aligner.text(text)
    monkeypatch.setattr(module, "PART", 50)
    monkeypatch.setattr(module, "MAX_WORDS", 3)
    parts = aligner.text(text)
    assert parts[:2] == whole[:2] and whole[0][0] > 0
    assert parts[2].tolist() == whole[2].tolist() and parts[3].tolist() == whole[3].tolist()


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "", 0, ""), (1, "a b", "", 0, ""), (None, "a", "", 0, "")], SCHEMA)
    got = token_links(docs, *FILES).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in got) == [(0, 1, 3), (1, 2, 5), (1, 2, 5)]
    assert token_links(docs.limit(0), *FILES).count() == 0

"""The corpus operators applied to the named tables of a data folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dealrank.llm.block_names import exact_duplicates
from dealrank.llm.contamination import contaminated_documents
from dealrank.llm.lattice_model import score_texts
from dealrank.llm.license_templates import scan_licenses
from dealrank.llm.piece_counts import count_pieces
from dealrank.llm.quality import score_quality
from dealrank.llm.repeated_passages import repeated_passages
from dealrank.llm.sequence_packing import pack_sequences
from dealrank.llm.shingle_join import near_duplicates
from dealrank.llm.source_terms import source_divergence
from dealrank.llm.token_links import token_links
from dealrank.llm.toxicity import score_toxicity
from dealrank.llm.url_rules import judge_urls
from dealrank.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    return pack_sequences(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies (white space aside) stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the smallest document it reaches by links of at least 80% shared shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of documents whose text stands in an earlier document already."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the subword lattice, beside a plain word-count model."""
    return score_texts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def source_term_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def document_token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return token_links(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


#: Hosts with the beginning of a path, and what becomes of the pages below it.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the longest site rule that fits its URL."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)

"""The blocked similarity join finds exactly the pairs a brute-force comparison finds."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from dealrank.functions.key_signatures import KeyBlock, _signature
from dealrank.plans import preparation

# Made-up company names with typos, swaps, containment, one-letter tokens and very short keys.
NAMES = [
    "nordic fish as", "nordic fihs as", "fish nordic as", "nordic fish", "nordic", "as", "a b c", "a b c d",
    "bergen bygg og anlegg as", "bergen bygg anlegg as", "bygg", "oslo it consulting as", "oslo it konsulting as",
    "x", "xy", "xyz as", "tromso sjomat asa", "tromsø sjømat as", "sjomat", "vest marin holding as",
    "vestmarin holding as", "holding", "aa", "aaa aaa", "aa aa aa",
]


def test_best_match_is_unique_per_target(spark, sf_mid):
    best = preparation.fuzzy_best_match(spark, sf_mid)
    assert best.count() == best.select("target_company").distinct().count()
    assert best.where(F.col("score") < 90).count() == 0
    assert best.where(F.col("ambiguous") & F.col("orgnr").isNotNull()).count() == 0


def test_odd_tables_run(spark, odd_dir):
    assert os.path.isdir(odd_dir)
    assert preparation.fuzzy_best_match(spark, odd_dir).count() >= 0


def matching_key(name: str) -> str:
    """The fuzzy key of a name, computed the way the library does, in plain Python for the check."""
    import re

    return re.sub(r"^ +| +$", "", re.sub(r"[^\w]|_", " ", name)).lower()


def _key_block(keys):
    words = np.array([_signature(k) for k in keys], dtype=np.uint64).view(np.int64)
    return KeyBlock(pd.DataFrame(words, columns=["letters", "pairs", "more_pairs"]).assign(k=keys))

"""Column functions: name keys, lenient dates and numeric scrubbing, on small rows built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from dealrank.functions.dates import parse_date_text
from dealrank.functions.numeric import finite_or_zero, growth_pct, margin_pct, ranking_score, signed_log
from dealrank.functions.text import fuzzy_key, legal_base_name, registry_key, strip


def _one(spark, value, fn, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(fn(F.col("v")).alias("r")).first()["r"]


def test_strip_removes_unicode_whitespace(spark):
    assert _one(spark, "\t  Nordic Fish AS  ", strip) == "Nordic Fish AS"
    assert _one(spark, None, strip) is None


def test_registry_key(spark):
    assert _one(spark, "  NORDIC FISH AS (avd Bergen) ", registry_key) == "nordic fish as"
    assert _one(spark, "(UNDER AVVIKLING)", registry_key) == ""
    assert _one(spark, None, registry_key) == ""
    assert _one(spark, "ALFA AS (a) BETA (b)", registry_key) == "alfa as beta"


def test_fuzzy_key(spark):
    assert _one(spark, " Ærø-Fisk  A/S ", fuzzy_key) == "ærø fisk  a s"
    assert _one(spark, "(100%)", fuzzy_key) == "100"


def test_legal_base_name(spark):
    assert _one(spark, "Nordic Fish ASA", legal_base_name) == "nordic fish"
    assert _one(spark, "Suomi Oy", legal_base_name) == "suomi"
    assert _one(spark, "Bergen Ab As", legal_base_name) == "bergen"
    assert _one(spark, None, legal_base_name) == ""


def test_parse_date_text(spark):
    cases = {
        "2019-03-14": "2019-03-14",
        "14.03.2019": "2019-03-14",
        "03/14/2019": "2019-03-14",
        "2019-03-14 00:00:00": "2019-03-14",
        "  2019-03-14 ": "2019-03-14",
        "31.02.2019": None,
        "Q3 2019": None,
        "n/a": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: (r["d"].isoformat() if r["d"] else None) for r in df.select("v", parse_date_text("v").alias("d")).collect()}
    assert got == cases


def test_growth_margin_and_logs(spark):
    rows = [(15.0, 10.0), (-5.0, -10.0), (None, 5.0), (5.0, None), (3.0, 0.0)]
    df = spark.createDataFrame(rows, "x double, p double")
    got = [r["g"] for r in df.select(growth_pct(F.col("x"), F.col("p")).alias("g")).collect()]
    assert got == [50.0, -50.0, 0.0, 0.0, 0.0]
    m = [r["m"] for r in df.select(margin_pct("x", "p").alias("m")).collect()]
    assert m == [150.0, 50.0, 0.0, 0.0, 0.0]
    s = [r["s"] for r in df.select(signed_log("x").alias("s")).collect()]
    assert s[0] == math.log1p(15.0) and s[1] == -math.log1p(5.0) and s[2] == 0.0


def test_non_finite_values_become_zero(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (None,), (2.5,)], "v double")
    assert [r["r"] for r in df.select(finite_or_zero("v").alias("r")).collect()] == [0.0, 0.0, 0.0, 0.0, 2.5]
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.49,), (float("nan"),)], "v double")
    assert [r["r"] for r in df.select(ranking_score("v").alias("r")).collect()] == [3.0, -3.0, 0.0, 0.0]

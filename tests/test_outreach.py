"""Dossiers on made-up companies and people, and traces and dossiers against the training set they describe."""

from __future__ import annotations

from pyspark.sql import functions as F
from dealrank.plans import modeling, preparation
from dealrank.sources.tables import DEALS, read_latest, read_table


def test_dossiers_of_the_latest_year(spark, sf_small, tmp_path):
    out = str(tmp_path / "dossiers")
    rows = modeling.outreach_dossiers(spark, sf_small, out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len({r.orgnr for r in rows}) == len(rows) > 0
    assert {r.year for r in rows} == {2024} and all(a.probability >= b.probability for a, b in zip(rows, rows[1:]))
    assert read_latest(spark, out).count() == len(rows)


def test_traced_labels_are_those_of_the_training_set(spark, sf_mid):
    trace = preparation.deal_label_trace(spark, sf_mid).cache()
    assert trace.count() == read_table(spark, sf_mid, DEALS).count()
    labelled = trace.where(F.col("outcome") == "labelled").select("orgnr", "label_year").collect()
    positive = preparation.build_training_set(spark, sf_mid).where("label = 1").select("orgnr", "year").collect()
    assert sorted(map(tuple, labelled)) == sorted(map(tuple, positive)) and labelled

"""Ranking metrics against worked examples and brute-force definitions, on rows built here."""

from __future__ import annotations

import random

import pytest

from dealrank.operators import evaluation


def _scored(spark, rows):
    return spark.createDataFrame(rows, "orgnr string, company_name string, year int, label int, score double")


def _rows(scores, labels):
    return [(f"{i:09d}", f"c{i}", 2021 + i % 3, y, s) for i, (s, y) in enumerate(zip(scores, labels))]


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_worked_example(spark):
    df = _scored(spark, _rows([0.9, 0.9, 0.6, 0.3], [0, 1, 1, 0]))
    assert evaluation.pr_auc(df).first()["pr_auc"] == pytest.approx(0.666667, abs=1e-6)
    assert evaluation.average_precision(df).first()["average_precision"] == pytest.approx(0.583333, abs=1e-6)
    assert evaluation.roc_auc(df).first()["roc_auc"] == pytest.approx(0.625)


@pytest.mark.parametrize("buckets", [None, 1, 3, 64, 500])
def test_roc_auc_brute_force_and_reversal(spark, buckets):
    rng = random.Random(7)
    scores = [float(rng.randint(0, 20)) for _ in range(400)]
    labels = [1 if rng.random() < 0.2 + s / 40 else 0 for s in scores]
    df = _scored(spark, _rows(scores, labels))
    got = evaluation.ranking_metrics(df, n_buckets=buckets).first()["roc_auc"]
    assert got == pytest.approx(_brute_auc(scores, labels))
    rev = _scored(spark, _rows([-s for s in scores], labels))
    assert evaluation.roc_auc(rev).first()["roc_auc"] == pytest.approx(1 - got)


def test_pr_curve_laws(spark):
    rng = random.Random(3)
    scores = [float(rng.randint(0, 9)) for _ in range(200)]
    labels = [rng.randint(0, 1) for _ in scores]
    curve = evaluation.pr_curve(_scored(spark, _rows(scores, labels))).orderBy("threshold", ascending=False).collect()
    assert len(curve) == len(set(scores))
    assert all(a.tp <= b.tp and a.fp <= b.fp for a, b in zip(curve, curve[1:]))
    assert curve[-1].tp == sum(labels)


def test_one_class_gives_null(spark):
    df = _scored(spark, _rows([1.0, 2.0], [0, 0]))
    assert evaluation.roc_auc(df).first()["roc_auc"] is None
    assert evaluation.pr_auc(df).first()["pr_auc"] is None


def test_confusion_matrix_fills_empty_cells(spark):
    df = _scored(spark, _rows([60.0, 10.0, 70.0], [1, 0, 1]))
    cells = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix(df, threshold=50).collect()}
    assert cells == {(0, 0): 1, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_capacity_counts_ties_at_the_cut(spark):
    df = _scored(spark, _rows([5.0, 4.0, 4.0, 4.0, 1.0], [1, 0, 1, 0, 1]))
    row = evaluation.capacity_metrics(df, k=2).first()
    assert (row.threshold, row.selected, row.captured, row.n_positive) == (4.0, 4, 2, 3)
    assert row.precision == 0.5 and row.recall == pytest.approx(2 / 3)


def test_top_k_tie_break_and_distinct(spark):
    rows = [("b", "B", 2021, 0, 5.0), ("a", "A", 2022, 0, 5.0), ("a", "A", 2021, 0, 5.0), ("c", "C", 2021, 1, 1.0)]
    df = _scored(spark, rows)
    top = [(r.rank, r.orgnr, r.year) for r in evaluation.top_k_leads(df, k=3).collect()]
    assert sorted(top) == [(1, "a", 2021), (2, "a", 2022), (3, "b", 2021)]
    distinct = [(r.rank, r.orgnr, r.year) for r in evaluation.distinct_company_leads(df, k=5).collect()]
    assert sorted(distinct) == [(1, "a", 2021), (2, "b", 2021), (3, "c", 2021)]
    assert evaluation.top_k_leads(df, k=10).count() == 4


def test_average_precision_evaluator(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(0, Vectors.dense([0.1, 0.9])), (1, Vectors.dense([0.1, 0.9])), (1, Vectors.dense([0.4, 0.6])),
            (0, Vectors.dense([0.7, 0.3]))]
    df = spark.createDataFrame(rows, ["label", "probability"])
    ev = evaluation.AveragePrecisionEvaluator()
    assert ev.isLargerBetter()
    assert ev.evaluate(df) == pytest.approx(0.583333, abs=1e-6)


def test_list_overlap(spark):
    a = spark.createDataFrame([("1", 2021), ("1", 2022), ("2", 2021)], "orgnr string, year int")
    b = spark.createDataFrame([("1", 2022), ("2", 2021), ("3", 2023), ("4", 2021)], "orgnr string, year int")
    row = evaluation.list_overlap(a, b, "forest", "boosted").first()
    assert (row.n_forest, row.n_boosted, row.n_shared, row.n_shared_companies) == (3, 4, 2, 2)
    assert row.shared_share == pytest.approx(2 / 3)
    empty = evaluation.list_overlap(a.limit(0), b, "forest", "boosted").first()
    assert (empty.n_forest, empty.n_shared, empty.shared_share) == (0, 0, 0.0)

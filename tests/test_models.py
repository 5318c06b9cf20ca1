"""Tree models find a planted signal; the training table keeps its invariants."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from dealrank.operators import evaluation, models, training
from dealrank.plans import preparation


def _planted(spark, n_companies=300):
    """A made-up training table: positives have high revenue growth, everything else is noise."""
    rng = random.Random(11)
    rows = []
    for c in range(n_companies):
        positive_year = rng.choice([None, None, None, 2017, 2019, 2022, 2023])
        for year in range(2015, 2025):
            label = 1 if positive_year == year else 0
            signal = rng.gauss(80.0 if label else 0.0, 15.0)
            noise = [rng.gauss(0, 1) for _ in range(15)]
            nace = rng.choice(["62.010", "62.01", None, "70.220"])
            rows.append((f"{c:09d}", f"company {c}", label, year, *noise[:8], signal, *noise[8:], nace))
    return training.load_training_table(spark.createDataFrame(rows, training.TRAINING_SCHEMA), report=False)


def test_forest_ranks_planted_signal_first(spark):
    table = _planted(spark)
    train, test = models.split(table)
    fitted = models.fit(train, models.FOREST)
    scores = models.test_scores(fitted, test)
    auc = evaluation.roc_auc(scores, models.LABEL, "probability").first()["roc_auc"]
    assert auc > 0.9
    top = fitted.importances(20).orderBy("rank").first()
    assert top.feature == "revenue_yoy"
    leads = models.leads(fitted, test, 50).collect()
    assert len(leads) == 50
    assert all(a.probability >= b.probability for a, b in zip(leads, leads[1:]))


def test_gain_ends_after_idle_rounds_in_a_row():
    assert models.idle_end([5, 4, 4, 4, 3, 3, 3], 3) is None
    assert models.idle_end([5, 4, 4, 4.5, 4, 3], 3) == 5


def test_balanced_boosting_stops_without_gain(spark, monkeypatch):
    """Labels made up at random can't be learned, so more rounds only fit noise; small tables get all rounds."""
    from dataclasses import replace

    noise = (F.xxhash64("orgnr", "year") % 5 == 0).cast("int")
    train, _ = models.split(_planted(spark, 100).withColumn(models.LABEL, noise))
    settings = replace(models.BALANCED_BOOSTED, rounds=64, learning_rate=0.3, patience=2)
    monkeypatch.setattr(models, "EARLY_STOP_ROWS", 500)
    assert models.fit(train, settings).model.getNumTrees < 64
    monkeypatch.setattr(models, "EARLY_STOP_ROWS", 600)
    assert models.fit(train, replace(settings, rounds=8)).model.getNumTrees == 8


def test_indicators_fit_on_train_only(spark):
    table = _planted(spark, 40)
    cats = {r.nace for r in training.nace_categories(table).collect()}
    assert cats <= {"62.010", "62.01", "70.220"}


def test_training_set_invariants(spark, sf_mid):
    table = preparation.training_set_query(spark, sf_mid).cache()
    assert table.count() == table.select("orgnr", "year").distinct().count()
    per_company = table.groupBy("orgnr").agg(F.sum("label").alias("p"))
    assert per_company.where(F.col("p") > 1).count() == 0
    numeric = [c for c, t in table.dtypes if t in ("double", "bigint")]
    for row in table.select(*numeric).collect():
        assert all(v is not None and math.isfinite(v) for v in row)
    assert table.where(F.col("label") == 1).count() > 0


def test_random_search_mechanics(spark):
    from dataclasses import replace

    from dealrank.operators import search

    assert search.grid_size() == 486
    assert search.settings_at(0) == {
        "rounds": 600, "learning_rate": 0.03, "max_depth": 6, "row_sample": 0.8, "feature_sample": 0.6,
        "weight_multiplier": 1,
    }
    train, _ = models.split(_planted(spark, 60))
    # Shallow settings keep this test of the search loop fast; the grid settings are checked above.
    small = [replace(models.BOOSTED, rounds=3, max_depth=2, learning_rate=lr) for lr in (0.1, 0.3)]
    report, best = search.random_search(train, positions=(0, 1), parallelism=2, candidates=small)
    rows = report.orderBy("draw").collect()
    assert [r.draw for r in rows] == [0, 1] and sum(r.is_best for r in rows) == 1
    assert all(len(r.fold_scores) == 3 and 0.0 <= r.mean_score <= 1.0 for r in rows)
    assert best in small


def test_saved_model_scores_like_the_fitted_one(spark):
    import tempfile
    from dataclasses import replace

    table = _planted(spark, 40)
    train, test = models.split(table)
    settings = replace(models.FOREST, rounds=5)
    fitted = models.fit(train, settings)
    path = tempfile.mkdtemp(prefix="model-")
    models.save_model(fitted, path)
    assert models.path_exists(spark, f"{path}/model/data/_SUCCESS")
    loaded = models.load_model(settings, path)
    a = sorted((r.orgnr, r.year, round(r.probability, 12)) for r in models.test_scores(fitted, test).collect())
    b = sorted((r.orgnr, r.year, round(r.probability, 12)) for r in models.test_scores(loaded, test).collect())
    assert a == b and loaded.names == fitted.names


def test_stratified_folds_are_balanced_and_stable(spark, sf_mid):
    from dealrank.plans import modeling

    train, _ = models.split(modeling.training_table(spark, sf_mid))
    folds = training.stratified_folds(train).cache()
    sizes = {}
    for r in folds.groupBy("deal_next_year", "fold").count().collect():
        sizes.setdefault(r.deal_next_year, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 3 for v in sizes.values() if sum(v) >= 3)
    again = training.stratified_folds(train.repartition(7), n_buckets=7)
    a = sorted(tuple(r) for r in folds.collect())
    b = sorted(tuple(r) for r in again.collect())
    assert a == b and len(a) == train.count()

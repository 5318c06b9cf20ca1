"""Jobs over a company-year training table: model inputs, evaluation of a fixed score, models and leads.

Each job takes a session and the folder holding ``deal_training.parquet``
(or, for ``raw_to_forest_leads``, the raw tables) and returns a DataFrame.
Lead lists are also written, replacing earlier ones, below the session's work
folder.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealrank.functions.numeric import ranking_score
from dealrank.operators import evaluation, models, monitoring, outreach, search, training
from dealrank.session import output_path, run_path
from dealrank.sources.tables import (
    BOARD_CHANGES,
    DEAL_TRAINING,
    REGISTRY,
    new_version,
    publish,
    read_table,
    replace_table,
    write_and_reload,
    write_small_csv,
)

log = logging.getLogger("dealrank")

LABEL = "deal_next_year"
CAPACITY = 500
THRESHOLD = 50.0


def training_table(spark: SparkSession, data_dir: str, report: bool = False) -> DataFrame:
    return training.load_training_table(read_table(spark, data_dir, DEAL_TRAINING), report=report)


def load_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table, one row per company-year, with non-finite numbers as NULL."""
    return training_table(spark, data_dir, report=True)


def finite_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.finite_features(training_table(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.time_split(training_table(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    table = training_table(spark, data_dir)
    training.warn_if_no_test_positives(table)
    return training.class_balance(table)


def nace_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.nace_categories(training_table(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.class_weights(training_table(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = models.split(training_table(spark, data_dir))
    return training.stratified_folds(train)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature has moved away from the training years in every test year."""
    return monitoring.feature_drift(training_table(spark, data_dir))


# --- evaluation of a fixed ranking score -----------------------------------------------------


def scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test company-years with label and a fixed score: revenue growth rounded to a whole number."""
    _, test = models.split(training_table(spark, data_dir))
    return test.select(
        "orgnr", "company_name", "year", F.col(LABEL).alias("label"), ranking_score("revenue_yoy").alias("score")
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(scored_test_rows(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pr_curve(scored_test_rows(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pr_auc(scored_test_rows(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.average_precision(scored_test_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(scored_test_rows(spark, data_dir), threshold=THRESHOLD)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(scored_test_rows(spark, data_dir), threshold=THRESHOLD)


def capacity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.capacity_metrics(scored_test_rows(spark, data_dir), k=CAPACITY)


def top_k_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.top_k_leads(scored_test_rows(spark, data_dir), k=CAPACITY)


def distinct_company_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.distinct_company_leads(scored_test_rows(spark, data_dir), k=CAPACITY)


# --- models ----------------------------------------------------------------------------------


def _fitted(table: DataFrame, settings: models.TreeSettings) -> tuple[DataFrame, DataFrame, models.FittedModel]:
    """Train/test split and the model fitted on train."""
    train, test = models.split(table)
    return train, test, models.fit(train, settings)


def _write_leads(lead_list: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write the lead list as Parquet and as one CSV, replacing an earlier one; return the Parquet table.

    ``out`` names the list, ``leads/<name>`` in the work folder by default.
    Its latest version holds the folders ``table`` and ``csv``.
    """
    spark = lead_list.sparkSession
    path = out or output_path(spark, "leads", name)
    folder = new_version(path)
    table = write_and_reload(lead_list, f"{folder}/table")
    write_small_csv(table.orderBy("rank"), f"{folder}/csv")
    publish(spark, path, folder)
    return table


def rank_leads(
    table: DataFrame, settings: models.TreeSettings, name: str, k: int = CAPACITY, out: str | None = None
) -> DataFrame:
    """Fit on train, warn without test positives, write and return the K best test rows."""
    training.warn_if_no_test_positives(table)
    _, test, fitted = _fitted(table, settings)
    return _write_leads(models.leads(fitted, test, k), name, out)


def forest_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_leads(training_table(spark, data_dir), models.FOREST, "forest")


def boosted_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_leads(training_table(spark, data_dir), models.BOOSTED, "boosted")


def balanced_boosted_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_leads(training_table(spark, data_dir), models.BALANCED_BOOSTED, "balanced_boosted")


def raw_to_forest_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from the raw tables: write the training table, fit the forest, write 500 leads."""
    from dealrank.plans.preparation import build_training_set

    written = build_training_set(spark, data_dir)
    table = training.load_training_table(written, label="label")
    return rank_leads(table, models.FOREST, "raw_forest")


def latest_year_leads(table: DataFrame, settings: models.TreeSettings = models.FOREST, k: int = CAPACITY) -> DataFrame:
    """The K companies most likely to have a deal after the latest year of ``table``.

    The model is fitted on all earlier years.  Companies already known to have
    a deal in the following year are no leads.
    """
    latest = table.agg(F.max("year")).first()[0]
    if latest is None:
        raise ValueError("the training table has no rows: no year to find leads for")
    train, current = models.split(table, latest)
    return models.leads(models.fit(train, settings), current.where(F.col(LABEL) == 0), k)


def outreach_dossiers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The 500 likeliest deal companies of the latest year, with registry details and board contacts.

    Built from the raw tables and written as the new content of ``out``
    (``outreach_dossiers`` in the work folder by default).
    """
    from dealrank.plans.preparation import build_training_set

    table = training.load_training_table(build_training_set(spark, data_dir), label="label")
    leads = write_and_reload(latest_year_leads(table), run_path(spark, "latest_leads"))
    found = outreach.dossiers(leads, read_table(spark, data_dir, REGISTRY), read_table(spark, data_dir, BOARD_CHANGES))
    return replace_table(found, out or output_path(spark, "outreach_dossiers"))


def _test_scores(spark: SparkSession, data_dir: str, settings: models.TreeSettings) -> DataFrame:
    _, test, fitted = _fitted(training_table(spark, data_dir), settings)
    return models.test_scores(fitted, test)


def forest_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_scores(spark, data_dir, models.FOREST)


def boosted_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_scores(spark, data_dir, models.BOOSTED)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fitted(training_table(spark, data_dir), models.FOREST)[2].importances(20)


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fitted(training_table(spark, data_dir), models.BOOSTED)[2].importances(20)


def report(
    table: DataFrame, settings: models.TreeSettings, k: int = CAPACITY
) -> DataFrame:
    """Test metrics of a model fitted on train, with a warning when test has no positives."""
    training.warn_if_no_test_positives(table)
    train, test, fitted = _fitted(table, settings)
    scores = models.checkpointed(models.test_scores(fitted, test))
    return models.model_report(train, scores, k)


def forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(training_table(spark, data_dir), models.FOREST)


def boosted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(training_table(spark, data_dir), models.BOOSTED)


def balanced_boosted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(training_table(spark, data_dir), models.BALANCED_BOOSTED)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every test year, how an outreach list from a forest of all earlier years would have done."""
    return monitoring.yearly_backtest(training_table(spark, data_dir), models.FOREST, k=CAPACITY)


def searched(table: DataFrame) -> tuple[DataFrame, models.TreeSettings]:
    """The random-search report over the training years of ``table`` and the winning settings."""
    spark = table.sparkSession
    report = search.random_search(models.split(table)[0])[0]
    report = write_and_reload(report, output_path(spark, "tuned_search", uuid.uuid4().hex))
    best_draw = report.where(F.col("is_best")).select("draw").first()["draw"]
    return report, search.candidate_settings()[best_draw]


def tuned_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return searched(training_table(spark, data_dir))[0]


def _tuned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, models.FittedModel]:
    table = training_table(spark, data_dir)
    _, best = searched(table)
    return _fitted(table, best)


def tuned_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test, fitted = _tuned(spark, data_dir)
    return _write_leads(models.leads(fitted, test, CAPACITY), "tuned")


def tuned_report(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, fitted = _tuned(spark, data_dir)
    scores = models.checkpointed(models.test_scores(fitted, test))
    return models.model_report(train, scores, CAPACITY)


def lead_overlap(spark: SparkSession, data_dir: str, k: int = CAPACITY) -> DataFrame:
    """How far the forest and boosted lead lists agree: rows of each, company-years and companies in both.

    Both lists are built as in ``forest_leads`` and ``boosted_leads``; the comparison is one join of two K-row tables.
    """
    table = training_table(spark, data_dir)
    forest = rank_leads(table, models.FOREST, "forest", k).select("orgnr", "year")
    boosted = rank_leads(table, models.BOOSTED, "boosted", k).select("orgnr", "year")
    return evaluation.list_overlap(forest, boosted, "forest", "boosted")

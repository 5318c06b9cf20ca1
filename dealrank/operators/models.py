"""Rare-event tree models on a company-year training table, and the scored outputs built from them.

Feature matrix: the sixteen numeric features made finite (NULL, NaN and
+/-infinity as 0) plus one 0/1 indicator per industry code seen in the
training years.  The indicators come from ``StringIndexer`` (text order, an
extra bucket for NULL and unseen codes) and ``OneHotEncoder`` dropping that
extra bucket, so NULL and test-only codes encode as all zeros.

Class imbalance is handled with a weight column:

* ``balanced``: each class weighs ``n / (2 * class rows)`` (train counts);
* ``positive``: positives weigh ``negatives / max(1, positives)``, negatives 1.

Three presets mirror the model families: a random forest, boosted trees with a
positive-class weight and row/feature sampling, and class-balanced boosted
trees, which stop early on large tables (``rounds_with_gain``).  Fitting is
MLlib's distributed tree learning over a checkpointed feature table; scoring
is ``transform``; all outputs are DataFrames.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealrank.functions.numeric import finite_or_zero
from dealrank.operators import evaluation
from dealrank.operators.training import FEATURES, SEED, SPLIT_YEAR, class_weights
from dealrank.session import output_path
from dealrank.sources.tables import write_and_reload

log = logging.getLogger("dealrank")

LABEL = "deal_next_year"

# Boosting with a ``patience`` may stop early above this many training rows; smaller tables get all rounds.
EARLY_STOP_ROWS = 10_000


@dataclass(frozen=True)
class TreeSettings:
    """Settings of one tree model; ``kind`` is forest or boosted, ``weighting`` balanced or positive.

    Boosting on a large table stops once ``patience`` rounds bring no gain; with 0 it runs all rounds.
    """

    kind: str
    weighting: str
    rounds: int = 400
    learning_rate: float = 0.05
    max_depth: int = 6
    row_sample: float = 1.0
    feature_sample: float = 1.0
    weight_multiplier: float = 1.0
    min_rows_per_leaf: int = 1
    max_bins: int = 32
    patience: int = 0
    seed: int = SEED
    extra: dict = field(default_factory=dict)


FOREST = TreeSettings(kind="forest", weighting="balanced", rounds=150, max_depth=10, min_rows_per_leaf=5)
BOOSTED = TreeSettings(kind="boosted", weighting="positive", rounds=400, learning_rate=0.05, max_depth=6,
                       row_sample=0.8, feature_sample=0.8)
BALANCED_BOOSTED = TreeSettings(kind="boosted", weighting="balanced", rounds=400, learning_rate=0.05, max_depth=6,
                                max_bins=255, patience=10)


def _finite(table: DataFrame) -> DataFrame:
    return table.withColumns({f: finite_or_zero(f) for f in FEATURES})


def feature_encoder() -> Pipeline:
    """Industry indicators fitted on the data it is fitted on (train only), then the assembled vector."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="nace", outputCol="_nace_idx", stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_nace_idx"], outputCols=["_nace_vec"], dropLast=True),
            VectorAssembler(inputCols=[*FEATURES, "_nace_vec"], outputCol="features"),
        ]
    )


def feature_names(encoder: PipelineModel) -> list[str]:
    """Names of the vector slots: the numeric features, then ``nace_<code>`` in text order."""
    return [*FEATURES, *[f"nace_{code}" for code in encoder.stages[0].labels]]


def _weights(train: DataFrame, weighting: str, multiplier: float = 1.0) -> tuple[float, float]:
    """(negative weight, positive weight) from the train counts (a one-row aggregate)."""
    w = class_weights(train, LABEL).first()
    if not w["n_train"]:
        raise ValueError("no training rows: nothing to fit (check the split year and the input table)")
    if weighting == "balanced":
        return float(w["weight_negative"] or 0.0), float(w["weight_positive"] or 0.0)
    return 1.0, float(w["scale_pos_weight"]) * multiplier


def with_weight(df: DataFrame, negative: float, positive: float, out: str = "_w") -> DataFrame:
    return df.withColumn(out, F.when(F.col(LABEL) == 1, F.lit(positive)).otherwise(F.lit(negative)))


def estimator(s: TreeSettings, weight_col: str = "_w"):
    """The MLlib estimator for a settings object."""
    if s.kind == "forest":
        return RandomForestClassifier(
            featuresCol="features", labelCol=LABEL, weightCol=weight_col, numTrees=s.rounds, maxDepth=s.max_depth,
            minInstancesPerNode=s.min_rows_per_leaf, maxBins=s.max_bins, seed=s.seed,
            featureSubsetStrategy="sqrt", subsamplingRate=1.0, bootstrap=True,
        )
    kwargs = dict(
        featuresCol="features", labelCol=LABEL, weightCol=weight_col, lossType="logistic", maxIter=s.rounds,
        stepSize=s.learning_rate, maxDepth=s.max_depth, subsamplingRate=s.row_sample, maxBins=s.max_bins,
        seed=s.seed, minInstancesPerNode=s.min_rows_per_leaf,
    )
    if s.feature_sample < 1.0:
        kwargs["featureSubsetStrategy"] = str(s.feature_sample)
    return GBTClassifier(**kwargs)


@dataclass
class FittedModel:
    settings: TreeSettings
    encoder: PipelineModel
    model: object
    names: list[str]

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows plus ``probability`` (positive class) and ``predicted`` (probability >= 0.5)."""
        encoded = self.encoder.transform(_finite(rows))
        scored = self.model.transform(encoded)
        p = vector_to_array("probability").getItem(1)
        out = scored.withColumn("_p", p)
        return out.select(
            *rows.columns,
            F.col("_p").alias("probability"),
            (F.col("_p") >= 0.5).cast("int").alias("predicted"),
        )

    def importances(self, top: int = 20) -> DataFrame:
        """The ``top`` features of highest impurity importance (ties by name), rank 1..top."""
        values = self.model.featureImportances.toArray().tolist()
        spark = SparkSession.getActiveSession()
        schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
        df = spark.createDataFrame([(n, float(v)) for n, v in zip(self.names, values)], schema)
        return evaluation.top_k(df, "importance", top, ("feature",), ("feature", "importance"))


def save_model(fitted: FittedModel, path: str) -> None:
    """Save the encoder and the tree model below ``path`` (replacing); the model is written last."""
    fitted.encoder.write().overwrite().save(f"{path}/encoder")
    fitted.model.write().overwrite().save(f"{path}/model")


def load_model(settings: TreeSettings, path: str) -> FittedModel:
    """Load a model saved by ``save_model`` for ``settings``."""
    encoder = PipelineModel.load(f"{path}/encoder")
    kind = RandomForestClassificationModel if settings.kind == "forest" else GBTClassificationModel
    return FittedModel(settings, encoder, kind.load(f"{path}/model"), feature_names(encoder))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the session's shared work folder and continue from the written files.

    This cuts the lineage before a fit (a lost executor costs a re-read, not
    a recomputation of the feature plan), and unlike an RDD checkpoint the
    plan runs only once.
    """
    return write_and_reload(df, output_path(df.sparkSession, "checkpoints", uuid.uuid4().hex))


def idle_end(losses: list[float], patience: int) -> int | None:
    """The round at which ``patience`` rounds in a row have come without a loss below all earlier ones, if any."""
    best, idle = float("inf"), 0
    for n, loss in enumerate(losses, 1):
        best, idle = (loss, 0) if loss < best else (best, idle + 1)
        if idle == patience:
            return n
    return None


def rounds_with_gain(data: DataFrame, s: TreeSettings) -> int:
    """The boosting rounds after which ``s.patience`` rounds have brought no gain on a held-out 10% of ``data``.

    MLlib's own early stop ends at the first round without gain, and a fitted
    model can't be boosted further.  So short trials come first, and the next
    longer one only follows while there is gain.
    """
    held_out = F.pmod(F.xxhash64(F.lit(s.seed), "orgnr", "year"), F.lit(10)) == 0
    for part in (16, 4):
        trial = estimator(replace(s, rounds=max(1, s.rounds // part))).fit(data.where(~held_out))
        found = idle_end(trial.evaluateEachIteration(data.where(held_out)), s.patience)
        if found:
            log.info("boosting stops after %d of %d rounds", found, s.rounds)
            return found
    return s.rounds


def fit(train: DataFrame, s: TreeSettings) -> FittedModel:
    """Fit encoder and model on all of ``train`` (rows of the loaded training table)."""
    encoder = feature_encoder().fit(train)
    negative, positive = _weights(train, s.weighting, s.weight_multiplier)
    prepared = with_weight(encoder.transform(_finite(train)), negative, positive).select(
        "orgnr", "year", LABEL, "features", "_w"
    )
    data = checkpointed(prepared)
    early_stop = s.patience and data.count() > EARLY_STOP_ROWS
    rounds = rounds_with_gain(data, s) if early_stop else s.rounds
    model = estimator(replace(s, rounds=rounds)).fit(data)
    return FittedModel(s, encoder, model, feature_names(encoder))


def split(table: DataFrame, split_year: int = SPLIT_YEAR) -> tuple[DataFrame, DataFrame]:
    return table.where(F.col("year") < split_year), table.where(F.col("year") >= split_year)


def test_scores(model: FittedModel, test: DataFrame) -> DataFrame:
    """One row per test row: orgnr, year, label, probability, predicted."""
    return model.score(test).select("orgnr", "year", LABEL, "probability", "predicted")


def leads(model: FittedModel, test: DataFrame, k: int = 500) -> DataFrame:
    """The min(K, n) test rows of highest probability, ties by orgnr then year, rank 1..K."""
    scored = model.score(test)
    return evaluation.top_k(scored, "probability", k, ("orgnr", "year"), ("orgnr", "company_name", "year", "probability"))


def model_report(train: DataFrame, test_scored: DataFrame, k: int = 500) -> DataFrame:
    """One row: train/test counts, ROC/PR areas, confusion at 0.5 and capacity-K results on test."""
    counts = train.agg(
        F.count(F.lit(1)).cast("long").alias("n_train"),
        F.count(F.when(F.col(LABEL) == 1, 1)).cast("long").alias("n_train_positive"),
    )
    both_classes = (F.col("n_positive") > 0) & (F.col("n_rows") > F.col("n_positive"))
    ranking = evaluation.ranking_metrics(test_scored, LABEL, "probability").select(
        F.col("n_rows").alias("n_test"), F.col("n_positive").alias("n_test_positive"),
        "roc_auc", F.when(both_classes, F.col("pr_auc")).alias("pr_auc"), "average_precision",
    )
    conf = evaluation._confusion_counts(test_scored, LABEL, F.col("probability") >= 0.5).select(
        *[F.col(c).cast("long").alias(c) for c in ("tn", "fp", "fn", "tp")]
    )
    cap = evaluation.capacity_report(test_scored, LABEL, "probability", k)
    cols = [*counts.columns, *ranking.columns, *conf.columns, *cap.columns]
    return evaluation_one_row(counts, ranking, conf, cap).select(*cols)


def evaluation_one_row(*frames: DataFrame) -> DataFrame:
    """Put one-row frames side by side (tagged union, then one max per column; no cross join)."""
    tagged = [f.select(*[F.col(c) for c in f.columns]) for f in frames]
    stacked = tagged[0]
    for f in tagged[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for f in frames for c in f.columns])

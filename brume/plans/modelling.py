"""Training and evaluation jobs for the fog classifiers.

The labelled complete evening rows are computed and split once for the reports as they
are, and each classifier is fitted once when a job first needs it. All are stored, so later
jobs and sessions with the same state folder load them; new reports lead to new models.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume import schemas as S
from brume.ml import dataset as D
from brume.ml import metrics as M
from brume.ml import train as TR
from brume.ml.monthly import retrain_monthly
from brume.plans import pipeline as P
from brume.plans.files import work_dir
from brume.session import job_dir, shared_dir
from brume.sources import store as ST
from brume.sources import tables
from brume.sources.steps import Steps


_MODELS: dict[str, PipelineModel] = {}


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled complete evenings with the 24 features, before any split."""
    return D.model_rows(P.training_table(spark, data_dir))


def _run(spark: SparkSession, data_dir: str) -> Steps:
    """What is stored for a data folder's reports as they are now."""
    shared_dir(spark)
    return Steps(spark, work_dir(spark, data_dir, "models", tables.table_version(spark, data_dir, "raw_reports")))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled complete rows with their split side, stored once; no model is fitted for them."""
    return _run(spark, data_dir).table("rows", lambda: D.stratified_split(training_rows(spark, data_dir).checkpoint()))


def fitted_model(spark: SparkSession, data_dir: str, name: str) -> PipelineModel:
    """One classifier with its scaler, fitted and saved unless an earlier job or session has done so."""
    run = _run(spark, data_dir)

    def fit() -> str:
        path = posixpath.join(run.root, name, uuid.uuid4().hex)
        TR.save_model(TR.fit_models(split_rows(spark, data_dir), [name]).models[name], path)
        return path

    path = run.value(name, fit)
    key = f"{spark.sparkContext.applicationId} {path}"
    if key not in _MODELS:
        _MODELS[key] = TR.load_model(path)
    return _MODELS[key]


def fitted_models(spark: SparkSession, data_dir: str) -> dict[str, PipelineModel]:
    """Both classifiers by name."""
    return {name: fitted_model(spark, data_dir, name) for name in TR.MODEL_NAMES}


def _metrics_row(spark: SparkSession, data_dir: str, kinds: list[str]) -> DataFrame:
    test = F.count_if(F.col(D.SIDE) == "test")
    n = F.count(F.lit(1))
    counts = split_rows(spark, data_dir).agg(n.alias("n_rows"), (n - test).alias("n_train"), test.alias("n_test"))
    metrics = M.binary_metrics(_scored_test_rows(spark, data_dir, kinds))
    return metrics.crossJoin(counts).select(
        "model", "n_rows", "n_train", "n_test", "accuracy", "precision", "recall", "auc"
    )


def train_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of the logistic-regression classifier."""
    return _metrics_row(spark, data_dir, [TR.LOGISTIC])


def train_random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of the random-forest classifier."""
    return _metrics_row(spark, data_dir, [TR.RANDOM_FOREST])


def compare_fog_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both classifiers' held-out metrics on the same rows and split."""
    return _metrics_row(spark, data_dir, TR.MODEL_NAMES)


def _scored(spark: SparkSession, data_dir: str, rows: DataFrame, kinds: list[str] = TR.MODEL_NAMES) -> DataFrame:
    parts = []
    for name in kinds:
        scored = TR.class_one_probability(fitted_model(spark, data_dir, name), rows)
        parts.append(scored.withColumn("model", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _scored_test_rows(spark: SparkSession, data_dir: str, kinds: list[str]) -> DataFrame:
    test = split_rows(spark, data_dir).filter(F.col(D.SIDE) == "test")
    return _scored(spark, data_dir, test, kinds).select(
        "model", "local_date", "station_id", "label", "probability", "predicted"
    )


def predict_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and predicted label of each model on each test row."""
    return _scored_test_rows(spark, data_dir, TR.MODEL_NAMES)


def score_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled complete evening scored by both models, with its split side, stored as
    the scored history table."""
    scored = _scored(spark, data_dir, split_rows(spark, data_dir)).select(
        "model", "local_date", "station_id", "label", "probability", F.col(D.SIDE).alias("side")
    )
    history = ST.VersionedTable(spark, work_dir(spark, data_dir, "scored_history"))
    history.write(scored, sort_by=["model", *S.TRAINING_KEYS])
    return history.read()


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and AUC per model from the scored test rows."""
    return M.binary_metrics(predict_test_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows by actual and predicted class per model."""
    return M.confusion_matrix(predict_test_rows(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages, per model."""
    return M.classification_report(predict_test_rows(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of each model over its test rows."""
    return M.roc_curve(predict_test_rows(spark, data_dir))


def model_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed fog share against mean probability in ten bins, per model."""
    return M.calibration_bins(predict_test_rows(spark, data_dir), TR.MODEL_NAMES)


def next_evening_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fog probability of each station's next evening, from its latest complete evening.

    A logistic model learns from all evenings whose next day has a label: the features of
    an evening and whether it was foggy, against whether the next was. Without both
    outcomes among them the probability is NULL.
    """
    shared_dir(spark)
    features = [*S.MODEL_FEATURES, "foggy_today"]
    training = P.training_table(spark, data_dir).dropna(subset=S.TRAINING_COLUMNS)
    evenings = training.select(
        *S.TRAINING_KEYS,
        *[expr.alias(name) for name, expr in D.feature_columns().items()],
        F.col(S.LABEL_COLUMN).cast("double").alias("foggy_today"),
    ).checkpoint()
    next_labels = P.evening_labels(spark, data_dir).filter(F.col(S.LABEL_COLUMN).isNotNull()).select(
        F.date_sub("local_date", 1).alias("local_date"), "station_id", F.col(S.LABEL_COLUMN).cast("int").alias(D.LABEL)
    )
    pairs = evenings.join(next_labels, S.TRAINING_KEYS).checkpoint()
    latest = evenings.groupBy("station_id").agg(F.max_by(F.struct("local_date", *features), "local_date").alias("e"))
    latest = latest.select("station_id", "e.*")
    if pairs.select(D.LABEL).distinct().count() == 2:
        scored = TR.class_one_probability(TR.fit_logistic(pairs, features), latest)
    else:
        scored = latest.withColumn(TR.PROBABILITY, F.lit(None).cast("double"))
    return scored.select(
        "station_id",
        F.col("local_date").alias("based_on"),
        F.date_add("local_date", 1).alias("forecast_date"),
        F.col(TR.PROBABILITY).alias("probability_of_fog"),
    )


def metrics_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and AUC per model and station."""
    return M.metrics_by_station(predict_test_rows(spark, data_dir))


def split_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled complete evening with its label and split side."""
    return split_rows(spark, data_dir).select(
        "local_date", "station_id", F.col("label").cast("int").alias("label"), F.col(D.SIDE).alias("split")
    )


def feature_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each model feature."""
    return D.scaler_stats(split_rows(spark, data_dir))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the evening label."""
    return D.feature_label_correlation(split_rows(spark, data_dir))


_COEFFICIENTS = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of logistic regression fitted on all labelled complete rows
    (standardized features), with the intercept at position 0."""
    lr = TR.fit_logistic(split_rows(spark, data_dir))
    return spark.createDataFrame(TR.coefficients(lr), _COEFFICIENTS)


def top_logistic_coefficients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` features with the largest absolute coefficient, signs kept."""
    coefs = logistic_coefficients(spark, data_dir).filter(F.col("feature") != "intercept")
    top = coefs.orderBy(F.abs("coefficient").desc(), F.col("feature")).limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.abs("coefficient").desc(), F.col("feature")))
        .cast("int")
        .alias("rank"),
        "feature",
        "coefficient",
    )
    return ranked


_IMPORTANCES = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
    ]
)


def forest_importances(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` features with the largest impurity-based importance in the forest."""
    model = fitted_model(spark, data_dir, TR.RANDOM_FOREST)
    ranked = sorted(TR.importances(model), key=lambda fv: (-fv[1], fv[0]))[:k]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(ranked)], _IMPORTANCES)


def models_dir(spark: SparkSession) -> str:
    return job_dir(spark, "models")


def save_and_reload_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each fitted scaler-and-classifier pipeline, load it back and check that
    the reloaded model scores the test rows exactly as the fitted one.

    One row per model: where it was stored, how many test rows were scored and
    the largest absolute probability difference (0 when the round trip is exact).
    """
    models = fitted_models(spark, data_dir)
    test = split_rows(spark, data_dir).filter(F.col(D.SIDE) == "test")
    base = posixpath.join(models_dir(spark), spark.sparkContext.applicationId)
    out = []
    for name in TR.MODEL_NAMES:
        path = posixpath.join(base, name)
        TR.save_model(models[name], path)
        reloaded = TR.load_model(path)
        a = TR.class_one_probability(models[name], test).select(
            "local_date", "station_id", F.col("probability").alias("a")
        )
        b = TR.class_one_probability(reloaded, test).select(
            "local_date", "station_id", F.col("probability").alias("b")
        )
        diff = a.join(b, ["local_date", "station_id"]).agg(
            F.count(F.lit(1)).alias("scored"), F.max(F.abs(F.col("a") - F.col("b"))).alias("max_abs_diff")
        )
        out.append(diff.select(F.lit(name).alias("model"), F.lit(path).alias("path"), "scored", "max_abs_diff"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def monthly_model_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both classifiers as they would have run in service: retrained for every month on all
    earlier evenings of all stations and tested on that month."""
    return retrain_monthly(split_rows(spark, data_dir), work_dir(spark, data_dir, "monthly_models"))

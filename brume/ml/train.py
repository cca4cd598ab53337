"""Fitting, scoring and storing the fog classifiers.

Each fitted model holds its scaler: assemble the 24 features in fixed order, standardize
them (mean 0, population standard deviation 1, a constant feature becomes 0), then
classify. The scaler is fitted on all labelled complete rows, test rows included; the
classifier on the training side of the split. Logistic regression is MLlib's model, fitted
by Newton's method; the forest (:mod:`brume.ml.forest`) stays a table, since MLlib keeps
every node on the driver.
"""

from __future__ import annotations

import json
import math
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import ElementwiseProduct, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume import schemas as S
from brume.ml.dataset import LABEL, SIDE
from brume.ml.forest import fit_forest, forest_probability
from brume.sources.store import read_text, write_text

LOGISTIC = "logistic"
RANDOM_FOREST = "random_forest"
MODEL_NAMES = [LOGISTIC, RANDOM_FOREST]

RAW_VECTOR = "_raw_features"
CENTERED = "_centered_features"
SCALED = "scaled_features"
PROBABILITY = "probability"


def fit_scaler(rows: DataFrame, features: list[str] = S.MODEL_FEATURES) -> PipelineModel:
    """Assembler and standardizer of ``features`` fitted on ``rows``.

    MLlib's scaler divides by the sample deviation; multiplying by sqrt(n/(n-1))
    turns that into the population deviation.
    """
    assembler = VectorAssembler(inputCols=features, outputCol=RAW_VECTOR)
    scaler = StandardScaler(inputCol=RAW_VECTOR, outputCol=CENTERED, withMean=True, withStd=True)
    fitted = Pipeline(stages=[assembler, scaler]).fit(rows)
    n = rows.count()
    factor = math.sqrt(n / (n - 1)) if n > 1 else 1.0
    widen = ElementwiseProduct(
        scalingVec=Vectors.dense([factor] * len(features)), inputCol=CENTERED, outputCol=SCALED
    )
    return PipelineModel(stages=fitted.stages + [widen])


def logistic_estimator(n_train: int, c: float = 1.0, max_iter: int = 500) -> LogisticRegression:
    """L2-penalised logistic regression with an unpenalised intercept, as MLlib describes it.

    MLlib minimises mean log-loss + regParam/2 |w|^2; dividing the C-weighted
    objective (C * sum log-loss + |w|^2 / 2) by C n gives regParam = 1 / (C n).
    """
    return LogisticRegression(
        featuresCol=SCALED,
        labelCol=LABEL,
        regParam=1.0 / (c * max(n_train, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-10,
    )


def fit_penalised(train: DataFrame, n_train: int) -> LogisticRegressionModel:
    """The optimum of :func:`logistic_estimator` on ``train``, in about ten passes over the rows.

    Lagged, averaged and current readings are nearly collinear, so MLlib's solver takes hundreds of
    passes, each a job of its own. Newton's method takes few: tasks add up slope and curvature,
    some hundred numbers each, and the driver solves for the next coefficients.
    """
    estimator = logistic_estimator(n_train)
    rows = train.select(vector_to_array(SCALED).alias("x"), F.col(LABEL).cast("double").alias("y")).persist()
    try:
        labels, size = rows.agg(F.count_distinct("y"), F.max(F.size("x"))).first()
        if labels < 2:
            return estimator.fit(train)
        penalty = np.append(np.full(size, estimator.getRegParam()), 0.0)
        now, step, least = np.zeros(size + 1), np.zeros(size + 1), math.inf
        for _ in range(estimator.getMaxIter()):
            loss, slope, curvature = _logistic_sums(rows, now + step)
            loss += penalty @ (now + step) ** 2 / 2
            if loss > least + 1e-12 * abs(least):
                step = step / 2
                continue
            now, least = now + step, loss
            step = -np.linalg.solve(curvature + np.diag(penalty), slope + penalty * now)
            if np.abs(step).max() < 1e-8:
                break
    finally:
        rows.unpersist()
    *weights, intercept = (now + step).tolist()
    vector = _py2java(train.sparkSession.sparkContext, Vectors.dense(weights))
    fitted = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", f"logistic_{uuid.uuid4().hex}", vector, intercept
    )
    return LogisticRegressionModel(fitted).setFeaturesCol(SCALED)


def _logistic_sums(rows: DataFrame, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean log-loss of the coefficients ``at`` (intercept last), its slope and its curvature."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(at) + 1, len(at) + 1))
        for batch in batches:
            y = batch.column("y").to_numpy()
            x = batch.column("x").flatten().to_numpy().reshape(len(y), -1)
            x = np.column_stack([x, np.ones(len(y))])
            margin = x @ at
            p = np.exp(-np.logaddexp(0, -margin))
            total[0, 0] += (np.logaddexp(0, margin) - y * margin).sum()
            total[0, 1:] += (p - y) @ x
            total[1:, 0] += len(y)
            total[1:, 1:] += (x * (p * (1 - p))[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = [np.frombuffer(r["sums"]).reshape(len(at) + 1, -1) for r in rows.mapInArrow(add, "sums binary").collect()]
    total = np.sum(parts, axis=0)
    n = total[1, 0]
    return total[0, 0] / n, total[0, 1:] / n, total[1:, 1:] / n


@dataclass
class ForestModel:
    """A forest's trees, the ranges its features are cut into, and its scaler."""

    scaler: PipelineModel
    trees: DataFrame
    cuts: list[list[float]]


def fit_classifier(kind: str, scaler: PipelineModel, train: DataFrame, n_train: int, trees: int = 100) -> PipelineModel | ForestModel:
    """One classifier fitted on ``train``, rows that ``scaler`` has transformed."""
    if kind == LOGISTIC:
        return PipelineModel(stages=[*scaler.stages, fit_penalised(in_fixed_order(train), n_train)])
    values = train.withColumn(SCALED, vector_to_array(SCALED))
    return ForestModel(scaler, *fit_forest(values, SCALED, LABEL, S.TRAINING_KEYS, trees))


@dataclass
class FittedModels:
    """The shared scaler and the two fitted classifiers, each as a full pipeline."""

    models: dict[str, PipelineModel | ForestModel]
    n_rows: int
    n_train: int
    n_test: int


def in_fixed_order(rows: DataFrame, keys: list[str] = S.TRAINING_KEYS, partitions: int = 16) -> DataFrame:
    """Rows in the same partitions and order on every cluster, so that sums round alike."""
    return rows.repartition(partitions, *keys).sortWithinPartitions(*keys)


def fit_models(split_rows: DataFrame, kinds: list[str] = MODEL_NAMES) -> FittedModels:
    """Fit the scaler on all rows and each classifier on the training side."""
    label_rows = in_fixed_order(split_rows).withColumn(LABEL, F.col(LABEL).cast("double"))
    scaler = fit_scaler(label_rows)
    scaled = scaler.transform(label_rows)
    train = scaled.filter(F.col(SIDE) == "train")
    n_rows = split_rows.count()
    n_train = train.count()
    models = {kind: fit_classifier(kind, scaler, train, n_train) for kind in kinds}
    return FittedModels(models, n_rows, n_train, n_rows - n_train)


def fit_logistic(rows: DataFrame, features: list[str] = S.MODEL_FEATURES) -> PipelineModel:
    """Standardizer and logistic regression, both fitted on all ``rows``."""
    labelled = rows.withColumn(LABEL, F.col(LABEL).cast("double"))
    scaler = fit_scaler(labelled, features)
    return PipelineModel(stages=[*scaler.stages, fit_penalised(scaler.transform(labelled), rows.count())])


def class_one_probability(model: PipelineModel | ForestModel, rows: DataFrame) -> DataFrame:
    """Rows with ``probability`` of class 1 and ``predicted`` (1 above 0.5)."""
    keep = [c for c in rows.columns]
    if isinstance(model, ForestModel):
        values = model.scaler.transform(rows).select(*keep, vector_to_array(SCALED).alias(SCALED))
        scored = forest_probability(values, SCALED, model.trees, model.cuts, PROBABILITY)
        return scored.withColumn("predicted", (F.col(PROBABILITY) > F.lit(0.5)).cast("int"))
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p.alias("_p")).withColumn(PROBABILITY, F.col("_p")).drop("_p").withColumn(
        "predicted", (F.col(PROBABILITY) > F.lit(0.5)).cast("int")
    )


def classifier_of(model: PipelineModel):
    return model.stages[-1]


def coefficients(model: PipelineModel) -> list[tuple[int, str, float]]:
    """(position, feature, coefficient) on the standardized scale, with the
    intercept at position 0."""
    lr = classifier_of(model)
    out = [(0, "intercept", float(lr.intercept))]
    out += [(i + 1, f, float(w)) for i, (f, w) in enumerate(zip(S.MODEL_FEATURES, lr.coefficients))]
    return out


def importances(model: ForestModel) -> list[tuple[str, float]]:
    """Each feature's share of the decrease of impurity, averaged over the trees; the shares sum to 1."""
    means = model.trees.agg(*[F.avg(F.col("importance")[i]) for i in range(len(S.MODEL_FEATURES))]).first()
    return [(f, v / (sum(means) or 1.0)) for f, v in zip(S.MODEL_FEATURES, means)]


def save_model(model: PipelineModel | ForestModel, path: str) -> None:
    if isinstance(model, ForestModel):
        model.scaler.write().overwrite().save(posixpath.join(path, "scaler"))
        model.trees.write.mode("overwrite").parquet(posixpath.join(path, "trees"))
        write_text(model.trees.sparkSession, posixpath.join(path, "cuts.json"), json.dumps(model.cuts))
    else:
        model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel | ForestModel:
    spark = SparkSession.active()
    cuts = read_text(spark, posixpath.join(path, "cuts.json"))
    if cuts is None:
        return PipelineModel.load(path)
    trees = spark.read.parquet(posixpath.join(path, "trees"))
    return ForestModel(PipelineModel.load(posixpath.join(path, "scaler")), trees, json.loads(cuts))

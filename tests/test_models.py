"""Metrics on hand-worked scores, split laws, the logistic optimum, the forest and fetch retries.

Scores, labels and URIs below are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from brume import schemas as S
from brume.ml import dataset as D
from brume.ml import train as TR
from brume.sources.manifest import fetch_one

SCORED = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.4), (0, 0.3), (0, 0.1)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", f"S{i}", label, p, int(p > 0.5)) for i, (label, p) in enumerate(SCORED)]
    return spark.createDataFrame(rows, "model string, station_id string, label int, probability double, predicted int")


def test_test_counts():
    assert D.test_counts({0: 6, 1: 4}) == {0: 1, 1: 1}
    counts = D.test_counts({0: 397, 1: 13})
    assert sum(counts.values()) == math.ceil(0.2 * 410)
    assert all(abs(counts[c] - 0.2 * n) < 1 for c, n in {0: 397, 1: 13}.items())


def _rows(spark, n=300, seed=1):
    rng = np.random.default_rng(seed)
    data = []
    for i in range(n):
        x = rng.normal(size=len(S.MODEL_FEATURES))
        x[17] = 0.0  # a constant feature
        label = int(x[0] + 0.5 * x[1] - 0.3 * x[5] + rng.normal() > 0)
        day = f"2024-{1 + i % 12:02d}-{1 + i % 28:02d}"
        data.append((day, f"S{i}", label, *[float(v) for v in x]))
    schema = "local_date string, station_id string, label int, " + ", ".join(f"{c} double" for c in S.MODEL_FEATURES)
    return spark.createDataFrame(data, schema).withColumn("local_date", F.to_date("local_date"))


def test_split_laws(spark):
    rows = _rows(spark)
    split = D.stratified_split(rows).collect()
    n = len(split)
    test = [r for r in split if r["side"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for c in (0, 1):
        n_c = sum(1 for r in split if r["label"] == c)
        t_c = sum(1 for r in test if r["label"] == c)
        assert abs(t_c - 0.2 * n_c) < 1
    again = D.stratified_split(rows.repartition(7).orderBy(F.rand(5))).collect()
    assert {(r["station_id"], r["side"]) for r in again} == {(r["station_id"], r["side"]) for r in split}


def test_logistic_matches_newton(spark):
    """MLlib's fit equals a NumPy Newton solve of the C = 1 penalised objective."""
    rows = _rows(spark, n=250, seed=7).withColumn("label", F.col("label").cast("double"))
    scaler = TR.fit_scaler(rows)
    scaled = scaler.transform(rows)
    lr = TR.logistic_estimator(rows.count()).fit(scaled)
    pdf = rows.toPandas()
    X = pdf[S.MODEL_FEATURES].to_numpy()
    sd = X.std(axis=0)
    Z = np.where(sd > 0, (X - X.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    y = pdf["label"].to_numpy()
    A = np.hstack([Z, np.ones((len(Z), 1))])
    w = np.zeros(A.shape[1])
    reg = np.ones(A.shape[1])
    reg[-1] = 0.0  # the intercept is not penalised
    for _ in range(50):
        p = 1 / (1 + np.exp(-A @ w))
        grad = A.T @ (p - y) + reg * w
        hess = (A * (p * (1 - p))[:, None]).T @ A + np.diag(reg)
        w -= np.linalg.solve(hess, grad)
    assert np.asarray(lr.coefficients) == pytest.approx(w[:-1], rel=1e-4, abs=1e-6)
    assert lr.intercept == pytest.approx(w[-1], rel=1e-4, abs=1e-6)
    assert lr.coefficients[17] == 0.0


def test_forest_and_reload(spark, scratch):
    rows = D.stratified_split(_rows(spark, n=200, seed=11))
    fitted = TR.fit_models(rows, [TR.RANDOM_FOREST])
    model = fitted.models[TR.RANDOM_FOREST]
    importances = dict(TR.importances(model))
    assert sum(importances.values()) == pytest.approx(1.0)
    assert importances["is_night"] == 0.0
    path = f"{scratch}/forest"
    TR.save_model(model, path)
    again = TR.load_model(path)
    a = [r["probability"] for r in TR.class_one_probability(model, rows).orderBy("station_id").collect()]
    b = [r["probability"] for r in TR.class_one_probability(again, rows).orderBy("station_id").collect()]
    assert a == b and all(0.0 <= p <= 1.0 for p in a)


class _Opener:
    """A fake archive: fails ``raises`` times, then returns ``body``."""

    def __init__(self, raises=0, body="text", always_error=False):
        self.raises, self.body, self.always_error, self.calls = raises, body, always_error, 0

    def __call__(self, uri, timeout):
        self.calls += 1
        if self.always_error:
            return "ERROR: archive busy"
        if self.calls <= self.raises:
            raise OSError("connection reset")
        return self.body


@pytest.mark.parametrize(
    "opener,status,attempts,pauses,body",
    [
        (_Opener(), "ok", 1, 0, "text"),
        (_Opener(raises=2), "ok", 3, 2, "text"),
        (_Opener(always_error=True), "failed", 6, 0, ""),
        (_Opener(raises=99), "failed", 6, 6, ""),
    ],
)
def test_fetch_retries(opener, status, attempts, pauses, body):
    slept = []
    got = fetch_one("https://archive.example/x", opener, sleep=slept.append)
    assert got == (status, attempts, body)
    assert len(slept) == pauses and all(s == 5.0 for s in slept)


def test_nearly_collinear_readings_take_few_passes(spark):
    """Current, lagged and averaged readings that barely differ, made up for the test."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=400)
    x = np.column_stack([base + rng.normal(scale=10.0**-k, size=400) for k in range(1, 6)])
    y = (base + rng.normal(size=400) > 0).astype(int)
    names = [f"r{i}" for i in range(5)]
    rows = spark.createDataFrame([(int(b), *map(float, a)) for a, b in zip(x, y)], f"label int, {', '.join(f'{n} double' for n in names)}").cache()
    spark.sparkContext.setJobGroup("few-passes", "logistic fit")
    lr = TR.classifier_of(TR.fit_logistic(rows, names))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("few-passes")
    spark.sparkContext.setJobGroup("other", "other")
    assert len(jobs) < 40
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    w = lr.coefficients.toArray()
    p = 1 / (1 + np.exp(-(z @ w + lr.intercept)))
    assert np.abs(z.T @ (p - y) + w).max() < 1e-7 and abs((p - y).sum()) < 1e-7

"""Request parsing, validation, routing and the what-if form on hand-made payloads.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from brume import schemas as S
from brume.ml.train import fit_scaler
from brume.operators import requests as R

SAMPLE = {
    "temp_c": 8.25, "dewpoint_c": 7.5, "humidity_percent": 91.5, "wind_speed_mps": 3.25,
    "wind_direction_deg": 310.0, "visibility_km": 1.75, "altimeter_inhg": 29.87, "precip_1hr_in": 0.02,
    "temp_c_lag_1hr": 9.0, "humidity_lag_1hr": 88.0, "visibility_lag_1hr": 6.5,
    "temp_delta_1hr": -0.75, "humidity_delta_1hr": 3.5, "visibility_delta_1hr": -4.75,
    "temp_avg_3hr": 9.1, "humidity_avg_3hr": 87.2, "visibility_avg_3hr": 5.4,
    "is_night": 0, "month": 7, "temp_c_7pm_yesterday": 14.6, "dewpoint_c_7pm_yesterday": 6.3,
    "humidity_7pm_yesterday": 57.0, "visibility_7pm_yesterday": 16.0, "is_foggy_at_7pm_yesterday": 0,
}
SAMPLE_VECTOR = [float(SAMPLE[f]) for f in S.MODEL_FEATURES]


def _with(**changes):
    payload = dict(SAMPLE)
    for k, v in changes.items():
        if v is _DROP:
            payload.pop(k)
        else:
            payload[k] = v
    return json.dumps(payload)


_DROP = object()

CASES = [
    # (payload text, expected model or None, expected error or None)
    (json.dumps(SAMPLE), "logistic", None),
    (_with(station_id="X1", note="ünïcødé " * 50), "logistic", None),
    (_with(model="random_forest"), "random_forest", None),
    (_with(model="Random_Forest"), "logistic", None),
    (_with(model=" random_forest"), "logistic", None),
    (_with(model=None), "logistic", None),
    (_with(temp_c="8.25", is_night=False), "logistic", None),
    (_with(temp_c=" 8.25 "), "logistic", None),
    (_with(dewpoint_c=_DROP, month=_DROP), None, "Missing field: 'dewpoint_c'"),
    (_with(temp_c=None, month=_DROP), None, "Invalid field: 'temp_c'"),
    (_with(temp_c="warm"), None, "Invalid field: 'temp_c'"),
    (_with(is_night="true"), None, "Invalid field: 'is_night'"),
    (_with(temp_c="1.5d"), None, "Invalid field: 'temp_c'"),
    (_with(temp_c=[12.0]), None, "Invalid field: 'temp_c'"),
    (_with(Temp_C=12.0, temp_c=_DROP), None, "Missing field: 'temp_c'"),
    (json.dumps(SAMPLE).replace('"humidity_percent": 91.5', '"humidity_percent": NaN'), None,
     "Invalid field: 'humidity_percent'"),
    (json.dumps(SAMPLE).replace('"month": 7', '"month": -Infinity'), None, "Invalid field: 'month'"),
    (json.dumps(SAMPLE).replace('"month": 7', '"month": 1e999'), None, "Invalid field: 'month'"),
    ("[1, 2]", None, "Malformed request"),
    ('"text"', None, "Malformed request"),
    ("", None, "Malformed request"),
    (None, None, "Malformed request"),
    (json.dumps(SAMPLE)[:-5], None, "Malformed request"),
    ("null", None, "Malformed request"),
    (json.dumps(SAMPLE) + " junk", None, "Malformed request"),
    (json.dumps(SAMPLE) * 2, None, "Malformed request"),
    (json.dumps(SAMPLE) + ", 1", None, "Malformed request"),
    (json.dumps(SAMPLE) + "\n", "logistic", None),
    ('{"temp_c": "old", ' + json.dumps(SAMPLE)[1:], "logistic", None),
    (_with(extra=[float("nan"), float("nan"), 1]), "logistic", None),
    (json.dumps(SAMPLE).replace('"month": 7', '"month": -NaN'), None, "Malformed request"),
]


@pytest.fixture(scope="module")
def assessed(spark):
    rows = [(i, p) for i, (p, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_id bigint, payload string").withColumn(
        "received_at", F.current_timestamp()
    )
    return {r["request_id"]: r for r in R.assess_requests(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_assessment(assessed, i):
    _, model, error = CASES[i]
    row = assessed[i]
    assert row["error"] == error
    if error is None:
        assert row["model"] == model
        assert row["features"] == pytest.approx(SAMPLE_VECTOR)
    else:
        assert row["features"] is None


def test_every_request_is_parsed_or_rejected(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(CASES)], "request_id bigint, payload string")
    df = df.withColumn("received_at", F.current_timestamp())
    accepted = {r[0] for r in R.parse_requests(df).select("request_id").collect()}
    rejected = {r[0] for r in R.validate_requests(df).select("request_id").collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == set(range(len(CASES)))
    assert all(r["status"] == 400 for r in R.validate_requests(df).collect())


def _fixed_logistic(spark):
    """A logistic pipeline fitted on a small made-up table, for scoring tests."""
    rows = []
    for i in range(40):
        values = [float((i * (j + 3)) % 17) for j in range(len(S.MODEL_FEATURES))]
        rows.append(tuple(values) + (float(i % 2),))
    df = spark.createDataFrame(rows, S.MODEL_FEATURES + ["label"])
    scaler = fit_scaler(df)
    lr = LogisticRegression(featuresCol="scaled_features", labelCol="label", maxIter=20).fit(scaler.transform(df))
    return PipelineModel(stages=scaler.stages + [lr])


def test_scores_are_rounded_and_repeatable(spark):
    model = _fixed_logistic(spark)
    payloads = [(1, json.dumps(SAMPLE)), (2, json.dumps(SAMPLE)), (3, _with(model="random_forest")), (4, "[]")]
    df = spark.createDataFrame(payloads, "request_id bigint, payload string").withColumn(
        "received_at", F.current_timestamp()
    )
    out = {r["request_id"]: r for r in R.score_requests(df, {"logistic": model, "random_forest": model}).collect()}
    assert out[1]["probability_of_fog"] == out[2]["probability_of_fog"]
    assert out[1]["status"] == 200 and out[1]["error"] is None
    assert round(out[1]["probability_of_fog"], 4) == out[1]["probability_of_fog"]
    assert 0.0 <= out[1]["probability_of_fog"] <= 1.0
    assert out[3]["model"] == "random_forest"
    assert out[4]["status"] == 400 and out[4]["probability_of_fog"] is None


def test_expand_what_if(spark):
    forms = spark.createDataFrame(
        [(1, 12.0, 10.0, 95.0, 2.0, 180.0, 5.0, 30.0, 0.0), (2, None, 10.0, 95.0, 2.0, 180.0, 5.0, 30.0, 0.0)],
        "submission_id bigint, " + ", ".join(f"{c} double" for c in R.FORM_INPUTS),
    )
    out = {r["submission_id"]: r["features"] for r in R.expand_what_if(forms).collect()}
    expected = dict(zip(S.MODEL_FEATURES, out[1]))
    assert expected["temp_c_lag_1hr"] == 12.0 and expected["temp_avg_3hr"] == 12.0
    assert expected["dewpoint_c_7pm_yesterday"] == 10.0
    assert expected["temp_delta_1hr"] == 0.0 and expected["is_night"] == 1.0 and expected["month"] == 11.0
    assert expected["is_foggy_at_7pm_yesterday"] == 1.0
    nulls = dict(zip(S.MODEL_FEATURES, out[2]))
    assert nulls["temp_c"] is None and nulls["temp_c_lag_1hr"] is None and nulls["temp_c_7pm_yesterday"] is None


def test_what_if_message(spark):
    model = _fixed_logistic(spark)
    forms = spark.createDataFrame(
        [(1, 12.0, 10.0, 95.0, 2.0, 180.0, 5.0, 30.0, 0.0), (2, 12.0, None, 95.0, None, 180.0, 5.0, 30.0, 0.0)],
        "submission_id bigint, " + ", ".join(f"{c} double" for c in R.FORM_INPUTS),
    )
    out = {r["submission_id"]: r for r in R.what_if_forecast(forms, model).collect()}
    p = out[1]["probability_of_fog"]
    assert out[1]["message"] == R.FORM_MESSAGE_PREFIX + f"{p * 100:.2f}%"
    assert out[2]["probability_of_fog"] is None
    assert out[2]["message"] == "Error: Invalid field: 'dewpoint_c'"


def test_percent_format(spark):
    df = spark.createDataFrame([(0.3751,)], "p double")
    assert df.select(F.format_string("%.2f", F.col("p") * 100)).first()[0] == "37.51"

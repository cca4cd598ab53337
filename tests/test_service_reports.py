"""Hand-worked cases for request reports, form inputs, calibration, onset warnings and long-range changes.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from brume import schemas as S
from brume.operators.climate import network_fog_rates, onset_lead_times
from brume.operators.features import long_range_features
from brume.operators.ranking import exact_medians
from brume.operators.requests import FORM_INPUTS, complete_form_inputs, feature_drift, request_latency


def test_exact_medians_equal_a_sort(spark):
    """Groups of 1 to 20,000 values, ties and NULLs included."""
    rng = random.Random(5)
    groups = {n: [float(rng.randrange(n * 3)) for _ in range(n)] for n in (1, 2, 3, 10, 5001, 20_000)}
    rows = [(n, v) for n, values in groups.items() for v in values] + [(3, None), (7, None)]
    got = exact_medians(spark.createDataFrame(rows, "k int, v double"), ["k"], "v").collect()
    assert {r["k"]: r["median"] for r in got} == {n: statistics.median(v) for n, v in groups.items()}


def test_latency_counts_each_request_once(spark):
    def at(hour, second=0):
        return dt.datetime(2024, 9, 1, hour, 0, second)

    rows = [
        (1, at(10), at(10, 2), "web"),
        (1, at(10), at(12), "web"),  # sent again later
        (2, at(10), at(11, 1), "web"),
        (3, at(10, 5), at(10), "app"),  # the client's clock runs ahead
    ]
    requests = spark.createDataFrame(rows, "request_id bigint, sent_at timestamp, received_at timestamp, client string")
    got = {r["client"]: r[2:] for r in request_latency(requests).collect()}
    assert got == {"web": (2, 1, 1801.5, 3601.0), "app": (1, 0, -5.0, -5.0)}


def test_drift_compares_with_training_range(spark):
    n = len(S.MODEL_FEATURES)
    day = dt.datetime(2024, 9, 1, 12)
    asked = spark.createDataFrame(
        [(1, day, [5.0] * n), (1, day + dt.timedelta(hours=1), [99.0] * n), (2, day, [11.0] * n)],
        "request_id bigint, received_at timestamp, features array<double>",
    )
    schema = ", ".join(f"{c} double" for c in S.MODEL_FEATURES)
    training = spark.createDataFrame([tuple([float(v)] * n) for v in (0, 4, 10)], schema)
    got = feature_drift(asked, training).collect()
    assert {r["feature"] for r in got} == set(S.MODEL_FEATURES)
    assert {r[2:] for r in got} == {(2, 8.0, 4.0, 0.5)}
    assert {r[2:] for r in feature_drift(asked, training.limit(0)).collect()} == {(2, 8.0, None, None)}


def test_form_inputs_are_completed(spark):
    schema = "submission_id bigint, " + ", ".join(f"{c} double" for c in FORM_INPUTS)
    forms = spark.createDataFrame([(1, *[0.0] * 8), (2, None, *[1.0] * 6, None)], schema)
    got = {r["submission_id"]: r[1:] for r in complete_form_inputs(forms).collect()}
    assert got[1] == (*[0.0] * 8, [])
    assert got[2] == (12.0, *[1.0] * 6, 0.0, ["temp_c", "precip_1hr_in"])


def test_onset_lead_times(spark):
    """Local time is UTC-8 in January and UTC-7 from 2 AM on 10 March 2024."""
    onsets = spark.createDataFrame(
        [
            ("A", dt.datetime(2024, 1, 11, 1, 0)),  # 17:00 on the 10th
            ("A", dt.datetime(2024, 1, 10, 20, 0)),
            ("A", dt.datetime(2024, 1, 11, 2, 30)),  # 18:30: too late to warn
            ("A", dt.datetime(2024, 1, 11, 20, 0)),
            ("A", dt.datetime(2024, 3, 10, 9, 30)),  # 01:30, before the clock changes
        ],
        "station_id string, onset_time timestamp_ntz",
    )
    evenings = [("A", dt.date(2024, 1, 10), True), ("A", dt.date(2024, 1, 11), False), ("A", dt.date(2024, 1, 12), True),
                ("A", dt.date(2024, 1, 13), None), ("A", dt.date(2024, 3, 10), True)]
    labels = spark.createDataFrame(evenings, "station_id string, local_date date, is_foggy_at_7pm boolean")
    assert [tuple(r) for r in onset_lead_times(onsets, labels).collect()] == [("A", 3, 2, 1, 1, 90.0, 525.0, 960.0)]
    stations = spark.createDataFrame([("B", "N")], "station_id string, network string")
    rates = {(r["network"], r["season"]): r[2:5] for r in network_fog_rates(labels, stations).collect()}
    assert rates == {(None, "winter"): (1, 3, 2), (None, "spring"): (1, 1, 1)}


@pytest.mark.parametrize("part_days", [1, 30])
def test_long_range_changes(spark, part_days):
    """Fahrenheit readings; the reading 6 hours earlier may be up to an hour older, not more."""
    start = dt.datetime(2024, 1, 10, 20)
    readings = [(0, 50.0, "OVC"), (0, 50.0, "OVC"), (90, 59.0, "CLR"), (420, 68.0, "CLR"), (511, 68.0, "CLR"), (1440, 50.0, "CLR")]
    types = {f.name: f.dataType.simpleString() for f in S.CLEAN_SCHEMA}
    blank = dict.fromkeys(S.CLEAN_COLUMNS)
    rows = [
        blank | {"station_id": "A", "timestamp": start + dt.timedelta(minutes=m), "temp_f": t, "sky_cover_1": sky,
                 "sky_altitude_1_ft": 500.0}
        for m, t, sky in readings
    ] + [blank | {"station_id": "A", "temp_f": 1.0}]
    clean = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} {types[c]}" for c in S.CLEAN_COLUMNS))
    got = sorted(long_range_features(clean, part_days=part_days).collect(), key=lambda r: r["timestamp_dt"])
    assert [r["temp_delta_6hr"] for r in got] == [None, None, pytest.approx(10), None, None]
    assert [r["foggy_share_24hr"] for r in got] == [None, 1.0, 0.5, pytest.approx(1 / 3), 0.25]

"""Hand-worked cases for the fog rule, calendar fields, series windows and evenings.

Station codes, times and readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from brume import schemas as S
from brume.operators.clean import clean_observations
from brume.operators.evenings import build_training_table, evening_fog_labels, evening_gaps, exclude_gaps
from brume.operators.features import build_features, feature_series
from brume.operators.stage import stage_observations


def _raw_row(station, valid, **fields):
    row = {c: "M" for c in S.RAW_COLUMNS}
    row.update({"station": station, "valid": valid, "lon": "-122.5", "lat": "37.5"})
    row.update(fields)
    return tuple(row[c] for c in S.RAW_COLUMNS)


def _raw(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in S.RAW_COLUMNS))


def _features(spark, rows, part_rows=1_000_000):
    return build_features(stage_observations(clean_observations(_raw(spark, rows))), part_rows)


FOG_CASES = [
    # (skyc1, skyl1, skyc2, skyl2, skyc3, skyl3, visibility miles, wxcodes, expected)
    ("OVC", "1500", "M", "M", "M", "M", "10", "M", True),
    ("OVC", "1501", "M", "M", "M", "M", "10", "M", False),
    ("OVC", "M", "M", "M", "M", "M", "10", "M", False),
    ("FEW", "300", "OVC", "900", "M", "M", "10", "M", True),
    ("FEW", "300", "BKN", "900", "OVC", "1400", "10", "M", True),
    ("VV", "100", "M", "M", "M", "M", "0.0621", "FG", False),
    ("M", "M", "OVC", "900", "M", "M", "10", "M", True),
    ("M", "M", "M", "M", "M", "M", "0.3106", "M", True),
    ("M", "M", "M", "M", "M", "M", "0.3169", "M", None),
    ("M", "M", "M", "M", "M", "M", "M", "FG", True),
    ("M", "M", "M", "M", "M", "M", "1.2427", "-RA FG", None),
    ("<NA>", "M", "M", "M", "M", "M", "0.3106", "M", True),
    ("<NA>", "M", "M", "M", "M", "M", "5", "M", None),
]


def test_fog_rule(spark):
    rows = [
        _raw_row(f"S{i}", "2024-01-10 12:00", skyc1=a, skyl1=b, skyc2=c, skyl2=d, skyc3=e, skyl3=f, vsby=g, wxcodes=h)
        for i, (a, b, c, d, e, f, g, h, _) in enumerate(FOG_CASES)
    ]
    got = {r["station_id"]: r["is_foggy"] for r in _features(spark, rows).collect()}
    for i, case in enumerate(FOG_CASES):
        assert got[f"S{i}"] is case[-1], (i, case)


def test_calendar_and_units(spark):
    cases = [
        ("2023-08-01 02:15", dt.datetime(2023, 7, 31, 19, 15), 2, False, "summer"),
        ("2023-11-05 08:30", dt.datetime(2023, 11, 5, 1, 30), 1, True, "fall"),
        ("2023-11-05 09:30", dt.datetime(2023, 11, 5, 1, 30), 1, True, "fall"),
        ("2024-01-15 13:59", dt.datetime(2024, 1, 15, 5, 59), 2, True, "winter"),
        ("2024-01-15 14:00", dt.datetime(2024, 1, 15, 6, 0), 2, False, "winter"),
        ("2024-03-01 07:59", dt.datetime(2024, 2, 29, 23, 59), 5, False, "winter"),
        ("2024-03-10 10:00", dt.datetime(2024, 3, 10, 3, 0), 1, True, "spring"),
    ]
    rows = [_raw_row(f"S{i}", v, tmpf="59", sknt="10", vsby="0.25") for i, (v, *_) in enumerate(cases)]
    got = {r["station_id"]: r for r in _features(spark, rows).collect()}
    for i, (_, local, dow, night, season) in enumerate(cases):
        r = got[f"S{i}"]
        assert r["timestamp_local"] == local
        assert r["local_day_of_week"] == dow
        assert r["is_night"] is night
        assert r["season"] == season
        assert r["temp_c"] == pytest.approx(15.0)
        assert r["wind_speed_mps"] == pytest.approx(5.144456, abs=1e-6)
        assert r["visibility_km"] == pytest.approx(0.402335, abs=1e-6)


def test_altitudes_round_half_away_and_markers(spark):
    rows = [
        _raw_row("S0", "2024-01-10 12:00", skyl1="1500.5", skyl2="-2.5", p01i="T", wxcodes="M", skyc1="FEW"),
        _raw_row("S1", "2024-01-10 12:00", skyl1="1e999", tmpf=" 59", relh="NaN", skyc1="OVC"),
    ]
    got = {r["station_id"]: r for r in _features(spark, rows).collect()}
    assert got["S0"]["sky_altitude_1_ft"] == 1501 and got["S0"]["sky_altitude_2_ft"] == -3
    assert got["S0"]["precip_1hr_in"] is None and got["S0"]["weather_codes"] is None
    assert got["S1"]["sky_altitude_1_ft"] is None
    assert got["S1"]["temp_f"] is None and got["S1"]["humidity_percent"] is None


def test_lags_deltas_and_rolling_means(spark):
    temps_f = ["50", "53.6", "M", "60.8", "68"]  # 10, 12, NULL, 16, 20 deg C
    times = ["2024-01-10 00:00", "2024-01-10 00:20", "2024-01-10 03:00", "2024-01-10 03:05", "2024-01-11 00:00"]
    rows = [_raw_row("S", t, tmpf=f) for t, f in zip(times, temps_f)]
    got = sorted(_features(spark, rows).collect(), key=lambda r: r["timestamp"])
    lag = [r["temp_c_lag_1hr"] for r in got]
    delta = [r["temp_delta_1hr"] for r in got]
    avg = [r["temp_avg_3hr"] for r in got]
    assert [x is None for x in lag] == [True, False, False, True, False]
    assert lag[1] == pytest.approx(10) and lag[2] == pytest.approx(12) and lag[4] == pytest.approx(16)
    assert [x is None for x in delta] == [True, False, True, True, False]
    assert delta[1] == pytest.approx(2) and delta[4] == pytest.approx(4)
    assert avg == pytest.approx([10, 11, 11, 14, 18])


def test_split_parts_match_one_part(spark):
    """Cutting one station into many small parts does not change any feature."""
    rows = []
    for d in range(3):
        for m in range(0, 24 * 60, 17):
            t = dt.datetime(2024, 1, 10 + d) + dt.timedelta(minutes=m)
            temp = str(40 + (m * 7 + d) % 23)
            rows.append(_raw_row("HOT", t.strftime("%Y-%m-%d %H:%M"), tmpf=temp, relh=str(50 + m % 40), vsby=str(m % 10)))
            if m % 170 == 0:
                rows.append(rows[-1])  # an exact repeat
    whole = _features(spark, rows)
    parts = _features(spark, rows, part_rows=40)
    assert whole.count() == len(rows)
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


def _evening_rows():
    """Local evenings of one station; local times are PST (UTC-8)."""
    def at(day, hhmm, foggy, temp=True):
        local = dt.datetime(2024, 1, day, int(hhmm[:2]), int(hhmm[3:]))
        utc = local + dt.timedelta(hours=8)
        cover = {True: ("OVC", "500"), False: ("CLR", "M"), None: ("M", "M")}[foggy]
        vis = "10" if foggy is not True else "0.1"
        return _raw_row(
            "ST", utc.strftime("%Y-%m-%d %H:%M"), skyc1=cover[0], skyl1=cover[1],
            tmpf="50" if temp else "M", relh="90", vsby=vis,
        )

    rows = [at(10, t, f) for t, f in [("18:29", True), ("18:30", True), ("18:59", True), ("19:55", False),
                                      ("20:59", True), ("21:00", False)]]
    rows += [at(11, f"{19 + m // 60:02d}:{m % 60:02d}", m < 70) for m in range(0, 100, 10)]
    rows += [at(12, t, None) for t in ("18:35", "18:55", "20:00")]
    rows += [at(13, "19:15", True, temp=False), at(13, "19:35", False)]
    rows += [at(14, "19:15", True, temp=False)]
    rows += [at(15, "20:15", False)]
    rows += [at(16, "12:00", True)]
    return rows


def test_evenings(spark):
    raw = _raw(spark, _evening_rows())
    features = feature_series(stage_observations(clean_observations(raw)))
    labels = {r["local_date"].day: r for r in evening_fog_labels(features).collect()}
    assert (labels[10]["foggy_points"], labels[10]["total_valid_points"]) == (3, 4)
    assert labels[10]["is_foggy_at_7pm"] is True
    assert (labels[11]["foggy_points"], labels[11]["total_valid_points"]) == (7, 10)
    assert labels[11]["is_foggy_at_7pm"] is True
    assert labels[12]["total_valid_points"] == 0 and labels[12]["is_foggy_at_7pm"] is None
    assert labels[13]["is_foggy_at_7pm"] is False and labels[14]["is_foggy_at_7pm"] is True
    assert 16 not in labels
    training = {r["local_date"].day: r for r in build_training_table(features).collect()}
    assert set(training) == {10, 11, 12, 13, 15}
    assert training[11]["temp_c_7pm_yesterday"] == pytest.approx(10.0)
    assert training[12]["is_foggy_at_7pm_yesterday"] is True
    assert training[13]["temp_c_7pm_yesterday"] is None
    assert training[15]["temp_c_7pm_yesterday"] is None
    gaps = {r["local_date"].day for r in evening_gaps(features).collect()}
    assert gaps == {14}
    kept = exclude_gaps(build_training_table(features), evening_gaps(features))
    assert kept.count() == len(training)


def test_feature_row_is_nearest_whole_hour(spark):
    """19:55 beats 18:59 (hours 19 vs 18), and 18:35 beats 18:55 and 20:00 (earliest)."""
    raw = _raw(spark, _evening_rows())
    features = feature_series(stage_observations(clean_observations(raw)))
    rows = {r["local_date"].day: r for r in build_training_table(features).collect()}
    staged = {
        (r["local_date"].day, r["timestamp_local"].strftime("%H:%M")): r["visibility_km"]
        for r in features.select("local_date", "timestamp_local", "visibility_km").collect()
    }
    assert rows[10]["visibility_km"] == pytest.approx(staged[(10, "19:55")])
    assert rows[15]["visibility_km"] == pytest.approx(staged[(15, "20:15")])


def test_decimal_text_has_no_line_break(spark):
    from pyspark.sql import functions as F

    from brume.functions.parsing import parse_decimal

    rows = spark.createDataFrame([("12",), ("12\n",), (" 12",), ("1e3",)], "cell string")
    assert [r[0] for r in rows.select(parse_decimal(F.col("cell"))).collect()] == [12.0, None, None, 1000.0]

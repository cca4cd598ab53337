"""Report jobs agree with independent SQL; approximate quantiles respect their rank bound."""

from __future__ import annotations

import bisect
import os

import pytest

from brume.plans import reports as J
from brume.plans import reports_sql as Q
from brume.session import use_utc
from testdata import data_dir
from oracle import duck_rows


def _folder(scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


def _within_rank(values_sorted, value, q, slack):
    """Some position of ``value`` in the sorted values lies within the allowed rank window."""
    n = len(values_sorted)
    lo = bisect.bisect_left(values_sorted, value) + 1
    hi = bisect.bisect_right(values_sorted, value)
    if lo > hi:
        return False
    low_rank = int(q * n - slack * n) if q * n - slack * n >= 0 else 0
    high_rank = -(-(q * n + slack * n) // 1)
    return hi >= low_rank and lo <= high_rank


def test_observation_quartiles_rank_bound(spark):
    folder = _folder("odd")
    got = {r["column_name"]: r for r in J.observation_quartiles(spark, folder).collect()}
    clean = J.clean_raw_reports(spark, folder).toPandas()
    assert len(got) == 15
    for name, row in got.items():
        values = sorted(v for v in clean[name].tolist() if v == v and v is not None)
        assert row["n"] == len(values)
        if not values:
            assert row["p25"] is None
            continue
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _within_rank(values, row[col], q, 0.01), (name, col)


def test_visibility_percentiles_rank_bound(spark):
    folder = _folder("sf0.01")
    got = J.visibility_percentiles_by_station_month(spark, folder).collect()
    staged = J.stage_observations(spark, folder).toPandas()
    staged = staged[staged["visibility_km"].notna()]
    staged["month_start"] = staged["local_date"].map(lambda d: d.replace(day=1))
    groups = {k: sorted(g["visibility_km"].tolist()) for k, g in staged.groupby(["station_id", "month_start"])}
    assert len(got) == len(groups)
    for row in got:
        values = groups[(row["station_id"], row["month_start"])]
        assert row["n"] == len(values)
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert _within_rank(values, row[col], q, 0.01)


def test_report_interval_median_rank_bound(spark):
    folder = _folder("odd")
    got = {r["station_id"]: r for r in J.report_interval_median(spark, folder).collect()}
    _, pairs = duck_rows(
        Q._PAIRS + " SELECT station_id, (epoch_us(timestamp) - epoch_us(previous)) / 60000000.0"
        " FROM pairs WHERE previous IS NOT NULL",
        folder,
    )
    by_station = {}
    for s, m in pairs:
        by_station.setdefault(s, []).append(m)
    assert set(got) == set(by_station)
    for s, values in by_station.items():
        values.sort()
        assert got[s]["intervals"] == len(values)
        assert _within_rank(values, got[s]["median_minutes"], 0.5, 0.01)


def test_report_jobs_keep_generated_code_short_enough_to_be_compiled(spark):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    use_utc(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000

"""Properties of the pipeline and the shape of its physical plans."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from brume.operators.clean import clean_observations
from brume.operators.evenings import build_training_table
from brume.operators.features import build_features, feature_series
from brume.operators.stage import stage_observations
from testdata import data_dir


def _raw(spark):
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return spark.read.parquet(f"{folder}/raw_reports.parquet")


def _features(raw):
    return build_features(stage_observations(clean_observations(raw)))


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_features_ignore_partitioning_and_row_order(spark):
    raw = _raw(spark)
    shuffled = raw.repartition(13).orderBy(F.rand(7))
    _same(_features(raw), _features(shuffled))


def test_training_ignores_partitioning_and_row_order(spark):
    raw = _raw(spark)
    shuffled = raw.repartition(5).orderBy(F.rand(3))
    a = build_training_table(feature_series(stage_observations(clean_observations(raw))))
    b = build_training_table(feature_series(stage_observations(clean_observations(shuffled))))
    _same(a, b)


def test_stations_do_not_affect_each_other(spark):
    raw = _raw(spark)
    station = raw.select("station").first()[0]
    alone = _features(raw.filter(F.col("station") == station))
    within = _features(raw).filter(F.col("station_id") == station)
    _same(alone, within)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _hash_exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_clean_and_stage_do_not_shuffle(spark):
    plan = _plan(stage_observations(clean_observations(_raw(spark))))
    assert _hash_exchanges(plan) == 0
    assert "SortMergeJoin" not in plan and "Aggregate" not in plan


def test_features_shuffle_once_by_station_part(spark):
    plan = _plan(_features(_raw(spark)))
    assert _hash_exchanges(plan) == 1
    assert re.search(r"Exchange hashpartitioning\(station_id#\d+, _series_part#\d+", plan)
    assert "SortMergeJoin" not in plan


def test_no_python_in_report_pipeline(spark):
    raw = _raw(spark)
    plans = [
        _plan(_features(raw)),
        _plan(build_training_table(feature_series(stage_observations(clean_observations(raw))))),
    ]
    for plan in plans:
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan


def test_part_size_setting_does_not_change_features(spark):
    raw = _raw(spark)
    whole = _features(raw)
    spark.conf.set("spark.brume.series.partRows", "500")
    try:
        parts = _features(raw)
        _same(whole, parts)
    finally:
        spark.conf.unset("spark.brume.series.partRows")


def test_failed_write_keeps_previous_version(spark, scratch):
    from brume.sources.store import VersionedTable

    table = VersionedTable(spark, f"{scratch}/table")
    table.write(spark.range(5))
    # A build that fails while writing: casting this made-up text to a number raises.
    bad = spark.createDataFrame([("not a number",)], "v string").selectExpr("cast(v as int) as id")
    with pytest.raises(Exception):
        table.write(bad)
    assert table.current_version() == 1
    assert table.read().count() == 5

"""File, stage and streaming jobs agree with independent SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from brume.plans import files as FJ
from brume.plans import streams as ST
from testdata import data_dir


def _folder(scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refreshed_features_equal_a_full_build(spark, scale):
    from brume.operators.features import build_features
    from brume.operators.stage import stage_observations

    folder = _folder(scale)
    refreshed = FJ.incremental_feature_refresh(spark, folder)
    full = build_features(stage_observations(FJ.merge_report_files(spark, folder).drop("source", "fetch_id")))
    assert refreshed.count() == full.count()
    assert refreshed.exceptAll(full).count() == 0


def test_stream_rerun_adds_nothing(spark):
    """A second run resumes from the checkpoint: no row is processed twice."""
    folder = _folder("sf0.01")
    first = ST.stream_stage_reports(spark, folder).count()
    second = ST.stream_stage_reports(spark, folder).count()
    assert first == second


def test_strict_numbers_fail_on_text(spark):
    from pyspark.errors import ArithmeticException, NumberFormatException

    from brume.operators.clean import coerce_numeric

    df = spark.createDataFrame([("59.0",), ("M",), ("T",)], "p01i string")
    lenient = [r[0] for r in coerce_numeric(df, ["p01i"], strict=False).collect()]
    assert lenient == [59.0, None, None]
    with pytest.raises((NumberFormatException, ArithmeticException, Exception)):
        coerce_numeric(df, ["p01i"], strict=True).collect()

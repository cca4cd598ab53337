"""Rows alone with their key stay out of the shuffle that chooses among the others."""

from __future__ import annotations

from pyspark.sql import functions as F
from brume.operators.clean import drop_duplicate_reports
from brume.schemas import RAW_COLUMNS


def _raw(spark, reports):
    """Reports made up for the test, from (station, valid, tmpf, metar)."""
    rows = spark.createDataFrame(reports, "station string, valid string, tmpf string, metar string")
    return rows.select(*[c if c in rows.columns else F.lit("M").alias(c) for c in RAW_COLUMNS])


def test_exact_repeats_go_and_null_differs_from_empty(spark):
    a, b, c = ("A", "2024-01-01 00:00", "50", "x"), ("A", "2024-01-01 00:00", None, "x"), ("A", "2024-01-01 00:00", "", "x")
    found = drop_duplicate_reports(_raw(spark, [a, b, a, c, b, a])).collect()
    assert sorted(str(r.tmpf) for r in found) == ["", "50", "None"]
    plan = drop_duplicate_reports(_raw(spark, [a, b]))._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan

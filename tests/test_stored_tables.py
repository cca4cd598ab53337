"""Stored tables: CSV round trips and features refreshed after a merge. Rows are made up."""

import os

import pyarrow.parquet as pq
import pytest

from brume import schemas as S
from brume.operators.stage import stage_observations
from brume.plans.reports import check_not_null_reports
from brume.session import job_dir
from brume.sources.store import read_clean_csv, write_clean_csv


def _raw(spark, rows):
    """Raw reports of (station, time, temperature)."""
    made = [tuple({"station": s, "valid": v, "tmpf": t}.get(c, "M") for c in S.RAW_COLUMNS) for s, v, t in rows]
    return spark.createDataFrame(made, ", ".join(f"{c} string" for c in S.RAW_COLUMNS))


def test_clean_csv_keeps_white_space_empty_text_and_nulls(spark, scratch):
    texts = [" FG ", "", None, 'a "quoted", text', "NA", "two\nlines", "\t"]
    rows = [tuple({"station_id": str(i), "weather_codes": t}.get(c) for c in S.CLEAN_COLUMNS) for i, t in enumerate(texts)]
    write_clean_csv(spark.createDataFrame(rows, S.CLEAN_SCHEMA), f"{scratch}/clean")
    back = read_clean_csv(spark, f"{scratch}/clean").orderBy("station_id").select("weather_codes").collect()
    assert [r[0] for r in back] == texts


def test_clean_csv_files_have_a_bounded_number_of_rows(spark, scratch):
    rows = [tuple({"station_id": str(i)}.get(c) for c in S.CLEAN_COLUMNS) for i in range(10)]
    write_clean_csv(spark.createDataFrame(rows, S.CLEAN_SCHEMA).coalesce(1), f"{scratch}/clean", rows_per_file=4)
    assert len([name for name in os.listdir(f"{scratch}/clean") if name.endswith(".csv")]) == 3
    assert read_clean_csv(spark, f"{scratch}/clean").count() == 10


def test_kept_state_has_the_same_folder_in_every_session(spark, scratch):
    other = spark.newSession()
    for session in (spark, other):
        session.conf.set("spark.brume.state.dir", scratch)
    try:
        assert job_dir(spark, "streams") == job_dir(other, "streams") == f"{scratch}/brume/streams"
    finally:
        spark.conf.unset("spark.brume.state.dir")


def _land(folder, name, columns):
    """A report file with its fields in the order of ``columns``; each cell holds its field's name."""
    os.makedirs(f"{folder}/{name}")
    cells = [{"tmpf": "M", "metar": ""}.get(c, c) for c in columns]
    with open(f"{folder}/{name}/{name}.csv", "w") as out:
        out.write("\n".join(["#"] * 5 + [",".join(columns), ",".join(cells), ""]))


def test_strict_check_stops_on_missing_values(spark, scratch):
    _raw(spark, [("A", "2024-01-01 10:00", "M"), ("A", "2024-01-01 11:00", "40")]).write.parquet(f"{scratch}/raw_reports.parquet")
    assert {r.column_name: r.violations for r in check_not_null_reports(spark, scratch).collect()} == {"timestamp": 0, "temp_f": 1}
    with pytest.raises(AssertionError, match="temp_f"):
        check_not_null_reports(spark, scratch, strict=True)

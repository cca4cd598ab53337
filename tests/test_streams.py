"""Streams over several micro-batches, with late rows and a restart, equal the batch jobs.

The stored tables are cut into several files here (the cut is made up for the
tests) so that reports arrive out of time order across micro-batches.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from brume import schemas as S
from brume.operators.clean import clean_observations
from brume.operators.climate import fog_onsets
from brume.operators.evenings import evening_fog_labels
from brume.operators.features import build_features, label_fog
from brume.operators.stage import stage_observations
from brume.streaming import jobs as SJ
from testdata import data_dir


def _folder():
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


def _write_parts(df, root, parts, key):
    """Write ``df`` as ``parts`` files, part i holding the rows with key == i."""
    for i in range(parts):
        df.filter(key == i).coalesce(1).write.mode("overwrite").parquet(f"{root}/part={i:02d}")


def _stream(spark, schema, root):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(root)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_streams_with_late_rows_and_restart(spark, scratch):
    raw = spark.read.parquet(f"{_folder()}/raw_reports.parquet")
    keyed = raw.withColumn("_k", F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(5)))
    source = f"{scratch}/source"

    def add(i):
        keyed.filter(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(f"{source}/part={i:02d}")

    def run():
        SJ.onset_alert_stream(
            _stream(spark, raw.schema, source), f"{scratch}/rows", f"{scratch}/alerts", f"{scratch}/ck_onsets"
        )
        SJ.evening_label_stream(_stream(spark, raw.schema, source), f"{scratch}/labels", f"{scratch}/ck_labels")

    for i in range(3):
        add(i)
    run()
    for i in range(3, 5):
        add(i)
    run()

    staged = stage_observations(clean_observations(raw))
    _same(SJ.read_onset_alerts(spark, f"{scratch}/alerts"), fog_onsets(build_features(staged)))
    _same(SJ.read_evening_labels(spark, f"{scratch}/labels"), evening_fog_labels(label_fog(staged)))


@pytest.mark.parametrize("reverse", [False, True], ids=["in order", "latest copies first"])
def test_request_dedupe_stream_across_batches(spark, scratch, reverse):
    requests = spark.read.parquet(f"{_folder()}/fog_requests.parquet")
    lo, hi = requests.agg(F.min("received_at"), F.max("received_at")).first()
    span = (hi - lo).total_seconds() or 1.0
    part = F.least(F.floor((F.unix_seconds("received_at") - F.lit(int(lo.timestamp()))) / F.lit(span / 4)), F.lit(3))
    part = F.lit(3) - part if reverse else part
    _write_parts(requests, f"{scratch}/requests", 4, part)
    stream = _stream(spark, requests.schema, f"{scratch}/requests")
    SJ.dedupe_request_stream(stream, f"{scratch}/kept", f"{scratch}/ck_kept")
    kept = SJ.read_deduped(spark, f"{scratch}/kept", requests.schema)
    first = requests.groupBy("request_id").agg(
        F.min_by(F.struct(*requests.columns), F.struct("received_at", "sent_at", "client", "payload")).alias("r")
    ).select("r.*")
    _same(kept, first)


def test_request_volume_stream_equals_batch_counts(spark, scratch):
    from brume.operators import requests as R

    requests = spark.read.parquet(f"{_folder()}/fog_requests.parquet")
    # Spread the rows over files regardless of arrival time, so minutes recur across batches.
    _write_parts(requests, f"{scratch}/requests", 3, F.pmod(F.col("request_id"), F.lit(3)))
    stream = _stream(spark, requests.schema, f"{scratch}/requests")
    SJ.request_volume_stream(stream, f"{scratch}/volume", f"{scratch}/ck_volume")
    got = SJ.read_request_volume(spark, f"{scratch}/volume")
    assessed = R.assess_requests(requests)
    outcome = F.when(F.col("error").isNull(), F.col("model")).otherwise(F.lit("rejected"))
    expected = assessed.groupBy(
        F.date_trunc("minute", "received_at").alias("window_start"), outcome.alias("outcome")
    ).agg(F.count(F.lit(1)).alias("requests"))
    _same(got, expected)


def _report(station, valid, foggy):
    """A report made up for the test: overcast at 500 feet, or a clear sky."""
    row = {c: "M" for c in S.RAW_COLUMNS} | {"station": station, "valid": valid, "lon": "-122.5", "lat": "37.5"}
    row |= {"skyc1": "OVC", "skyl1": "500"} if foggy else {"skyc1": "CLR"}
    return tuple(row[c] for c in S.RAW_COLUMNS)


def test_onsets_keep_station_codes_and_unreadable_times(spark, scratch):
    """Late reports replace the onsets after them; code 069 stays text; a foggy report without a
    readable time opens its series in every later batch too."""
    schema = ", ".join(f"{c} string" for c in S.RAW_COLUMNS)
    batches = [
        [_report("069", "2024-01-10 10:00", False), _report("069", "2024-01-10 12:00", True), _report("A", "soon", True)],
        [_report("069", "2024-01-10 11:00", True), _report("A", "2024-01-10 12:00", False)],
        [_report("A", "2024-01-10 13:00", True)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/source/part={i}")
        stream = _stream(spark, schema, f"{scratch}/source")
        SJ.onset_alert_stream(stream, f"{scratch}/rows", f"{scratch}/alerts", f"{scratch}/progress")
    got = {(r.station_id, r.onset_time and r.onset_time.hour) for r in SJ.read_onset_alerts(spark, f"{scratch}/alerts").collect()}
    assert got == {("069", 11), ("A", None), ("A", 13)}


def test_stream_scores_equal_batch_scores(spark):
    from brume.plans import scoring, streams

    folder = data_dir("sf0.001")
    _same(streams.score_request_stream(spark, folder), scoring.score_fog_requests(spark, folder))

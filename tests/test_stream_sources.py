"""How many micro-batches a stored table takes. Reports and requests are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from brume import schemas as S
from brume.plans import streams
from brume.plans.files import work_dir

JOBS = [
    ("fog_onset_alerts_stream", "onset_alerts"),
    ("stream_evening_labels", "evening_labels"),
    ("stream_stage_reports", "staged_reports"),
    ("dedupe_request_stream", "deduped_requests"),
    ("request_volume_by_minute", "request_volume"),
]


@pytest.fixture()
def folder(spark, scratch):
    """12 foggy evening reports and 12 requests, each table in six files."""
    valid = F.format_string("2024-01-%02d 03:00", F.col("id") + 2)
    known = {"station": F.lit("A"), "valid": valid, "skyc1": F.lit("OVC"), "skyl1": F.lit("500")}
    rows = spark.range(12)
    rows.select(*[known.get(c, F.lit("M")).alias(c) for c in S.RAW_COLUMNS]).repartition(6).write.parquet(f"{scratch}/raw_reports.parquet")
    rows.selectExpr(
        "id AS request_id", "timestamp '2024-09-01 10:00:00' AS sent_at",
        "timestamp '2024-09-01 10:00:00' + make_interval(0, 0, 0, 0, 0, id) AS received_at", "'a' AS client", "'{}' AS payload",
    ).repartition(6).write.parquet(f"{scratch}/fog_requests.parquet")
    return scratch


@pytest.mark.parametrize("job,kept", JOBS)
def test_waiting_files_share_a_micro_batch(spark, folder, job, kept):
    assert getattr(streams, job)(spark, folder).count() == (1 if kept == "onset_alerts" else 12)
    done = f"{work_dir(spark, folder, 'streams', kept)}/checkpoint/commits".removeprefix("file:")
    # A stream with state may close with a batch that has no input.
    assert len([name for name in os.listdir(done) if not name.startswith(".")]) <= 2

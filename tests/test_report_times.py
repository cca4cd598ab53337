"""Report times and their local wall-clock times."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from brume.functions.calendar import to_local
from brume.functions.parsing import parse_utc_instant


def test_local_times_around_clock_changes(spark):
    starts = [datetime(2024, 3, 10, 6), datetime(2024, 11, 3, 5)]
    times = [t + timedelta(minutes=30 * k) for t in starts for k in range(14)]
    frame = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").withColumn("local", to_local(F.col("t")))
    for row in frame.collect():
        local = row.t.replace(tzinfo=timezone.utc).astimezone(ZoneInfo("America/Los_Angeles"))
        assert row.local == local.replace(tzinfo=None)
    # Looks the zone up for every row.
    assert "convert_timezone" not in frame._jdf.queryExecution().optimizedPlan().toString()


def test_times_in_minutes_are_read_by_a_cast(spark):
    texts = ["2024-02-29 23:59", "2023-02-29 10:00", "2024-01-01 24:00", "2024-01-01 10:00:30", "2024-01-01T10:00:00+02:00", " 2024-01-01 10:00", "2024-1-1 10:00"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = frame.select("i", F.date_format(parse_utc_instant(F.col("t")), "yyyy-MM-dd HH:mm:ss").alias("at")).orderBy("i")
    assert [r.at for r in found.collect()] == [
        "2024-02-29 23:59:00", None, None, "2024-01-01 10:00:30", "2024-01-01 08:00:00", None, None,
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "try_cast(t" in plan

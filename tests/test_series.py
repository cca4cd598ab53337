"""Balanced parts of a station's series, against windows over the whole series."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from brume.operators.series import CONTEXT, PART, own_rows, series_window, split_series

SCHEMA = "station string, at timestamp, id long"


def _rows(spark, stations):
    """Rows at the given minutes since 2024 for each station; None is a row without time."""
    rows = [(s, m, i) for s, minutes in stations.items() for i, m in enumerate(minutes)]
    frame = spark.createDataFrame(rows, "station string, minute long, id long")
    start = F.unix_timestamp(F.lit("2024-01-01 00:00:00"))
    return frame.select("station", F.timestamp_seconds(start + F.col("minute") * 60).alias("at"), "id")


def test_parts_hold_similar_numbers_of_rows_however_reports_bunch_up(spark):
    sparse = [i * 1440 for i in range(1000)]
    dense = [1_440_000 + i for i in range(10_000)]
    split = split_series(_rows(spark, {"A": sparse + dense, "B": sparse}), "station", "at", 24, 1000)
    sizes = own_rows(split).groupBy("station", PART).count().collect()
    assert sum(r["count"] for r in sizes) == 12_000
    assert max(r["count"] for r in sizes) <= 2000
    assert split.filter(CONTEXT).count() < 12_000


def test_lags_over_parts_equal_lags_over_the_whole_series(spark):
    rng = random.Random(5)
    stations = {
        "A": [None, None] + [rng.randrange(300) for _ in range(900)],
        "B": [rng.choice([5, 6, 10_000, 10_001, 90_000]) for _ in range(300)],
        "C": [7],
        "D": [None],
        None: list(range(100)),
    }
    rows = _rows(spark, stations).cache()
    order = [F.col("at").asc_nulls_first(), F.col("id")]
    whole = Window.partitionBy("station").orderBy(*order)
    lags = {f"lag_{n}": n for n in (1, 7, 24)}
    expected = rows.withColumns({c: F.lag("id", n).over(whole) for c, n in lags.items()})
    for part_rows in (30, 100, 1_000_000):
        split = split_series(rows, "station", "at", 24, part_rows)
        w = series_window("station", order)
        found = own_rows(split.withColumns({c: F.lag("id", n).over(w) for c, n in lags.items()})).drop(PART)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_a_table_without_rows_has_no_parts(spark):
    assert split_series(spark.createDataFrame([], SCHEMA), "station", "at", 3).count() == 0

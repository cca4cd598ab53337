"""Per-station time series split into balanced parts, for row-offset windows.

Lags, rolling means, run detection and gaps look a fixed number of rows back
within one station's reports in time order. A window partitioned by station alone
puts a whole station in one task, and one busy station can hold a large share of
all reports. :func:`split_series` instead cuts each station's series into
consecutive time parts of about ``part_rows`` rows and copies, into each part, the
rows that precede it within ``lookback`` positions (marked as context). A window
partitioned by (station, part) then sees every row it needs; context rows are
dropped after the window is evaluated.

Parts are cut where a running count of reports per station and hour passes the next
multiple of ``part_rows``, so a busy month gets more parts than a quiet year. That count
is the only pass over the rows before the window and reads two columns. The table of cuts
holds one row per station and two times per part; every station takes the same path,
whether it has one part or many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brume.operators.sizing import settle

PART = "_series_part"
CONTEXT = "_series_context"

DEFAULT_PART_ROWS = 1_000_000
# Session setting for the part size of every series job that is not given one.
PART_ROWS_SETTING = "spark.brume.series.partRows"
_HOUR = 3_600_000_000  # microseconds
_BEFORE_ALL = -(1 << 63)


def _micros(col: Column) -> Column:
    return F.unix_micros(col.cast("timestamp"))


def _cuts(df: DataFrame, key: str, time_col: str, lookback: int, part_rows: int) -> DataFrame:
    """Per key, for each part after the first: the time it starts at (``_starts``) and a
    time from which on at least ``lookback`` rows precede it (``_reach``), both ascending.

    Both are full hours, so a part exceeds ``part_rows`` by less than one hour's reports."""
    hour = F.floor(_micros(F.col(time_col)) / F.lit(_HOUR)) * F.lit(_HOUR)
    hours = df.groupBy(F.col(key).alias("_key"), F.coalesce(hour, F.lit(_BEFORE_ALL)).alias("_hour")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    series = Window.partitionBy("_key").orderBy("_hour")
    before = F.sum("_n").over(series.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    counted = hours.withColumn("_before", before)
    part = F.floor(F.col("_before") / F.lit(part_rows))
    far_enough = Window.partitionBy("_key").orderBy("_before").rangeBetween(Window.unboundedPreceding, -lookback)
    placed = counted.select(
        "_key",
        F.when(part > F.lag(part).over(series), F.col("_hour")).alias("_start"),
        F.coalesce(F.max("_hour").over(far_enough), F.lit(_BEFORE_ALL)).alias("_from"),
    )
    cut = F.when(F.col("_start").isNotNull(), F.struct("_start", "_from"))
    return placed.groupBy("_key").agg(F.sort_array(F.collect_list(cut)).alias("_cuts")).select(
        "_key", F.col("_cuts._start").alias("_starts"), F.col("_cuts._from").alias("_reach")
    )


def split_series(
    df: DataFrame, key: str, time_col: str, lookback: int, part_rows: int | None = None
) -> DataFrame:
    """Add ``_series_part`` and ``_series_context`` to every row.

    Each input row appears once with context false in its own part, and once more
    (context true) in every later part of its key that it may precede by at most
    ``lookback`` positions. Positions follow time order; rows with equal times always
    share a part, so any finer tie order is preserved. Rows with a NULL time belong to
    the first part and sort first. Without ``part_rows`` the session setting
    ``spark.brume.series.partRows`` holds, or a million rows.
    """
    if part_rows is None:
        part_rows = int(df.sparkSession.conf.get(PART_ROWS_SETTING, str(DEFAULT_PART_ROWS)))
    cuts = settle(_cuts(df, key, time_col, lookback, part_rows))
    columns = list(df.columns)
    t = F.coalesce(_micros(F.col(time_col)), F.lit(_BEFORE_ALL))
    own = F.size(F.filter("_starts", lambda start: start <= t))
    last = F.size(F.filter("_reach", lambda start: start <= t))
    placed = df.join(cuts, df[key].eqNullSafe(F.col("_key"))).select(
        *columns, own.cast("long").alias("_own"), last.cast("long").alias("_last")
    )
    return placed.select(
        *columns, "_own", F.explode(F.sequence("_own", F.greatest("_own", "_last"))).alias(PART)
    ).select(*columns, PART, (F.col(PART) > F.col("_own")).alias(CONTEXT))


def series_window(key: str, order: list[Column]):
    """Window over one part of one key's series, in the given row order."""
    return Window.partitionBy(key, PART).orderBy(*order)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop the context copies once the window values are computed."""
    return df.filter(~F.col(CONTEXT)).drop(CONTEXT)

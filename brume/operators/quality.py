"""Data-quality checks and profiles of raw and clean reports.

All of these are aggregations that combine partially on the map side, so a station,
a code or a group of repeated rows holding a large share of the data still shuffles
only one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume import schemas as S
from brume.functions.parsing import MISSING_MARKER
from brume.operators.clean import clean_column, row_digest
from brume.operators.series import own_rows, series_window, split_series

# Rank error of approximate quantiles, as a fraction of the row count.
QUANTILE_ACCURACY = 10_000


def _unpivot(
    row: DataFrame,
    names: list[str],
    fields: list[str],
    name_col: str = "column_name",
    keep: list[str] = (),
) -> DataFrame:
    """Turn one wide aggregate row holding ``{name}__{field}`` columns into one row
    per name; columns in ``keep`` repeat on every row."""
    entries = F.array(
        *[
            F.struct(
                F.lit(n).alias(name_col),
                *[F.col(k) for k in keep],
                *[F.col(f"{n}__{f}").alias(f) for f in fields],
            )
            for n in names
        ]
    )
    return row.select(F.inline(entries))


def check_not_null(clean: DataFrame, columns: tuple[str, ...] = ("timestamp", "temp_f")) -> DataFrame:
    """Violations per checked column: rows where it is NULL."""
    row = clean.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__violations") for c in columns])
    return _unpivot(row, list(columns), ["violations"])


def assert_not_null(clean: DataFrame, columns: tuple[str, ...] = ("timestamp", "temp_f")) -> None:
    """Raise when any checked column holds a NULL."""
    failing = [
        (r["column_name"], r["violations"])
        for r in check_not_null(clean, columns).collect()
        if r["violations"] > 0
    ]
    if failing:
        raise AssertionError(f"NULL values in required columns: {failing}")


def profile_observations(clean: DataFrame, columns: list[str] = S.CLEAN_NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: all rows, non-missing count, mean, sample standard
    deviation (NULL below two values), minimum and maximum; one pass over the data."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__non_null"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    row = clean.agg(*aggs).withColumnRenamed("_rows", "rows")
    out = _unpivot(row, columns, ["non_null", "mean", "stddev", "min", "max"], keep=["rows"])
    return out.select(
        "column_name",
        "rows",
        "non_null",
        "mean",
        F.when(F.col("non_null") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        "max",
    )


def observation_quartiles(clean: DataFrame, columns: list[str] = S.CLEAN_NUMERIC_COLUMNS) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of each numeric column.

    ``percentile_approx`` keeps a mergeable sketch per task; with the default
    accuracy each value's rank is within n/10000 of the exact quantile's rank.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.count(F.col(c)).alias(f"{c}__n"),
            F.percentile_approx(F.col(c), [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(f"{c}__q"),
        ]
    out = _unpivot(clean.agg(*aggs), columns, ["n", "q"])
    return out.select(
        "column_name",
        "n",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def weather_code_counts(clean: DataFrame) -> DataFrame:
    """Reports per exact present-weather text; missing codes form one NULL group."""
    return clean.groupBy("weather_codes").agg(F.count(F.lit(1)).alias("reports"))


def empty_raw_columns(raw: DataFrame, columns: list[str] = S.RAW_COLUMNS) -> DataFrame:
    """Raw fields in which every cell is NULL or the missing marker, with their
    1-based position in the raw field order."""
    row = raw.agg(
        *[
            F.count_if(F.col(c).isNotNull() & (F.col(c) != F.lit(MISSING_MARKER))).alias(f"{c}__filled")
            for c in columns
        ]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).cast("int").alias("position"),
                F.col(f"{c}__filled").alias("filled"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return row.select(F.inline(entries)).filter(F.col("filled") == 0).drop("filled")


def preview(clean: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` reports by station, time and then every other column
    (ascending, NULLs first), numbered from 1.

    ``orderBy(...).limit(n)`` runs as a top-n per task and one merge of at most
    n rows per task, so the data is never sorted as a whole.
    """
    order = [F.col(c).asc_nulls_first() for c in S.CLEAN_COLUMNS]
    top = clean.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *S.CLEAN_COLUMNS
    )


def data_quality_by_station_month(raw: DataFrame) -> DataFrame:
    """Completeness per station and UTC month: reports, exact repeats, and the
    shares of rows missing temperature, humidity, visibility and sky cover.

    Rows are first counted per (station, month, row digest), so repeats collapse
    map-side and only a 32-byte digest keys the shuffle; the missing counts are
    plain sums carried along.
    """
    clean = {c: clean_column(r) for r, c in S.RENAMES if c in ("station_id", "timestamp", "temp_f",
                                                                "humidity_percent", "visibility_miles",
                                                                "sky_cover_1")}
    rows = raw.select(
        clean["station_id"],
        F.trunc(F.to_date(clean["timestamp"]), "month").alias("month_start"),
        row_digest().alias("_digest"),
        *[clean[c].isNull().cast("long").alias(f"_null_{c}") for c in ("temp_f", "humidity_percent",
                                                                       "visibility_miles", "sky_cover_1")],
    )
    nulls = [f"_null_{c}" for c in ("temp_f", "humidity_percent", "visibility_miles", "sky_cover_1")]
    versions = rows.groupBy("station_id", "month_start", "_digest").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.sum(n).alias(n) for n in nulls]
    )
    total = F.sum("_copies")
    return versions.groupBy("station_id", "month_start").agg(
        total.cast("bigint").alias("reports"),
        (total - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        (F.sum("_null_temp_f") / total).alias("missing_temp"),
        (F.sum("_null_humidity_percent") / total).alias("missing_humidity"),
        (F.sum("_null_visibility_miles") / total).alias("missing_visibility"),
        (F.sum("_null_sky_cover_1") / total).alias("missing_sky"),
    )


def station_inventory(stations: DataFrame, clean: DataFrame) -> DataFrame:
    """Every station with its metadata, report count and first and last report.

    Reports are aggregated per station before the join, so the join sees one row
    per station on each side.
    """
    per_station = clean.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("timestamp").alias("first_report"),
        F.max("timestamp").alias("last_report"),
    )
    return stations.select("station_id", "station_name", "network").join(
        per_station, "station_id", "left"
    ).select(
        "station_id",
        "station_name",
        "network",
        F.coalesce(F.col("reports"), F.lit(0)).cast("bigint").alias("reports"),
        "first_report",
        "last_report",
    )


def _consecutive_times(clean: DataFrame, part_rows: int) -> DataFrame:
    """Distinct report times per station with the previous distinct time."""
    times = clean.select("station_id", "timestamp").filter(F.col("timestamp").isNotNull()).distinct()
    split = split_series(times, "station_id", "timestamp", 1, part_rows)
    w = series_window("station_id", [F.col("timestamp")])
    return own_rows(split.withColumn("previous", F.lag("timestamp", 1).over(w))).filter(
        F.col("previous").isNotNull()
    )


def report_gaps(clean: DataFrame, hours: float = 6.0, part_rows: int | None = None) -> DataFrame:
    """Outages: consecutive distinct report times of a station at least ``hours`` apart."""
    pairs = _consecutive_times(clean, part_rows)
    seconds = F.unix_micros("timestamp") - F.unix_micros("previous")
    return pairs.select(
        "station_id",
        F.col("previous").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        (seconds / F.lit(3_600_000_000.0)).alias("gap_hours"),
    ).filter(F.col("gap_hours") >= F.lit(hours))


def report_interval_median(clean: DataFrame, part_rows: int | None = None) -> DataFrame:
    """Per station: the number of intervals between consecutive distinct report
    times and their approximate median in minutes."""
    pairs = _consecutive_times(clean, part_rows)
    minutes = (F.unix_micros("timestamp") - F.unix_micros("previous")) / F.lit(60_000_000.0)
    return pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.percentile_approx(minutes, 0.5, QUANTILE_ACCURACY).alias("median_minutes"),
    )


def visibility_percentiles_by_station_month(staged: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th visibility percentiles per station and local month."""
    return (
        staged.filter(F.col("visibility_km").isNotNull())
        .withColumn("month_start", F.trunc("local_date", "month"))
        .groupBy("station_id", "month_start")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("visibility_km", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
        )
        .select(
            "station_id",
            "month_start",
            "n",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )


def latest_report_per_station(clean: DataFrame) -> DataFrame:
    """Each station's most recent report; equal times resolve to the greatest row
    by the remaining columns in table order (NULLs lowest).

    A maximum over a struct led by the time: it combines partially, so a busy
    station costs one partial row per task, not one task holding the station.
    """
    rest = [c for c in S.CLEAN_COLUMNS if c != "station_id"]
    latest = clean.groupBy("station_id").agg(F.max(F.struct(*rest)).alias("_latest"))
    return latest.select("station_id", *[F.col(f"_latest.{c}").alias(c) for c in rest])

"""Report-level fog labels and per-station series features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brume import schemas as S
from brume.functions.calendar import night_flag, season_of_month
from brume.functions.fog import fog_label
from brume.operators.series import (
    PART,
    own_rows,
    series_window,
    split_series,
)
from brume.operators.stage import stage_observations

# Internal column holding each report's position in its station's series order.
SERIES_POSITION = "_series_position"


def series_order() -> list[Column]:
    """Row order of a station's series: UTC time, then every other staged column in
    table order, ascending with NULLs first, so equal times are ordered the same way
    on every run."""
    rest = [c for c in S.STAGED_COLUMNS if c not in ("timestamp_dt", "station_id")]
    return [F.col("timestamp_dt").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]


def label_fog(df: DataFrame, ceiling_ft: float = 1500, visibility_km: float = 0.5, code: str = "FG") -> DataFrame:
    """Add the three-valued ``is_foggy`` label (see :func:`brume.functions.fog_label`)."""
    return df.withColumn(
        "is_foggy",
        fog_label(
            [F.col(f"sky_cover_{i}") for i in (1, 2, 3)],
            [F.col(f"sky_altitude_{i}_ft") for i in (1, 2, 3)],
            F.col("visibility_km"),
            F.col("weather_codes"),
            ceiling_ft,
            visibility_km,
            code,
        ),
    )


def add_calendar_context(df: DataFrame) -> DataFrame:
    """``is_night`` (local hours 0-5), local ``month`` and ``season``."""
    month = F.month("timestamp_local").cast("bigint")
    return df.withColumns(
        {
            "is_night": night_flag(F.col("local_hour_of_day")),
            "month": month,
            "season": season_of_month(month),
        }
    )


def feature_series(staged: DataFrame, part_rows: int | None = None) -> DataFrame:
    """The feature table plus ``_series_position``, a sortable (part, row) struct
    giving each report's place in its station's series order."""
    labelled = label_fog(staged)
    split = split_series(labelled, "station_id", "timestamp", S.MAX_LAG, part_rows)
    w = series_window("station_id", series_order())
    series = {name: F.lag(src, n).over(w) for name, src, n in S.LAG_SPECS}
    rolling = w.rowsBetween(-(S.ROLLING_ROWS - 1), 0)
    series.update({name: F.avg(src).over(rolling) for name, src in S.ROLLING_SPECS})
    series[SERIES_POSITION] = F.struct(
        F.col(PART).alias("part"), F.row_number().over(w).alias("row")
    )
    windowed = own_rows(split.withColumns(series))
    deltas = {name: F.col(src) - F.col(lag) for name, src, lag in S.DELTA_SPECS}
    out = add_calendar_context(windowed.withColumns(deltas))
    return out.select(*S.FEATURE_COLUMNS, SERIES_POSITION)


def build_features(staged: DataFrame, part_rows: int | None = None) -> DataFrame:
    """Staged observations to the 60-column feature table.

    Adds ``is_foggy``; lags of temperature, humidity and visibility 1, 2, 3, 12 and 24
    reports back and of dew point and wind speed 1 report back (the ``_Nhr`` names
    count reports, not hours; NULLs are not skipped); deltas against lag 1; means of
    the non-NULL values among the report and the two before; the night flag, month
    and season. Per station, reports are ordered by :func:`series_order`.
    One shuffle on (station, part); see :mod:`brume.operators.series`.
    """
    return feature_series(staged, part_rows).drop(SERIES_POSITION)


HOUR = 3_600_000_000  # microseconds
LONG_RANGE_SPECS = [
    ("altimeter_delta", "altimeter_inhg"),
    ("temp_delta", "temp_c"),
    ("humidity_delta", "humidity_percent"),
    ("visibility_delta", "visibility_km"),
]


def long_range_features(clean: DataFrame, hours: tuple[int, ...] = (6, 12), part_days: int = 30) -> DataFrame:
    """Per station and time: change of pressure, temperature, humidity and visibility over true
    hours, and the share of foggy readings in the 24 hours before.

    The earlier reading is the latest one at or up to an hour before that moment; without it,
    or without either value, the change is NULL. Of several reports at one time the last in
    series order counts; reports without a readable time are left out.

    A station's readings are cut into parts of ``part_days`` days, each with a copy of the 24
    hours before it. One reading per time is left by then, so a part's size has a bound.
    """
    last = F.max(F.struct(*[c for c in S.STAGED_BASE_COLUMNS if c not in ("station_id", "timestamp")]))
    readings = (
        clean.filter(F.col("timestamp").isNotNull())
        .groupBy("station_id", "timestamp")
        .agg(last.alias("_last"))
        .select("station_id", "timestamp", "_last.*", F.lit(None).cast("double").alias("feels_like_f"))
    )
    labelled = label_fog(stage_observations(readings)).select(
        "station_id", "timestamp_dt", "is_foggy", *[source for _, source in LONG_RANGE_SPECS],
        F.unix_micros("timestamp").alias("_t"),
    )
    length = part_days * 24 * HOUR
    own, reaches = [F.floor((F.col("_t") + F.lit(ahead)) / F.lit(length)) for ahead in (0, 24 * HOUR)]
    parts = labelled.withColumns({"_own": own, PART: F.explode(F.sequence(own, reaches))})
    series = Window.partitionBy("station_id", PART).orderBy("_t")
    values = F.struct(*[source for _, source in LONG_RANGE_SPECS])
    earlier = {f"_{h}": F.last(values).over(series.rangeBetween(-(h + 1) * HOUR, -h * HOUR)) for h in hours}
    day_before = series.rangeBetween(-24 * HOUR, -1)
    earlier["foggy_share_24hr"] = F.avg(F.col("is_foggy").cast("int")).over(day_before)
    changes = [
        (F.col(source) - F.col(f"_{h}")[source]).alias(f"{name}_{h}hr") for name, source in LONG_RANGE_SPECS for h in hours
    ]
    own_readings = parts.withColumns(earlier).filter(F.col(PART) == F.col("_own"))
    return own_readings.select("station_id", "timestamp_dt", *changes, "foggy_share_24hr")

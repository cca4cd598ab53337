"""Staging clean observations: safe casts, calendar fields and metric units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume import schemas as S
from brume.functions.calendar import DEFAULT_TZ, local_calendar, utc_calendar
from brume.functions.units import (
    fahrenheit_to_celsius,
    finite_or_null,
    knots_to_mps,
    miles_to_km,
    round_half_away_to_long,
)


def safe_cast_observations(clean: DataFrame) -> DataFrame:
    """Keep the clean columns except ``feels_like_f``; numbers become finite doubles
    (non-finite ones NULL) and sky altitudes whole feet as BIGINT, rounded to nearest."""
    cols = []
    for c in S.STAGED_BASE_COLUMNS:
        if c in S.ALTITUDE_COLUMNS:
            cols.append(round_half_away_to_long(F.col(c).cast("double")).alias(c))
        elif c in S.CLEAN_NUMERIC_COLUMNS:
            cols.append(finite_or_null(F.col(c).cast("double")).alias(c))
        else:
            cols.append(F.col(c))
    return clean.select(*cols)


def stage_observations(clean: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Clean observations to the 33 staged columns, one row per report, no shuffle.

    Adds the UTC time as a zone-less timestamp with its date, hour and day of week
    (Sunday 1); the same fields for the local wall-clock time in ``tz`` with
    daylight saving; wind in m/s, temperatures in deg C and visibility in km. The
    session time zone must be UTC (see :func:`brume.session.use_utc`).
    """
    base = safe_cast_observations(clean)
    ts = F.col("timestamp").cast("timestamp_ntz")
    staged = base.withColumn("timestamp_dt", ts)
    added = {}
    added.update(utc_calendar(F.col("timestamp_dt")))
    added.update(local_calendar(F.col("timestamp_dt"), tz))
    added.update(
        {
            "wind_speed_mps": knots_to_mps(F.col("wind_speed_kt")),
            "wind_gust_mps": knots_to_mps(F.col("wind_gust_kt")),
            "temp_c": fahrenheit_to_celsius(F.col("temp_f")),
            "dewpoint_c": fahrenheit_to_celsius(F.col("dewpoint_f")),
            "visibility_km": miles_to_km(F.col("visibility_miles")),
        }
    )
    return staged.withColumns(added).select(*S.STAGED_COLUMNS)

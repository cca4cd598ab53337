"""Calendar fields in UTC and in a station's local time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "America/Los_Angeles"


def utc_calendar(ts_ntz: Column) -> dict[str, Column]:
    """Date, hour (0-23) and day of week (Sunday 1 to Saturday 7) of a UTC time."""
    return {
        "date": F.to_date(ts_ntz),
        "hour_of_day": F.hour(ts_ntz).cast("bigint"),
        "day_of_week": F.dayofweek(ts_ntz).cast("bigint"),
    }


def to_local(ts_ntz: Column, tz: str | Column = DEFAULT_TZ) -> Column:
    """Wall-clock time in ``tz`` (daylight saving applied) of a zone-less UTC time.

    The session time zone must be UTC. ``from_utc_timestamp`` looks a fixed zone up once;
    ``convert_timezone`` takes seven times as long, since it does so for every row.
    """
    return F.from_utc_timestamp(ts_ntz.cast("timestamp"), tz).cast("timestamp_ntz")


def local_calendar(ts_ntz: Column, tz: str | Column = DEFAULT_TZ) -> dict[str, Column]:
    local = to_local(ts_ntz, tz)
    return {
        "timestamp_local": local,
        "local_date": F.to_date(local),
        "local_hour_of_day": F.hour(local).cast("bigint"),
        "local_day_of_week": F.dayofweek(local).cast("bigint"),
    }


def night_flag(local_hour: Column, first: int = 0, last: int = 5) -> Column:
    """True for local hours ``first`` to ``last`` inclusive; false otherwise, also for NULL."""
    return F.coalesce(local_hour.between(first, last), F.lit(False))


def season_of_month(month: Column) -> Column:
    """Meteorological season; any month outside 3-8 and 12/1/2 (also NULL) is fall."""
    return (
        F.when(month.isin(12, 1, 2), "winter")
        .when(month.isin(3, 4, 5), "spring")
        .when(month.isin(6, 7, 8), "summer")
        .otherwise("fall")
    )

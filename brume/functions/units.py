"""Unit conversions to metric, with non-finite results mapped to NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KNOTS_PER_MPS = 1.94384
KM_PER_MILE = 1.60934


def finite_or_null(col: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def knots_to_mps(col: Column) -> Column:
    return finite_or_null(col / F.lit(KNOTS_PER_MPS))


def fahrenheit_to_celsius(col: Column) -> Column:
    return finite_or_null((col - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0))


def miles_to_km(col: Column) -> Column:
    return finite_or_null(col * F.lit(KM_PER_MILE))


def round_half_away_to_long(col: Column) -> Column:
    """Round to the nearest whole number, halves away from zero, as BIGINT.

    Uses double arithmetic only: the fractional part |x| - floor(|x|) is exact, so
    comparing it with one half decides the rounding exactly, without the decimal
    conversion ``round`` performs. Non-finite or out-of-range values give NULL.
    """
    x = finite_or_null(col)
    whole = F.floor(F.abs(x))
    magnitude = F.when(F.abs(x) - whole >= F.lit(0.5), whole + F.lit(1)).otherwise(whole)
    return F.when(
        F.abs(x) < F.lit(9.2e18), (F.signum(x) * magnitude).cast("bigint")
    )

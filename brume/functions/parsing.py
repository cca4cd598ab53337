"""Parsing raw report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The archive's marker for a missing value.
MISSING_MARKER = "M"

# A decimal number: optional sign, digits with an optional fraction, optional
# exponent, and no surrounding white space.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_DECIMAL_CHARS = r"^[-+.0-9eE]+\z"

# Report times are written as UTC wall-clock text, minutes or finer.
_MINUTE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
_UTC_TEXT_FORMATS = ["yyyy-MM-dd HH:mm", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss.SSSSSS"]


def missing_marker_to_null(col: Column, marker: str = MISSING_MARKER) -> Column:
    """NULL where the cell is exactly the missing marker; other text unchanged."""
    return F.when(col == F.lit(marker), F.lit(None)).otherwise(col)


def is_decimal_text(col: Column) -> Column:
    """True when the text reads as a finite decimal number (NULL for NULL)."""
    return F.when(col.isNotNull(), parse_decimal(col).isNotNull())


def parse_decimal(col: Column) -> Column:
    """The text as a double when it is a finite decimal number, else NULL.

    Text made only of signs, digits, points and exponent marks that parses as a
    double is exactly the decimal pattern above, and the character check is much
    cheaper than the full pattern. NaN, Infinity, white space and type suffixes are
    rejected; a number too large for a double parses to infinity and is rejected too.
    """
    value = F.when(col.rlike(_DECIMAL_CHARS), col.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_utc_instant(col: Column) -> Column:
    """Parse report time text as a UTC instant (``TimestampType``).

    Text without an offset is UTC wall-clock time. Text carrying an explicit
    offset or zone (ISO form) is read with that offset. Unreadable text gives NULL.

    Most reports give minutes. A cast reads these several times faster than a pattern; it
    needs the session time zone to be UTC.
    """
    zoned = F.concat(col, F.lit(" +0000"))
    candidates = [F.try_to_timestamp(zoned, F.lit(fmt + " Z")) for fmt in _UTC_TEXT_FORMATS]
    has_offset = col.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    return F.when(col.rlike(_MINUTE_TEXT), col.try_cast("timestamp")).when(has_offset, F.try_to_timestamp(col)).otherwise(F.coalesce(*candidates))

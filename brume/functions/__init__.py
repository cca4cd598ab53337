"""Column expressions: parsing, calendar fields, unit conversions and the fog rule.

Every function here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from brume.functions.calendar import (
    local_calendar,
    night_flag,
    season_of_month,
    utc_calendar,
)
from brume.functions.fog import fog_label
from brume.functions.parsing import (
    DECIMAL_PATTERN,
    is_decimal_text,
    missing_marker_to_null,
    parse_decimal,
    parse_utc_instant,
)
from brume.functions.units import (
    fahrenheit_to_celsius,
    finite_or_null,
    knots_to_mps,
    miles_to_km,
    round_half_away_to_long,
)

__all__ = [
    "DECIMAL_PATTERN",
    "fahrenheit_to_celsius",
    "finite_or_null",
    "fog_label",
    "is_decimal_text",
    "knots_to_mps",
    "local_calendar",
    "miles_to_km",
    "missing_marker_to_null",
    "night_flag",
    "parse_decimal",
    "parse_utc_instant",
    "round_half_away_to_long",
    "season_of_month",
    "utc_calendar",
]

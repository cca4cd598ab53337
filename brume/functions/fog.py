"""The report-level fog rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the cleaning step of older loads wrote for a missing sky cover.
LEGACY_MISSING_TEXT = "<NA>"


def fog_label(
    cover: list[Column],
    altitude_ft: list[Column],
    visibility_km: Column,
    weather_codes: Column,
    ceiling_ft: float = 1500,
    visibility_limit_km: float = 0.5,
    fog_code: str = "FG",
) -> Column:
    """Three-valued fog label of one report; the first matching rule wins.

    1. Some layer is overcast (``OVC``) at or below ``ceiling_ft``: true.
    2. The first layer's cover is missing (NULL or the legacy ``<NA>`` text) and
       visibility is at most ``visibility_limit_km`` or the weather code is exactly
       ``fog_code``: true.
    3. The first layer's cover is missing: unknown (NULL).
    4. Otherwise false. With sky cover present, fog codes and low visibility do not
       count, and vertical visibility (``VV``) or broken layers never do.
    """
    low_overcast = F.lit(False)
    for c, a in zip(cover, altitude_ft):
        low_overcast = low_overcast | F.coalesce(
            (c == F.lit("OVC")) & a.isNotNull() & (a <= F.lit(ceiling_ft)), F.lit(False)
        )
    sky_missing = cover[0].isNull() | (cover[0] == F.lit(LEGACY_MISSING_TEXT))
    fallback = F.coalesce(visibility_km <= F.lit(visibility_limit_km), F.lit(False)) | F.coalesce(
        weather_codes == F.lit(fog_code), F.lit(False)
    )
    return (
        F.when(low_overcast, F.lit(True))
        .when(sky_missing & fallback, F.lit(True))
        .when(sky_missing, F.lit(None).cast("boolean"))
        .otherwise(F.lit(False))
    )

"""One row per station and local evening: labels, the 7 PM feature row, yesterday.

The evening window is local 18:30:00 up to, not including, 21:00:00. Window rows
are about a tenth of all reports, so everything here works on a filtered,
much smaller input than the feature table, and each step is a single
(station, day) aggregation that combines partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume import schemas as S
from brume.operators.features import SERIES_POSITION

EVENING_START_MINUTE = 18 * 60 + 30
EVENING_END_MINUTE = 21 * 60
FOG_THRESHOLD = 0.70
TARGET_HOUR = 19
CORE_COLUMNS = ["temp_c", "humidity_percent", "visibility_km"]


def evening_window(
    df: DataFrame, start_minute: int = EVENING_START_MINUTE, end_minute: int = EVENING_END_MINUTE
) -> DataFrame:
    """Keep reports whose local time of day lies in [start, end)."""
    minute_of_day = F.col("local_hour_of_day") * 60 + F.minute("timestamp_local")
    return df.filter((minute_of_day >= start_minute) & (minute_of_day < end_minute))


def require_core(df: DataFrame) -> DataFrame:
    """Keep rows with temperature, humidity and visibility all present."""
    return df.dropna(subset=CORE_COLUMNS)


def _core_present():
    cond = F.lit(True)
    for c in CORE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def evening_labels_from_counts(counts: DataFrame, threshold: float = FOG_THRESHOLD) -> DataFrame:
    """``fog_fraction`` = foggy / valid and the evening label, both NULL when valid is 0."""
    fraction = F.try_divide(
        F.col("foggy_points").cast("double"), F.nullif(F.col("total_valid_points"), F.lit(0))
    )
    return counts.withColumns(
        {"fog_fraction": fraction, "is_foggy_at_7pm": fraction >= F.lit(threshold)}
    )


def evening_fog_labels(features: DataFrame, threshold: float = FOG_THRESHOLD) -> DataFrame:
    """Per (local_date, station_id) with window rows: labelled and foggy report counts,
    the fog fraction and the evening label (fraction at least ``threshold``)."""
    counts = (
        evening_window(features)
        .groupBy("local_date", "station_id")
        .agg(
            F.count_if(F.col("is_foggy").isNotNull()).alias("total_valid_points"),
            F.count_if(F.col("is_foggy")).alias("foggy_points"),
        )
    )
    return evening_labels_from_counts(counts, threshold)


def evening_gaps(features: DataFrame) -> DataFrame:
    """Station-evenings with window rows but none with temperature, humidity and
    visibility all present."""
    return (
        evening_window(features)
        .groupBy("local_date", "station_id")
        .agg(
            F.count(F.lit(1)).alias("total_points"),
            F.count_if(_core_present()).alias("valid_points"),
        )
        .filter(F.col("valid_points") == 0)
    )


def evening_summary(features: DataFrame, hour: int = TARGET_HOUR) -> DataFrame:
    """One row per (local_date, station_id) with evening-window reports: window
    rows, complete rows, labelled and foggy counts, and ``_pick``, the feature row
    of the complete report nearest ``hour`` (whole local hours, then earliest time,
    then series order), NULL when no report is complete.

    Labels, gaps and training rows all derive from this one aggregation. The pick is
    a minimum over a struct whose leading fields are the ordering keys, so it
    combines partially like any other minimum.
    """
    window_rows = evening_window(features)
    if SERIES_POSITION in features.columns:
        tie = [F.col(SERIES_POSITION)]
    else:
        tie = [F.col(c) for c in S.STAGED_COLUMNS if c not in ("timestamp_dt", "station_id")]
    carried = S.EVENING_FEATURE_COLUMNS + ["season"]
    pick = F.struct(
        F.abs(F.col("local_hour_of_day") - F.lit(hour)).alias("_dist"),
        F.col("timestamp_dt").alias("_ts"),
        *[t.alias(f"_tie{i}") for i, t in enumerate(tie)],
        F.struct(*[F.col(c) for c in carried]).alias("row"),
    )
    return window_rows.groupBy("local_date", "station_id").agg(
        F.count(F.lit(1)).alias("total_points"),
        F.count_if(_core_present()).alias("valid_points"),
        F.count_if(F.col("is_foggy").isNotNull()).alias("total_valid_points"),
        F.count_if(F.col("is_foggy")).alias("foggy_points"),
        F.min(F.when(_core_present(), pick)).alias("_pick"),
    )


def labels_of(summary: DataFrame, threshold: float = FOG_THRESHOLD) -> DataFrame:
    return evening_labels_from_counts(summary, threshold).select(
        "local_date", "station_id", "total_valid_points", "foggy_points", "fog_fraction", "is_foggy_at_7pm"
    )


def gaps_of(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("valid_points") == 0).select(
        "local_date", "station_id", "total_points", "valid_points"
    )


def training_of(summary: DataFrame, threshold: float = FOG_THRESHOLD) -> DataFrame:
    """The 29 training columns for every station-evening of ``summary``; rows without
    a feature row keep NULL features and ``_has_row`` false, so the yesterday
    lookup can tell a missing training row from a missing day."""
    labelled = evening_labels_from_counts(summary, threshold)
    today = labelled.select(
        "local_date",
        "station_id",
        *[F.col(f"_pick.row.{c}").alias(c) for c in S.EVENING_FEATURE_COLUMNS if c != "month"],
        F.col("_pick.row.season").alias("season"),
        F.month("local_date").cast("bigint").alias("month"),
        F.when(F.col("_pick").isNotNull(), F.col("is_foggy_at_7pm")).alias("is_foggy_at_7pm"),
        F.when(F.col("_pick").isNotNull(), F.col("fog_fraction")).alias("fog_fraction"),
        F.col("_pick").isNotNull().alias("_has_row"),
        F.col("is_foggy_at_7pm").alias("_evening_label"),
        F.col("valid_points").alias("_valid_points"),
    )
    return attach_yesterday(today)


def evening_rows(features: DataFrame, threshold: float = FOG_THRESHOLD, hour: int = TARGET_HOUR) -> DataFrame:
    """Today's part of the training table: station-evenings having a complete report,
    with the evening label and the nearest-hour feature row, without yesterday."""
    labelled = evening_labels_from_counts(evening_summary(features, hour).filter(F.col("_pick").isNotNull()), threshold)
    return labelled.select(
        "local_date",
        "station_id",
        *[F.col(f"_pick.row.{c}").alias(c) for c in S.EVENING_FEATURE_COLUMNS if c != "month"],
        F.col("_pick.row.season").alias("season"),
        F.month("local_date").cast("bigint").alias("month"),
        "is_foggy_at_7pm",
        "fog_fraction",
    )


def attach_yesterday(today: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Add the previous calendar day's temperature, dew point, humidity, visibility
    and label. All five are NULL when that day has no row or no known label.

    Without ``history`` they come from ``today`` itself: the previous row of the
    same station in date order, used only when it is the day before. A station has
    at most one row per day, so this window's groups are bounded by the number of
    days, and the evening table is computed once instead of twice for a self-join.
    With ``history`` (a stored earlier build) it is a left join on the day before.
    """
    if history is None:
        w = Window.partitionBy("station_id").orderBy("local_date")
        prev = F.lag(
            F.struct(F.col("local_date").alias("d"), *[F.col(src).alias(name) for name, src in S.YESTERDAY_SPECS])
        ).over(w)
        usable = (prev["d"] == F.date_sub(F.col("local_date"), 1)) & prev["is_foggy_at_7pm_yesterday"].isNotNull()
        # A day without a training row has no label to copy, which the check above covers.
        return today.withColumn("_prev", prev).withColumns(
            {name: F.when(F.col("_prev")["d"].isNotNull() & usable, F.col("_prev")[name]) for name, _ in S.YESTERDAY_SPECS}
        ).drop("_prev")
    yesterday = history.filter(F.col(S.LABEL_COLUMN).isNotNull()).select(
        F.date_add("local_date", 1).alias("local_date"),
        "station_id",
        *[F.col(src).alias(name) for name, src in S.YESTERDAY_SPECS],
    )
    return today.join(yesterday, ["local_date", "station_id"], "left")


def build_training_table(features: DataFrame, threshold: float = FOG_THRESHOLD) -> DataFrame:
    """Features to the 29-column training table, one row per station-evening.

    ``season`` is the feature row's season; ``month`` comes from the local date.
    Yesterday's columns come from the same build.
    """
    training = training_of(evening_summary(features), threshold)
    return training.filter(F.col("_has_row")).select(*S.TRAINING_COLUMNS)


def training_without_gaps(features: DataFrame, threshold: float = FOG_THRESHOLD) -> DataFrame:
    """The training table without the station-days that are evening gaps, from one
    summary: a gap day has no complete report, so the filter is on the same rows."""
    evenings = training_of(evening_summary(features), threshold)
    return evenings.filter(F.col("_has_row") & (F.col("_valid_points") > 0)).select(*S.TRAINING_COLUMNS)


def exclude_gaps(training: DataFrame, gaps: DataFrame) -> DataFrame:
    """Training rows whose station-day is not listed in ``gaps``."""
    return training.join(gaps.select("local_date", "station_id"), ["local_date", "station_id"], "left_anti")

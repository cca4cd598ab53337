"""Fog climatology, episodes and evening-label analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume import schemas as S
from brume.functions.calendar import DEFAULT_TZ, season_of_month, to_local
from brume.operators.evenings import EVENING_START_MINUTE
from brume.operators.features import series_order
from brume.operators.series import PART, own_rows, series_window, split_series
from brume.operators.sizing import join_small, settle


def daily_station_summary(features: DataFrame) -> DataFrame:
    """Per station and local day: reports, temperature range and mean, mean
    humidity, lowest visibility, and labelled and foggy report counts."""
    return features.groupBy("station_id", "local_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        F.avg("temp_c").alias("mean_temp_c"),
        F.avg("humidity_percent").alias("mean_humidity"),
        F.min("visibility_km").alias("min_visibility_km"),
        F.count_if(F.col("is_foggy").isNotNull()).alias("labelled"),
        F.count_if(F.col("is_foggy")).alias("foggy"),
    )


def fog_climatology_by_hour(features: DataFrame) -> DataFrame:
    """Share of foggy reports per station, local month and local hour (labelled reports only)."""
    return (
        features.filter(F.col("is_foggy").isNotNull())
        .groupBy("station_id", "month", "local_hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("labelled"),
            F.count_if(F.col("is_foggy")).alias("foggy"),
        )
        .withColumn("fog_share", F.col("foggy") / F.col("labelled"))
    )


def season_fog_rates(labels: DataFrame) -> DataFrame:
    """Share of labelled evenings that were foggy, per station and season."""
    return (
        labels.filter(F.col("is_foggy_at_7pm").isNotNull())
        .withColumn("season", season_of_month(F.month("local_date")))
        .groupBy("station_id", "season")
        .agg(
            F.count(F.lit(1)).alias("evenings"),
            F.count_if(F.col("is_foggy_at_7pm")).alias("foggy_evenings"),
        )
        .withColumn("rate", F.col("foggy_evenings") / F.col("evenings"))
    )


def network_fog_rates(labels: DataFrame, stations: DataFrame) -> DataFrame:
    """Share of labelled evenings that were foggy, per station network and season.

    Every evening weighs the same. Stations missing from ``stations`` count under network NULL.
    """
    networks = stations.select("station_id", "network")
    return (
        season_fog_rates(labels)
        .join(networks, "station_id", "left")
        .groupBy("network", "season")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.sum("evenings").alias("evenings"),
            F.sum("foggy_evenings").alias("foggy_evenings"),
        )
        .withColumn("rate", F.col("foggy_evenings") / F.col("evenings"))
    )


def onset_lead_times(onsets: DataFrame, labels: DataFrame) -> DataFrame:
    """Per station: how many foggy and clear evenings had a fog onset earlier that local day,
    and how many minutes before the evening window the last one came.

    An onset on a clear evening is a false alarm. Onsets within or after the window, and on
    days without an evening label, count nowhere.
    """
    local = to_local(F.col("onset_time"))
    window_start = F.to_date(local).cast("timestamp_ntz") + F.expr(f"INTERVAL {EVENING_START_MINUTE} MINUTES")
    # The clock changes at night, so a lead across the change is measured between UTC times.
    start_utc = F.convert_timezone(F.lit(DEFAULT_TZ), F.lit("UTC"), window_start)
    elapsed = (
        F.unix_micros(start_utc.cast("timestamp")) - F.unix_micros(F.col("onset_time").cast("timestamp"))
    ) / F.lit(6e7)
    warnings = (
        onsets.filter(local < window_start)
        .groupBy("station_id", F.to_date(local).alias("local_date"))
        .agg(F.min(elapsed).alias("lead"))
    )
    foggy, warned = F.col("is_foggy_at_7pm"), F.col("lead").isNotNull()
    lead_of_foggy = F.when(foggy, F.col("lead"))
    return (
        labels.filter(foggy.isNotNull())
        .join(warnings, ["station_id", "local_date"], "left")
        .groupBy("station_id")
        .agg(
            F.count_if(foggy).alias("foggy_evenings"),
            F.count_if(foggy & warned).alias("foggy_warned"),
            F.count_if(~foggy).alias("clear_evenings"),
            F.count_if(~foggy & warned).alias("clear_warned"),
            F.min(lead_of_foggy).alias("min_lead_minutes"),
            F.median(lead_of_foggy).alias("median_lead_minutes"),
            F.max(lead_of_foggy).alias("max_lead_minutes"),
        )
    )


def fog_rate_by_dewpoint_spread(features: DataFrame) -> DataFrame:
    """Share of foggy reports per whole-degree bin of temperature minus dew point."""
    return (
        features.filter(
            F.col("is_foggy").isNotNull() & F.col("temp_c").isNotNull() & F.col("dewpoint_c").isNotNull()
        )
        .withColumn("spread_bin", F.floor(F.col("temp_c") - F.col("dewpoint_c")).cast("bigint"))
        .groupBy("spread_bin")
        .agg(F.count(F.lit(1)).alias("reports"), F.count_if(F.col("is_foggy")).alias("foggy"))
        .withColumn("fog_share", F.col("foggy") / F.col("reports"))
    )


def _with_previous_label(features: DataFrame, part_rows: int) -> DataFrame:
    """Each report with the previous report's label and time in its station's series order."""
    split = split_series(features, "station_id", "timestamp", 1, part_rows)
    w = series_window("station_id", series_order())
    return split.withColumns(
        {
            "_prev_foggy": F.lag("is_foggy", 1).over(w),
            "_prev_time": F.lag("timestamp_dt", 1).over(w),
        }
    )


def fog_onsets(features: DataFrame, part_rows: int | None = None) -> DataFrame:
    """Foggy reports whose previous report at the station was not foggy (or that
    open the station's series), with the previous report's time."""
    marked = own_rows(_with_previous_label(features, part_rows))
    return marked.filter(
        F.col("is_foggy") & ~F.coalesce(F.col("_prev_foggy"), F.lit(False))
    ).select(
        "station_id",
        F.col("timestamp_dt").alias("onset_time"),
        F.col("_prev_time").alias("previous_time"),
        "visibility_km",
    )


def fog_episodes(features: DataFrame, part_rows: int | None = None) -> DataFrame:
    """Maximal runs of consecutive foggy reports per station, with first and last
    time, report count and duration in minutes.

    A run starts at a foggy report whose predecessor is not foggy. Within each part
    of a station's series, foggy reports are grouped into run fragments by a running
    count of starts (fragment 0 continues a run from an earlier part). Fragments are
    far fewer than reports and are computed once and settled; a prefix sum of
    starts over the parts numbers them globally, and fragments with the same number
    merge into one episode. A long run is never gathered in one place.
    """
    marked = _with_previous_label(features, part_rows)
    start = F.col("is_foggy") & ~F.coalesce(F.col("_prev_foggy"), F.lit(False))
    w = series_window("station_id", series_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = own_rows(
        marked.withColumn(
            "_local_run",
            F.sum(F.when(start & ~F.col("_series_context"), 1).otherwise(0)).over(w),
        )
    ).filter(F.col("is_foggy"))
    fragments = settle(
        counted.groupBy("station_id", PART, "_local_run").agg(
            F.min("timestamp_dt").alias("start_time"),
            F.max("timestamp_dt").alias("end_time"),
            F.count(F.lit(1)).alias("reports"),
        )
    )
    starts = F.max(F.col("_local_run")).over(Window.partitionBy("station_id", PART))
    before = Window.partitionBy("station_id").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    per_part = (
        fragments.select("station_id", PART, starts.alias("_starts"))
        .distinct()
        .withColumn("_offset", F.coalesce(F.sum("_starts").over(before), F.lit(0)))
        .drop("_starts")
    )
    numbered = join_small(fragments, per_part, ["station_id", PART]).withColumn(
        "_episode", F.col("_offset") + F.col("_local_run")
    )
    episodes = numbered.groupBy("station_id", "_episode").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("reports").cast("bigint").alias("reports"),
    )
    minutes = (
        F.unix_micros(F.col("end_time").cast("timestamp")) - F.unix_micros(F.col("start_time").cast("timestamp"))
    ) / F.lit(60_000_000.0)
    return episodes.select(
        "station_id", "start_time", "end_time", "reports", minutes.alias("duration_minutes")
    )


def _complete(df: DataFrame, columns: list[str] = S.TRAINING_COLUMNS):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def station_evening_coverage(evenings: DataFrame) -> DataFrame:
    """Per station with evening reports: evenings, labelled evenings, evenings with
    a feature row, with a label, and complete (no NULL training column).

    ``evenings`` is the per-evening table of :func:`brume.operators.evenings.training_of`,
    so labels and training rows come from one aggregation and one station pass.
    """
    has_row = F.col("_has_row")
    return evenings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("evenings"),
        F.count_if(F.col("_evening_label").isNotNull()).alias("labelled"),
        F.count_if(has_row).alias("with_features"),
        F.count_if(has_row & F.col("is_foggy_at_7pm").isNotNull()).alias("with_label"),
        F.count_if(has_row & _complete(evenings)).alias("complete"),
    )


def training_label_balance(training: DataFrame) -> DataFrame:
    """Foggy, clear and complete labelled evenings per station and season."""
    return (
        training.filter(F.col("is_foggy_at_7pm").isNotNull())
        .groupBy("station_id", "season")
        .agg(
            F.count_if(F.col("is_foggy_at_7pm")).alias("foggy"),
            F.count_if(~F.col("is_foggy_at_7pm")).alias("clear"),
            F.count_if(_complete(training)).alias("complete"),
        )
    )


def _with_both_labels(training: DataFrame) -> DataFrame:
    return training.filter(
        F.col("is_foggy_at_7pm").isNotNull() & F.col("is_foggy_at_7pm_yesterday").isNotNull()
    )


def evening_label_transitions(training: DataFrame) -> DataFrame:
    """How often each (yesterday, today) evening-label pair occurs per station."""
    return (
        _with_both_labels(training)
        .groupBy(
            "station_id",
            F.col("is_foggy_at_7pm_yesterday").alias("yesterday_foggy"),
            F.col("is_foggy_at_7pm").alias("today_foggy"),
        )
        .agg(F.count(F.lit(1)).alias("evenings"))
    )


def persistence_baseline_metrics(training: DataFrame) -> DataFrame:
    """Accuracy, precision and recall of predicting tonight's label as yesterday's,
    per season and over all seasons (``all``); a rollup gives both in one pass."""
    pred, actual = F.col("is_foggy_at_7pm_yesterday"), F.col("is_foggy_at_7pm")
    agg = (
        _with_both_labels(training)
        .rollup("season")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(pred == actual).alias("_hits"),
            F.count_if(pred & actual).alias("_tp"),
            F.count_if(pred & ~actual).alias("_fp"),
            F.count_if(~pred & actual).alias("_fn"),
            F.grouping("season").alias("_total"),
        )
    )
    tp = F.col("_tp").cast("double")
    return agg.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("season")).alias("season"),
        "n",
        (F.col("_hits") / F.col("n")).alias("accuracy"),
        F.coalesce(F.try_divide(tp, F.nullif(F.col("_tp") + F.col("_fp"), F.lit(0))), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(tp, F.nullif(F.col("_tp") + F.col("_fn"), F.lit(0))), F.lit(0.0)).alias("recall"),
    )


def row_funnel(training: DataFrame) -> DataFrame:
    """Labelled training rows loaded for modelling, the column count, and the rows
    left after dropping any row with a missing value."""
    labelled = F.col("is_foggy_at_7pm").isNotNull()
    return training.agg(
        F.count_if(labelled).alias("rows_loaded"),
        F.lit(len(S.TRAINING_COLUMNS)).cast("bigint").alias("columns_loaded"),
        F.count_if(labelled & _complete(training)).alias("rows_complete"),
    )

"""Jobs over the report archive: cleaning checks, profiles, climatology and evenings.

Every function takes a session and the data folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brume.operators import climate, clean, evenings, features, quality
from brume.plans import pipeline as P
from brume.plans.files import work_dir
from brume.session import use_utc
from brume.sources import tables
from brume.sources.store import VersionedTable


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.raw_reports(spark, data_dir)


# Cleaning and staging.

def clean_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw report rows as 21 typed, renamed columns, one row per input row."""
    return P.clean_reports(spark, data_dir)


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports with UTC and Pacific calendar fields and metric units."""
    return P.staged_reports(spark, data_dir)


def build_fog_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fog label, per-station lags, deltas, 3-report means, night flag, month, season."""
    return P.feature_reports(spark, data_dir)


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and local evening: 7 PM features, label, yesterday."""
    return P.training_table(spark, data_dir)


def evening_fog_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and foggy evening-window report counts, fog fraction and label."""
    return P.evening_labels(spark, data_dir)


def evening_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-evenings with window reports but none complete enough for features."""
    return evenings.evening_gaps(P.labelled_reports(spark, data_dir))


def exclude_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table without the station-days listed by ``evening_gaps``."""
    return evenings.training_without_gaps(P.feature_reports_with_position(spark, data_dir))


# Raw-report checks.

def numeric_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric cells whose text is neither a number nor the missing marker, stored for review."""
    quarantine = VersionedTable(spark, work_dir(spark, data_dir, "quarantined_cells"))
    quarantine.write(clean.numeric_parse_failures(_raw(spark, data_dir)))
    return quarantine.read()


def drop_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct raw report row."""
    return clean.drop_duplicate_reports(_raw(spark, data_dir))


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-times reported more than once with different contents."""
    return clean.conflicting_reports(_raw(spark, data_dir))


def empty_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields that never hold a value."""
    return quality.empty_raw_columns(_raw(spark, data_dir))


def data_quality_by_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, repeats and missing shares per station and UTC month."""
    return quality.data_quality_by_station_month(_raw(spark, data_dir))


# Clean-report profiles.

def check_not_null_reports(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """NULL counts of the required clean columns (time, temperature).

    The check passes when both are 0. With ``strict`` a failed check raises, which stops a
    scheduled job before the steps that follow it."""
    clean_rows = P.clean_reports(spark, data_dir)
    if strict:
        quality.assert_not_null(clean_rows)
    return quality.check_not_null(clean_rows)


def profile_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum per numeric column."""
    return quality.profile_observations(P.clean_reports(spark, data_dir))


def observation_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per numeric column."""
    return quality.observation_quartiles(P.clean_reports(spark, data_dir))


def weather_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per present-weather text."""
    return quality.weather_code_counts(P.clean_reports(spark, data_dir))


def preview_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 clean reports in station and time order."""
    return quality.preview(P.clean_reports(spark, data_dir))


def station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station with metadata, report count, first and last report."""
    return quality.station_inventory(tables.stations(spark, data_dir), P.clean_reports(spark, data_dir))


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of six hours or more without a report, per station."""
    return quality.report_gaps(P.clean_reports(spark, data_dir))


def report_interval_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median minutes between consecutive reports, per station."""
    return quality.report_interval_median(P.clean_reports(spark, data_dir))


def visibility_percentiles_by_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th visibility percentiles per station and month."""
    return quality.visibility_percentiles_by_station_month(P.staged_reports(spark, data_dir))


def latest_report_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's most recent clean report."""
    return quality.latest_report_per_station(P.clean_reports(spark, data_dir))


# Climatology and evenings.

def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local day: counts, temperature, humidity, visibility, fog."""
    return climate.daily_station_summary(P.labelled_reports(spark, data_dir))


def fog_climatology_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of foggy reports per station, local month and hour."""
    return climate.fog_climatology_by_hour(P.labelled_reports(spark, data_dir))


def season_fog_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of foggy evenings per station and season."""
    return climate.season_fog_rates(P.evening_labels(spark, data_dir))


def fog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive foggy reports per station."""
    return climate.fog_episodes(P.labelled_reports(spark, data_dir))


def fog_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports where a station turns foggy."""
    return climate.fog_onsets(P.labelled_reports(spark, data_dir))


def station_network_fog_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of foggy evenings per station network and season."""
    return climate.network_fog_rates(P.evening_labels(spark, data_dir), tables.stations(spark, data_dir))


def fog_onset_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long before the evening fog sets in, per station."""
    return climate.onset_lead_times(fog_onsets(spark, data_dir), P.evening_labels(spark, data_dir))


def long_range_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes over 6 and 12 hours and the last day's fog share, per station and time."""
    return features.long_range_features(P.clean_reports(spark, data_dir))


def fog_rate_by_dewpoint_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of foggy reports per whole-degree dew-point spread."""
    return climate.fog_rate_by_dewpoint_spread(P.labelled_reports(spark, data_dir))


def station_evening_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, how many evenings survive each step toward training."""
    reports = P.feature_reports_with_position(spark, data_dir)
    return climate.station_evening_coverage(evenings.training_of(evenings.evening_summary(reports)))


def training_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foggy and clear training evenings per station and season."""
    return climate.training_label_balance(P.training_table(spark, data_dir))


def evening_label_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (yesterday, today) evening-label pairs per station."""
    return climate.evening_label_transitions(P.training_table(spark, data_dir))


def persistence_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill of predicting tonight's label as yesterday's, per season and overall."""
    return climate.persistence_baseline_metrics(P.training_table(spark, data_dir))


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows loaded for modelling and rows left with no missing value."""
    return climate.row_funnel(P.training_table(spark, data_dir))

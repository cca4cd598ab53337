"""The report pipeline as lazy plans over a data folder.

Each function takes a session and the folder holding the stored tables and returns
a DataFrame; nothing runs until the caller acts on it. The stages chain as

    raw_reports -> clean -> staged -> features -> training table

and every later job starts from one of these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brume.operators.clean import clean_observations
from brume.operators.evenings import build_training_table, evening_fog_labels as _evening_labels
from brume.operators.features import add_calendar_context, build_features, feature_series, label_fog
from brume.operators.stage import stage_observations
from brume.session import use_utc
from brume.sources import tables


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return clean_observations(tables.raw_reports(spark, data_dir))


def staged_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_observations(clean_reports(spark, data_dir))


def labelled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reports with fog label, night flag, month and season: all that jobs need which
    look at no neighbouring reports."""
    return add_calendar_context(label_fog(staged_reports(spark, data_dir)))


def feature_reports(spark: SparkSession, data_dir: str, part_rows: int | None = None) -> DataFrame:
    return build_features(staged_reports(spark, data_dir), part_rows)


def feature_reports_with_position(
    spark: SparkSession, data_dir: str, part_rows: int | None = None
) -> DataFrame:
    return feature_series(staged_reports(spark, data_dir), part_rows)


def training_table(spark: SparkSession, data_dir: str, part_rows: int | None = None) -> DataFrame:
    return build_training_table(feature_reports_with_position(spark, data_dir, part_rows))


def evening_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evening_labels(labelled_reports(spark, data_dir))

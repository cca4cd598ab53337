"""Streaming jobs over the stored tables, run until the available input is processed.

Each job keeps its checkpoint and sink below the shared checkpoint folder, named
after the data folder it reads; running a job again resumes from its checkpoint,
so every input row is processed exactly once. The returned DataFrame is the
sink's final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brume.plans.files import work_dir
from brume.plans.modelling import fitted_models
from brume.session import use_utc
from brume.streaming import jobs as SJ
from brume.streaming.sources import table_stream


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = work_dir(spark, data_dir, "streams", name)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_stage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports cleaned and staged as they arrive."""
    use_utc(spark)
    sink, checkpoint = _paths(spark, data_dir, "staged_reports")
    SJ.stage_report_stream(table_stream(spark, data_dir, "raw_reports"), sink, checkpoint)
    return spark.read.parquet(sink)


def stream_evening_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evening fog labels kept up to date as reports arrive."""
    use_utc(spark)
    sink, checkpoint = _paths(spark, data_dir, "evening_labels")
    SJ.evening_label_stream(table_stream(spark, data_dir, "raw_reports"), sink, checkpoint)
    return SJ.read_evening_labels(spark, sink)


def fog_onset_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for reports where a station turns foggy, kept up to date as reports arrive."""
    use_utc(spark)
    sink, checkpoint = _paths(spark, data_dir, "onset_alerts")
    SJ.onset_alert_stream(table_stream(spark, data_dir, "raw_reports"), f"{sink}/rows", f"{sink}/alerts", checkpoint)
    return SJ.read_onset_alerts(spark, f"{sink}/alerts")


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored as they arrive with both fitted models."""
    use_utc(spark)
    models = fitted_models(spark, data_dir)
    sink, checkpoint = _paths(spark, data_dir, "scored_requests")
    SJ.score_request_stream(table_stream(spark, data_dir, "fog_requests"), models, sink, checkpoint)
    return SJ.read_scores(spark, sink)


def request_volume_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC minute and outcome, counted as they arrive."""
    use_utc(spark)
    sink, checkpoint = _paths(spark, data_dir, "request_volume")
    SJ.request_volume_stream(table_stream(spark, data_dir, "fog_requests"), sink, checkpoint)
    return SJ.read_request_volume(spark, sink)


def dedupe_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first copy of each request id, as requests arrive."""
    use_utc(spark)
    sink, checkpoint = _paths(spark, data_dir, "deduped_requests")
    source = table_stream(spark, data_dir, "fog_requests")
    SJ.dedupe_request_stream(source, sink, checkpoint)
    return SJ.read_deduped(spark, sink, source.schema)

"""Continuous versions of the report and request jobs (Structured Streaming).

Each job reads its source as a stream and keeps its progress in a checkpoint. File sinks
commit through the checkpoint log. The other jobs store what each micro-batch changed in
a folder of its own, which only a replay of that batch writes again; readers take the
newest change of each key. Nothing stored earlier is rewritten, so a job stopped at
any moment and started again neither loses nor repeats input.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume.operators import requests as R
from brume.operators.clean import clean_observations
from brume.operators.climate import fog_onsets
from brume.operators.evenings import evening_labels_from_counts, evening_window
from brume.operators.features import label_fog
from brume.operators.sizing import settle
from brume.operators.stage import stage_observations
from brume.streaming.sources import run_available

BATCH = "batch"
EVENING_COUNTS = "local_date date, station_id string, total_valid_points bigint, foggy_points bigint"
ONSETS = "station_id string, onset_time timestamp_ntz, previous_time timestamp_ntz, visibility_km double"
ONSET_STARTS = "station_id string, start_time timestamp_ntz"
REQUEST_VOLUME = "window_start timestamp, outcome string, requests bigint"
SCORES = (
    "request_id bigint, received_at timestamp, model string, probability_of_fog double, error string, status int"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def store_changes(changes: DataFrame, sink: str, batch_id: int) -> None:
    """Store what one micro-batch changed; a replay of the batch writes the same folder."""
    changes.write.mode("overwrite").parquet(posixpath.join(sink, f"{BATCH}={batch_id}"))


def read_changes(spark: SparkSession, sink: str, schema: str | T.StructType) -> DataFrame:
    """All stored changes with the number of their micro-batch (``batch``)."""
    columns = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = T.StructType([*columns.fields, T.StructField(BATCH, T.LongType())])
    if not _exists(spark, sink):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(sink)


def latest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest change of each key."""
    columns = [c for c in changes.columns if c != BATCH]
    rest = F.struct(*[c for c in columns if c not in keys])
    return changes.groupBy(*keys).agg(F.max_by(rest, BATCH).alias("_row")).select(*keys, "_row.*").select(*columns)


def stage_report_stream(raw_stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Clean and stage raw reports as they arrive, appending to the staged table."""
    staged = stage_observations(clean_observations(raw_stream))
    run_available(staged.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def evening_label_stream(raw_stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep evening counts up to date as reports arrive, late ones included.

    The per-evening counts are streaming state (one row per station-evening); each
    micro-batch stores only the evenings it changed.
    """
    labelled = label_fog(stage_observations(clean_observations(raw_stream)))
    counts = (
        evening_window(labelled)
        .groupBy("local_date", "station_id")
        .agg(
            F.count_if(F.col("is_foggy").isNotNull()).alias("total_valid_points"),
            F.count_if(F.col("is_foggy")).alias("foggy_points"),
        )
    )
    run_available(
        counts.writeStream.outputMode("update").foreachBatch(lambda batch, i: store_changes(batch, sink, i)), checkpoint
    )


def read_evening_labels(spark: SparkSession, sink: str) -> DataFrame:
    counts = latest_rows(read_changes(spark, sink, EVENING_COUNTS), ["local_date", "station_id"])
    return evening_labels_from_counts(counts).select(
        "local_date", "station_id", "total_valid_points", "foggy_points", "fog_fraction", "is_foggy_at_7pm"
    )


def onset_alert_stream(raw_stream: DataFrame, rows_sink: str, alerts_sink: str, checkpoint: str) -> None:
    """Maintain fog-onset alerts as reports arrive, late and out-of-order ones included.

    Each micro-batch's labelled reports are stored. Per station in the batch, only reports
    from the batch's earliest time on can change their onset status, so onsets are
    recomputed from the report just before that time onward. The batch stores these
    alerts and, per station, the time from which they replace earlier ones (NULL: all,
    after a report without a readable time).
    """
    labelled = label_fog(stage_observations(clean_observations(raw_stream)))

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store_changes(batch, rows_sink, batch_id)
        history = read_changes(spark, rows_sink, batch.schema)
        starts = settle(
            history.filter(F.col(BATCH) == batch_id)
            .groupBy("station_id")
            .agg(F.when(F.count_if(F.col("timestamp_dt").isNull()) == 0, F.min("timestamp_dt")).alias("start_time"))
        )
        history = history.drop(BATCH).join(starts, "station_id")
        before = history.filter(F.col("timestamp_dt") < F.col("start_time")).groupBy("station_id").agg(
            F.max("timestamp_dt").alias("_prev")
        )
        context = history.join(settle(before), "station_id", "left").filter(
            F.col("start_time").isNull() | F.col("_prev").isNull() | (F.col("timestamp_dt") >= F.col("_prev"))
        )
        alerts = (
            fog_onsets(context.drop("start_time", "_prev"))
            .join(starts, "station_id")
            .filter(F.col("start_time").isNull() | (F.col("onset_time") >= F.col("start_time")))
            .drop("start_time")
        )
        store_changes(alerts, posixpath.join(alerts_sink, "alerts"), batch_id)
        # Written last: without its start times a half-stored batch changes nothing.
        store_changes(starts, posixpath.join(alerts_sink, "starts"), batch_id)

    run_available(labelled.writeStream.foreachBatch(store), checkpoint)


def read_onset_alerts(spark: SparkSession, alerts_sink: str) -> DataFrame:
    """The alerts that no later micro-batch has replaced.

    A station's start times (one per micro-batch with reports from it) are gathered in an
    array; an alert counts when its batch is the last to have recomputed its time.
    """
    alerts = read_changes(spark, posixpath.join(alerts_sink, "alerts"), ONSETS)
    starts = read_changes(spark, posixpath.join(alerts_sink, "starts"), ONSET_STARTS)
    per_station = starts.groupBy("station_id").agg(F.collect_list(F.struct(BATCH, "start_time")).alias("_starts"))
    covering = F.filter("_starts", lambda s: s["start_time"].isNull() | (s["start_time"] <= F.col("onset_time")))
    newest = F.array_max(F.transform(covering, lambda s: s[BATCH]))
    live = alerts.join(per_station, "station_id").filter(F.col(BATCH) == newest)
    return live.select("station_id", "onset_time", "previous_time", "visibility_km")


def score_request_stream(
    requests_stream: DataFrame, models: dict[str, PipelineModel], sink: str, checkpoint: str
) -> None:
    """Score requests as they arrive with models loaded once for the run.

    Each micro-batch is scored like a stored table, so its payloads are parsed once."""

    def store(batch: DataFrame, batch_id: int) -> None:
        store_changes(R.score_requests(batch, models), sink, batch_id)

    run_available(requests_stream.writeStream.foreachBatch(store), checkpoint)


def read_scores(spark: SparkSession, sink: str) -> DataFrame:
    return read_changes(spark, sink, SCORES).drop(BATCH)


def request_volume_stream(requests_stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Count requests per UTC minute and outcome (route or ``rejected``) as they
    arrive; late requests update their minute's count."""
    assessed = R.assess_requests(requests_stream)
    outcome = F.when(F.col("error").isNull(), F.col("model")).otherwise(F.lit("rejected"))
    counts = assessed.groupBy(F.window("received_at", "1 minute").alias("w"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        store_changes(batch.select(F.col("w.start").alias("window_start"), "outcome", "requests"), sink, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(store), checkpoint)


def read_request_volume(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(read_changes(spark, sink, REQUEST_VOLUME), ["window_start", "outcome"])


def dedupe_request_stream(requests_stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep the copy of each request id that was received first, in whatever order copies arrive.

    The stream's state holds the earliest copy of each id. A micro-batch stores the ids whose
    earliest copy it brought or repeated; later copies change nothing.
    """
    kept = requests_stream.groupBy("request_id").agg(R.earliest_copy(requests_stream.columns).alias("_copy"))

    def store(batch: DataFrame, batch_id: int) -> None:
        store_changes(batch.select("request_id", "_copy.*"), sink, batch_id)

    run_available(kept.writeStream.outputMode("update").foreachBatch(store), checkpoint)


def read_deduped(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    return latest_rows(read_changes(spark, sink, schema), ["request_id"])

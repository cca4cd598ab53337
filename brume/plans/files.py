"""Jobs over downloaded report files: manifest, parsing, landing, merging, refresh.

Jobs that keep files (landed reports, stored tables) write below the session's
shared checkpoint folder, in a subfolder named after the data folder they read.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from brume import schemas as S
from brume.operators import merge as MG
from brume.operators import propagation as PR
from brume.operators.clean import clean_column, clean_observations
from brume.operators.evenings import build_training_table
from brume.operators.features import build_features, feature_series
from brume.operators.sizing import settle
from brume.operators.stage import stage_observations
from brume.session import job_dir, use_utc
from brume.sources import manifest as MF
from brume.sources import report_files as RF
from brume.sources import store as ST
from brume.sources import tables


def data_key(data_dir: str) -> str:
    """A short stable name for a data folder, used to keep each folder's files apart."""
    return hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]


def work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return job_dir(spark, data_key(data_dir), *parts)


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archive download request per station for the full period."""
    use_utc(spark)
    return MF.request_manifest(tables.stations(spark, data_dir))


def parse_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report line of every downloaded file, as 32 text fields."""
    use_utc(spark)
    return RF.parse_report_files(tables.report_files(spark, data_dir))


def land_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each file's latest non-empty download as a text file; one row per file."""
    use_utc(spark)
    root = work_dir(spark, data_dir, "landing")
    return RF.land_report_files(tables.report_files(spark, data_dir), root)


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose recent-period file still has to be fetched."""
    use_utc(spark)
    return RF.pending_downloads(tables.stations(spark, data_dir), tables.report_files(spark, data_dir))


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    parsed = RF.parse_report_files(tables.report_files(spark, data_dir))
    return MG.merge_report_files(tables.raw_reports(spark, data_dir), parsed)


def merge_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations, one row per station and time, with the downloaded files
    applied over the bulk reports (newest fetch winning)."""
    return MG.public_observations(_merged(spark, data_dir))


class ObservationStore:
    """The stored observation table, updated by applying landed report files."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = ST.VersionedTable(spark, root)

    def load_bulk(self, raw: DataFrame) -> int:
        return self.table.write(MG.bulk_observations(raw), sort_by=MG.KEY)

    def apply(self, parsed: DataFrame) -> int:
        """Apply parsed files and store the result as a new version.

        Re-applying files, or applying again after a stopped run, gives the same
        table, so a failed run is simply repeated.
        """
        current = self.table.read()
        return self.table.write(MG.apply_files(current, parsed), sort_by=MG.KEY)

    def read(self) -> DataFrame:
        return MG.public_observations(self.table.read())


def _features_of(observations: DataFrame) -> DataFrame:
    return build_features(stage_observations(observations.select(*S.CLEAN_COLUMNS)))


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bulk reports into the stored observation table and build the stored
    feature table from it; then apply the downloaded files to the observations and
    refresh only the features the merge touched. Returns the refreshed feature table.
    """
    use_utc(spark)
    base = work_dir(spark, data_dir, "incremental")
    store = ObservationStore(spark, f"{base}/observations")
    features = ST.VersionedTable(spark, f"{base}/features")
    bulk_version = store.load_bulk(tables.raw_reports(spark, data_dir))
    features.write(_features_of(store.table.read(bulk_version)), sort_by=["station_id", "timestamp_dt"])
    merged_version = store.apply(RF.parse_report_files(tables.report_files(spark, data_dir)))
    refreshed = MG.incremental_feature_refresh(
        features.read(), store.table.read(bulk_version), store.table.read(merged_version)
    )
    features.write(refreshed, sort_by=["station_id", "timestamp_dt"])
    return features.read().select(*S.FEATURE_COLUMNS)


def training_rows_changed_by_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-evenings whose training row the merge adds, removes or changes.

    The training table is built once, from the bulk reports. Only the evenings that new or
    corrected reports can reach are computed again and compared."""
    use_utc(spark)
    stored = settle(MG.bulk_observations(tables.raw_reports(spark, data_dir)))
    training = settle(build_training_table(feature_series(stage_observations(stored.select(*S.CLEAN_COLUMNS)))))
    applied = settle(PR.applied_reports(stored, RF.parse_report_files(tables.report_files(spark, data_dir))))
    features = settle(PR.changed_features(stored, applied))
    touched = settle(PR.touched_evenings(features))
    rows = PR.changed_training_rows(training, features, touched)
    return MG.training_changes(training.join(touched, S.TRAINING_KEYS, "left_semi"), rows)


def clean_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed report files straight from their folder, each by its own header.

    The downloads are landed first, and the typed rows are also written as headed CSV."""
    use_utc(spark)
    root = work_dir(spark, data_dir, "landing")
    RF.land_report_files(tables.report_files(spark, data_dir), root).write.format("noop").mode("overwrite").save()
    clean = RF.read_raw_csv(spark, root).select("file_name", *[clean_column(c) for c, _ in S.RENAMES])
    ST.write_clean_csv(clean, work_dir(spark, data_dir, "landed_clean_csv"))
    return clean


def load_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean reports as headed CSV, read them back with the fixed schema
    and store them as the observation source table."""
    use_utc(spark)
    base = work_dir(spark, data_dir, "source")
    csv_path = posixpath.join(base, "clean_csv")
    ST.write_clean_csv(clean_observations(tables.raw_reports(spark, data_dir)), csv_path)
    loaded = ST.read_clean_csv(spark, csv_path)
    table_path = posixpath.join(base, "source_table")
    ST.materialize(loaded, table_path)
    return spark.read.parquet(table_path)

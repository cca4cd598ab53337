"""Reading the stored tables a job starts from."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

SCAN_PARTITIONS_SETTING = "spark.brume.scan.partitions"
# Tables a data folder holds, one Parquet file or folder each.
TABLE_NAMES = ["raw_reports", "stations", "report_files", "fog_requests", "form_inputs"]


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Text that changes when a stored table does: from its file count, bytes and time of change."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(path)
    return f"{size.getFileCount()}-{size.getLength()}-{fs.getFileStatus(path).getModificationTime()}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table. Filters and column choices push down into the scan.

    A table stored in one or two large row groups scans in as many tasks. The session
    setting ``spark.brume.scan.partitions`` deals its rows out over that many; it is off unless set.
    """
    table = spark.read.parquet(table_path(data_dir, name))
    partitions = spark.conf.get(SCAN_PARTITIONS_SETTING, None)
    return table.repartition(int(partitions)) if partitions else table


def raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_reports")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files")


def fog_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fog_requests")


def form_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "form_inputs")

"""Stored tables: headed CSV round trips and versioned Parquet tables.

A versioned table lives in a folder of numbered versions (``v=00000001`` ...) and
a small ``_current`` file naming the complete one. A new version is written in
full before ``_current`` moves to it, so readers never see a half-written table
and a failed build leaves the previous version current.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume import schemas as S

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_clean_csv(clean: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write clean observations as headed CSV with no index column.

    NULL is written as ``\\N`` and empty text as ``""``, white space around text stays, and
    timestamps keep microseconds and their UTC offset, so reading back loses nothing. Text may
    hold line breaks, so one task reads a whole file; ``rows_per_file`` bounds what it reads.
    """
    rows = clean.select(*S.CLEAN_COLUMNS).write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    rows.options(**_CSV_OPTIONS).csv(path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read clean-observation CSV with the fixed 21-column schema (no inference)."""
    return spark.read.schema(S.CLEAN_SCHEMA).options(**_CSV_OPTIONS).csv(path)


def materialize(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Replace a stored Parquet table in full, in the order of ``sort_by`` across its files,
    so that scans for a station or period read few of them."""
    out = df.sort(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def read_text(spark: SparkSession, path: str) -> str | None:
    """The first line of a small file, or None without such a file."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file in one step, so that readers find the old text or the new one."""
    jvm = spark.sparkContext._jvm
    fs, hpath = _hadoop_fs(spark, path)
    temp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(temp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    files.rename(fs.makeQualified(temp), fs.makeQualified(hpath), options)


class VersionedTable:
    """A Parquet table replaced by writing complete new versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def current_version(self) -> int | None:
        text = read_text(self.spark, posixpath.join(self.root, "_current"))
        return int(text) if text else None

    def version_path(self, version: int) -> str:
        return posixpath.join(self.root, f"v={version:08d}")

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version))

    def write(self, df: DataFrame, sort_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and make it current; returns its number."""
        version = (self.current_version() or 0) + 1
        materialize(df, self.version_path(version), sort_by)
        self.make_current(version)
        return version

    def make_current(self, version: int) -> None:
        """Let readers find a version that is stored in full."""
        write_text(self.spark, posixpath.join(self.root, "_current"), str(version))


def row_count_and_width(df: DataFrame) -> tuple[int, int]:
    return df.agg(F.count(F.lit(1))).first()[0], len(df.columns)


class MonthlyTable:
    """A Parquet table of reports in folders by month and group of stations.

    Changes replace only the folders they fall in; the files of all others stay as they are.
    Reports without a time share month 0.
    """

    PARTITIONS = ["period", "station_group"]

    def __init__(self, spark: SparkSession, path: str, station_groups: int = 8):
        self.spark = spark
        self.path = path
        self.station_groups = station_groups

    def _placed(self, rows: DataFrame) -> DataFrame:
        month = F.year("timestamp") * 100 + F.month("timestamp")
        group = F.pmod(F.xxhash64("station_id"), F.lit(self.station_groups)).cast("int")
        return rows.withColumns({"period": F.coalesce(month, F.lit(0)), "station_group": group})

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(*self.PARTITIONS)

    def load(self, rows: DataFrame) -> None:
        """Replace all folders that ``rows`` fall in; on an empty path, the first load."""
        placed = self._placed(rows)
        placed = placed.repartition(*self.PARTITIONS, F.to_date("timestamp")).sortWithinPartitions(*self.PARTITIONS, "station_id", "timestamp")
        writer = placed.write.partitionBy(*self.PARTITIONS).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def changed_folders(self, rows: DataFrame) -> DataFrame:
        """Full new contents of the folders that ``rows`` fall in: ``rows`` take the place of stored
        reports with the same station and time, and the others stay. Pass them to :meth:`load`."""
        new = self._placed(rows)
        folders = new.select(*self.PARTITIONS).distinct()
        stored = self.spark.read.parquet(self.path).join(F.broadcast(folders), self.PARTITIONS, "left_semi")
        keys = rows.select(F.col("station_id").alias("_station"), F.col("timestamp").alias("_time")).distinct()
        same = F.col("station_id").eqNullSafe(F.col("_station")) & F.col("timestamp").eqNullSafe(F.col("_time"))
        return stored.join(keys, same, "left_anti").unionByName(new).drop(*self.PARTITIONS)

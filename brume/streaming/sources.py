"""Streaming reads of stored tables and runs that process what is available."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from brume.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, max_bytes: int = 8 << 30) -> DataFrame:
    """Read a stored Parquet table as a stream of its files, oldest first.

    New files landing in the table are picked up as they arrive. A micro-batch takes all
    that wait, up to ``max_bytes``: each has a fixed cost, so their number follows the
    bytes that arrived and not the number of files. A table kept as one file is read
    through its folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop.

    Progress is committed to ``checkpoint`` after each micro-batch: a run that is
    stopped and started again resumes after the last committed batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.session import shared_dir


def new_folder(spark, name: str) -> str:
    """A path for one run's files, new on every call, below the shared checkpoint folder."""
    return posixpath.join(shared_dir(spark), "corpus", f"{name}-{uuid.uuid4().hex}")


BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
"""Text that moves to a Python worker at a time. Spark's default of 64 MB takes several times as
much memory outside the heap for every core."""


WORKER_MEMORY = {"ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_MMAP_THRESHOLD_": str(1 << 20)}
"""Environment in which Python workers hand freed arrays of a megabyte or more back at once."""


def save_worker_memory(spark) -> None:
    """Set this session up for long runs over text: Python workers get small batches and keep no
    freed memory. Holds also for results that are computed after the caller has returned them."""
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    spark.sparkContext.environment.update(WORKER_MEMORY)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: cuts its lineage and spares later passes the work.

    While it runs, Arrow batches have ``BATCH_BYTES`` at most.
    """
    path = new_folder(df.sparkSession, name)
    before = df.sparkSession.conf.get(BATCH_SETTING)
    df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        df.sparkSession.conf.set(BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BROADCAST_ROWS = 1_000_000
"""Largest table of hashes or ids (about 16 bytes a row) that is copied to every task."""


def small(rows: DataFrame) -> DataFrame:
    """Copy a table to every task if its counted size allows it; otherwise leave the join to Spark."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


FILTER_BITS = 1 << 29
"""Largest bitmap that is copied to every task: 64 MB."""


def likely(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows whose ``column`` is among ``ids``, and a few others by chance.

    Keeps most other rows out of the shuffle of a join that follows. Ids set bits in a bitmap of
    bounded size by their hash, so one row in sixteen or fewer passes by chance, and more only
    where there are over 30 million ids. Rows without an id may pass or not.
    """
    bits = min(1 << max(4 * ids.count(), 1 << 11).bit_length() + 2, FILTER_BITS)
    place = F.pmod(F.xxhash64(column), F.lit(bits))
    marks = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_marks")
    )
    marked = rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_part")
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return marked.where(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0).drop("_part", "_marks")

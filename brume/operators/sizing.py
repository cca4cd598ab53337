"""Small derived tables, stored once so that Spark knows their size in later joins."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame

from brume.session import shared_dir


def settle(small: DataFrame) -> DataFrame:
    """Compute a derived table once and read it back from the shared folder.

    Later plans read the stored rows instead of repeating the aggregate that made them,
    and a lost executor does not force it to run again. The stored files tell the optimizer
    how many bytes the table has, so it broadcasts a small one and shuffles a large one,
    by ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = small.sparkSession
    path = posixpath.join(shared_dir(spark), "settled", uuid.uuid4().hex)
    small.write.parquet(path)
    return spark.read.schema(small.schema).parquet(path)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` with a derived table that is stored first (see :func:`settle`)."""
    return big.join(settle(small), on, how)

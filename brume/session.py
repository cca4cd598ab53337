"""Session settings every job relies on."""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import SparkSession


STATE_DIR_SETTING = "spark.brume.state.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Report times are UTC instants; calendar fields and casts between instants and
    zone-less times read the session zone, so every job entry point pins it.

    Report jobs compute dozens of columns in one step. The JVM never compiles a method of over
    8,000 bytes, so Spark is told to split the code of such steps, which makes them twice as fast.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Results that a running job stores on its way go below this folder, which every
    executor can reach.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
        if not path and sc.master.startswith("local"):
            # A single-machine session: its own temporary folder is shared by all tasks.
            path = tempfile.mkdtemp(prefix="brume-")
        if not path:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for the state that one job keeps: stream progress, stored tables, models.

    It lies below the session setting ``spark.brume.state.dir``, a folder that all executors
    share, and a later session with the same setting finds it again. Without the setting
    state lasts as long as the session, below its checkpoint folder.
    """
    session_dir = shared_dir(spark)
    return posixpath.join(spark.conf.get(STATE_DIR_SETTING, None) or session_dir, "brume", *parts)

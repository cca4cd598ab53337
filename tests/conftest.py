from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("brume-tests")
        .config("spark.brume.scan.partitions", "8")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="brume-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="brume-test-", dir="/tmp")


@pytest.fixture(scope="session")
def stored_features(spark):
    """A function from a data folder to its stored feature table with series positions."""
    from pyspark.sql import functions as F

    from brume.operators.features import SERIES_POSITION
    from brume.plans.pipeline import feature_reports_with_position

    paths = {}

    def store(folder):
        if folder not in paths:
            paths[folder] = tempfile.mkdtemp(prefix="brume-features-", dir="/tmp") + "/table"
            position = F.col(f"{SERIES_POSITION}.part") * F.lit(10**9) + F.col(f"{SERIES_POSITION}.row")
            features = feature_reports_with_position(spark, folder).withColumn("series_row", position)
            features.drop(SERIES_POSITION).write.parquet(paths[folder])
        return paths[folder]

    return store

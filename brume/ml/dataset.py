"""Model inputs: labelled complete evenings, the 24-feature vector and the split."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume import schemas as S
from brume.operators.ranking import hash_bucket, running_totals

LABEL = "label"
FEATURES = "features"
SIDE = "side"
TEST_SHARE = 0.2
SEED = 42


def labelled_complete(training: DataFrame) -> DataFrame:
    """Training rows with a known label and no NULL in any column."""
    cond = F.col(S.LABEL_COLUMN).isNotNull()
    for c in S.TRAINING_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return training.filter(cond)


def feature_columns() -> dict[str, F.Column]:
    """The 24 model features as doubles, booleans as 0/1."""
    return {c: F.col(c).cast("double") for c in S.MODEL_FEATURES}


def model_rows(training: DataFrame) -> DataFrame:
    """(local_date, station_id, label, the 24 features as double columns)."""
    rows = labelled_complete(training)
    return rows.select(
        "local_date",
        "station_id",
        F.col(S.LABEL_COLUMN).cast("int").alias(LABEL),
        *[expr.alias(c) for c, expr in feature_columns().items()],
    )


def features_array(df: DataFrame) -> F.Column:
    return F.array(*[F.col(c) for c in S.MODEL_FEATURES])


def test_counts(n_by_class: dict[int, int], test_share: float = TEST_SHARE) -> dict[int, int]:
    """Test rows per class: ceil(share * n) in total, each class within one row of
    its share, remaining seats to the largest remainders."""
    n = sum(n_by_class.values())
    n_test = math.ceil(test_share * n)
    exact = {c: test_share * k for c, k in n_by_class.items()}
    counts = {c: math.floor(v) for c, v in exact.items()}
    left = n_test - sum(counts.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - counts[c]), c))[:max(left, 0)]:
        counts[c] += 1
    return counts


def stratified_split(rows: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``side`` ('train' or 'test'): a stratified split with class shares kept.

    Rows are ranked within their class by a seeded hash of (local_date, station_id),
    so the split does not depend on partitioning or row order. Class sizes are the
    only numbers brought to the driver.
    """
    n_by_class = {r[LABEL]: r["n"] for r in rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = test_counts(n_by_class, test_share)
    h = F.xxhash64(F.lit(seed), F.col("local_date"), F.col("station_id"))
    ranked = running_totals(
        rows.withColumn("_h", h),
        [LABEL],
        [F.col("_h"), F.col("local_date"), F.col("station_id")],
        hash_bucket(F.col("_h")),
        {"_rank": F.lit(1)},
    )
    limit = F.lit(0)
    for c, k in counts.items():
        limit = F.when(F.col(LABEL) == F.lit(c), F.lit(k)).otherwise(limit)
    return ranked.withColumn(SIDE, F.when(F.col("_rank") <= limit, "test").otherwise("train")).drop(
        "_h", "_rank"
    )


def scaler_stats(rows: DataFrame) -> DataFrame:
    """Mean and population standard deviation of each feature, one pass."""
    aggs = []
    for c in S.MODEL_FEATURES:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    row = rows.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(c).alias("feature"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
            )
            for i, c in enumerate(S.MODEL_FEATURES)
        ]
    )
    return row.select(F.inline(entries))


def feature_label_correlation(rows: DataFrame) -> DataFrame:
    """Pearson correlation of each feature with the 0/1 label (NULL when either is constant)."""
    label = F.col(LABEL).cast("double")
    aggs = []
    for c in S.MODEL_FEATURES:
        aggs += [
            F.try_divide(F.covar_pop(F.col(c), label), F.stddev_pop(c) * F.stddev_pop(label)).alias(f"{c}__r"),
            F.stddev_pop(c).alias(f"{c}__s"),
        ]
    aggs.append(F.stddev_pop(label).alias("_label_s"))
    row = rows.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(c).alias("feature"),
                F.when((F.col(f"{c}__s") > 0) & (F.col("_label_s") > 0), F.col(f"{c}__r")).alias(
                    "correlation"
                ),
            )
            for i, c in enumerate(S.MODEL_FEATURES)
        ]
    )
    return row.select(F.inline(entries))


"""Exact running totals and ranks without a single-task window.

A window ordered over a whole group runs in one task. Here the ordering key is
first cut into monotone buckets; totals per bucket form a small table whose prefix
sums give each bucket's offset, and a window per (group, bucket) adds the offset to
its own running totals. The result is exact, and no task holds more than one
bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brume.operators.sizing import join_small, settle

BUCKET = "_rank_bucket"


def running_totals(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    bucket: Column,
    values: dict[str, Column],
) -> DataFrame:
    """Add inclusive running sums of ``values`` in ``order`` within each group.

    ``bucket`` must be non-decreasing along ``order`` (for example a rounded score
    or the high bits of a hash), and ``order`` must be total within a group.
    """
    keyed = df.withColumn(BUCKET, bucket)
    for name, expr in values.items():
        keyed = keyed.withColumn(f"_v_{name}", expr)
    per_bucket = keyed.groupBy(*group, BUCKET).agg(
        *[F.sum(f"_v_{name}").alias(f"_b_{name}") for name in values]
    )
    before = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *group,
        BUCKET,
        *[F.coalesce(F.sum(f"_b_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in values],
    )
    joined = join_small(keyed, offsets, [*group, BUCKET])
    within = Window.partitionBy(*group, BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = joined.withColumns(
        {name: F.col(f"_o_{name}") + F.sum(f"_v_{name}").over(within) for name in values}
    )
    return out.drop(BUCKET, *[f"_v_{n}" for n in values], *[f"_o_{n}" for n in values])


def score_bucket(score: Column, buckets: int = 4096, descending: bool = False) -> Column:
    """Monotone bucket of a probability in [0, 1]."""
    b = F.least(F.greatest(F.floor(score * F.lit(buckets)), F.lit(0)), F.lit(buckets))
    return -b if descending else b


def hash_bucket(h: Column, bits: int = 12) -> Column:
    """Monotone bucket of a 64-bit hash: its top ``bits`` bits, sign included."""
    return F.shiftright(h, 64 - bits)


def exact_medians(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Exact ``median`` of a double column per group (mean of the middle two for an even count).

    Approximate quantiles just below and above the middle first enclose it. Only the
    values between them, under a thousandth of a group, are then put in order, so a group
    that holds a large share of all rows stays spread out. Group columns hold no NULL.
    """
    margin, accuracy = 0.0004, 10_000
    rows = df.filter(F.col(value).isNotNull())
    band = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias("_band"),
    )
    near = rows.join(settle(band), group).filter(F.col(value) <= F.col("_band")[1])
    inside = F.when(F.col(value) >= F.col("_band")[0], F.col(value))
    counted = near.groupBy(*group, "_n", inside.alias("_value")).agg(F.count(F.lit(1)).alias("_count"))
    up_to = F.sum("_count").over(
        Window.partitionBy(*group).orderBy(F.col("_value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = counted.withColumn("_last", up_to)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_last") >= rank) & (F.col("_last") - F.col("_count") < rank), F.col("_value")))

    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    return ranked.groupBy(*group).agg(((at(low) + at(high)) / 2).alias("median"))

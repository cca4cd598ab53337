"""Shards of bounded size by extendible hashing.

A directory maps leading bits of a document's hash to shards. It starts with one shard for
everything; a shard above the byte limit is split on the next bit, and only that one, until
all fit. So shards differ in depth, and when the corpus grows, only full shards move rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.scratch import small, stored

_BITS = 60


def _deepen(leaves: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """The depth, ``low`` to ``high``, at which each leaf's shard first fits ``limit``.

    ``leaves`` has the hash and bytes of disjoint groups of rows. Every leaf counts towards
    the shards of all depths on its path; sums by shard are combined before they move.
    """
    depths = F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth")
    paths = leaves.select("hash", "bytes", depths).withColumn("prefix", F.expr(f"shiftright(hash, {_BITS} - depth)"))
    fits = paths.groupBy("depth", "prefix").agg(F.sum("bytes").alias("size")).where(F.col("size") <= limit)
    found = paths.join(fits, ["depth", "prefix"]).groupBy("hash").agg(F.min("depth").alias("depth"))
    return leaves.select("hash").join(found, "hash", "left")


def shard_documents(documents: DataFrame, max_bytes: int) -> DataFrame:
    """Add shard (its hash bits as text, ``all`` for a single one) and n_bytes to every document.

    A document counts its UTF-8 text and 32 bytes for the rest; a null text is an empty one.
    No shard exceeds ``max_bytes`` unless a single text, or equal texts that share a doc_id,
    already do: they cannot be told apart by any bit and have a shard to themselves. Added
    columns win over columns of the same name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = [F.col(f"`{c}`") for c in documents.columns if c not in ("shard", "n_bytes")]
    rows = documents.select(
        *own, (F.octet_length(text) + 32).cast("long").alias("n_bytes"),
        F.shiftrightunsigned(F.xxhash64("doc_id", text), 64 - _BITS).alias("_hash"),
    )
    total = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    # Leaves hold about a 64th of a shard: fine enough to find every split between them.
    depth = min(max(0, math.ceil(math.log2(max(total, 1) / max_bytes))) + 6, _BITS)
    leaf = F.expr(f"shiftleft(shiftright(_hash, {_BITS - depth}), {_BITS - depth})")
    leaves = rows.groupBy(leaf.alias("hash")).agg(F.sum("n_bytes").alias("bytes"))
    directory = stored(_deepen(leaves, 0, depth, max_bytes), "directory")
    rows = rows.withColumn("_leaf", leaf).join(directory.select(F.col("hash").alias("_leaf"), F.col("depth").alias("_depth")), "_leaf")
    if not directory.where("depth IS NULL").isEmpty():
        # Very long texts: the few leaves above the limit are split on all further bits.
        deep = rows.where("_depth IS NULL").groupBy(F.col("_hash").alias("hash")).agg(F.sum("n_bytes").alias("bytes"))
        deep = _deepen(deep, depth + 1, _BITS, max_bytes).select(F.col("hash").alias("_hash"), F.coalesce("depth", F.lit(_BITS)).alias("_deep"))
        rows = rows.join(deep, "_hash", "left").withColumn("_depth", F.coalesce("_depth", "_deep"))
    bits = F.expr(f"substring(lpad(bin(_hash), {_BITS}, '0'), 1, _depth)")
    return rows.select(*own, F.when(F.col("_depth") == 0, F.lit("all")).otherwise(bits).alias("shard"), "n_bytes")


def write_shards(documents: DataFrame, path: str, max_bytes: int) -> None:
    """Write ``shard_documents`` as Parquet, one folder and one file for each shard."""
    sharded = shard_documents(documents, max_bytes)
    sharded.repartition(F.col("shard")).write.partitionBy("shard").parquet(path)

"""Near-duplicate documents by circulant MinHash, banding and exact comparison.

A document is the set of its word shingles. One permutation scatters the shingles and a
second one, shifted by one more place for each coordinate, yields the whole signature, so
two permutations stand in for hundreds. Documents that agree in all coordinates of some
band may be similar; their full sets decide.

Exact copies are folded first. Then whole groups of candidates are compared at once inside
a task, which reports only what joins groups together, never all pairs. A group too large
for one task is cut into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.components import connected_components
from brume.llm.scratch import likely, stored
from brume.llm.text_arrays import distinct_sets, powers, scramble, shingle_hashes, slices, utf8, word_hashes

BAND_ROWS = 5
BLOCK_BYTES = 8 << 20
"""Text compared in one task."""


def bands_for(percent: int, rows: int = BAND_ROWS, miss: float = 1e-6) -> int:
    """Bands that let a pair of this similarity go unnoticed with chance ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log(1 - min(percent / 100, 0.999) ** rows))


def band_keys(values: np.ndarray, offsets: np.ndarray, bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """One key for each band (columns) of each non-empty set (rows)."""
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    place = (scramble(values ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(starts), bands), dtype=np.uint64)
    weights = powers(rows + 1)[1:]
    for band in range(bands):
        key = np.full(len(starts), band, dtype=np.uint64)
        for row in range(rows):
            moved = (place + np.uint32(band * rows + row)) * np.uint32(0x85EBCA6B)
            moved ^= moved >> np.uint32(15)
            moved *= np.uint32(0xC2B2AE35)
            moved ^= moved >> np.uint32(16)
            key += np.minimum.reduceat(moved, starts) * weights[row]
        keys[:, band] = scramble(key)
    return keys


def signatures(documents: DataFrame, shingle_size: int, bands: int) -> DataFrame:
    """doc_id, n_shingles, n_bytes, a 128-bit digest of the set (set_a, set_b), and band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", max_bytes=1 << 19):
                raw, bounds = utf8(part.column("text"))
                sets = distinct_sets(*shingle_hashes(*word_hashes(raw, bounds), shingle_size))
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                offsets = np.append(0, np.cumsum(sizes))
                values = np.concatenate(sets)
                digest = np.zeros((2, len(sets)), dtype=np.uint64)
                keys = np.empty((0, bands), dtype=np.uint64)
                if len(values):
                    some = sizes > 0
                    for i in (0, 1):
                        digest[i, some] = np.add.reduceat(scramble(values + np.uint64(i + 1)), offsets[:-1][some])
                    keys = band_keys(values, offsets, bands)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum((sizes > 0) * bands)), pa.int32()), pa.array(keys.ravel().view(np.int64))
                )
                columns = [part.column("doc_id"), sizes, np.diff(bounds), *digest.view(np.int64), lists]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                    ["doc_id", "n_shingles", "n_bytes", "set_a", "set_b", "bands"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(
        sign, "doc_id long, n_shingles long, n_bytes long, set_a long, set_b long, bands array<long>"
    )


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the lowest position it is linked with, directly or through others.

    Two sets are linked when they share at least ``percent`` hundredths of their union.
    An index from shingles to sets counts what a set shares with all later ones at once.
    """
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    _, values = np.unique(values, return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    listed = owner[order]
    ends = np.cumsum(np.bincount(values))
    rank = np.empty(len(values), dtype=np.int64)
    rank[order] = np.arange(len(values))
    later = ends[values] - rank - 1  # sets after this one that have the shingle too
    offsets = np.append(0, np.cumsum(sizes))
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(sets) - 1):
        n, first = later[offsets[i] : offsets[i + 1]], rank[offsets[i] : offsets[i + 1]] + 1
        total = int(n.sum())
        if not total:
            continue
        at = np.arange(total) + np.repeat(first - np.append(0, np.cumsum(n)[:-1]), n)
        others, shared = np.unique(listed[at], return_counts=True)
        alike = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
        for j in alike:
            a, b = root(i), root(int(j))
            parent[max(a, b)] = min(a, b)
    return np.array([root(i) for i in range(len(sets))])


def _compare(candidates: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Edges (a, b) that join the linked documents of each task's rows."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, sets = table["doc_id"].to_numpy(), []
        for batch in table.select(["text"]).to_batches():
            for part in slices(batch, "text"):
                sets += distinct_sets(*shingle_hashes(*word_hashes(*utf8(part.column("text"))), shingle_size))
        low = link_sets(sets, percent)
        moved = low != np.arange(len(low))
        return pa.table({"a": ids[moved], "b": ids[low[moved]]})

    return candidates.groupBy("task").applyInArrow(link, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` hundredths of their union or more.

    Returns, for each row of ``documents`` (doc_id and text are read): doc_id, n_shingles
    (distinct shingles), component_id (the smallest doc_id reachable over links, itself
    included) and kept (whether it is that document). A text without words, or null, has
    an empty set and is linked with nothing. Rows that repeat a doc_id are linked as one
    document; a row without doc_id is kept, with a null component_id.
    """
    spark = documents.sparkSession
    signed = stored(signatures(documents, shingle_size, bands_for(percent)), "signatures")
    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"))
    member = stored(full.join(classes, ["set_a", "set_b"]).select("doc_id", "class_id", "n_bytes", "bands"), "classes")

    # Documents that share a band's key are candidates of the smallest one with that key.
    keyed = member.where("doc_id = class_id").select("doc_id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    near = connected_components(keyed.join(shared, "key").select(F.col("doc_id").alias("a"), F.col("low").alias("b")))
    lone = member.where("doc_id = class_id").select("doc_id", "n_bytes").dropDuplicates(["doc_id"])
    near = lone.join(near.withColumnRenamed("node", "doc_id"), "doc_id")
    sizes = near.groupBy("component_id").agg(F.sum("n_bytes").alias("size"))
    near = stored(near.join(sizes, "component_id"), "candidates")

    # Small groups share tasks; a large one is cut into blocks that meet two by two.
    total = near.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    bins = max(total // BLOCK_BYTES, spark.sparkContext.defaultParallelism)
    blocks = F.ceil(F.col("size") * 2 / BLOCK_BYTES)
    block = F.pmod(F.xxhash64("doc_id"), blocks)
    meets = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.struct(F.col("component_id").alias("g"), F.least(block, other).alias("i"), F.greatest(block, other).alias("j")),
    )
    together = F.array(F.struct(F.pmod(F.xxhash64("component_id"), F.lit(bins)).alias("g"), F.lit(-1).cast("long").alias("i"), F.lit(-1).cast("long").alias("j")))
    tasks = near.select("doc_id", F.explode(F.when(blocks <= 2, together).otherwise(meets)).alias("task"))
    # Only texts of candidates move, and always by the same kind of join.
    texts = likely(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), near.select("doc_id"))
    texts = texts.join(tasks.hint("merge"), "doc_id")
    linked = connected_components(_compare(texts, shingle_size, percent))

    # A doc_id that repeats with different texts stands for one document.
    same = member.groupBy("doc_id").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    if not same.where("low < high").isEmpty():
        edges = member.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
        linked = connected_components(edges.unionAll(linked.select("node", "component_id")))
    found = (
        member.select("doc_id", "class_id").distinct()
        .join(linked.withColumnRenamed("node", "class_id"), "class_id", "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("component_id", "class_id")).alias("component_id"))
    )
    return (
        signed.select("doc_id", "n_shingles")
        .join(found, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )

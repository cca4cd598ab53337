"""A random forest that Spark tasks grow and apply, each on a share of the rows and trees.

Features are cut into 32 ranges at their quantiles. Nodes with many rows are split by counts that
all tasks add up. The rows of a smaller node meet in one task, which grows everything below it.
The forest stays a table with one row per tree: the driver sees only the splits of large nodes.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume.operators.sizing import settle

RANGES = 32
MAX_DEPTH = 30
TASK_ROWS = 20_000
"""Rows of a node from which on its split is found by all tasks together."""
NODE = np.dtype([("feature", "i1"), ("range", "u1"), ("left", "<i4"), ("share", "<f8")])
"""A tree's node: rows whose feature lies in ``range`` or below go to ``left``, others to the node
after it. Leaves have feature -1. ``share`` is the share of class 1 among the node's rows."""
_DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def times_drawn(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often a tree's bootstrap sample holds each row, from the row's key alone."""
    z = keys + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_DRAWS, ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53, side="right")


def best_splits(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the try, the range and the decrease of Gini impurity (times rows) of its best split;
    ``counts`` has the rows by node, tried feature, range and class."""
    left = counts.cumsum(axis=2)[:, :, :-1]
    total = counts.sum(axis=2, keepdims=True)
    right = total - left

    def purity(n):
        return (n**2).sum(axis=-1) / np.maximum(n.sum(axis=-1), 1)

    gains = (purity(left) + purity(right) - purity(total)).reshape(len(counts), -1)
    best = gains.argmax(axis=1)
    tries, ranges = np.divmod(best, left.shape[2])
    return tries, ranges, gains[np.arange(len(counts)), best]


def tried_features(rng: np.random.Generator, nodes: int, features: int) -> np.ndarray:
    return rng.random((nodes, features)).argsort(axis=1)[:, : math.ceil(math.sqrt(features))]


def count_rows(node, ranges, label, weight, tried) -> np.ndarray:
    """Rows by node, tried feature, range and class."""
    row, size = np.arange(len(node)), len(tried) * RANGES * 2
    found = [
        np.bincount((node * RANGES + ranges[row, tried[node, i]]) * 2 + label, weight, size).reshape(-1, RANGES, 2)
        for i in range(tried.shape[1])
    ]
    return np.stack(found, axis=1)


def grow(ranges: np.ndarray, label: np.ndarray, weight: np.ndarray, rng: np.random.Generator, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of a tree over some rows, level by level, and each feature's decrease of impurity."""
    levels, importance, start = [], np.zeros(ranges.shape[1]), 0
    node, n = np.zeros(len(label), "i8"), 1
    while n:
        classes = np.bincount(node * 2 + label, weight, n * 2).reshape(n, 2)
        level = np.zeros(n, NODE)
        level["feature"], level["share"] = -1, classes[:, 1] / np.maximum(classes.sum(axis=1), 1)
        start += n
        levels.append(level)
        mixed = np.flatnonzero(classes.all(axis=1)) if depth < MAX_DEPTH else np.zeros(0, "i8")
        place = np.full(n, -1)
        place[mixed] = np.arange(len(mixed))
        rows = place[node] >= 0
        node, ranges, label, weight = place[node[rows]], ranges[rows], label[rows], weight[rows]
        tried = tried_features(rng, len(mixed), ranges.shape[1])
        if not len(mixed):
            break
        tries, cut, gain = best_splits(count_rows(node, ranges, label, weight, tried))
        feature, split = tried[np.arange(len(mixed)), tries], gain > 1e-9
        np.add.at(importance, feature[split], gain[split])
        child = np.where(split, 2 * (split.cumsum() - 1), -1)
        at = mixed[split]
        level["feature"][at], level["range"][at], level["left"][at] = feature[split], cut[split], start + child[split]
        rows = split[node]
        node, ranges, label, weight = node[rows], ranges[rows], label[rows], weight[rows]
        node = child[node] + (ranges[np.arange(len(node)), feature[node]] > cut[node])
        n, depth = 2 * int(split.sum()), depth + 1
    return np.concatenate(levels), importance


def descend(nodes: np.ndarray, ranges: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The leaf of each row, from the node where it starts."""
    node, moving = node.copy(), np.arange(len(node))
    while len(moving := moving[nodes["feature"][node[moving]] >= 0]):
        at = nodes[node[moving]]
        node[moving] = at["left"] + (ranges[moving, at["feature"]] > at["range"])
    return node


def _matrix(column: pd.Series, dtype="u1") -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype).reshape(len(column), -1)


def _in_ranges(rows: DataFrame, cuts: list[list[float]], values: str, *keep: str) -> DataFrame:
    """``keep`` and the range of each value as one byte (``ranges``)."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch[values].to_numpy())
                found = np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)], axis=1).astype("u1")
                yield batch[list(keep)].assign(ranges=[row.tobytes() for row in found])

    schema = T.StructType([*rows.select(*keep).schema.fields, T.StructField("ranges", T.BinaryType())])
    return rows.select(*keep, values).mapInPandas(place, schema)


def _split_large(rows: DataFrame, trees: int, features: int, seed: int) -> tuple[np.ndarray, list[int], list[int], dict[int, np.ndarray]]:
    """Split nodes until none has over ``TASK_ROWS`` rows. Returns all nodes (the trees' roots first), the
    tree and depth of each, and the importance that each tree gained."""
    nodes = np.zeros(trees, NODE)
    nodes["feature"] = -1
    tree, depth, importance = list(range(trees)), [0] * trees, {t: np.zeros(features) for t in range(trees)}
    large = list(range(trees)) if rows.count() > TASK_ROWS else []
    while large:
        tried = np.concatenate([tried_features(np.random.default_rng([seed, 0, k]), 1, features) for k in large])
        place = np.full(len(nodes), -1)
        place[large] = np.arange(len(large))
        growing = sorted({tree[k] for k in large})

        def count(batches, nodes=nodes, place=place, tried=tried, growing=growing, large=large):
            total = np.zeros((len(large), tried.shape[1], RANGES, 2))
            for batch in batches:
                keys, ranges, label = batch["key"].to_numpy().view("u8"), _matrix(batch["ranges"]), batch["label"].to_numpy()
                for t in growing:
                    weight = times_drawn(keys, t)
                    node = place[descend(nodes, ranges, np.full(len(keys), t))]
                    use = (weight > 0) & (node >= 0)
                    own, node = np.unique(node[use], return_inverse=True)
                    if len(own):
                        total[own] += count_rows(node, ranges[use], label[use], weight[use], tried[own])
            yield pd.DataFrame({"node": large, "counts": [c.tobytes() for c in total]})

        def choose(part: pd.DataFrame) -> pd.DataFrame:
            counts = _matrix(part["counts"], "<f8").sum(axis=0).reshape(1, -1, RANGES, 2)
            (i,), (cut,), (gain,) = best_splits(counts)
            left, right = counts[0, i, : cut + 1].sum(axis=0), counts[0, i, cut + 1 :].sum(axis=0)
            return pd.DataFrame([(part["node"].iloc[0], i, cut, gain, *left, *right)])

        counted = rows.mapInPandas(count, "node int, counts binary")
        found = counted.groupBy("node").applyInPandas(choose, "node int, i int, cut int, gain double, l0 double, l1 double, r0 double, r1 double")
        next_large = []
        for r in sorted(found.collect()):
            if r.gain <= 1e-9:
                nodes["share"][r.node] = (r.l1 + r.r1) / max(r.l0 + r.l1 + r.r0 + r.r1, 1)
                continue
            feature = tried[place[r.node], r.i]
            importance[tree[r.node]][feature] += r.gain
            share = nodes["share"][r.node]
            nodes[r.node] = (feature, r.cut, len(nodes), share)
            for zero, one in ((r.l0, r.l1), (r.r0, r.r1)):
                if zero + one > TASK_ROWS and zero and one and depth[r.node] + 1 < MAX_DEPTH:
                    next_large.append(len(nodes))
                nodes = np.append(nodes, np.array([(-1, 0, 0, one / (zero + one))], NODE))
                tree.append(tree[r.node])
                depth.append(depth[r.node] + 1)
        large = next_large
    return nodes, tree, depth, importance


def fit_forest(train: DataFrame, values: str, label: str, keys: list[str], trees: int = 100, seed: int = 42) -> tuple[DataFrame, list[list[float]]]:
    """Grow ``trees`` trees on bootstrap samples of ``train``, with Gini impurity and the square root of
    the features tried per split. ``values`` is an array of doubles, ``label`` 0 or 1.

    Samples depend on ``keys`` and ``seed``, not on how rows are placed. Returns the trees (``tree``,
    ``nodes``, ``importance``) and the upper ends of each feature's ranges."""
    features = len(train.select(values).first()[0])
    quantiles = [k / (RANGES - 1) for k in range(RANGES - 1)]
    cuts = [sorted(set(c)) for c in train.agg(*[F.percentile_approx(F.col(values)[i], quantiles, 10_000) for i in range(features)]).first()]
    keyed = train.select(F.xxhash64(F.lit(seed), *keys).alias("key"), F.col(label).cast("int").alias("label"), values)
    rows = settle(_in_ranges(keyed, cuts, values, "key", "label"))
    nodes, tree_of, depth, gained = _split_large(rows, trees, features, seed)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, ranges, label = batch["key"].to_numpy().view("u8"), _matrix(batch["ranges"]), batch["label"].to_numpy()
            for t in range(trees):
                weight = times_drawn(keys, t)
                use = np.flatnonzero(weight)
                node = descend(nodes, ranges[use], np.full(len(use), t))
                block = np.column_stack([ranges[use], label[use], weight[use]]).astype("u1")
                own = np.unique(node)
                yield pd.DataFrame({"tree": t, "node": own, "rows": [block[node == k].tobytes() for k in own]})

    def grow_node(part: pd.DataFrame) -> pd.DataFrame:
        t, k = int(part["tree"].iloc[0]), int(part["node"].iloc[0])
        block = np.frombuffer(b"".join(part["rows"]), "u1").reshape(-1, features + 2)
        below, importance = grow(block[:, :-2], block[:, -2].astype("i8"), block[:, -1].astype("f8"), np.random.default_rng([seed, 1, k]), depth[k])
        return pd.DataFrame({"tree": [t], "node": [k], "nodes": [below.tobytes()], "importance": [importance]})

    def join_nodes(part: pd.DataFrame) -> pd.DataFrame:
        t = int(part["tree"].iloc[0])
        own = [k for k, of in enumerate(tree_of) if of == t]
        place = {k: i for i, k in enumerate(own)}
        top = nodes[own]
        top["left"] = [place.get(k, 0) for k in top["left"]]
        joined, size, importance = [top], len(top), gained[t].copy()
        for k, below, more in part.sort_values("node")[["node", "nodes", "importance"]].itertuples(index=False):
            if k >= 0:
                below = np.frombuffer(below, NODE).copy()
                below["left"] += size - 1
                top[place[k]] = below[0]
                joined.append(below[1:])
                size += len(below) - 1
                importance += more
        return pd.DataFrame({"tree": [t], "nodes": [np.concatenate(joined).tobytes()], "importance": [importance / (importance.sum() or 1)]})

    schema = "tree int, node int, nodes binary, importance array<double>"
    grown = rows.mapInPandas(deal, "tree int, node int, rows binary").groupBy("tree", "node").applyInPandas(grow_node, schema)
    every = train.sparkSession.range(trees).selectExpr("int(id) AS tree", "-1 AS node", "binary('') AS nodes", "array(0D) AS importance")
    return settle(grown.unionByName(every).groupBy("tree").applyInPandas(join_nodes, "tree int, nodes binary, importance array<double>")), cuts


def _shares(ranges: pd.Series, nodes: pd.Series) -> pd.Series:
    """Class 1's share in the leaf of each row of a block, for the block's rows and one tree."""
    found = []
    for block, tree in zip(ranges, nodes):
        tree, width = np.frombuffer(tree, NODE), int.from_bytes(block[:2], "little")
        rows = np.frombuffer(block, "u1", offset=2).reshape(-1, width)
        found.append(tree["share"][descend(tree, rows, np.zeros(len(rows), "i8"))].tobytes())
    return pd.Series(found)


def forest_probability(rows: DataFrame, values: str, trees: DataFrame, cuts: list[list[float]], name: str) -> DataFrame:
    """``rows`` with ``name`` in place of ``values``: the mean share of class 1 over all trees.

    Rows are packed into blocks. Each block meets each tree in some task, and the blocks are
    unpacked with the means, so neither all rows nor all trees are ever in one place."""
    columns = [c for c in rows.columns if c != values]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(values).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                found = np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)], axis=1).astype("u1")
                rest, sink = batch.select(columns), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rest.schema) as out:
                    out.write_batch(rest)
                block = [uuid.uuid4().hex], [len(cuts).to_bytes(2, "little") + found.tobytes()], [sink.getvalue().to_pybytes()]
                yield pa.RecordBatch.from_arrays([pa.array(block[0]), *(pa.array(b, pa.binary()) for b in block[1:])], ["block", "ranges", "rest"])

    def mean(part: pd.DataFrame) -> pd.DataFrame:
        shares = _matrix(part.sort_values("tree")["shares"], "<f8")
        return pd.DataFrame({"block": part["block"].iloc[:1], "means": [shares.mean(axis=0).tobytes()]})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rest, means in zip(batch.column("rest"), batch.column("means")):
                for own in pa.ipc.open_stream(rest.as_buffer()):
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(np.frombuffer(means.as_py(), "<f8"))], [*columns, name])

    blocks = settle(rows.mapInArrow(pack, "block string, ranges binary, rest binary"))
    shares = blocks.select("block", "ranges").crossJoin(trees.select("tree", "nodes")).select("block", "tree", F.pandas_udf(_shares, T.BinaryType())("ranges", "nodes").alias("shares"))
    means = shares.groupBy("block").applyInPandas(mean, "block string, means binary")
    schema = T.StructType([*rows.select(*columns).schema.fields, T.StructField(name, T.DoubleType())])
    return settle(blocks.select("block", "rest").join(means, "block").select("rest", "means").mapInArrow(unpack, schema))

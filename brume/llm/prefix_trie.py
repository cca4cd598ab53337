"""The tree of openings that conversations share, and what storing each opening once saves.

Every turn is represented by a digest, so texts stay where they are read. Conversations become
rows of digests, are sorted, and are cut into shards of neighbouring rows. Each shard is one
ternary search tree. Openings at a shard's edges also occur in neighbouring shards; all figures
are counted so that such parts add up, and only these few nodes are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.scratch import stored

SHARD_TURNS = 200_000
"""Turns of distinct conversations in one tree, which takes some 50 MB of memory."""

ID_BLOCK = 4096
"""Range of conversation ids that are listed together, so that copies without number never meet in one list."""

NODE = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
NO_ENDS = sha256(b"").hexdigest()


class TurnTree:
    """A ternary search tree over sequences of turn codes; node 0 is the opening without turns.

    ``below``, ``above`` and ``first`` lead to siblings with smaller and larger codes and to the
    first child met, 0 meaning none. Parents always have smaller numbers than their children.
    """

    def __init__(self) -> None:
        self.code, self.parent, self.depth, self.words = [-1], [-1], [0], [0]
        self.below, self.above, self.first = [0], [0], [0]

    def insert(self, codes: list[int], words: list[int]) -> list[int]:
        """The nodes of a sequence, from the root on."""
        nodes = [0]
        for code, size in zip(codes, words):
            link, at = self.first, nodes[-1]
            while (child := link[at]) and self.code[child] != code:
                link, at = (self.below if code < self.code[child] else self.above), child
            if not child:
                child = link[at] = len(self.code)
                for column, value in (
                    (self.code, code), (self.parent, nodes[-1]), (self.depth, len(nodes)), (self.words, size),
                    (self.below, 0), (self.above, 0), (self.first, 0),
                ):
                    column.append(value)
            nodes.append(child)
        return nodes


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1 in an order that keeps a search tree balanced: the middle, then both halves' middles."""
    spans = [(0, n)]
    while spans:
        start, stop = spans.pop()
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            spans += [(middle + 1, stop), (start, middle)]


def _shared(a: list, b: list) -> int:
    """Length of the common opening of two sequences."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _keys(path: list[bytes]) -> list[bytes]:
    """A digest for every opening of a path, the empty one included."""
    running = sha256()
    keys = [running.digest()]
    for turn in path:
        running.update(turn)
        keys.append(running.copy().digest())
    return keys


def shard_nodes(before: list[bytes] | None, rows: list[tuple]) -> Iterator[tuple]:
    """The nodes of one shard: rows of (path, words, copies, smallest id, digest of ids), in order of path.

    ``before`` is the path that precedes the shard in the order of all, if there is one. Nodes that
    it shares were counted with it, so here they add members but no node, child or text of their
    own; and if it ends on the way to the first path, it is no leaf after all. Nodes that other
    shards may share carry a key.
    """
    codes = {turn: i for i, turn in enumerate(sorted({turn for row in rows for turn in row[0]}))}
    tree, edges, ends = TurnTree(), {}, {}
    for i in medians_first(len(rows)):
        nodes = tree.insert([codes[turn] for turn in rows[i][0]], rows[i][1])
        ends[nodes[-1]] = rows[i]
        if i in (0, len(rows) - 1):
            edges[i] = nodes
    size, known = len(tree.code), set()
    members, smallest, children = [0] * size, [None] * size, [0] * size
    leaves = [int(not child) for child in tree.first]
    for node, (_, _, copies, conv_id, _) in ends.items():
        members[node], smallest[node] = copies, conv_id
    keys = dict(zip(edges[len(rows) - 1], _keys(rows[-1][0])))
    if before is not None:
        common = _shared(before, rows[0][0])
        known = set(edges[0][: common + 1])
        keys |= dict(zip(edges[0][: common + 1], _keys(rows[0][0])))
        if common == len(before):
            leaves[edges[0][common]] -= 1
    saved = [0] * size
    for node in range(size - 1, -1, -1):
        saved[node] += (members[node] - (node not in known)) * tree.words[node]
        if (up := tree.parent[node]) >= 0:
            members[up] += members[node]
            smallest[up] = min(smallest[node], smallest[up] if smallest[up] is not None else smallest[node])
            children[up] += node not in known
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    for node in range(size):
        up = tree.parent[node]
        above = None if up < 0 or up in keys else smallest[up]
        yield (
            keys.get(node), keys.get(up), tree.depth[node], smallest[node], above, members[node],
            children[node], leaves[node], saved[node], ends[node][4] if node in ends else None,
        )


def _grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all shards in a partition, whose rows are sorted by shard, path and id block."""

    def rows() -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                yield from batch.slice(start, 1000).to_pylist()

    kinds = (pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string())
    names = [column.split()[0] for column in NODE.split(", ")]
    for _, shard in groupby(rows(), key=lambda row: row["shard"]):
        before, paths = None, []
        for path, copies in groupby(shard, key=lambda row: row["path"]):
            listed, n, smallest = sha256(), 0, None
            for row in copies:
                if row["ids"] is None:
                    before = path
                    continue
                listed.update((("," if n else "") + row["ids"]).encode())
                n, smallest, words = n + row["n"], row["conv_id"] if smallest is None else smallest, row["words"]
            if n:
                paths.append((path, words, n, smallest, listed.hexdigest()))
        nodes = list(shard_nodes(before, paths))
        for start in range(0, len(nodes), 10_000):
            columns = zip(*nodes[start : start + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns as digests (path) and word counts (words), in order.

    Only digests leave the tasks that read the texts. One conversation's digests meet in one row.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    marked = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"), F.substring(digest, 1, 16).alias("digest"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        ).alias("said"),
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        marked = marked.unionByName(ids.distinct(), allowMissingColumns=True)
    # collect_list leaves out the missing turn of a conversation that is only named.
    said = marked.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    return said.select("conv_id", F.col("said.digest").alias("path"), F.col("said.words").alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct opening of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids, which
    have no turns. A node is the sequence of the first ``depth`` turns (role and text) that one or
    more conversations share. Returns conv_id (the smallest member, which together with depth
    identifies a node), depth, parent_conv_id (null for the root), n_convs (members), n_children,
    n_leaves (nodes without children in the subtree, itself included), saved_tokens (words of the
    last turn times the members but one, summed over the subtree) and ends_sha256 (of the ids of
    conversations that end here, ascending, joined by commas).

    Turns stand in the order of turn, missing numbers first; among equal numbers the order is fixed
    but arbitrary. Repeated rows are turns of their own. A null role or text is an empty one. Rows
    without conv_id are left out, other columns ignored, and an empty table has no nodes.
    """
    paths = conversation_paths(turns, conversations)
    # Copies are counted before anything else, in blocks of ids of bounded length.
    blocks = stored(
        paths.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
            F.any_value("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
            F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"),
        ),
        "conversation-paths",
    )
    total = blocks.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    n_shards = total // shard_turns + 1
    shards = stored(blocks.repartitionByRange(n_shards, "path").withColumn("shard", F.spark_partition_id()), "sorted-paths")
    # Every shard also gets the last path before it: one row for each shard.
    lasts = shards.groupBy("shard").agg(F.max("path").alias("path")).collect()
    lasts = sorted((row.shard, row.path) for row in lasts)
    before = [(shard, path) for (shard, _), (_, path) in zip(lasts[1:], lasts)]
    edges = turns.sparkSession.createDataFrame(before, "shard int, path array<binary>")
    rows = shards.unionByName(edges, allowMissingColumns=True)
    rows = rows.repartition(n_shards, "shard").sortWithinPartitions("shard", "path", "block")
    nodes = stored(rows.mapInArrow(_grow_trees, NODE), "trie-nodes")
    return _merged(nodes)


def _merged(nodes: DataFrame) -> DataFrame:
    """Add up the parts of nodes that several shards hold, and name the parents among them."""
    parts = nodes.where("node is not null").groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256"),
    )
    edge = stored(parts, "edge-nodes")
    parents = edge.select(F.col("node").alias("parent"), F.col("conv_id").alias("named"))
    orphans = nodes.where("node is null and parent is not null").unionByName(edge, allowMissingColumns=True)
    found = orphans.join(parents, "parent", "left").withColumn("parent_conv_id", F.col("named"))
    return nodes.where("node is null and parent is null").unionByName(found.drop("named")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )

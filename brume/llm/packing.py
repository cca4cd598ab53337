"""Packing token ids into training sequences with a controlled mixture of sources.

Every source is a queue of documents. In each window a queue earns credit in proportion to
its target share and sends ids once its credit covers a full burst; what is left over, its
deficit, carries on to the next window. A queue that runs dry leaves its share to the rest.

How much a queue has sent by the end of a window depends on the queues' sizes and shares
only. So any task can tell where a stretch of any queue goes, and deficits carry on from
window to window and from partition to partition without the tasks waiting for each other.

Where there are too many sources for that, the smaller ones share a queue, in which each of
them is spread evenly from the first id to the last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume.llm.scratch import stored
from brume.llm.text_arrays import slices
from brume.llm.token_ids import encoder

BURST = 2048
"""Ids that a queue sends at once."""
MAX_QUEUES = 1000
"""Largest sources, which have a queue of their own like those with a target; the rest share one more."""
ORDERED = 4 << 20
"""Ids of the shared queue that are put in order at a time."""


class Mixture:
    """Where each burst of each queue goes."""

    def __init__(self, totals: np.ndarray, shares: np.ndarray, window: int):
        self.totals, self.window = totals.astype(np.int64), window
        self.shares = np.maximum(shares / shares.sum(), 1e-12)
        # All queues together have sent ``sent[i]`` ids when credit per share reaches ``dry[i]``.
        dry = self.totals / self.shares
        order = np.argsort(dry)
        ends = dry[order]
        rates = np.append(np.cumsum(self.shares[order][::-1])[::-1], 0)[:-1]
        self.dry = np.append(0, ends)
        self.sent = np.append(0, np.cumsum(np.diff(self.dry) * rates))

    def windows(self, queue: np.ndarray, burst: np.ndarray) -> np.ndarray:
        """The window in which each queue's burst number ``burst`` (from 0) is sent."""
        credit = np.minimum((burst + 1) * BURST, self.totals[queue]) / self.shares[queue]
        return np.ceil(np.interp(credit, self.dry, self.sent) / self.window).astype(np.int64)

    def bursts_by(self, window: np.ndarray) -> np.ndarray:
        """Bursts that each queue (columns) has sent by the end of each window (rows)."""
        queue = np.arange(len(self.totals))[None, :]
        credit = np.interp(window * float(self.window), self.sent, self.dry)[:, None]
        last = -(-self.totals // BURST)[None, :]
        n = np.clip((credit * self.shares[None, :] / BURST).astype(np.int64) - 2, 0, last)
        for _ in range(5):  # settles rounding, so that this agrees with windows() exactly
            n += (n < last) & (self.windows(queue, np.minimum(n, last - 1)) <= window[:, None])
        return n

    def places(self, queue: np.ndarray, burst: np.ndarray) -> np.ndarray:
        """Ids sent before each burst: those of earlier windows, then queue after queue."""
        window = self.windows(queue, burst)
        each, at = np.unique(window, return_inverse=True)
        before = np.minimum(self.bursts_by(each - 1) * BURST, self.totals)
        after = np.minimum(self.bursts_by(each) * BURST, self.totals)
        fresh = np.cumsum(after - before, axis=1) - (after - before)
        return before.sum(axis=1)[at] + fresh[at, queue] + burst * BURST - before[at, queue]


def sequence_bounds(total: int, length: int) -> tuple[int, np.ndarray]:
    """Number of full sequences, and the ends of the shorter ones that hold the rest.

    Those have powers of two as lengths, so no sequence needs padding.
    """
    full, rest = divmod(total, length)
    sizes = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return full, full * length + np.cumsum(np.array(sizes, dtype=np.int64))


def target_shares(totals: np.ndarray, queues: Mapping[str, int], targets: Mapping[str, float]) -> np.ndarray:
    """Share of each queue: its target, or its part by size of what the targets leave of 1.

    Where they leave nothing, the other queues get a millionth and follow when the named ones have run out.
    """
    named = {queues[source]: share for source, share in targets.items() if source in queues}
    others = np.setdiff1d(np.arange(len(totals)), [*named])
    shares = np.zeros(len(totals))
    shares[others] = totals[others] / max(totals[others].sum(), 1) * max(1 - sum(targets.values()), 1e-6)
    shares[[*named]] = [*named.values()]
    return shares


def _interleave(rows: DataFrame, total: int, width: int) -> DataFrame:
    """Bursts of documents with their places (``first``) in a queue that many sources share.

    A burst stands where its source has sent the same part of its ids as the whole queue. A
    shift by source within the burst keeps sources of a single one from meeting in one place.
    """
    # Cut before they are exploded, so that a long document's ids are not copied for every burst.
    bursts = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(BURST).cast("long")),
        lambda at: F.struct(at.alias("begin"), F.substring("ids", (at * width + 1).cast("int"), F.lit(BURST * width)).alias("ids")),
    )
    rows = rows.withColumn("burst", F.explode(bursts)).drop("ids").select("*", "burst.*").drop("burst")
    rows = rows.withColumn("size", F.least(F.lit(BURST), F.col("n") - F.col("begin")))
    shift = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    rows = rows.withColumn("part", (F.col("first") + F.col("begin") + shift * F.col("size")) / F.col("total"))
    ranges = -(-total // ORDERED)
    rows = rows.withColumn("range", F.least(F.floor(F.col("part") * ranges), F.lit(ranges - 1)))
    held = rows.groupBy("range").agg(F.sum("size").alias("held"))
    earlier = F.sum("held").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    held = held.select("range", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("range").orderBy("part", "source", "first", "begin").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return rows.join(F.broadcast(held), "range").select(
        "doc_id", "source", "queue", (F.col("earlier") + F.col("inside")).alias("first"), "begin", F.col("size").alias("n"),
        F.col("n").alias("doc_tokens"), "ids",
    )


def pack_documents(
    documents: DataFrame, tokenizer_file: str, length: int = 1024, window: int = 256 * 1024,
    targets: Mapping[str, float] | None = None,
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` ids.

    ``targets`` gives the share (0 to 1) of each source per window of ``window`` ids; sources
    it does not name share the rest in proportion to their sizes. Without it every window
    has the proportions of the whole corpus. All ids are packed in any case: when a source
    has run out, the others fill its part.

    Returns one row per piece: doc_id, source, start (ids of its document before it),
    length, ids_crc32 (unsigned, of little-endian unsigned 32-bit ids), doc_tokens,
    sequence_id, offset (place in the sequence) and ids. Each document ends with id 0; a
    null text has that id only. Rows may repeat a doc_id or lack one; a null source is a
    source like any other.
    """
    width = 2 if encoder(tokenizer_file).tokenizer.get_vocab_size() <= 1 << 16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch, "text", max_bytes=4 << 20, max_rows=5000):
                ids, bounds = encoder(tokenizer_file).encode(part.column("text"))
                ids, sizes, starts = ids.astype(f"<u{width}"), np.diff(bounds).tolist(), []
                for source, n in zip(part.column("source").to_pylist(), sizes):
                    starts.append(sent.get(source, 0))
                    sent[source] = starts[-1] + n
                task = pa.array(np.full(len(part), TaskContext.get().partitionId()))
                frames = pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [task, part.column("doc_id"), part.column("source"), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), frames],
                    ["task", "doc_id", "source", "at", "n", "ids"],
                )

    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text"
    )
    encoded = stored(rows.mapInArrow(encode, "task long, doc_id long, source string, at long, n long, ids binary"), "tokens")
    sizes = encoded.groupBy("source", "task").agg(F.sum("n").alias("n"))
    sources = sizes.groupBy("source").agg(F.sum("n").alias("n"))
    own = sources.orderBy(F.desc("n"), "source").limit(MAX_QUEUES).toArrow()["source"].to_pylist()
    if targets:
        own += sources.where(F.col("source").isin([*targets])).orderBy("source").toArrow()["source"].to_pylist()
    names = {source: i for i, source in enumerate(dict.fromkeys(own))}
    queues = encoded.sparkSession.createDataFrame([*names.items()], "source string, queue int")
    sizes = sizes.join(F.broadcast(queues), "source", "left").fillna(len(names), ["queue"])
    before = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    sizes = sizes.withColumn("total", F.sum("n").over(Window.partitionBy("source")))

    found = dict(sizes.groupBy("queue").agg(F.sum("n")).collect())
    totals = np.array([found.get(q, 0) for q in range(len(names) + (len(names) in found))], dtype=np.int64)
    shares = target_shares(totals, names, targets) if targets else totals.astype(float)
    mixture = Mixture(totals, shares, window) if len(totals) else None
    full, tail = sequence_bounds(int(totals.sum()), length)

    def sequence(place: np.ndarray) -> np.ndarray:
        return np.where(place < full * length, place // length, full + np.searchsorted(tail, place, side="right"))

    ends = np.append(full * length, tail)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queue, n = batch.column("queue").to_numpy(), batch.column("n").to_numpy()
            first, begin = batch.column("first").to_numpy(), batch.column("begin").to_numpy()
            # One stretch for each burst that a document has part of ...
            bursts = (first + n - 1) // BURST - first // BURST + 1
            doc = np.repeat(np.arange(len(n)), bursts)
            burst = np.arange(len(doc)) - np.repeat(np.cumsum(bursts) - bursts, bursts) + (first // BURST)[doc]
            low = np.maximum(burst * BURST, first[doc])
            size = np.minimum((burst + 1) * BURST, (first + n)[doc]) - low
            place = mixture.places(queue[doc], burst) + low - burst * BURST
            # ... and one piece for each sequence that a stretch lies in.
            opens = sequence(place)
            pieces = sequence(place + size - 1) - opens + 1
            of = np.repeat(np.arange(len(doc)), pieces)
            number = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + opens[of]
            begins = np.where(number <= full, number * length, ends[np.clip(number - full, 0, len(ends) - 1)])
            stops = np.where(number < full, (number + 1) * length, ends[np.clip(number - full + 1, 0, len(ends) - 1)])
            left, right = np.maximum(begins, place[of]), np.minimum(stops, (place + size)[of])
            start = (low - first[doc])[of] + left - place[of]
            doc = doc[of]
            order = np.lexsort((start, doc))
            doc, start, left, right, number, begins = (x[order] for x in (doc, start, left, right, number, begins))
            ids = [np.frombuffer(i, f"<u{width}").astype("<u4") for i in batch.column("ids").to_pylist()]
            cuts = [ids[d][a : a + k].tobytes() for d, a, k in zip(doc.tolist(), start.tolist(), (right - left).tolist())]
            at = pa.array(doc)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(at), batch.column("source").take(at), pa.array(start + begin[doc]), pa.array(right - left),
                pa.array([zlib.crc32(c) for c in cuts], pa.int64()), batch.column("doc_tokens").take(at), pa.array(number),
                pa.array(left - begins), pa.array(cuts, pa.binary()),
            ], ["doc_id", "source", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    placed = encoded.join(sizes.select("source", "task", "queue", "before", "total"), ["source", "task"])
    placed = placed.withColumn("first", F.col("at") + F.col("before"))
    rows = placed.where(F.col("queue") < len(names)).select(
        "doc_id", "source", "queue", "first", F.lit(0).cast("long").alias("begin"), "n", F.col("n").alias("doc_tokens"), "ids"
    )
    if len(names) in found:
        rows = rows.unionByName(_interleave(placed.where(F.col("queue") == len(names)), found[len(names)], width))
    return rows.mapInArrow(
        cut, "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long, ids binary"
    )

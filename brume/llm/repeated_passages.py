"""Removal of passages that an earlier document already has, by suffix order.

A byte goes when some 50-byte string that covers it also starts in a document with a
smaller id. Whether one does is read from the longest previous factor of each suffix, the
longest match that it has with a document of a smaller id. Where the suffixes stand in order,
the closest ones before and behind with a smaller id hold that match.

Sorting every suffix of a corpus is not needed for that. Each 50-byte string names one
short anchor inside itself, chosen by content alone, so equal strings name equal anchors.
Only anchors that two documents share can hold a match:

1. Texts are packed into chunks of about a megabyte.
2. Chunks send the hashes of their anchors to buckets, which answer with the shared ones.
3. Chunks send the text around shared anchors to the same buckets. Of equal stretches in a
   chunk only the first document's goes out, so a passage that millions of documents
   repeat arrives once from each chunk. Where an anchor has more surroundings than one bucket
   should sort, its 50-byte strings go out one by one, to buckets chosen by the whole string.
4. Buckets put the suffixes in order, find their longest previous factors and answer with
   those of 50 bytes; chunks cut them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume.llm.scratch import stored
from brume.llm.text_arrays import powers, scramble, slices, utf8

MATCH = 50
"""Bytes that a repeated string has at least."""
ANCHOR = 20
WINDOW = MATCH - ANCHOR + 1
LEVEL = 5
"""Compression of texts on their way: they move three times."""
BUCKET_BYTES = 12 << 20
"""Text for which one more bucket is set up."""
TILE = 1 << 16
SORTED_BYTES = 1 << 20
"""Text whose suffixes are put in order at a time; one takes about a hundred bytes of memory."""
_LAST = np.iinfo(np.int64).max
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def span_hashes(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of ``raw``, from one running sum over it."""
    terms = (raw.astype(np.uint64) + np.uint64(1)) * powers(len(raw), _FACTOR)
    total = np.append(np.uint64(0), np.cumsum(terms))
    moved = (total[starts + lengths] - total[starts]) * powers(len(raw) + 1, _INVERSE)[starts]
    return scramble(moved + lengths.astype(np.uint64))


def anchor_runs(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that name the same anchor: first start, number, anchor hash.

    Only starts of strings that lie within one text count. The texts are handled a few at
    a time, so that the arrays in between stay in the processor's cache.
    """
    cuts = bounds[np.append(0, np.flatnonzero(np.diff(bounds // TILE)) + 1)]
    cuts = np.unique(np.append(cuts, bounds[-1]))
    found = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        i, j = np.searchsorted(bounds, [a, b])
        starts, counts, anchors = _tile_runs(raw[a:b], bounds[i : j + 1] - a)
        found.append((starts + a, counts, anchors))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(part) for part in zip(*found))


def _tile_runs(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    none = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    n = len(raw)
    if n < MATCH:
        return none
    power = powers(ANCHOR)

    def double(h: np.ndarray, size: int) -> np.ndarray:
        return h[:-size] * power[size] + h[size:]

    one = raw.astype(np.uint64) + np.uint64(1)
    four = double(double(one, 1), 2)
    five = four[:-1] * power[1] + one[4:]
    grams = scramble(double(double(five, 5), 10))
    least = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    for size in (1, 2, 4, 8):
        least = np.minimum(least[:-size], least[size:])
    least = np.minimum(least[: 16 - WINDOW or None], least[WINDOW - 16 :])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(n + 1, dtype=np.int64)
    long = np.diff(bounds) >= MATCH
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - MATCH + 1, -1)
    inside = np.cumsum(inside)[: len(anchors)] > 0
    change = np.ones(len(anchors), dtype=bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    change[bounds[:-1][bounds[:-1] < len(anchors)]] = True
    starts = np.flatnonzero(change & inside)
    if not len(starts):
        return none
    stops = np.flatnonzero(np.append(change, True) | np.append(~inside, True))
    ends = stops[np.searchsorted(stops, starts, side="right")]
    return starts, ends - starts, scramble(grams[anchors[starts]] + np.uint64(1))


def _chunks(documents: DataFrame) -> DataFrame:
    """One row for about a megabyte of text: chunk, doc_ids, other columns, bounds, packed bytes."""
    rest = [f for f in documents.schema.fields if f.name not in ("doc_id", "text")]
    packed = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.struct(*(F.col(f"`{f.name}`") for f in rest), F.lit(0).alias("_")).alias("rest"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, packer = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(LEVEL)
        for batch in batches:
            for part in slices(batch, "text", max_rows=5000):
                raw, bounds = utf8(part.column("text"))
                whole = pa.array([0, len(part)], pa.int32())
                columns = [
                    pa.array([chunk]), pa.ListArray.from_arrays(whole, part.column("doc_id")),
                    pa.ListArray.from_arrays(whole, part.column("rest")), pa.array([bounds.tobytes()]),
                    pa.array([packer.compress(raw)]),
                ]
                chunk += 1
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "doc_ids", "rest", "bounds", "texts"])

    schema = T.StructType().add("chunk", "long").add("doc_ids", T.ArrayType(T.LongType()))
    schema.add("rest", T.ArrayType(packed.schema["rest"].dataType)).add("bounds", "binary").add("texts", "binary")
    return stored(packed.mapInArrow(pack, schema), "chunks")


def _expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the stretches that begin at ``starts``, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _joined(places: np.ndarray) -> np.ndarray:
    """Ascending places as runs of (first, number)."""
    heads = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    return np.column_stack([places[heads], np.diff(np.append(heads, len(places)))])


class _Chunk:
    """The texts of one chunk row, and which document each byte position belongs to."""

    def __init__(self, row: dict):
        self.raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["texts"]), dtype=np.uint8)
        self.bounds = np.frombuffer(row["bounds"], dtype=np.int64)
        self.ids = np.array([_LAST if i is None else i for i in row["doc_ids"]], dtype=np.int64)

    def document(self, places: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.bounds, places, side="right") - 1]

    def copies(self, places: np.ndarray) -> np.ndarray:
        """Runs of (first start, number) of all strings that equal one of those at ``places``."""
        starts = np.arange(max(len(self.raw) - MATCH + 1, 0))
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        starts = starts[starts + MATCH <= ends[: len(starts)]]
        hashes = span_hashes(self.raw, np.append(starts, places), np.full(len(starts) + len(places), MATCH))
        return _joined(starts[np.isin(hashes[: len(starts)], hashes[len(starts) :])])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _split(key: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of each value of ``key``."""
    order = np.argsort(key, kind="stable")
    ends = np.cumsum(np.bincount(key, minlength=n))
    for value in np.unique(key):
        yield int(value), order[(ends[value - 1] if value else 0) : ends[value]]


def _place(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each anchor, and the 32 bits that tell it apart there."""
    return (hashes >> np.uint64(32)).astype(np.int64) % buckets, hashes.astype(np.uint32)


def _least_ids(texts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each text, given by its hash, the smallest id that comes with an equal one."""
    order = np.lexsort((ids, texts))
    new = np.ones(len(order), dtype=bool)
    new[1:] = texts[order][1:] != texts[order][:-1]
    least = np.empty(len(order), dtype=np.int64)
    least[order] = ids[order][new][np.cumsum(new) - 1]
    return least


def _shared_anchors(chunks: DataFrame, buckets: int) -> DataFrame:
    """For each chunk the anchors that more than one document of the corpus has.

    ``crowded`` tells for each of them whether the text around it exceeds ``SORTED_BYTES``.
    """
    most = SORTED_BYTES // (WINDOW + MATCH - 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = _Chunk(row)
            starts, counts, hashes = anchor_runs(chunk.raw, chunk.bounds)
            if not len(starts):
                continue
            ids = chunk.document(starts)
            sent = hashes[ids == _least_ids(span_hashes(chunk.raw, starts, counts + MATCH - 1), ids)]
            order = np.lexsort((ids, hashes))
            hashes, ids = hashes[order], ids[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
            hashes, n = np.unique(hashes[new], return_counts=True)
            sent = np.sort(sent)
            sent = np.searchsorted(sent, hashes, side="right") - np.searchsorted(sent, hashes)
            ends = np.cumsum(np.minimum(n, 2))
            hashes = np.repeat(hashes, np.minimum(n, 2))  # twice: two documents here have it
            stretches = np.zeros(len(hashes), dtype=np.uint32)
            stretches[ends - 1] = sent
            bucket, short = _place(hashes, buckets)
            parts = list(_split(bucket, buckets))
            yield pa.RecordBatch.from_pydict({
                "bucket": [b for b, _ in parts], "chunk": [row["chunk"]] * len(parts),
                "anchors": [short[at].tobytes() for _, at in parts],
                "stretches": [stretches[at].tobytes() for _, at in parts],
            })

    def answer(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(a, dtype=np.uint32) for a in table["anchors"].to_pylist()]
        values = np.concatenate(lists)
        order = np.argsort(values, kind="stable")
        heads = np.flatnonzero(np.append(True, values[order][1:] != values[order][:-1]))
        sizes = np.diff(np.append(heads, len(values)))
        stretches = np.frombuffer(b"".join(table["stretches"].to_pylist()), dtype=np.uint32)
        total = np.add.reduceat(stretches[order], heads, dtype=np.int64)
        shared, crowded = np.empty(len(values), dtype=bool), np.empty(len(values), dtype=bool)
        shared[order], crowded[order] = np.repeat(sizes > 1, sizes), np.repeat(total > most, sizes)
        ends = np.cumsum([len(a) for a in lists])
        found, flags = [], []
        for a, e in zip(lists, ends):
            some = shared[e - len(a) : e]
            anchors, first = np.unique(a[some], return_index=True)
            found.append(anchors.tobytes())
            flags.append(crowded[e - len(a) : e][some][first].tobytes())
        table = pa.table([table["bucket"], table["chunk"], pa.array(found, pa.binary()), pa.array(flags, pa.binary())], answers)
        return table.filter(pa.array([len(f) > 0 for f in found]))

    answers = ["bucket", "chunk", "anchors", "crowded"]
    asked = chunks.select("chunk", "doc_ids", "bounds", "texts").mapInArrow(
        ask, "bucket long, chunk long, anchors binary, stretches binary"
    )
    found = asked.groupBy("bucket").applyInArrow(answer, "bucket long, chunk long, anchors binary, crowded binary")
    return found.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "anchors", "crowded")).alias("shared"))


_RECORD = np.dtype([("anchor", "u4"), ("length", "u4"), ("doc_id", "i8"), ("start", "i8")])


def _stretches(chunks: DataFrame, buckets: int) -> DataFrame:
    """Text around shared anchors for each bucket, packed, or matches found within the chunk.

    Such matches only pass through their bucket: ``texts`` is null for them. Around crowded
    anchors every string is a stretch of its own and leaves the chunk once. Its start is
    inverted (negative) where the same document has it again.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk, packer = _Chunk(row), zstandard.ZstdCompressor(LEVEL)
            starts, counts, hashes = anchor_runs(chunk.raw, chunk.bounds)
            bucket, short = _place(hashes, buckets)
            code = bucket.astype(np.uint64) << np.uint64(32) | short
            known = np.concatenate([
                np.frombuffer(s["anchors"], np.uint32) | np.uint64(s["bucket"] << 32) for s in row["shared"]
            ])
            crowded = known[np.frombuffer(b"".join(s["crowded"] for s in row["shared"]), dtype=bool)]
            single = np.isin(code, crowded)
            at = np.flatnonzero(np.isin(code, known) & ~single)
            begins, sizes, bucket, short = starts[at], counts[at], bucket[at], short[at]
            ids, lengths = chunk.document(begins), sizes + MATCH - 1
            # Of equal stretches the lowest document's stand for all; the others are matched.
            least = _least_ids(span_hashes(chunk.raw, begins, lengths), ids)
            kept, gone = ids == least, ids > least
            runs = [np.column_stack([begins[gone], sizes[gone]])]
            records = np.empty(kept.sum(), dtype=_RECORD)
            for name, column in zip(_RECORD.names, (short, lengths, ids, begins)):
                records[name] = column[kept]
            begins, bucket = begins[kept], bucket[kept]
            if single.any():
                places = _expand(starts[single], counts[single])
                ids, texts = chunk.document(places), span_hashes(chunk.raw, places, np.full(len(places), MATCH))
                gone = ids > _least_ids(texts, ids)
                runs.append(_joined(places[gone]))
                places, ids = places[~gone], ids[~gone]
                texts, first, n = np.unique(texts[~gone], return_index=True, return_counts=True)
                more = np.empty(len(first), dtype=_RECORD)
                places = places[first]
                to, short = _place(texts, buckets)
                for name, column in zip(_RECORD.names, (short, MATCH, ids[first], np.where(n > 1, ~places, places))):
                    more[name] = column
                records, begins, bucket = np.append(records, more), np.append(begins, places), np.append(bucket, to)
            out, runs = [], np.concatenate(runs)
            if len(runs):
                out.append((row["chunk"] % buckets, runs.tobytes(), None))
            for b, some in _split(bucket, buckets):
                texts = chunk.raw[_expand(begins[some], records["length"][some].astype(np.int64))]
                out.append((b, packer.compress(records[some]), packer.compress(texts)))
            columns = [*zip(*out), [row["chunk"]] * len(out)]
            types = (pa.int64(), pa.binary(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "records", "texts", "chunk"]
            )

    return chunks.mapInArrow(send, "bucket long, records binary, texts binary, chunk long")


def suffix_order(raw: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes of ``raw`` that start at ``suffix``, by their first ``MATCH`` bytes.

    Also returns how many of these bytes each one shares with the one before it in that
    order. Eight bytes are compared at a time, and only suffixes that equal another one so
    far take part in the next comparison; the last two overlap.
    """
    eight = np.lib.stride_tricks.sliding_window_view(raw, 8)
    order, common = np.arange(len(suffix)), np.zeros(len(suffix), dtype=np.uint8)
    tied, group = order.copy(), np.zeros(len(suffix), dtype=np.int32)
    for at in (*range(0, MATCH - 8, 8), MATCH - 8):
        word = eight[suffix[order[tied]] + at].view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((word, group)) if at else np.argsort(word)
        order[tied], word = order[tied][by], word[by]
        differ, same_group = word[1:] ^ word[:-1], group[1:] == group[:-1]
        found = same_group & (differ > 0)
        same = sum((differ[found] < np.uint64(1 << bits)).astype(np.uint8) for bits in range(8, 64, 8))
        common[tied[1:][found]] = at + same
        group = np.cumsum(np.append(False, found | ~same_group), dtype=np.int32)
        left = np.bincount(group)[group] > 1
        tied, group = tied[left], group[left]
        if not len(tied):
            return order, common
    common[tied[1:][group[1:] == group[:-1]]] = MATCH
    return order, common


def _shared_with_smaller(common: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the closest one before it in order with a smaller id.

    Every suffix points at the one before it. While that has no smaller id, it takes over
    that one's pointer, so distances double. Pointers stop where nothing is shared any more.
    """
    before, shared = np.arange(-1, len(ids) - 1), common.copy()
    open_ = np.flatnonzero(shared > 0)
    open_ = open_[ids[before[open_]] >= ids[open_]]
    while len(open_):
        by = before[open_]
        further, left = before[by], np.minimum(shared[open_], shared[by])
        before[open_], shared[open_] = further, left
        open_ = open_[(left > 0) & (ids[further] >= ids[open_])]
    return shared


def longest_previous_factors(raw: np.ndarray, begins: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each string start of the texts in ``raw``, the longest match with a text of a smaller id.

    Text i has ``sizes[i]`` strings of ``MATCH`` bytes from ``begins[i]`` on. No suffix shares
    more with a smaller id than with the closest such one on either side in suffix order.
    Lengths are counted up to ``MATCH``.
    """
    suffix = _expand(begins, sizes)
    if not len(suffix):
        return np.empty(0, dtype=np.uint8)
    order, common = suffix_order(raw, suffix)
    ids = np.repeat(ids, sizes)[order]
    behind = _shared_with_smaller(np.append(np.uint8(0), common[:0:-1]), ids[::-1])[::-1]
    factors = np.empty(len(order), dtype=np.uint8)
    factors[order] = np.maximum(_shared_with_smaller(common, ids), behind)
    return factors


def repeated_runs(records: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that a document with a smaller id has: record, first start, number.

    ``raw`` holds the stretches of ``records`` back to back. A stretch whose anchor has no
    other surroundings is matched as a whole; suffix order decides where they differ.
    """
    begins = np.cumsum(records["length"], dtype=np.int64) - records["length"]
    texts = span_hashes(raw, begins, records["length"].astype(np.int64))
    _, first, kind = np.unique(texts, return_index=True, return_inverse=True)
    least = np.full(len(first), _LAST)
    np.minimum.at(least, kind, records["doc_id"])
    _, anchor, n = np.unique(records["anchor"][first], return_inverse=True, return_counts=True)
    sizes = np.where(n[anchor] > 1, records["length"][first].astype(np.int64) - MATCH + 1, 1)
    differ = n[anchor] > 1
    factors, offsets = np.zeros(sizes.sum(), dtype=np.uint8), np.cumsum(sizes) - sizes
    factors[_expand(offsets[differ], sizes[differ])] = longest_previous_factors(
        raw, begins[first][differ], sizes[differ], least[differ]
    )
    each = sizes[kind]
    owner = np.repeat(np.arange(len(records)), each)
    copy = records["doc_id"] > least[kind]
    gone = copy[owner] | (factors[_expand(offsets[kind], each)] == MATCH)
    head = np.append(True, owner[1:] != owner[:-1]) if len(owner) else np.empty(0, bool)
    opens = np.flatnonzero(gone & (head | ~np.append(False, gone[:-1])))
    closes = np.flatnonzero(gone & (np.append(head[1:], True) | ~np.append(gone[1:], False)))
    record = owner[opens]
    start = records["start"][record] + opens - (np.cumsum(each) - each)[record]
    whole = records["length"][record].astype(np.int64) - MATCH + 1
    return record, start, np.where(differ[kind[record]], closes - opens + 1, whole)


def _anchor_groups(records: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of records in groups of about ``SORTED_BYTES`` of text, no anchor in two groups."""
    order = np.argsort(records["anchor"], kind="stable")
    anchors, lengths = records["anchor"][order], records["length"][order].astype(np.int64)
    heads = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    tiles = (np.cumsum(lengths) - lengths)[heads] // SORTED_BYTES
    cuts = heads[np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1]))]
    yield from np.split(order, cuts[1:])


def _matches(stretches: DataFrame) -> DataFrame:
    """Starts of repeated strings for each chunk, as runs of (first start, number)."""

    def match(table: pa.Table) -> pa.Table:
        unpack, within = zstandard.ZstdDecompressor().decompress, pc.is_null(table["texts"])
        done = table.filter(within).select(["chunk", "records"]).rename_columns(["chunk", "runs"])
        table = table.filter(pc.invert(within))
        if not len(table):
            return done
        records = [np.frombuffer(unpack(r), dtype=_RECORD) for r in table["records"].to_pylist()]
        origin = np.repeat(table["chunk"].to_numpy(), [len(r) for r in records])
        records = np.concatenate(records)
        raw = np.frombuffer(b"".join(unpack(t.as_py()) for t in table["texts"]), dtype=np.uint8)
        lengths = records["length"].astype(np.int64)
        begins, parts = np.cumsum(lengths) - lengths, []
        for at in _anchor_groups(records):
            texts = np.append(raw[_expand(begins[at], lengths[at])], np.zeros(8, dtype=np.uint8))
            record, start, count = repeated_runs(records[at], texts)
            parts.append((origin[at[record]], np.column_stack([start, count])))
        chunks, owner = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        runs = np.concatenate([p[1] for p in parts])
        found = [runs[at].tobytes() for _, at in _split(owner, len(chunks))]
        return pa.concat_tables([done, pa.table({"chunk": chunks, "runs": pa.array(found, pa.binary())}, done.schema)])

    found = stretches.groupBy("bucket").applyInArrow(match, "chunk long, runs binary")
    return found.groupBy("chunk").agg(F.collect_list("runs").alias("runs"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cut out of every document the passages that a document with a smaller id has.

    Returns one row per row of ``documents`` with all its columns but text, and: n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 (of the remaining bytes) and
    kept_text (the remaining bytes; of a character cut in two nothing is kept). Overlapping
    strings count, and matches are judged on the input. A null text is an empty one. Rows
    with the same id keep what they share with each other; a row without id counts as the
    last. An added column wins over one of the same name in ``documents``.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    documents = documents.select(*(F.col(f"`{c}`") for c in documents.columns if c not in added))
    chunks = _chunks(documents)
    size = chunks.agg(F.coalesce(F.sum(F.length("texts")), F.lit(0))).first()[0]
    buckets = max(2 * size // BUCKET_BYTES, documents.sparkSession.sparkContext.defaultParallelism)
    shared = chunks.select("chunk", "doc_ids", "bounds", "texts").join(_shared_anchors(chunks, buckets), "chunk")
    matches = stored(_matches(_stretches(shared, buckets)), "matches")

    rest = [f.name for f in documents.schema.fields if f.name not in ("doc_id", "text")]
    schema = T.StructType().add("doc_id", "long").add("rest", chunks.schema["rest"].dataType.elementType)
    schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    schema.add("kept_sha256", "string").add("kept_text", "string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                row = one.select(["doc_ids", "bounds", "texts", "runs"]).to_pylist()[0]
                chunk = _Chunk(row)
                depth = np.zeros(len(chunk.raw) + 1, dtype=np.int64)
                runs = np.frombuffer(b"".join(row["runs"] or []), dtype=np.int64).reshape(-1, 2)
                again = runs[:, 0] < 0
                if again.any():
                    runs = np.concatenate([runs[~again], chunk.copies(~runs[again, 0])])
                start, count = runs.T
                np.add.at(depth, start, 1)
                np.add.at(depth, start + count + MATCH - 1, -1)
                gone = np.cumsum(depth)[:-1] > 0
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                heads = chunk.bounds[:-1][chunk.bounds[:-1] < chunk.bounds[1:]]
                first[heads] = gone[heads]
                total, spans = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(first))
                left, bounds = chunk.raw[~gone], chunk.bounds - total[chunk.bounds]
                kept = [left[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    one.column("doc_ids").flatten(), one.column("rest").flatten(), pa.array(np.diff(chunk.bounds)),
                    pa.array(np.diff(total[chunk.bounds])), pa.array(np.diff(spans[chunk.bounds])),
                    pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                    pa.array([k.decode("utf-8", "ignore") for k in kept]),
                ], schema.names)

    done = chunks.join(matches, "chunk", "left").select("doc_ids", "rest", "bounds", "texts", "runs").mapInArrow(cut, schema)
    return done.select("doc_id", *(F.col("rest").getField(c).alias(c) for c in rest), *added)

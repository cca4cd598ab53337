"""Document fingerprints from prefix polynomial hashes.

One array holds the hash of every prefix of a text. The difference of two of its entries is
the hash of the span between them, so any two spans, of one text or of two, are compared in
constant time, and binary search finds how far two texts agree from given places on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.text_arrays import scramble, slices

PRIME = np.uint64((1 << 31) - 1)
BASES = (1_000_003, 998_244_353)
SPAN = 24
"""Characters in the spans that a fingerprint samples."""
NEAR = 4
"""Places on each side among which one inside a long run without blanks is chosen."""
BINS = 64
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** (0 .. n - 1) modulo the prime, kept and extended by doubling."""
    table = _powers.get(base, np.ones(1, dtype=np.uint64))
    while len(table) < n:
        table = np.append(table, table * (table[-1] * np.uint64(base) % PRIME) % PRIME)
    _powers[base] = table
    return table[:n]


class PrefixHashes:
    """Prefix hashes of a text, or of many texts back to back."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        terms = self.codes.astype(np.uint64) + np.uint64(1)
        self.prefixes = []
        for base in BASES:
            sums = np.cumsum(terms * _power_table(base, len(terms)) % PRIME, dtype=np.uint64) % PRIME
            self.prefixes.append(np.append(np.uint64(0), sums))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """62-bit hashes of the spans [start, end), equal for equal contents wherever they lie."""
        result = np.zeros(len(starts), dtype=np.uint64)
        for base, prefix in zip(BASES, self.prefixes):
            moved = _power_table(pow(base, -1, int(PRIME)), len(prefix))[starts]
            result = result << np.uint64(31) | (prefix[ends] + PRIME - prefix[starts]) % PRIME * moved % PRIME
        return result


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int, limit: int) -> int:
    """Characters, ``limit`` at most, that agree from place i of one text and j of the other on."""
    low, high = 0, limit
    while low < high:
        middle = (low + high + 1) // 2
        same = a.spans(np.array([i]), np.array([i + middle])) == b.spans(np.array([j]), np.array([j + middle]))
        low, high = (middle, high) if same[0] else (low, middle - 1)
    return low


def _inner_starts(hashes: PrefixHashes, bounds: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Places of spans inside long runs without blanks, chosen by the characters around them.

    Of neighbouring places the one is chosen whose next ``NEAR`` characters hash lowest, so
    even a text that repeats a few characters has such places throughout.
    """
    n = len(hashes.codes)
    places = np.arange(n)
    far = places - np.maximum.accumulate(np.where(begins[:n], places, 0)) >= SPAN
    places = np.flatnonzero(far & (hashes.codes > 0x20))
    places = places[places + SPAN <= bounds[np.searchsorted(bounds, places, side="right")]] if len(places) else places
    if not len(places):
        return places
    values = np.full(n + 2 * NEAR, np.iinfo(np.uint64).max)
    values[places + NEAR] = scramble(hashes.spans(places, places + NEAR))
    least = values[places]
    for step in range(1, 2 * NEAR + 1):
        np.minimum(least, values[places + step], out=least)
    return places[values[places + NEAR] == least]


def sketch(texts: list[str]) -> tuple[np.ndarray, np.ndarray, PrefixHashes]:
    """Whole-text hashes, and ``BINS`` 16-bit samples (0: none) of each text's spans.

    Spans begin at words, and in long runs without blanks at places chosen by content, so an
    insertion moves them without changing the others. Each falls into one bin by its hash,
    and a bin keeps its least span.
    """
    hashes = PrefixHashes("".join(texts))
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    whole = hashes.spans(bounds[:-1], bounds[1:])
    begins = np.zeros(len(hashes.codes) + 1, dtype=bool)
    begins[1:-1] = (hashes.codes[:-1] <= 0x20) & (hashes.codes[1:] > 0x20) if len(hashes.codes) else False
    filled = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[filled] = True
    begins[_inner_starts(hashes, bounds, begins)] = True
    starts = np.flatnonzero(begins)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    # Shorter spans at a text's end would repeat its last full one in part; only a text's first may be short.
    fits = (starts + SPAN <= bounds[owner + 1]) | (starts == bounds[owner])
    starts, owner = starts[fits], owner[fits]
    values = scramble(hashes.spans(starts, np.minimum(starts + SPAN, bounds[owner + 1])))
    bins = np.full(len(texts) * BINS, np.iinfo(np.uint64).max)
    np.minimum.at(bins, owner * BINS + (values % np.uint64(BINS)).astype(np.int64), values)
    samples = np.where(bins == np.iinfo(np.uint64).max, 0, (scramble(bins) & np.uint64(0xFFFF)) | np.uint64(1))
    return whole, samples.astype(">u2").reshape(len(texts), BINS), hashes


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of spans that two texts have in common, from their samples."""
    used = ((a != 0) | (b != 0)).sum(axis=1)
    return np.where(used == 0, 1.0, ((a == b) & (a != 0)).sum(axis=1) / np.maximum(used, 1))


def _name(size: int, whole: int, samples: np.ndarray) -> str:
    return f"{size:x}-{whole:016x}-{samples.tobytes().hex()}"


def _with_successors(documents: DataFrame) -> DataFrame:
    """Documents in descending doc_id order, each partition ending with the next one's first.

    The last partition ends with the very first document. Such extra rows have ``extra``
    set. Every text moves once.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    cuts = cuts or [0.0]
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_id", outputCol="_range", handleInvalid="keep")
    rows = ranges.transform(rows.withColumn("_id", F.col("doc_id").cast("double")))
    # The highest ids come first and rows without an id last.
    part = F.when(F.col("doc_id").isNull(), len(cuts) + 1).otherwise(len(cuts) - F.col("_range")).cast("int")
    rows = rows.select("doc_id", "text", part.alias("part"))
    heads = sorted(rows.groupBy("part").agg(F.max("doc_id")).collect())
    follows = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    follows = spark.createDataFrame(follows, "head long, target int")
    extra = rows.join(F.broadcast(follows), F.col("doc_id").eqNullSafe(F.col("head")))
    rows = rows.withColumn("extra", F.lit(False)).unionAll(
        extra.select("doc_id", "text", F.col("target").alias("part"), F.lit(True).alias("extra"))
    )
    return rows.repartitionById(len(cuts) + 2, F.col("part")).sortWithinPartitions("extra", F.desc_nulls_last("doc_id"), "text")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited copy and with the next text.

    The edited copy has the last third of the characters (rounded down) replaced by as many
    from the start of the next document in descending doc_id order, or by all it has; after
    the last document comes the first. A fingerprint has the text's length, its whole hash
    and samples of its spans. Likeness (0 to 1) is estimated from the samples alone.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next and same_start, the exact number of characters with which the text and the
    next one begin alike. A null text is an empty one, and two empty texts are alike. Rows
    that repeat a doc_id follow each other in the order of their texts; rows without one
    come last.
    """

    def compare(texts: list[str]) -> Iterator[list]:
        """Results for all but the last text, each followed by its successor."""
        edited = [t[: len(t) - len(t) // 3] + after[: len(t) // 3] for t, after in zip(texts, texts[1:])]
        whole, samples, hashes = sketch(texts)
        edited_whole, edited_samples, _ = sketch(edited)
        starts = np.append(0, np.cumsum([len(t) for t in texts])).tolist()
        yield [len(t) for t in texts[:-1]]
        yield [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]
        yield [_name(len(t), w, s) for t, w, s in zip(texts[:-1], whole.tolist(), samples)]
        yield [_name(len(t), w, s) for t, w, s in zip(edited, edited_whole.tolist(), edited_samples)]
        yield likeness(samples[:-1], edited_samples)
        yield likeness(samples[:-1], samples[1:])
        yield [
            common_extension(hashes, a, hashes, b, min(len(t), len(after))) if t[:1] == after[:1] else 0
            for a, b, t, after in zip(starts, starts[1:], texts, texts[1:])
        ]

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "same_start"]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = [], []
        for batch in batches:
            for part in slices(batch, "text"):
                new = part.column("text").to_pylist()
                extra = part.column("extra").to_pylist()
                stop = extra.index(True) + 1 if True in extra else len(new)
                ids += part.column("doc_id").to_pylist()[:stop]
                texts += new[:stop]
                if len(texts) > 1:
                    yield pa.RecordBatch.from_arrays([pa.array(ids[:-1], pa.int64()), *map(pa.array, compare(texts))], names)
                    ids, texts = ids[-1:], texts[-1:]
                if stop < len(new) or True in extra:
                    return

    return _with_successors(documents).mapInArrow(
        fingerprint, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, same_start long"
    )

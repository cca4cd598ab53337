"""Token ids of a corpus in compressed files that allow access to single documents.

Files are Parquet tables of segments. A segment holds some documents in ascending doc_id
order: an index (doc_ids, n_tokens, and the offsets that end each document's frame) and
the frames. Every frame is one document's ids as little-endian integers of ``width``
bytes, compressed by itself with a zstandard dictionary that all segments share. That keeps
short documents small, and reading one of them touches its frame only. The dictionary lies
beside the segments, which name it by its SHA-256.
"""

from __future__ import annotations

import hashlib
import posixpath
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brume.llm.text_arrays import slices
from brume.llm.token_ids import encoder

_SEGMENT = (
    "segment long, dictionary string, width int, first_id long, last_id long, tokens long, "
    "doc_ids array<long>, n_tokens array<long>, ends array<long>, frames binary"
)


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A zstandard dictionary for short id arrays; empty where the samples are too few."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, sample_rows: int = 2000) -> None:
    """Encode every text and write the files below ``path``.

    Each document's ids end with id 0; a null text has that id only. The dictionary is
    trained on stretches from anywhere in ``sample_rows`` documents. Rows without doc_id come first,
    and rows that repeat a doc_id stand side by side.
    """
    spark = documents.sparkSession
    width = 2 if encoder(tokenizer_file).tokenizer.get_vocab_size() <= 1 << 16 else 4
    places = F.greatest(F.length("text") - 8192, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("stretch")), places).cast("int") + 1
    stretches = documents.select("doc_id", F.substring("text", start, F.lit(8192)).alias("text"))
    stretches = stretches.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(sample_rows).toArrow()
    ids, bounds = encoder(tokenizer_file).encode(stretches["text"])
    dictionary = train_dictionary([ids[a:b].astype(f"<u{width}").tobytes() for a, b in zip(bounds[:-1], bounds[1:])])
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "sha256 string, content binary").coalesce(1).write.parquet(
        posixpath.join(path, "dictionary")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, segment = zstandard.ZstdCompressor(3, **_codec(dictionary)), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", max_bytes=4 << 20, max_rows=5000):
                ids, bounds = encoder(tokenizer_file).encode(part.column("text"))
                ids = ids.astype(f"<u{width}")
                frames = [packer.compress(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                keys = part.column("doc_id").to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in (
                    (segment, pa.int64()), (name, pa.string()), (width, pa.int32()), (keys[0], pa.int64()),
                    (keys[-1], pa.int64()), (len(ids), pa.int64()), (keys, pa.list_(pa.int64())),
                    (np.diff(bounds), pa.list_(pa.int64())),
                    (np.cumsum([len(f) for f in frames]), pa.list_(pa.int64())), (b"".join(frames), pa.binary()),
                )], [c.split()[0] for c in _SEGMENT.split(", ")])
                segment += 1

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, _SEGMENT).write.parquet(posixpath.join(path, "segments"))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids of each document.

    ``ids`` holds little-endian unsigned 32-bit integers, and ``ids_crc32`` is their unsigned
    checksum. With ``doc_ids`` only the segments that may hold them are read, and only their
    frames are unpacked.
    """
    segments = spark.read.schema(_SEGMENT).parquet(posixpath.join(path, "segments"))
    name, dictionary = spark.read.parquet(posixpath.join(path, "dictionary")).first()
    dictionary = bytes(dictionary)

    # Ids before each segment: first over the writing tasks, then inside each.
    sizes = segments.select("segment", "tokens", F.shiftright("segment", 32).alias("task"))
    tasks = sizes.groupBy("task").agg(F.sum("tokens").alias("total"))
    earlier = F.coalesce(F.sum("total").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = Window.partitionBy("task").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    starts = starts.join(tasks.select("task", earlier.alias("earlier")), "task").select("segment", (F.col("earlier") + F.col("inside")).alias("start"))
    if doc_ids is not None:
        # Rows without doc_id stand first, so a segment's first id may be missing.
        wanted = [F.coalesce(F.col("first_id") <= i, F.lit(True)) & (F.col("last_id") >= i) for i in doc_ids]
        segments = segments.where(F.exists(F.array(*wanted), lambda x: x) if wanted else F.lit(False))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(**_codec(dictionary))
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["dictionary"] != name:
                    raise ValueError(f"segment {row['segment']} needs dictionary {row['dictionary']}, found {name}")
                rows, start, opens = [], row["start"], 0
                for key, n, ends in zip(row["doc_ids"], row["n_tokens"], row["ends"]):
                    if doc_ids is None or key in doc_ids:
                        ids = unpacker.decompress(row["frames"][opens:ends])
                        ids = np.frombuffer(ids, f"<u{row['width']}").astype("<u4").tobytes()
                        rows.append((key, start, n, zlib.crc32(ids), ids))
                    start, opens = start + n, ends
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]
                    )

    return segments.join(starts, "segment").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"
    )

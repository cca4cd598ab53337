"""Documents rearranged so that a model learns to fill in a missing middle.

Two cuts divide a text into prefix, middle and suffix. Sentinels go in front of the three
segments, and neighbouring segments change places inside one byte buffer: reversing each of
them and then both together exchanges them without a second copy of the text. The same
exchanges in opposite order, and the removal of the sentinels, give back the exact text.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PREFIX, MIDDLE, SUFFIX = SENTINELS = (b"<P>", b"<M>", b"<S>")

_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True


@dataclass(frozen=True)
class Shares:
    """How many texts in a hundred are rearranged, and how many of those start with the suffix."""

    rearranged: int = 90
    suffix_first: int = 20
    seed: int = 1


def exchange(buffer: bytearray, start: int, cut: int, stop: int) -> None:
    """Let buffer[start:cut] and buffer[cut:stop] change places, by three reversals."""
    for a, b in ((start, cut), (cut, stop), (start, stop)):
        buffer[a:b] = buffer[a:b][::-1]


def unit_starts(text: bytes) -> np.ndarray:
    """Where cuts may fall: the first bytes of letter runs (A-Z, a-z) and of all other characters."""
    raw = np.frombuffer(text, dtype=np.uint8)
    inside = _LETTER[raw]
    starts = (raw & 0xC0) != 0x80
    starts[1:] &= ~(inside[1:] & inside[:-1])
    return np.flatnonzero(starts)


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text cut at two byte positions, as prefix-suffix-middle (psm) or suffix-prefix-middle (spm)."""
    buffer = bytearray(text)
    for place, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[place:place] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle, suffix, len(buffer))
    if form == "spm":
        exchange(buffer, 0, middle, middle + len(buffer) - suffix)
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The exact text behind an output of ``rearrange``; a plain output is the text itself."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    middle = buffer.index(MIDDLE)
    if form == "spm":
        exchange(buffer, 0, buffer.index(PREFIX), middle)
    suffix = buffer.index(SUFFIX)
    exchange(buffer, suffix, middle, len(buffer))
    second = suffix + len(buffer) - middle
    for place, mark in ((second, SUFFIX), (suffix, MIDDLE), (0, PREFIX)):
        del buffer[place : place + len(mark)]
    return bytes(buffer)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80))


def _transform(doc_id: int | None, text: bytes, shares: Shares) -> tuple:
    starts = unit_starts(text)
    n = len(starts)
    key = f"{shares.seed}:{'' if doc_id is None else doc_id}"
    a, b, chance, order = struct.unpack(">4I", sha256(key.encode()).digest()[:16])
    if not text or any(mark in text for mark in SENTINELS) or chance % 100 >= shares.rearranged:
        return doc_id, n, "plain", None, None, text.decode()
    form = "spm" if order % 100 < shares.suffix_first else "psm"
    places = np.append(starts, len(text))
    first, second = (int(places[u]) for u in sorted((a % (n + 1), b % (n + 1))))
    output = rearrange(text, first, second, form)
    return doc_id, n, form, _characters(text[:first]), _characters(text[first:second]), output.decode()


def fill_in_middle(documents: DataFrame, shares: Shares = Shares()) -> DataFrame:
    """One row per document: doc_id, n_units, form, prefix_chars, middle_chars and output.

    Cuts fall between units, which are runs of ASCII letters and single other characters.
    Cuts and form depend on the document's id and the seed alone, so every run gives the same
    output and repeated rows get equal ones. ``form`` is psm, spm or plain. Plain texts stay as
    they are, with null lengths: empty ones (null counts as empty), those that contain a
    sentinel, and the share that is not rearranged. Other columns are ignored. Texts are handled
    one at a time, whole; no row leaves its task.
    """
    names = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                texts = (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in part.column("text"))
                rows = [_transform(i, text, shares) for i, text in zip(part.column("doc_id").to_pylist(), texts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        transform, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"
    )


@F.arrow_udf(StringType())
def restored_text(output: pa.Array, form: pa.Array) -> pa.Array:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    rows = zip(output, form.to_pylist())
    return pa.array([restore(text.as_buffer().to_pybytes(), kind).decode() for text, kind in rows], pa.string())

"""Vectorised text primitives shared by the corpus operators.

Texts arrive as Arrow string arrays and are handled as one run of UTF-8 bytes with an
offset for each text, so that hashing, word splitting and shingling cost a few array
operations a byte instead of Python calls a word. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20, max_rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of few rows with about ``max_bytes`` of text, for bounded memory.

    A single longer text is a run of its own.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + max_bytes, side="right")), start + 1)
        stop = min(stop, start + max_rows)
        yield batch.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and the n + 1 offsets that separate them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(bounds) == 0:
        bounds = np.zeros(1, dtype=np.int64)
    size = int(bounds[-1] - bounds[0])
    raw = np.frombuffer(data, dtype=np.uint8, count=size, offset=int(bounds[0])) if size else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, multiplier: np.uint64 = _MULTIPLIER) -> np.ndarray:
    """multiplier ** (0 .. n - 1) modulo 2 ** 64."""
    table = np.full(max(n, 1), multiplier, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def word_hashes(raw: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each white-space separated word, and each text's word offsets.

    Words are runs without blanks, tabs and line breaks; ``lower`` folds A-Z only.
    """
    empty = np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    if not len(raw):
        return empty
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return empty
    spans = np.diff(np.append(starts, len(raw)))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, spans)
    codes = (_LOWER[raw[starts[0] :]] if lower else raw[starts[0] :]).astype(np.uint64) + np.uint64(1)
    codes *= inside[starts[0] :]
    codes *= powers(int(spans.max()))[place]
    return scramble(np.add.reduceat(codes, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words, and each text's shingle offsets.

    A text with fewer words has one shingle, its whole sequence; one without words, none.
    """
    n = len(words)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    places = np.arange(n)
    padded = np.append(words, np.zeros(size, np.uint64))
    total = np.zeros(n, np.uint64)
    for j, weight in enumerate(powers(size + 1)[1:]):
        total += padded[j : j + n] * weight * (places + j < ends)
    keep = places + size <= ends
    keep[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    counted = np.append(0, np.cumsum(keep))
    return scramble(total[keep]), counted[offsets]


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order, by sorting."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def distinct_sets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct values in ascending order."""
    return [distinct(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]

"""Document quality scores from a factorisation machine.

A document becomes one row of features: hashed word frequencies, statistics of its
structure, and numeric metadata columns. The machine adds a linear part and the weighted
interactions of all feature pairs, where a pair's weight is the product of two short
vectors. The sum over pairs is half of (sum of vectors) squared minus the sum of squared
vectors, so scoring takes time linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.labelled import labelled_sample
from brume.llm.text_arrays import slices, utf8, word_hashes

WORD_SLOTS = 1024
RANK = 8

_CLASSES = np.zeros((6, 256), dtype=np.float32)
_CLASSES[0, ord("A") : ord("Z") + 1] = 1
_CLASSES[1, ord("a") : ord("z") + 1] = 1
_CLASSES[2, ord("0") : ord("9") + 1] = 1
_CLASSES[3, [c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-"]] = 1
_CLASSES[4, ord("\n")] = 1
_CLASSES[5, 0x80:] = 1
STRUCTURE = len(_CLASSES) + 5


def document_features(texts: pa.Array, metadata: Sequence[pa.Array] = ()) -> np.ndarray:
    """One row of features for each text: structure, metadata, then hashed words.

    Structure: shares of capitals, small letters, digits, symbols, line breaks and
    non-ASCII bytes, log length in bytes and in words, mean word length, and how much
    words repeat, both anywhere and directly after themselves.
    """
    raw, offsets = utf8(texts)
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    counts = np.bincount(
        np.repeat(np.arange(n), np.diff(offsets)) * 256 + raw, minlength=n * 256
    ).reshape(n, 256)
    shares = counts @ _CLASSES.T / size[:, None]
    words, bounds = word_hashes(raw, offsets, lower=True)
    total = np.diff(bounds)
    owner = np.repeat(np.arange(n), total)
    order = np.lexsort((words, owner))
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    kinds = np.bincount(owner[order][new], minlength=n)
    twice = np.zeros(len(words), dtype=bool)
    twice[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    some = np.maximum(total, 1)
    structure = [
        np.log1p(np.diff(offsets)) / 10,
        np.log1p(total) / 10,
        np.minimum(size / some, 50) / 10,
        # Longer texts repeat more words anyway; the square root takes that into account.
        kinds / some * np.sqrt(np.minimum(some, 10_000)) / 30,
        np.bincount(owner[twice], minlength=n) / some,
    ]
    extra = [np.log1p(np.maximum(pc.fill_null(m.cast(pa.float64()), 0).to_numpy(zero_copy_only=False), 0)) / 10 for m in metadata]
    slot = owner * WORD_SLOTS + (words % np.uint64(WORD_SLOTS)).astype(np.int64)
    bag = np.sqrt(np.bincount(slot, minlength=n * WORD_SLOTS).reshape(n, WORD_SLOTS) / some[:, None])
    return np.column_stack([shares, *structure, *extra, bag]).astype(np.float32)


@dataclass(frozen=True)
class FactorisationMachine:
    """Weights over standardised features; ``factors`` has one short vector for each."""

    centre: np.ndarray
    scale: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.centre) / self.scale
        pairs = ((z @ self.factors) ** 2 - (z**2) @ (self.factors**2)).sum(axis=1) / 2
        return self.bias + z @ self.linear + pairs

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1."""
        return 1 / (1 + np.exp(-np.clip(self.margin(x).astype(np.float64), -30, 30)))


def fit_machine(x: np.ndarray, y: np.ndarray, dense: int, epochs: int = 30, seed: int = 7) -> FactorisationMachine:
    """Fit by Adam on the log loss; both classes weigh the same.

    ``dense`` is the number of leading non-word features. Word features share one scale,
    so rare words stay small.
    """
    width = x.shape[1]
    if len(x) == 0:
        return FactorisationMachine(np.zeros(width), np.ones(width), 0.0, np.zeros(width), np.zeros((width, RANK)))
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    centre[dense:], scale[dense:] = 0, 0.2
    rng = np.random.default_rng(seed)
    z = np.clip((x - centre) / scale, -8, 8)
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-3), 0.5 / max(1 - y.mean(), 1e-3)).astype(np.float32)
    theta = [np.zeros(1, np.float32), np.zeros(width, np.float32), rng.normal(0, 0.01, (width, RANK)).astype(np.float32)]
    moments = [(np.zeros_like(t), np.zeros_like(t)) for t in theta]
    step = 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs) + 1e-4
        order = rng.permutation(len(z))
        for at in range(0, len(z), 256):
            rows = order[at : at + 256]
            b, (w0, w, v) = z[rows], theta
            sums = b @ v
            margin = w0 + b @ w + (sums**2 - (b**2) @ (v**2)).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y[rows]) * weight[rows] / len(rows)
            slopes = [
                error.sum(keepdims=True),
                b.T @ error + 1e-4 * w,
                b.T @ (error[:, None] * sums) - v * ((b**2).T @ error)[:, None] + 1e-3 * v,
            ]
            step += 1
            for t, g, (m, s) in zip(theta, slopes, moments):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                t -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return FactorisationMachine(centre, scale, float(theta[0][0]), theta[1], theta[2])


def fit_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality",
    metadata: Sequence[str] = (), max_rows: int = 8_000,
) -> FactorisationMachine:
    """Fit the machine to at most ``max_rows`` labelled documents, whose features are collected.

    A document's features take about 4 KB whatever its length, which bounds the driver's
    memory. ``metadata`` names numeric columns of ``documents``; a null there counts as 0.
    Without labels every document scores 0.5.
    """
    names = [f"m{i}" for i in range(len(metadata))]
    extra = documents.select("doc_id", *(F.col(c).cast("double").alias(n) for c, n in zip(metadata, names)), "text")
    sample = labelled_sample(extra, labels, label, max_rows, names)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                x = document_features(part.column("text"), [part.column(n) for n in names])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), pa.array([r.tobytes() for r in x], pa.binary())],
                    ["doc_id", "label", "x"],
                )

    rows = sample.mapInArrow(describe, f"doc_id {dict(sample.dtypes)['doc_id']}, label int, x binary").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("x", "ascending")])
    dense = STRUCTURE + len(metadata)
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), dtype=np.float32).reshape(-1, dense + WORD_SLOTS)
    return fit_machine(x, rows["label"].to_numpy().astype(np.float32), dense)


def score_quality(documents: DataFrame, machine: FactorisationMachine, metadata: Sequence[str] = (), keep: bool = False) -> DataFrame:
    """doc_id and quality score (0 to 1) of every document; a null text scores as an empty one.

    With ``keep`` the score is added to all columns of ``documents`` as ``quality_score``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(machine)
    columns = documents.columns if keep else ["doc_id"]
    names = [f"_metadata_{i}" for i in range(len(metadata))]
    rows = documents.select(
        *(F.col(f"`{c}`") for c in columns), F.col("text").alias("_scored_text"),
        *(F.col(f"`{c}`").cast("double").alias(n) for c, n in zip(metadata, names)),
    )
    score_name = "quality_score" if keep else "score"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_scored_text"):
                x = document_features(part.column("_scored_text"), [part.column(n) for n in names])
                kept = [part.column(i) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(shared.value.score(x))], [*columns, score_name])

    schema = documents.select(*(F.col(f"`{c}`") for c in columns)).schema.add(score_name, "double")
    return rows.mapInArrow(score, schema)

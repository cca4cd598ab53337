"""Toxicity scores from two class-conditional Kneser-Ney models.

One character model is fitted to toxic texts and one to ordinary texts. Both discount
their counts and hand the freed mass to the same lower-order model, whose continuation
counts come from the whole corpus, so an expression that neither class has shown scores
neutral instead of extreme. A document is scored by its log-likelihood under the toxic
model minus that under the ordinary one, per byte, over the whole text and over its most
toxic stretch; a small logistic regression turns the two into a probability.

The continuation counts are exact and stay in Spark, however many runs of bytes the corpus
has. Only those of n-grams that the labelled sample has are looked up. The class n-grams are
hashed into tables of a fixed size, as the sample is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume.llm.labelled import fit_logistic, labelled_sample
from brume.llm.text_arrays import _LOWER, _SPACE, slices, utf8

ORDER = 6
"""Bytes in a class n-gram: five of context and the next one."""
GRAM_BITS, CONTEXT_BITS = 21, 20
DISCOUNT = 1.0
"""Taken from every count, so that a run of letters seen once in a class weighs nothing."""
STRETCH = 16
"""Bytes in the stretch whose likelihood ratio stands for a document's worst passage."""

_FOLD = np.where(_SPACE, 0x20, _LOWER).astype(np.uint32) + 1
_FOLD[0] = 0
_CODE_BITS = 9
_WEIGHTS = np.array([2654435761, 2246822519, 3266489917, 668265263, 374761393, 2869860233], dtype=np.uint32)


def _slot(h: np.ndarray, bits: int) -> np.ndarray:
    h = (h ^ (h >> np.uint32(15))) * np.uint32(2246822519)
    h = (h ^ (h >> np.uint32(13))) * np.uint32(3266489917)
    return h >> np.uint32(32 - bits)


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes of all texts, each followed by a gap that keeps n-grams in one text."""
    padded = pc.binary_join_element_wise(pc.fill_null(texts, ""), "\0" * (ORDER - 1), "")
    raw, offsets = utf8(padded)
    return np.append(np.zeros(ORDER - 1, np.uint32), _FOLD[raw]), offsets


def _run(codes: np.ndarray, size: int, back: int = 0) -> np.ndarray:
    """Hash of the ``size`` bytes that end ``back`` bytes before each position."""
    n, first = len(codes) - ORDER + 1, ORDER - 1 - back
    total = codes[first : first + n] * _WEIGHTS[0]
    for j in range(1, size):
        total += codes[first - j : first - j + n] * _WEIGHTS[j]
    return total


def _grams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each position's n-gram and of its context."""
    context = _run(codes, ORDER - 1, back=1)
    gram = context * np.uint32(2654435769) + codes[ORDER - 1 :] * np.uint32(1540483477)
    return _slot(gram, GRAM_BITS), _slot(context, CONTEXT_BITS)


def _exact(codes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes that end at each position, as one number; the last byte is lowest."""
    n = len(codes) - ORDER + 1
    total = np.zeros(n, dtype=np.int64)
    for first in range(ORDER - size, ORDER):
        total <<= _CODE_BITS
        total |= codes[first : first + n]
    return total


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios by n-gram, by context for unseen n-grams, and the calibration."""

    grams: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text: mean log ratio, that of the most toxic stretch, and log length."""
        codes, offsets = _codes(texts)
        gram, context = _grams(codes)
        ratio = self.grams[gram]
        unseen = np.isnan(ratio)
        ratio[unseen] = self.contexts[context[unseen]]
        total = np.append(0.0, np.cumsum(ratio, dtype=np.float64))
        spans = np.diff(offsets)
        stretch = np.full(len(ratio), -np.inf)
        if len(ratio) >= STRETCH:
            stretch[: len(ratio) - STRETCH + 1] = total[STRETCH:] - total[:-STRETCH]
        worst = np.empty(len(spans))
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            worst[i] = stretch[a : b - STRETCH + 1].max() if b - a >= STRETCH else total[b] - total[a]
        mean = (total[offsets[1:]] - total[offsets[:-1]]) / spans
        return np.column_stack([mean, worst / STRETCH, np.log(spans)])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        margin = self.weights[0] + self.evidence(texts) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def continuation_counts(documents: DataFrame) -> DataFrame:
    """Distinct left neighbours of every lower-order n-gram (four bytes) in the corpus.

    Returns lower (the n-gram), n_lower (its distinct left neighbours) and n_context (the
    sum of n_lower over all n-grams with the same first three bytes).
    """

    def new_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each slot has the last run reported from it. A run is left out only if it is that one.
        reported = np.full(1 << GRAM_BITS, -1, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                codes, _ = _codes(part.column("text"))
                run, slot = _exact(codes, 5), _slot(_run(codes, 5), GRAM_BITS)
                new = np.flatnonzero(reported[slot] != run)
                run, first = np.unique(run[new], return_index=True)
                reported[slot[new[first]]] = run
                yield pa.RecordBatch.from_arrays([pa.array(run)], ["run"])

    runs = documents.select("text").mapInArrow(new_runs, "run long").distinct()
    lower = F.col("run").bitwiseAND(F.lit((1 << 4 * _CODE_BITS) - 1))
    counted = runs.groupBy(lower.alias("lower")).agg(F.count("*").alias("n_lower"))
    context = Window.partitionBy(F.shiftright("lower", _CODE_BITS))
    return counted.withColumn("n_context", F.sum("n_lower").over(context))


def class_counts(sample: DataFrame, shared: DataFrame) -> dict[str, np.ndarray]:
    """Counts by n-gram slot and class over labelled texts, with each slot's context.

    Each slot also gets the ``shared`` continuation counts of its lower-order n-gram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << GRAM_BITS), dtype=np.int64)
        keys = np.zeros((2, 1 << GRAM_BITS), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                codes, offsets = _codes(part.column("text"))
                gram, context = _grams(codes)
                keys[0, gram] = context
                keys[1, gram] = _exact(codes, 4)
                toxic = np.repeat(part.column("label").to_numpy(zero_copy_only=False), np.diff(offsets)) == 1
                for y in (0, 1):
                    slot, n = np.unique(gram[toxic == y], return_counts=True)
                    counts[y, slot] += n
        seen = np.flatnonzero(counts.any(axis=0))
        columns = [seen, counts[0, seen], counts[1, seen], keys[0, seen], keys[1, seen]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "ordinary", "toxic", "context", "lower"])

    counted = sample.select("text", "label").mapInArrow(
        count, "gram long, ordinary long, toxic long, context long, lower long"
    )
    table = counted.groupBy("gram").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"),
        F.min("context").alias("context"), F.min("lower").alias("lower"),
    ).join(shared, "lower", "left").fillna(0).toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def likelihood_ratios(counts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Toxic over ordinary log probability for each seen n-gram, and for unseen ones by context."""
    lower = (counts["n_lower"] + 0.5) / (counts["n_context"] + 128)
    context, size = counts["context"], 1 << CONTEXT_BITS
    seen, unseen = np.zeros(len(context)), np.zeros(size)
    for name, sign in (("toxic", 1), ("ordinary", -1)):
        n = counts[name].astype(np.float64)
        total = np.bincount(context, weights=n, minlength=size)
        kinds = np.bincount(context, weights=n > 0, minlength=size)
        # Share of the probability that discounting hands to the shared model.
        freed = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        own = np.maximum(n - DISCOUNT, 0) / np.maximum(total[context], 1)
        seen += sign * np.log(own + freed[context] * lower)
        unseen += sign * np.log(freed)
    grams = np.full(1 << GRAM_BITS, np.nan, dtype=np.float32)
    grams[counts["gram"]] = seen
    return grams, unseen.astype(np.float32)


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 16_000) -> ToxicityModel:
    """Fit both class models and the calibration to labelled documents.

    ``max_rows`` labelled documents at most are used: four fifths for the class counts
    and one fifth, which the counts have not seen, for the calibration. The shared
    backoff counts cover every document. Without labels all scores are equal.
    """
    sample = labelled_sample(documents, labels, label, max_rows)
    to_calibrate = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(5)) == 0
    tables = likelihood_ratios(class_counts(sample.where(~to_calibrate), continuation_counts(documents)))
    model = ToxicityModel(*tables, np.zeros(4))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                x = shared.value.evidence(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c) for c in x.T), part.column("label").cast(pa.float64())], ["a", "b", "c", "y"]
                )

    rows = sample.where(to_calibrate).select("text", "label").mapInArrow(weigh, "a double, b double, c double, y double")
    rows = np.column_stack([c.to_numpy() for c in rows.toArrow().columns]).reshape(-1, 4)
    rows = rows[np.lexsort(rows.T)]
    return ToxicityModel(*tables, fit_logistic(rows[:, :3], rows[:, 3]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity score (0 to 1) of every document; a null text scores as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(shared.value.score(part.column("text")))], ["doc_id", "score"]
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, score double")

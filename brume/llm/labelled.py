"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int, columns: Sequence[str] = ()
) -> DataFrame:
    """Texts of at most ``max_rows`` labelled documents, with ``label`` as 0 or 1.

    The rows are those whose document id hashes lowest, so the sample does not depend on
    how the tables are partitioned. Repeated labels of a document count once (the highest
    wins) and missing ones not at all. ``max_rows`` also bounds the broadcast side of the
    join, which keeps the texts of all other documents out of a shuffle.
    """
    known = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("label"))
    )
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return documents.select("doc_id", "text", *columns).join(F.broadcast(chosen), "doc_id")


def fit_logistic(x, y, l2: float = 0.5, steps: int = 30):
    """Weights (intercept first) of a two-class logistic regression by Newton steps.

    With one class or no rows, the weights only carry the smoothed share of that class.
    """
    import numpy as np

    z = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(z.shape[1])
    if len(y) == 0 or y.min() == y.max():
        w[0] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
        return w
    ridge = np.full(len(w), l2)
    ridge[0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        hessian = (z * (p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag(ridge)
        w += np.linalg.solve(hessian, z.T @ (y - p) - ridge * w)
    return w

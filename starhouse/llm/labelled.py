"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    usable: Column | None = None,
    rows_per_class: int = 1500,
    longest: int = 20_000,
) -> tuple[pa.Array, np.ndarray, float]:
    """Texts and labels of up to ``rows_per_class`` documents of either class, and the share of label 1.

    Rows are taken in the order of a hash of their id, so the choice is repeatable and does
    not follow storage order. ``usable`` (over ``doc_id``) says which rows may be learned
    from. Documents of more than ``longest`` characters are left out of the sample, which
    bounds its size on Spark's driver; they are scored like all others. The share is counted
    over all usable labels. Rows without an id, a label of 0 or 1, or a text are not used.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    if usable is not None:
        known = known.where(usable)
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("label = 1").orderBy(*order).limit(rows_per_class).unionByName(known.where("label = 0").orderBy(*order).limit(rows_per_class))
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull() & (F.length("text") <= longest))
    # At most 2 * rows_per_class rows of two numbers, so the broadcast has a fixed bound.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.float32), share


def class_weights(labels: np.ndarray, share: float) -> np.ndarray:
    """Weights that give a sample's classes the shares they have among all labels; mean 1."""
    ones = max(labels.mean(), 1e-9) if len(labels) else 1.0
    return np.where(labels == 1, share / ones, (1 - share) / max(1 - ones, 1e-9)).astype(np.float32)


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weighted ridge logistic regression by Newton's method; the last coefficient is the intercept."""
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    beta = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    total = max(float(weights.sum()), 1e-9)
    for _ in range(steps):
        p = sigmoid(x @ beta)
        gradient = x.T @ (weights * (p - labels)) / total + penalty * beta
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x / total + np.diag(penalty)
        step = np.linalg.solve(hessian + 1e-9 * np.eye(len(beta)), gradient)
        beta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))

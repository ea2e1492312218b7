"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``size`` documents that may be learnt from.

    The documents are chosen by a hash of their id, so the sample is the same
    on every run. If ``labels`` holds a document twice, one of its labels is
    taken; any that contradict each other leave the choice open. Only their ids and labels are broadcast, at most ``size``
    rows; texts do not move.
    """
    usable = (labels.select("doc_id", F.col(label).alias("label"))
              .where(F.col("label").isNotNull() & ~held_out()).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, safe for large values."""
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def logistic_regression(x: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 25) -> tuple[np.ndarray, float]:
    """Weights and intercept for targets between 0 and 1, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        change = np.linalg.solve(curve, x.T @ (target - p) - ridge * w)
        w += change
        if np.abs(change).max() < 1e-6:
            break
    return w[:-1], float(w[-1])

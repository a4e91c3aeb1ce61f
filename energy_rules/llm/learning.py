"""Bounded labelled samples and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, per_class: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``per_class`` labelled documents of each class.

    Only rows for which ``allowed`` (an expression on ``doc_id``) holds take
    part. Rows are chosen by a hash of ``doc_id``, so reruns agree. A document
    labelled more than once has its largest label; NULL labels are ignored.
    """
    known = (
        labels.where(allowed & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    )
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 1").orderBy(order, "doc_id").limit(per_class).unionByName(
        known.where("label = 0").orderBy(order, "doc_id").limit(per_class)
    )
    # At most 2 * per_class rows of two numbers: small enough to send to every task.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function without overflow."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights (the last is the constant) of a ridge-penalised logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        w -= np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
    return w

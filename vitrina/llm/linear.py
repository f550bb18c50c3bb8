"""Hashed features, bounded training samples and a small logistic regression.

Classifiers here are fitted on the driver on a bounded sample of labelled
documents, whose features are computed in Spark tasks, and applied to all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18


def feature(name: bytes, size: int = FEATURES) -> int:
    """The index of a named feature."""
    return crc32(name) % size


class Memo(dict):
    """Remembers ``find(key)`` for the most recent keys, in bounded memory."""

    def __init__(self, find: Callable[[bytes], object], limit: int = 200_000):
        super().__init__()
        self.find, self.limit = find, limit

    def __missing__(self, key: bytes):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.find(key)
        return value


def one_label(labels: DataFrame, label: str, id_column: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1), one row for each id; of several labels the largest holds.

    Rows without an id or a label are left out.
    """
    known = labels.select(F.col(id_column).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    return known.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample(ids: DataFrame, rows: int, order: Column | None = None) -> DataFrame:
    """At most ``rows`` rows of ``ids`` (with ``doc_id``), the same ones in every run."""
    order = F.xxhash64("doc_id") if order is None else order
    return ids.orderBy(order, "doc_id").limit(rows)


class Adam:
    """Adaptive steps for gradient descent (Kingma and Ba, 2015)."""

    def __init__(self, size: int, rate: float):
        self.mean, self.square, self.rate, self.step = np.zeros(size), np.zeros(size), rate, 0

    def __call__(self, gradient: np.ndarray) -> np.ndarray:
        self.step += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient * gradient - self.square)
        mean, square = self.mean / (1 - 0.9**self.step), self.square / (1 - 0.999**self.step)
        return -self.rate * mean / (np.sqrt(square) + 1e-8)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(z, float)))


def flat(rows: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated rows and, for each entry, the number of its row."""
    rows = list(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    return (np.concatenate(rows) if rows else np.zeros(0)), owner


def fit_logistic(columns: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, size: int = FEATURES,
                 steps: int = 120, rate: float = 0.1, shrink: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on sparse rows; the last one is the bias."""
    column, row = flat(columns)
    column, value = column.astype(np.int64), flat(values)[0]
    weights, descend = np.zeros(size + 1), Adam(size + 1, rate)
    for _ in range(steps if len(labels) else 0):
        z = np.bincount(row, weights[column] * value, len(labels)) + weights[-1]
        error = (sigmoid(z) - labels) / len(labels)
        gradient = np.append(np.bincount(column, error[row] * value, size), error.sum())
        gradient[:-1] += shrink * weights[:-1]
        weights += descend(gradient)
    return weights

"""What the trained classifiers share: a bounded labelled sample, an optimiser, calibration."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, where: Column | None = None) -> tuple[list[bytes], np.ndarray]:
    """Texts and 0/1 quality of at most ``rows`` labelled documents, drawn by a hash of the id.

    Only the chosen ids, at most ``rows``, are broadcast to the scan of the documents.
    """
    known = labels.where("doc_id is not null and quality is not null")
    if where is not None:
        known = known.where(where)
    chosen = (known.select("doc_id", F.xxhash64("doc_id").alias("order"), "quality")
              .orderBy("order", "doc_id", "quality").limit(rows).dropDuplicates(["doc_id"]))
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("order", "doc_id", F.coalesce("text", F.lit("")).alias("text"), "quality").toPandas()
             .sort_values(["order", "doc_id", "text"]))
    return [t.encode() for t in found.text], found.quality.to_numpy(np.float64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def climb(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int, rate: float) -> np.ndarray:
    """Maximise a function from its gradient (Adam)."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        w += rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return w


def calibration(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn a score into the log-odds of a good document.

    Without both classes the slope is 0 and the offset says what the labels say.
    """
    total, n = good.sum(), len(good)
    if total in (0, n):
        return 0.0, float(np.log((total + 1) / (n - total + 0.1)))
    x = np.stack([scores, np.ones(n)], axis=1)
    target = np.where(good > 0, (total + 1) / (total + 2), 1 / (n - total + 2))  # never quite 0 or 1
    a, b = climb(lambda w: x.T @ (target - sigmoid(x @ w)) / n - 1e-4 * w, 2, 1500, 0.05)
    return float(a), float(b)

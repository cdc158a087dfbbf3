"""Sparse logistic regression over hashed features, fitted by FTRL-proximal.

Every coordinate has a learning rate of its own, which falls with the
gradients it has seen, and an L1 penalty that keeps uninformative weights at
exactly zero. What is left is small enough to send to every task, at most
``FEATURES`` weights whatever the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 20
_BIAS = FEATURES
Weights = tuple[np.ndarray, np.ndarray]


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def fit(examples: list[tuple[np.ndarray, int]], l1: float, alpha: float = 1.0, beta: float = 1.0, passes: int = 8) -> Weights:
    """Feature numbers and weights learned from ``(distinct feature numbers, 0 or 1)`` examples.

    The bias comes last as feature ``FEATURES`` and is not penalised. Without
    examples of both classes nothing is learned and the result is empty.
    """
    if len({y for _, y in examples}) < 2:
        return np.empty(0, np.int64), np.empty(0)
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == _BIAS, 0.0, l1)
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty, 0) / ((beta + np.sqrt(n[at])) / alpha)

    for _ in range(passes):
        for features, y in examples:
            at = np.append(features, _BIAS)
            w = weights(at)
            g = _sigmoid(w.sum()) - y
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    found = np.arange(FEATURES + 1)
    w = weights(found)
    return found[w != 0], w[w != 0]


def fit_rows(rows: DataFrame, features: Callable[..., np.ndarray], inputs: list[str], **options: float) -> Weights:
    """``fit`` in one task over the rows of a bounded table with columns ``inputs`` and ``target`` (0 or 1).

    Rows are taken in the order of a hash of their content, so the result
    does not depend on how the table is stored.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [(features(*row[:-1]), int(row[-1])) for b in batches for row in b.itertuples(index=False)]
        at, w = fit(found, **options)
        yield pd.DataFrame({"feature": at, "weight": w})

    ordered = rows.select(*inputs, "target").repartition(1).sortWithinPartitions(F.xxhash64(*inputs), *inputs, "target")
    learned = ordered.mapInPandas(learn, "feature long, weight double").toPandas()
    return learned["feature"].to_numpy(np.int64), learned["weight"].to_numpy(float)


class Scorer:
    """Probability of class 1 for a row's features."""

    def __init__(self, weights: Weights):
        self._dense = np.zeros(FEATURES + 1)
        self._dense[weights[0]] = weights[1]
        self._fitted = len(weights[0]) > 0

    def __call__(self, features: np.ndarray) -> float:
        """0 when nothing was learned: then no row is known to be of class 1."""
        return _sigmoid(self._dense[features].sum() + self._dense[_BIAS]) if self._fitted else 0.0

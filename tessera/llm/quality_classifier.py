"""Quality scores from hashed word n-grams, fitted by follow-the-regularised-leader updates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tessera.llm.features import word_ngrams
from tessera.llm.linear_model import LinearModel, Sample, labelled_sample, score_texts, sigmoid

BITS = 20
ORDERS = (1, 2)
#: A text counts as good from this score on.
GOOD_FROM = 0.3


def fit_leader(
    sample: Sample, bits: int, alpha: float = 20.0, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3, epochs: int = 3
) -> LinearModel:
    """Logistic regression whose weights follow the regularised leader.

    Each feature keeps the sum of its adjusted gradients and of their
    squares; its weight is the minimiser of the regularised sum, which is
    exactly 0 while the gradients stay within ``l1``.
    """
    size = 1 << bits
    total, squares = np.zeros(size + 1), np.zeros(size + 1)  # the last place is the bias
    limit = np.append(np.full(size, l1), 0.0)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        t, within = total[at], limit[at]
        step = (beta + np.sqrt(squares[at])) / alpha + l2
        return np.where(np.abs(t) <= within, 0.0, (np.sign(t) * within - t) / step)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(sample.labels)):
            x = np.append(sample.features[i], size)
            value = np.full(len(x), 1.0 / np.sqrt(len(x)))
            value[-1] = 1.0
            w = weights(x)
            slope = (sigmoid(float(w @ value)) - sample.labels[i]) * sample.weights[i] * value
            grown = squares[x] + slope * slope
            total[x] += slope - (np.sqrt(grown) - np.sqrt(squares[x])) / alpha * w
            squares[x] = grown
    final = weights(slice(None))
    return LinearModel(final[:-1].astype(np.float32), float(final[-1]))


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> LinearModel:
    """Fit on the texts that ``labels`` marks in its column ``quality``, at most ``rows_per_class`` of each class."""
    return fit_leader(labelled_sample(docs, labels, "quality", word_ngrams(ORDERS, BITS), rows_per_class), BITS)


def quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> DataFrame:
    """``doc_id`` and ``score`` of every text; the likelier it is good, the nearer to 1.

    Null and empty texts get the score of a text without features; without
    usable labels every score is 0.5.  Null and repeated ids pass through, one
    row each; other columns are ignored.
    """
    return score_texts(docs, word_ngrams(ORDERS, BITS), fit(docs, labels, rows_per_class))

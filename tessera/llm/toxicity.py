"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from tessera.llm.features import char_ngrams
from tessera.llm.linear_model import LinearModel, Sample, fit_logistic, labelled_sample, score_texts, sigmoid
from tessera.session import ship_package

BITS = 20
ORDERS = (3, 4, 5)
#: A text counts as toxic from this score on.
TOXIC_FROM = 0.3


def log_count_ratios(sample: Sample, bits: int, smoothing: float = 1.0) -> np.ndarray:
    """Per feature, the log of how much more often toxic texts have it than others."""
    size = 1 << bits
    counts = np.full((2, size), smoothing)
    for features, label in zip(sample.features, sample.labels, strict=True):
        counts[int(label)][features] += 1  # the features of one text are distinct
    totals = np.array([(sample.labels == c).sum() for c in (0, 1)]) + 2 * smoothing
    return np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> LinearModel:
    """Fit on the texts that ``labels`` marks in its column ``toxic``.

    At most ``rows_per_class`` texts of each class are used.
    """
    sample = labelled_sample(docs, labels, "toxic", char_ngrams(ORDERS, BITS), rows_per_class)
    return fit_logistic(sample, BITS, log_count_ratios(sample, BITS))


def toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> DataFrame:
    """``doc_id`` and ``score`` of every text; the likelier it is toxic, the nearer to 1.

    Null and empty texts get the score of a text without features; without
    usable labels every text gets a score near 0.  Null and repeated ids pass
    through, one row each; other columns are ignored.
    """
    return score_texts(docs, char_ngrams(ORDERS, BITS), fit(docs, labels, rows_per_class))


def drop_toxic(docs: DataFrame, model: LinearModel) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``TOXIC_FROM``."""
    ship_package(docs.sparkSession)
    featurise = char_ngrams(ORDERS, BITS)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([sigmoid(model.margin(featurise(t or ""))) for t in texts.to_pylist()], pa.float64())

    return docs.filter(score(F.col("text").cast("string")) < TOXIC_FROM)

"""Quality rules: measures of each text, and a calibrated classifier for what they miss.

Two fixed rules reject very short and very repetitive texts.  The rest is
judged by logistic regression over hashed word and character n-grams, whose
output is calibrated to a probability and compared with a fixed threshold.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.features import Featuriser, char_ngrams, word_ngrams
from tessera.llm.linear_model import LinearModel, Sample, fit_logistic, labelled_sample, sigmoid
from tessera.llm.rows import map_texts

BITS = 20
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Least calibrated probability of good quality with which a text is kept.
MIN_PROBABILITY = 0.3

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, probability double, kept boolean"
)


def words_and_chars() -> Featuriser:
    """Word n-grams in the lower half of the feature numbers, character n-grams in the upper."""
    words, chars = word_ngrams((1, 2), BITS - 1), char_ngrams((2, 3, 4), BITS - 1)
    return lambda text: np.concatenate([words(text), chars(text) + np.int32(1 << (BITS - 1))])


def measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # of bytes: at ASCII white space only
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        end = 0  # words before this place are counted
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    spaces = sum(raw.count(c) for c in b" \t\n\r\x0b\x0c")
    return len(words), len(text) - spaces, sum(map(raw.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def calibrated(model: LinearModel, held: Sample, rounds: int = 50) -> LinearModel:
    """The model with its margin scaled and shifted to fit the held-back labels (Platt scaling)."""
    y, w = held.labels, held.weights
    if not (len(y) and 0 < y.mean() < 1):
        return model
    positive, negative = (y == 1).sum(), (y == 0).sum()
    target = np.where(y == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    inputs = np.column_stack([[model.margin(x) for x in held.features], np.ones(len(y))])
    line = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(inputs @ line, -35, 35)))
        slope = inputs.T @ (w * (p - target)) + 1e-3 * (line - [1.0, 0.0])
        bend = (inputs * (w * p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        line -= step * min(1.0, 2.0 / max(1e-9, np.abs(step).max()))
    if line[0] <= 0:
        return model
    return replace(model, weights=(model.weights * line[0]).astype(np.float32), bias=model.bias * line[0] + line[1])


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> LinearModel:
    """Fit on four fifths of the sampled texts that ``labels`` marks in ``quality`` and calibrate on the rest."""
    sample = labelled_sample(docs, labels, "quality", words_and_chars(), rows_per_class)
    fifth = np.arange(len(sample.labels)) % 5 == 0
    parts = [
        Sample([x for x, m in zip(sample.features, mask, strict=True) if m], sample.labels[mask], sample.weights[mask])
        for mask in (~fifth, fifth)
    ]
    return calibrated(fit_logistic(parts[0], BITS), parts[1])


def judge(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> DataFrame:
    """One row per document: the measures, ``base_failed``, ``probability`` of good quality and ``kept``.

    Words are separated by ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` counts words in
    three-word windows that the text has twice or more.  A null text counts
    as empty and fails.  Null and repeated ids pass through, one row each;
    other columns are ignored.
    """
    model = fit(docs, labels, rows_per_class)

    def make():
        featurise = words_and_chars()

        def row(text: str) -> tuple:
            found = measures(text)
            failed = found[0] < MIN_WORDS or 100 * found[4] > MAX_REPEATED_PERCENT * found[0]
            probability = sigmoid(model.margin(featurise(text)))
            return (*found, failed, probability, not failed and probability >= MIN_PROBABILITY)

        return row

    return map_texts(docs.select("doc_id", F.col("text")), "doc_id", "text", make, FIELDS)

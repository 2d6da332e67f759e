"""Logistic regression over hashed text features: labelled samples, fitting, scoring.

Models are fitted on a sample of labelled documents whose size is a
parameter; only the hashed features of that sample reach the driver.
Scoring covers every document where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.features import Featuriser
from tessera.llm.rows import cut_by_size, map_texts
from tessera.session import ship_package


@dataclass(frozen=True)
class Sample:
    """Feature numbers, label and weight of each labelled text."""

    features: list[np.ndarray]
    labels: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """A weight per feature number and a bias; the sum is divided by the square root of the feature count."""

    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum(dtype=np.float64) / np.sqrt(len(features) + 1.0)) + self.bias


def sigmoid(margin: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(margin, -35.0, 35.0))))


def _views(features: pa.ChunkedArray) -> list[np.ndarray]:
    """The feature numbers of each text as views of the Arrow buffers, without a copy."""
    views = []
    for chunk in features.chunks:
        ends = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset : chunk.offset + len(chunk) + 1] // 4
        numbers = np.frombuffer(chunk.buffers()[2] or b"", dtype="<i4")
        views += [numbers[start:end] for start, end in zip(ends, ends[1:], strict=False)]
    return views


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, featurise: Featuriser, rows_per_class: int
) -> Sample:
    """Features of at most ``rows_per_class`` labelled texts of each class, picked by hash of the id.

    Weights restore the share of each class among all labelled rows.  Rows
    with a null id or a label other than 0 and 1 are left out.
    """
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picks = [
        known.filter(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)
    ]
    chosen = picks[0].unionByName(picks[1])
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_size(batches, text_column):
            found = [featurise(t or "").astype("<i4").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(found, pa.binary())], ["doc_id", "label", "features"]
            )

    text_column = texts.columns.index("text")
    ship_package(docs.sparkSession)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, label int, features binary"
    table = texts.mapInArrow(run, schema).toArrow().sort_by("doc_id")
    y = np.array(table["label"].to_pylist(), dtype=np.float64)
    found = {c: max(1, int((y == c).sum())) for c in (0, 1)}
    mean = sum(totals.values()) / max(1, len(y))
    weights = np.array([totals[int(c)] / found[int(c)] / mean for c in y])
    return Sample(_views(table["features"]), y, weights)


def fit_logistic(
    sample: Sample, bits: int, scale: np.ndarray | None = None, epochs: int = 2, rate: float = 0.5
) -> LinearModel:
    """Logistic regression by stochastic gradients with a step size per feature.

    ``scale`` multiplies each feature's value; the returned weights include
    it.  A sample without one of the classes gives the bias alone.
    """
    size = 1 << bits
    scale = np.ones(size, np.float32) if scale is None else scale.astype(np.float32)
    w, seen = np.zeros(size, np.float32), np.full(size, 1e-8, np.float32)
    share = float(np.average(sample.labels, weights=sample.weights)) if len(sample.labels) else 0.0
    bias, bias_seen = float(np.log((share + 1e-3) / (1 - share + 1e-3))), 1.0
    order = np.random.default_rng(0)
    for _ in range(epochs if 0 < share < 1 else 0):
        for i in order.permutation(len(sample.labels)):
            x = sample.features[i]
            value = scale[x] / np.float32(np.sqrt(len(x) + 1.0))
            error = (sigmoid(float(w[x] @ value) + bias) - sample.labels[i]) * sample.weights[i]
            slope = np.float32(error) * value
            seen[x] += slope * slope
            w[x] -= np.float32(rate) * slope / np.sqrt(seen[x])
            bias_seen += error * error
            bias -= rate * error / np.sqrt(bias_seen)
    return LinearModel(w * scale, bias)


def score_texts(docs: DataFrame, featurise: Featuriser, model: LinearModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text."""
    return map_texts(
        docs, "doc_id", "text", lambda: lambda text: (sigmoid(model.margin(featurise(text))),), "score double"
    )

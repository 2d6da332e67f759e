"""Whitens embeddings: uncorrelated components of variance 1, the strongest first.

Entries are rounded down to steps of 1/256, and every distinct rounded vector
counts once, so copies do not shift the result.  The covariance comes from two
passes of matrix products within tasks, of which Spark adds up the sums.  Only
matrices as wide as the vectors are long reach the driver, which splits the
covariance into components; these are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.spectral import top_components
from tessera.llm.vectors import finite, matrix, usual_length
from tessera.session import new_work_dir, ship_package, write_and_read

STEPS = 256
#: Components with a smaller share of all variance than this have none but rounding errors.
MIN_SHARE = 1e-12

FIELDS = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _sums(fit: DataFrame, length: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``of`` gives an array for each batch of vectors; their sum over all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(matrix(batch.column(0), length).astype(np.float64))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "v"])

    added = fit.select("x").mapInArrow(run, "place long, v double").groupBy("place").agg(F.sum("v").alias("v"))
    return added.orderBy("place").toArrow()["v"].to_numpy()


def _exact_sums(fit: DataFrame, length: int) -> tuple[int, list[int]]:
    """The number of vectors, and the sum of each entry as an unbounded integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * (length + 1)
        for batch in batches:
            x = matrix(batch.column(0), length)
            # Upper and lower halves are added apart, so no sum overflows.
            high, low = (x >> 32).sum(axis=0).tolist(), (x & 0xFFFFFFFF).sum(axis=0).tolist()
            for i, value in enumerate([batch.num_rows, *[(h << 32) + v for h, v in zip(high, low, strict=True)]]):
                total[i] += value
        values = pa.array(map(Decimal, total), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(length + 1)), values], names=["place", "v"])

    parts = fit.select("x").mapInArrow(run, "place long, v decimal(38,0)")
    rows = parts.groupBy("place").agg(F.sum("v").alias("v")).orderBy("place").collect()
    count, *sums = [int(row["v"]) for row in rows]
    return count, sums


def _deviations(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Squared distances from the mean times the squared count; null beyond 64 bits."""
    largest = max(float(np.abs(x).max(initial=0)) * count, float(max(map(abs, sums))))
    if 4 * largest**2 * len(sums) < 2**62:
        return ((x * count - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1).tolist()
    exact = [sum((count * v - s) ** 2 for v, s in zip(row, sums, strict=True)) for row in x.tolist()]
    return [value if value < 2**63 else None for value in exact]


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """The strongest whitened components of every vector of ``vec_id, embedding``, one row each.

    Columns: ``vec_id``; ``component``, from 1 by falling variance; ``n``, the
    distinct rounded vectors; ``deviation``, the squared distance of n times
    the rounded vector from the sum of all (exact; null if beyond 64 bits);
    ``whitened``; ``explained``, the component's share of all variance; and
    ``identity_error``, how far the covariance of the whitened vectors is from
    the identity.

    Vectors that are null, empty or hold null, infinite or undefined entries
    are left out, and so are those of another length than most.  Components
    without variance are not returned, so equal vectors give no rows.  Null and
    repeated ids pass through; other columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rounded = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long")).alias("x")
    usable = embeddings.filter(finite("embedding"))
    length = usual_length(usable, "embedding")
    vectors = usable.filter(F.size("embedding") == length).select("vec_id", rounded)
    schema = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, {FIELDS}"
    if not length:
        return spark.createDataFrame([], schema)

    fit = write_and_read(vectors.select("x").distinct(), new_work_dir(spark, "whitening"))
    count, sums = _exact_sums(fit, length)
    mean = np.array([s / count for s in sums])
    covariance = _sums(fit, length, lambda x: (x - mean).T @ (x - mean)).reshape(length, length) / count
    variance, axes = top_components(covariance, components)
    total = np.trace(covariance)
    kept = variance > MIN_SHARE * total
    if not kept.any():
        return spark.createDataFrame([], schema)
    explained = (variance[kept] / total).tolist()
    project = axes[:, kept] / np.sqrt(variance[kept])
    width = len(explained)

    middle = _sums(fit, length, lambda x: ((x - mean) @ project).sum(axis=0)) / count

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - mean) @ project - middle
        return centred.T @ centred

    error = float(np.abs(_sums(fit, length, products).reshape(width, width) / count - np.eye(width)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = matrix(batch.column(1), length), batch.num_rows
            each = np.repeat(np.arange(rows), width)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * width, count)),
                pa.array(_deviations(x, count, sums), pa.int64()).take(pa.array(each)),
                pa.array(((x - mean) @ project).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * width, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return vectors.mapInArrow(run, schema)

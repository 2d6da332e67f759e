"""Which rows of a vector table can be computed with, and their vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there and none of its entries is null, infinite or not a number."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The length that most vectors have, the greater one if two are as common; 0 without vectors."""
    counts = vectors.groupBy(F.size(vector).alias("length")).count()
    most = counts.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of an Arrow column, one a row."""
    return column.flatten().to_numpy().reshape(-1, length)

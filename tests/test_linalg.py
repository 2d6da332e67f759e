"""Sparse matrix-vector and matrix-matrix products on small inline matrices."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tessera.sources.matrix import read_stripe, write_striped

_RANDOM = np.random.default_rng(11)
X = _RANDOM.integers(-4, 5, 10)


def _sparse(rows: int, columns: int) -> np.ndarray:
    """Small whole numbers, about half of them 0."""
    return _RANDOM.integers(1, 9, (rows, columns)) * (_RANDOM.random((rows, columns)) < 0.5)


M, A, B = _sparse(5, 10), _sparse(5, 4), _sparse(4, 6)


def _cells(spark, cells):
    return spark.createDataFrame([(int(i), int(j), float(v)) for i, j, v in cells], "i bigint, j bigint, v double")


def _dense(spark, rows):
    return _cells(spark, [(i, j, v) for i, row in enumerate(rows) for j, v in enumerate(row) if v != 0])


def _vector(spark, values, skip_zeros=False):
    rows = [(i, float(v)) for i, v in enumerate(values) if not (skip_zeros and v == 0)]
    return spark.createDataFrame(rows, "i bigint, v double")


def test_read_single_stripe_prunes_other_folders(spark, scratch):
    path = os.path.join(scratch, "stripes")
    write_striped(_vector(spark, X), path, "i", 3)
    one = read_stripe(spark, path, 1)
    assert sorted(r.i for r in one.collect()) == [3, 4, 5]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "stripe" in plan

"""Neighbour search and whitening against brute force on small vectors made here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import neighbours, whitening
from tessera.llm.spectral import top_components

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, query_id string, x int"  # the last two only clash with names used inside


def _frame(spark, vectors, first=0, schema=SCHEMA):
    rows = [(first + i, None if v is None else [None if c is None else float(c) for c in v], "q", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, schema)


def _clusters(count, length, seed=3):
    generator = np.random.default_rng(seed)
    centres = generator.standard_normal((8, length))
    return (centres[generator.integers(0, 8, count)] + 0.7 * generator.standard_normal((count, length))).astype(np.float32)


def _nearest(vectors, ids, query, count):
    distance = np.sqrt(((vectors.astype(np.float64) - vectors[ids.index(query)].astype(np.float64)) ** 2).sum(axis=1))
    others = sorted((d, i) for d, i in zip(distance.tolist(), ids, strict=True) if i != query)
    return others[:count]


def _found(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_most_of_the_nearest_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_PART", 20)  # so that lists are dealt to several tasks
    monkeypatch.setattr(neighbours, "QUERY_PART", 2)
    vectors, ids = _clusters(1500, 40), list(range(1500))
    found = _found(neighbours.nearest_neighbours(_frame(spark, vectors), F.col("vec_id") % 20 == 0, 0.05).collect())
    assert sorted(found) == ids[::20]
    hits = 0
    for query, near in found.items():
        expected = _nearest(vectors, ids, query, 10)
        assert len(near) == 10 and near == sorted(near)
        hits += len({i for _, i in near} & {i for _, i in expected})
    assert hits >= 0.9 * 10 * len(found)


def test_equal_vectors_and_unusable_ones(spark):
    same = [1.0, 2.0, 3.0]
    vectors = [same] * 30 + [None, [0, 0, 0], [1, None, 2], [1, NAN, 2], [1, INF, 2], [], [1, 2], [1.0, 2.0, 4.0]]
    rows = _frame(spark, vectors).unionByName(spark.createDataFrame([(None, same, "q", 1)], SCHEMA))
    found = _found(neighbours.nearest_neighbours(rows, F.col("vec_id").isin(0, 5, 29, 31, 37), 0.1).collect())
    assert sorted(found) == [0, 5, 29, 37]
    assert found[0] == [(0.0, i) for i in range(1, 11)]
    assert found[5] == [(0.0, i) for i in (0, 1, 2, 3, 4, 6, 7, 8, 9, 10)]
    assert found[29] == [(0.0, i) for i in range(10)]
    assert found[37] == [(1.0, i) for i in range(10)]


def test_few_or_no_neighbours(spark):
    few = neighbours.nearest_neighbours(_frame(spark, [[1, 0], [0, 1], [2, 0]]), F.col("vec_id") == 0, 0.3)
    assert _found(few.collect()) == {0: [(1.0, 2), (pytest.approx(2**0.5), 1)]}
    assert neighbours.nearest_neighbours(_frame(spark, []), F.col("vec_id") == 0, 0.3).count() == 0


@pytest.mark.parametrize("values", [[5.0, 3.0, 3.0, 3.0, 1.0], [1e6, 1.0, 1e-6], [2.0, 2.0], [0.0, 0.0, 7.0], [4.0]])
def test_components_match_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = (turn * values) @ turn.T
    found, axes = top_components(matrix, len(values))
    assert np.allclose(found, sorted(values, reverse=True), rtol=1e-12, atol=1e-9)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-13 * max(values))


def test_whitened_vectors_match_numpy(spark):
    vectors = _clusters(400, 12)
    vectors[100:200] = vectors[0]  # copies count once
    bad = [None, [1.0] * 11 + [None], [NAN] * 12, [INF] * 12, [1.0] * 5, []]
    rows = whitening.whiten(_frame(spark, vectors).unionByName(_frame(spark, bad, 1000))).collect()
    assert sorted({r.vec_id for r in rows}) == list(range(400)) and len(rows) == 1600
    x = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    expected = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    for r in rows:
        assert r.n == n and r.identity_error < 1e-10
        assert r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / np.trace(covariance), rel=1e-10)
        assert abs(r.whitened) == pytest.approx(abs(expected[r.vec_id, r.component - 1]), abs=1e-9)


def test_whitening_without_variance(spark):
    assert whitening.whiten(_frame(spark, [])).count() == 0
    assert whitening.whiten(_frame(spark, [[1, 2]] * 3)).count() == 0
    line = whitening.whiten(_frame(spark, [[0, 0], [1, 1], [3, 3]])).collect()
    assert {r.component for r in line} == {1} and len(line) == 3


def test_deviations_beyond_64_bits(spark):
    rows = {r.vec_id: r.deviation for r in whitening.whiten(_frame(spark, [[1e12, 0], [0, 0], [-1e12, 1]])).collect()}
    assert rows[0] is None and rows[2] is None and rows[1] == 256**2

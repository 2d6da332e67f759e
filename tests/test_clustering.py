"""k-means rounds against hand-worked cases and a NumPy version of the same rounds."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from tessera.operators import clustering
from tessera.plans import points as point_jobs
from tessera.sources.points import read_points, write_points


def _points(spark, coords):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(coords)],
                                 "point_id bigint, x double, y double")


def test_ties_go_to_the_highest_cluster(spark):
    pts = _points(spark, [(0, 0), (10, 0), (0, 10), (2, 0), (12, 0), (0, 12), (5, 0)])
    start = clustering.initial_centroids(pts, 3)
    assigned = clustering.assign(pts, start).orderBy("point_id").collect()
    assert [r.cluster for r in assigned] == [0, 1, 2, 0, 1, 2, 1]
    result = clustering.kmeans(pts, 3, 1000, tolerance=1e-12)
    assert dict(result.centroids) == {0: (1.0, 0.0), 1: (9.0, 0.0), 2: (0.0, 11.0)}
    assert result.rounds == 2


def test_empty_cluster_disappears(spark):
    pts = _points(spark, [(0, 0), (0, 0), (4, 0)])
    result = clustering.kmeans(pts, 3, 5)
    assert dict(result.centroids) == {1: (0.0, 0.0), 2: (4.0, 0.0)}
    report = clustering.cluster_report(pts, result).orderBy("point_id").collect()
    assert [r.cluster for r in report] == [1, 1, 2]


def test_invalid_points_are_ignored(spark):
    df = spark.createDataFrame([(0, None, 1.0), (1, 2.0, 2.0), (2, 3.0, None), (3, 5.0, 5.0)],
                               "point_id bigint, x double, y double")
    start = clustering.initial_centroids(clustering.valid_points(df), 3)
    assert start == [(0, (2.0, 2.0)), (1, (5.0, 5.0))]


def _numpy_kmeans(xy, rounds):
    cents = {c: xy[c].copy() for c in range(3)}
    assign = None
    for _ in range(rounds):
        ids = sorted(cents)
        d = np.stack([np.sqrt(((xy - cents[c]) ** 2).sum(axis=1)) for c in ids], axis=1)
        best = np.array([max(range(len(ids)), key=lambda k: (-row[k], k)) for row in d])
        assign = np.array(ids)[best]
        cents = {c: xy[assign == c].mean(axis=0) for c in ids if (assign == c).any()}
    return cents, assign


def test_fixed_rounds_match_numpy(spark, small_dir):
    df = pd.read_parquet(os.path.join(small_dir, "plane_points.parquet")).dropna().sort_values("point_id")
    xy = df[["x", "y"]].to_numpy(float)
    cents, assign = _numpy_kmeans(xy, 50)
    got = point_jobs.kmeans_fixed_rounds(spark, small_dir).collect()
    assert {r.cluster for r in got} == set(cents)
    for r in got:
        assert np.allclose([r.cx, r.cy], cents[r.cluster], rtol=1e-12, atol=1e-12)
        assert r.size == int((assign == r.cluster).sum())
    report = point_jobs.kmeans_cluster_report(spark, small_dir).toPandas().sort_values("point_id")
    assert (report.cluster.to_numpy() == assign).all()


def test_settled_solution_is_settled(spark, small_dir):
    rep = point_jobs.kmeans_any_start(spark, small_dir).toPandas()
    pts = pd.read_parquet(os.path.join(small_dir, "plane_points.parquet")).dropna()
    m = rep.merge(pts, on="point_id")
    cents = m.groupby("cluster")[["cx", "cy"]].first()
    means = m.groupby("cluster")[["x", "y"]].mean()
    assert np.allclose(cents.to_numpy(), means.to_numpy(), rtol=1e-6)
    d = np.stack([np.hypot(m.x - cx, m.y - cy) for cx, cy in cents.to_numpy()], axis=1)
    own = np.hypot(m.x - m.cx, m.y - m.cy)
    assert (own <= d.min(axis=1) * (1 + 1e-6) + 1e-12).all()


def test_point_lines_round_trip_in_file_order(spark, small_dir, scratch):
    pts = spark.read.parquet(os.path.join(small_dir, "plane_points.parquet"))
    path = os.path.join(scratch, "points")
    write_points(pts, path)
    back = read_points(spark, path).orderBy("point_id").collect()
    orig = pts.orderBy("point_id").collect()
    assert [r.point_id for r in back] == [r.point_id for r in orig]
    assert [(r.x, r.y) for r in back] == [(r.x, r.y) for r in orig]


def test_until_stable_matches_numpy_rounds(spark, small_dir):
    df = pd.read_parquet(os.path.join(small_dir, "plane_points.parquet")).dropna().sort_values("point_id")
    xy = df[["x", "y"]].to_numpy(float)
    cents = {c: xy[c].copy() for c in range(3)}
    rounds = 0
    while rounds < 1000:
        ids = sorted(cents)
        d = np.stack([np.sqrt(((xy - cents[c]) ** 2).sum(axis=1)) for c in ids], axis=1)
        assign = np.array(ids)[[max(range(len(ids)), key=lambda k: (-row[k], k)) for row in d]]
        new = {c: xy[assign == c].mean(axis=0) for c in ids if (assign == c).any()}
        rounds += 1
        moved = set(new) != set(cents) or any(np.abs(new[c] - cents[c]).max() > 1e-12 for c in new)
        cents = new
        if not moved:
            break
    got = point_jobs.kmeans_until_stable(spark, small_dir).collect()
    assert {r.rounds for r in got} == {rounds}
    for r in got:
        assert np.allclose([r.cx, r.cy], cents[r.cluster], rtol=1e-12, atol=1e-12)
        assert r.size == int((assign == r.cluster).sum())

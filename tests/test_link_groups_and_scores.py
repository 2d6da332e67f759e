"""Mutual groups, hub scores, itineraries and the choice of k against brute force."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tessera.operators import hits as hits_module
from tessera.operators import mutual_groups as groups_module
from tessera.operators.hits import hits
from tessera.operators.mutual_groups import mutual_groups
from tessera.plans import points, routes


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def _closure(pairs):
    nodes = sorted({n for pair in pairs for n in pair})
    reach = np.eye(len(nodes), dtype=bool)
    for a, b in pairs:
        reach[nodes.index(a), nodes.index(b)] = True
    for k in range(len(nodes)):
        reach |= np.outer(reach[:, k], reach[k])
    return nodes, reach


@pytest.mark.parametrize("seed,size,degree", [(1, 40, 1.0), (2, 60, 1.5), (3, 50, 2.5)])
def test_mutual_groups_of_random_graphs(spark, seed, size, degree):
    rng = np.random.default_rng(seed)
    pairs = [tuple(map(int, p)) for p in rng.integers(0, size, (int(size * degree), 2))] * 2
    nodes, reach = _closure(pairs)
    both = reach & reach.T
    expected = {n: (nodes[both[i].argmax()], int(both[i].sum())) for i, n in enumerate(nodes)}
    found = mutual_groups(_edges(spark, pairs)).collect()
    assert len(found) == len(nodes)
    assert {r.node: (r.group_id, r.size) for r in found} == expected


def test_a_long_cycle_is_one_group_and_a_long_row_is_none(spark):
    cycle = [(i, (i + 1) % 300) for i in range(300)]
    row = [(1000 + i, 1001 + i) for i in range(40)]
    found = {r.node: (r.group_id, r.size) for r in mutual_groups(_edges(spark, cycle + row + [(5, 1000)])).collect()}
    assert all(found[i] == (0, 300) for i in range(300))
    assert all(found[i] == (i, 1) for i in range(1000, 1041))


def test_graphs_without_groups(spark):
    assert mutual_groups(_edges(spark, [])).count() == 0
    assert sorted(map(tuple, mutual_groups(_edges(spark, [(3, 3), (4, 7)])).collect())) == [(3, 3, 1), (4, 4, 1), (7, 7, 1)]


def _frames_cut(monkeypatch, module):
    """The frames whose lineage the module cuts from now on."""
    frames, cut = [], module.cut_lineage
    monkeypatch.setattr(module, "cut_lineage", lambda frame: frames.append(frame) or cut(frame))
    return frames


def test_steps_in_a_row_read_the_links_once_each(spark, monkeypatch):
    frames = _frames_cut(monkeypatch, groups_module)
    assert {r.size for r in mutual_groups(_edges(spark, [(0, 1), (1, 2), (2, 0), (2, 3)]), partitions=1).collect()} == {1, 3}
    joins = [frame._jdf.queryExecution().analyzed().toString().count("Join ") for frame in frames]
    assert groups_module.STEPS <= max(joins) <= 2 * groups_module.STEPS


def test_hub_scores_move_as_sums_between_parts(spark, monkeypatch):
    frames = _frames_cut(monkeypatch, hits_module)
    pairs = [(a, b) for a in range(30) for b in range(30)]
    assert {(r.hub, r.authority) for r in hits(_edges(spark, pairs), 5, partitions=2).collect()} == {(1.0, 1.0)}
    moved = [frame.count() for frame in frames if "scores" in frame.columns]
    assert moved and max(moved) <= 4


def test_hub_scores_of_a_split_hub(spark):
    pairs = [(0, i) for i in range(1, 50)] + [(i, 0) for i in range(1, 50)] + [(7, 8), (0, 3)]
    whole = {r.node: (r.hub, r.authority) for r in hits(_edges(spark, pairs), 12, partitions=1).collect()}
    split = {r.node: (r.hub, r.authority) for r in hits(_edges(spark, pairs), 12, partitions=8).collect()}
    assert whole.keys() == split.keys()
    assert all(np.allclose(whole[n], split[n], rtol=0, atol=1e-13) for n in whole)
    assert hits(_edges(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_itineraries_are_shortest_paths(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    edges = {tuple(r) for r in routes.route_edge_list(spark, data_dir).collect()}
    depth = {r.airport: r.depth for r in routes.route_reach_depth(spark, data_dir).collect()}
    found = routes.route_itineraries(spark, data_dir).collect()
    assert {r.airport: r.flights for r in found} == depth and len(found) == len(depth)
    for r in found:
        assert len(set(r.path)) == len(r.path) == r.flights + 1
        assert [p in routes.TORONTO for p in r.path] == [True] + [False] * r.flights
        assert r.path[-1] == r.airport
        assert all(step in edges for step in zip(r.path, r.path[1:]))


def test_itineraries_without_seeds_in_the_graph(spark, small_dir):
    assert routes.route_itineraries(spark, small_dir, seeds=["nowhere"]).count() == 0


def test_costs_by_number_of_clusters(spark, small_dir):
    found = {r.k: r for r in points.kmeans_choose_k(spark, small_dir).collect()}
    assert sorted(found) == list(range(1, 9)) and all(r.clusters <= k for k, r in found.items())
    frame = pd.read_parquet(os.path.join(small_dir, "plane_points.parquet"))[["x", "y"]].dropna()
    assert found[1].cost == pytest.approx(((frame - frame.mean()) ** 2).to_numpy().sum(), rel=1e-12)
    three = points.kmeans_cost(spark, small_dir).first()
    assert (found[3].clusters, found[3].cost) == (three.clusters, pytest.approx(three.cost, rel=1e-12))


def test_training_more_models_runs_no_more_jobs(spark, small_dir):
    tracker, context = spark.sparkContext.statusTracker(), spark.sparkContext

    def jobs(max_k: int) -> int:
        group = f"choose-{max_k}"
        context.setJobGroup(group, group)
        points.kmeans_choose_k(spark, small_dir, max_k, rounds=4).collect()
        context.setLocalProperty("spark.jobGroup.id", None)
        return len(tracker.getJobIdsForGroup(group))

    assert jobs(2) == jobs(8) > 0

"""PageRank, blocked adjacency and reachability against known answers and brute force."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.plans import routes

FULL = [(0, 1), (0, 2), (0, 3), (1, 0), (1, 3), (2, 0), (3, 1), (3, 2)]
DEAD_END = [e for e in FULL if e != (2, 0)]


def _edges(spark, pairs, weighted=True):
    df = spark.createDataFrame(pairs, "src bigint, dst bigint")
    return graph.transition_weights(df) if weighted else df


def _ranks(df):
    return {r.node: r.rank for r in df.collect()}


@pytest.mark.parametrize(
    "pairs,beta,topic,node0,others",
    [
        (FULL, 1.0, None, 1 / 3, 2 / 9),
        (FULL, 0.8, None, 9 / 28, 19 / 84),
        (FULL, 0.8, [0], 3 / 7, 4 / 21),
        (DEAD_END, 1.0, None, 2.554074167615562e-08, 3.722376927103125e-08),
        (DEAD_END, 0.8, None, 0.10135135135154105, 0.12837837837865484),
        (DEAD_END, 0.8, [0], 0.24324324324338825, 0.1081081081083195),
    ],
)
def test_four_node_pageranks(spark, pairs, beta, topic, node0, others):
    got = _ranks(graph.pagerank(_edges(spark, pairs), beta=beta, topic=topic))
    assert abs(got[0] - node0) < 1e-14
    for n in (1, 2, 3):
        assert abs(got[n] - others) < 1e-14


def test_node_without_in_links_keeps_its_teleport(spark):
    got = _ranks(graph.pagerank(_edges(spark, [(0, 1)]), beta=0.8))
    assert abs(got[0] - 0.1) < 1e-15 and abs(got[1] - 0.18) < 1e-15


def _numpy_pagerank(src, dst, w, nodes, beta, topic=None, rounds=50):
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    r = np.full(n, 1.0 / n)
    s = np.array([index[x] for x in src])
    d = np.array([index[x] for x in dst])
    for _ in range(rounds):
        nxt = np.zeros(n)
        np.add.at(nxt, d, w * r[s])
        nxt *= beta
        if topic is not None:
            for t in topic:
                if t in index:
                    nxt[index[t]] += (1 - beta) / len(topic)
        elif beta < 1:
            nxt += (1 - beta) / n
        r = nxt
    return {node: r[index[node]] for node in nodes}


def _close(got, expected):
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-12 * max(1e-300, abs(v)) + 1e-18


def _link_frame(small_dir):
    return pd.read_parquet(os.path.join(small_dir, "link_edges.parquet"))


def _parse_weight(t):
    if t is None:
        return None
    t = t.strip()
    try:
        if "/" in t:
            a, b = t.split("/")
            return float(a) / float(b) if float(b) != 0 else None
        return float(t)
    except ValueError:
        return None


def test_reachability_on_small_routes(spark):
    pairs = [("YYZ", "JFK"), ("JFK", "LHR"), ("LHR", "YYZ"), ("LHR", "WAW"), ("WAW", "BZG"), ("BZG", "WAW"),
             ("WAW", "KRK"), ("SYD", "AKL")]
    edges = spark.createDataFrame(pairs, "src string, dst string")

    def seeds(*names):
        return spark.createDataFrame([(n,) for n in names], "node string")

    def reached(found):
        return sorted(r.node for r in found.collect())

    toronto = seeds("YYZ", "YTO", "YTZ")
    assert reached(graph.reach(edges, toronto, max_depth=1)) == ["JFK"]
    assert reached(graph.reach(edges, toronto, max_depth=2)) == ["JFK", "LHR"]
    assert reached(graph.reach(edges, toronto, max_depth=3)) == ["JFK", "LHR", "WAW"]
    assert reached(graph.reach(edges, seeds("BZG", "WAW"))) == ["KRK"]
    assert reached(graph.reach(edges, seeds("YYZ", "YTO"))) == ["BZG", "JFK", "KRK", "LHR", "WAW"]
    depth = {r.node: r.depth for r in graph.reach(edges, seeds("YYZ")).collect()}
    assert depth == {"JFK": 1, "LHR": 2, "WAW": 3, "BZG": 4, "KRK": 4}
    per_seed = graph.reach(edges, seeds("YYZ", "SYD").withColumn("seed", F.col("node")), by="seed")
    assert sorted((r.seed, r.node) for r in per_seed.where("seed = 'SYD'").collect()) == [("SYD", "AKL")]


def test_reach_modes_reject_unknown(spark, small_dir):
    with pytest.raises(ValueError):
        routes.route_reach_mode(spark, small_dir, 7)


def test_dead_ends_count_in_links(spark):
    edges = spark.createDataFrame([(0, 1), (0, 1), (2, 2), (1, 3)], "src bigint, dst bigint")
    assert sorted(tuple(r) for r in graph.dead_ends(edges).collect()) == [(3, 1)]


def test_hot_source_is_split_without_changing_ranks(spark):
    # One source holds most links; its links are split into pieces by destination.
    pairs = [(0, d) for d in range(1, 60)] + [(d, (d * 7) % 60) for d in range(1, 60)] + [(5, 0), (9, 0)]
    edges = graph.transition_weights(spark.createDataFrame(pairs, "src bigint, dst bigint"))
    split = graph.RankIteration(edges, graph.all_nodes(edges), 0.8, None, True, partitions=8)
    assert split.links.hot is not None and split.links.hot.count() == 1
    whole = graph.RankIteration(edges, graph.all_nodes(edges), 0.8, None, True, partitions=1)
    assert whole.links.hot is None
    a, b = split.start(), whole.start()
    for _ in range(5):
        a, b = split.step(a), whole.step(b)
    ra, rb = _ranks(a), _ranks(b)
    assert ra.keys() == rb.keys()
    assert all(abs(ra[k] - rb[k]) <= 1e-15 for k in ra)


def test_route_pagerank_matches_brute_force(spark, small_dir):
    df = pd.read_parquet(os.path.join(small_dir, "flight_routes.parquet"))
    e = df[["src_airport", "dst_airport"]].dropna().drop_duplicates()
    nodes = sorted(set(e.src_airport) | set(e.dst_airport))
    deg = e.groupby("src_airport").size()
    w = (1.0 / e.src_airport.map(deg)).to_numpy(float)
    expected = _numpy_pagerank(e.src_airport.tolist(), e.dst_airport.tolist(), w, nodes, 0.8)
    got = {r.airport: r.rank for r in routes.route_pagerank(spark, small_dir).collect()}
    _close(got, expected)


def test_ranks_do_not_depend_on_partitions(spark, small_dir):
    edges = graph.parse_link_weights(spark.read.parquet(os.path.join(small_dir, "link_edges.parquet")))
    nodes = graph.all_nodes(edges)
    one = _ranks(graph.pagerank(edges, nodes, beta=0.8, iterations=12, partitions=1))
    many = _ranks(graph.pagerank(edges, nodes, beta=0.8, iterations=12, partitions=16))
    assert one.keys() == many.keys()
    assert all(abs(one[k] - many[k]) <= 1e-15 for k in one)


def test_reach_along_a_cycle_longer_than_the_frontiers_kept_apart(spark):
    size = graph.MERGE_FRONTIERS + 4
    edges = spark.createDataFrame([(i, (i + 1) % size) for i in range(size)], "src bigint, dst bigint")
    found = graph.reach(edges, spark.createDataFrame([(0,)], "node bigint"))
    assert sorted(map(tuple, found.collect())) == [(i, i) for i in range(1, size)]

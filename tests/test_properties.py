"""Laws the jobs must obey whatever the data, and checks of the physical plans."""

from __future__ import annotations

import inspect
import os

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import clustering, graph
from tessera.operators import text as text_ops
from tessera.plans import corpus, matrices, routes
from tessera.session import read_table

cells = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(-3, 3)), min_size=1, max_size=25)


def test_rank_is_conserved_without_dead_ends(spark):
    edges = spark.createDataFrame([(0, 1), (1, 2), (2, 0), (2, 1), (1, 1)], "src bigint, dst bigint")
    total = graph.pagerank(graph.transition_weights(edges), iterations=30).agg(F.sum("rank")).first()[0]
    assert abs(total - 1.0) < 1e-12


def test_reach_grows_with_k_up_to_the_fixpoint(spark, small_dir):
    sizes = [routes.route_reach_k(spark, small_dir, routes.TORONTO, k).count() for k in range(4)]
    fix = routes.route_reach_fixpoint(spark, small_dir, routes.TORONTO).count()
    assert sizes == sorted(sizes) and sizes[-1] <= fix
    counts = {r.k: r.n for r in routes.route_reach_count(spark, small_dir).collect()}
    assert [counts[k] for k in range(4)] == sizes


def test_kmeans_cost_never_rises(spark, small_dir):
    pts = clustering.valid_points(read_table(spark, small_dir, "plane_points")).cache()
    cents = clustering.initial_centroids(pts, 3)
    costs = []
    for _ in range(6):
        assigned = clustering.assign(pts, cents)
        costs.append(assigned.agg(F.sum(F.col("distance") * F.col("distance"))).first()[0])
        cents, _ = clustering._collect_update(assigned, ("x", "y"))
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def test_counts_do_not_depend_on_partitioning(spark, small_dir):
    tags, lexicon, stop = corpus.lookup_tables(spark, small_dir)
    lines = corpus.corpus(spark, small_dir)
    one = sorted(tuple(r) for r in text_ops.lemma_count(lines.repartition(1), tags, lexicon, stop).collect())
    many = sorted(tuple(r) for r in text_ops.lemma_count(lines.repartition(7), tags, lexicon, stop).collect())
    assert one == many


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matvec_ships_the_checked_vector(spark, small_dir):
    assert "BroadcastHashJoin" in _plan(matrices.matvec_in_memory(spark, small_dir))


@pytest.mark.parametrize("cutoff", ["2000-01-01 00:00:00", "2024-07-01 00:00:00", "2100-01-01 00:00:00"])
def test_word_count_upsert_is_independent_of_the_cutoff(spark, small_dir, scratch, cutoff):
    merged = corpus.word_count_upsert(spark, small_dir, cutoff=cutoff, path=os.path.join(scratch, "t"))
    whole = text_ops.word_count(corpus.corpus(spark, small_dir))
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in whole.collect())

"""Jobs that resume in a folder: the same run continues, another one never gets its results."""

from __future__ import annotations

import pytest

from tessera.operators import graph
from tessera.plans import corpus


def _edges(spark, pairs):
    return graph.transition_weights(spark.createDataFrame(pairs, "src long, dst long"))


def test_rank_trace_resumes_and_refuses_other_runs(spark, scratch):
    edges = _edges(spark, [(0, 1), (1, 2), (2, 0), (2, 1)])
    first = {tuple(r) for r in graph.pagerank_trace(edges, scratch, beta=0.8, iterations=2).collect()}
    again = {tuple(r) for r in graph.pagerank_trace(edges, scratch, beta=0.8, iterations=3).collect()}
    assert first < again
    with pytest.raises(ValueError):
        graph.pagerank_trace(edges, scratch, beta=0.5, iterations=2)
    with pytest.raises(ValueError):
        graph.pagerank_trace(_edges(spark, [(0, 1), (1, 0)]), scratch, beta=0.8, iterations=2)


def test_unsettled_ranks_raise(spark):
    with pytest.raises(RuntimeError):
        graph.pagerank_until_converged(_edges(spark, [(0, 1), (1, 2), (2, 0), (2, 1)]), check_every=1, max_iterations=2)


def test_word_counts_do_not_depend_on_earlier_runs(spark, small_dir, scratch):
    whole = sorted(map(tuple, corpus.file_word_count(spark, small_dir).collect()))
    for cutoff in ("2024-07-01 00:00:00", "2030-01-01 00:00:00", "2000-01-01 00:00:00"):
        assert sorted(map(tuple, corpus.word_count_upsert(spark, small_dir, cutoff, scratch).collect())) == whole

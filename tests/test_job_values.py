"""Values of jobs over small tables, worked out by hand or with NumPy."""

from math import log

import numpy as np
import pytest

from tessera.plans import corpus, matrices
from tessera.session import table_path


@pytest.fixture()
def tables(spark, scratch):
    def write(**found):
        for name, (rows, schema) in found.items():
            spark.createDataFrame(rows, schema).write.parquet(table_path(scratch, name))
        return scratch

    return write


@pytest.fixture()
def two_files(tables):
    lines = [("a", 1, "the cats sat"), ("a", 2, "cat cats ran"), ("b", 1, "the dog sat"), ("b", 2, ""), ("b", 3, None)]
    return tables(
        corpus_lines=([(*line, None) for line in lines], "doc_path string, line_no long, text string, ingested_at timestamp"),
        word_tags=([("cats", "NNS"), ("cat", "NN"), ("dog", "NN"), ("sat", "VBD"), ("ran", "VBD")], "word string, tag string"),
        lemma_lexicon=([("cats", "noun", "cat"), ("sat", "verb", "sit"), ("ran", "verb", "run")], "word string, pos string, lemma string"),
        stopword_list=([("the",)], "word string"),
    )


def test_next_word_shares(spark, two_files):
    found = {(r.word, r.next_word): (r.n, r.share) for r in corpus.next_word_shares(spark, two_files).collect()}
    assert found == {
        ("the", "cats"): (1, 0.5), ("the", "dog"): (1, 0.5), ("cats", "sat"): (1, 0.5), ("cats", "ran"): (1, 0.5),
        ("cat", "cats"): (1, 1.0), ("dog", "sat"): (1, 1.0),
    }


def test_lemma_tfidf_and_index(spark, two_files):
    weights = {(r.doc_path, r.lemma): r.weight for r in corpus.lemma_tfidf(spark, two_files).collect()}
    expected = {("a", "cat"): 3 / 5 * log(2), ("a", "sit"): 0.0, ("a", "run"): log(2) / 5, ("b", "dog"): log(2) / 2, ("b", "sit"): 0.0}
    assert weights == pytest.approx(expected)
    index = {(r.lemma, r.doc_path): r.lines for r in corpus.lemma_index(spark, two_files).collect()}
    assert index == {("cat", "a"): [1, 2], ("sit", "a"): [1], ("run", "a"): [2], ("dog", "b"): [1], ("sit", "b"): [1]}


def test_merge_word_counts_skips_broken_lines(spark, tables):
    lines = ["it\t2", "it 03", "It\t1", "it", "it 1 2", "it many", "it 2.0", "", None, "big\t9223372036854775807", "big\t1"]
    folder = tables(count_lines=([("part", line) for line in lines], "count_file string, line string"))
    found = {r[0]: int(r[1]) for r in corpus.merge_word_counts(spark, folder).collect()}
    assert found == {"it": 5, "It": 1, "big": 2**63}


def test_matrix_sum_counts_stored_cells(spark, tables):
    cells = [("A", 0, 0, 1.5), ("A", 0, 0, 2.0), ("B", 0, 0, -3.5), ("B", 4, 1, 0.25), ("A", 2, 2, 0.0), ("M", 0, 0, 9.0)]
    folder = tables(matrix_cells=(cells, "tag string, i long, j long, v double"))
    found = {(r.i, r.j): (r.v, r.cells) for r in matrices.matrix_sum(spark, folder).collect()}
    assert found == {(0, 0): (0.0, 3), (4, 1): (0.25, 1), (2, 2): (0.0, 1)}

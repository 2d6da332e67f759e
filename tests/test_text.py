"""Word counts, letter tokens, stop words and lemmas on small inline corpora."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.text import letter_tokens, whitespace_words
from tessera.operators import relational, text

# Lines made up for the test.
LINES = ["The cats ran; the cat runs.", "", "x 42 well-fed cats"]


def _lines(spark, rows=LINES):
    return spark.createDataFrame([(r,) for r in rows], "text string")


def _lookups(spark, stop=("the",)):
    tags = spark.createDataFrame([("ran", "VBD"), ("runs", "VBZ")], "word string, tag string")
    lexicon = spark.createDataFrame(
        [("cats", "noun", "cat"), ("ran", "verb", "run"), ("runs", "verb", "run"), ("runs", "verb", "run")],
        "word string, pos string, lemma string",
    )
    stopwords = spark.createDataFrame([(w,) for w in stop], "word string")
    return tags, lexicon, stopwords


def test_word_count_keeps_case_and_punctuation(spark):
    counts = {r.word: r.n for r in text.word_count(_lines(spark)).collect()}
    assert sum(counts.values()) == 10
    assert len(counts) == 9
    assert counts["cats"] == 2
    assert counts["The"] == 1 and counts["the"] == 1
    assert counts["ran;"] == 1


def test_whitespace_is_unicode_but_not_zero_width(spark):
    rows = ["a b c　d", "e​f", "g\u001fh", "  \t ", None]
    df = _lines(spark, rows).select(whitespace_words("text").alias("w"))
    got = [r.w for r in df.collect()]
    assert got == [["a", "b", "c", "d"], ["e​f"], ["g", "h"], [], []]


def test_letter_tokens_lower_and_ascii_only(spark):
    df = _lines(spark).select(letter_tokens("text").alias("t"))
    flat = [w for r in df.collect() for w in r.t]
    assert " ".join(flat) == "the cats ran the cat runs x well fed cats"
    odd = _lines(spark, ["Taquería ÀB"]).select(letter_tokens("text").alias("t")).first().t
    assert odd == ["taquer", "a", "b"]


def test_token_table_positions_run_without_gaps(spark):
    rows = spark.createDataFrame([("f", 1, "One two  three"), ("f", 1, "One two  three"), ("f", 2, None)],
                                 "doc_path string, line_no bigint, text string")
    toks = text.token_table(rows).collect()
    assert len(toks) == 6
    assert sorted({(t.pos, t.word) for t in toks}) == [(0, "one"), (1, "two"), (2, "three")]


def test_lemma_count_drops_stop_words_before_lemmatising(spark):
    tags, lexicon, stop = _lookups(spark)
    got = {r.lemma: r.n for r in text.lemma_count(_lines(spark), tags, lexicon, stop).collect()}
    assert got == {"cat": 3, "fed": 1, "run": 2, "well": 1}


def test_lemma_count_per_file_adds_up_to_total(spark):
    tags, lexicon, stop = _lookups(spark)
    rows = spark.createDataFrame([("a", "cats ran"), ("b", "cats cats"), ("b", None)], "doc_path string, text string")
    per_file = text.lemma_count(rows, tags, lexicon, stop, by=["doc_path"])
    assert sorted(tuple(r) for r in per_file.collect()) == [("a", "cat", 1), ("a", "run", 1), ("b", "cat", 2)]


def test_vocabulary_lemmas_default_noun_and_missing_lexicon(spark):
    tags, lexicon, _ = _lookups(spark)
    vocab = spark.createDataFrame([("cats",), ("ran",), ("zebra",)], "word string")
    got = {r.word: (r.tag, r.pos, r.lemma) for r in text.vocabulary_lemmas(vocab, tags, lexicon).collect()}
    assert got == {"cats": (None, "noun", "cat"), "ran": ("VBD", "verb", "run"), "zebra": (None, "noun", "zebra")}


def test_pos_of_tag_prefixes(spark):
    df = spark.createDataFrame([("JJR",), ("NNS",), ("VBG",), ("RB",), ("DT",), (None,)], "tag string")
    got = [r.p for r in df.select(text.pos_of_tag(F.col("tag")).alias("p")).collect()]
    assert got == ["adjective", "noun", "verb", "adverb", "noun", "noun"]


def test_frequency_ranking_breaks_ties_by_word(spark):
    counts = text.word_count(_lines(spark, ["b a c a b"]))
    ranked = relational.global_rank(counts, [F.col("n").desc(), F.col("word").asc()])
    assert [(r.rank, r.word, r.n) for r in ranked.orderBy("rank").collect()] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_global_rank_matches_a_single_window(spark):
    rows = spark.range(0, 500).select((F.col("id") % 37).alias("n"), F.col("id").cast("string").alias("word"))
    ranked = relational.global_rank(rows.repartition(7), [F.col("n").desc(), F.col("word").asc()])
    got = [(r.rank, r.word) for r in ranked.orderBy("rank").collect()]
    expected = sorted(((r.n, r.word) for r in rows.collect()), key=lambda t: (-t[0], t[1]))
    assert got == [(i + 1, w) for i, (_, w) in enumerate(expected)]


def test_context_tagging_uses_the_previous_word(spark):
    tags = spark.createDataFrame([("runs", "VBZ")], "word string, tag string")
    lexicon = spark.createDataFrame([("runs", "noun", "run-noun"), ("runs", "verb", "run")],
                                    "word string, pos string, lemma string")
    stop = spark.createDataFrame([("the",), ("to",)], "word string")
    lines = _lines(spark, ["the runs", "to runs", "runs"])
    got = {r.lemma: r.n for r in text.lemma_count_in_context(lines, tags, lexicon, stop).collect()}
    assert got == {"run-noun": 1, "run": 2}


def test_merge_counts_adds_partial_counts(spark):
    a = spark.createDataFrame([("x", 2), ("y", 1)], "word string, n bigint")
    b = spark.createDataFrame([("x", 3), ("z", 1), ("x", 1)], "word string, n bigint")
    assert sorted(tuple(r) for r in text.merge_counts(a, b).collect()) == [("x", 6), ("y", 1), ("z", 1)]


def test_most_frequent_orders_and_limits(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, n bigint")
    assert [r.word for r in relational.most_frequent(counts).collect()] == ["c", "a", "b", "d"]
    assert [r.word for r in relational.most_frequent(counts, 2).collect()] == ["c", "a"]
    assert [r.word for r in relational.sort_by(counts, "word").collect()] == ["a", "b", "c", "d"]
    assert relational.distinct_rows(counts.unionByName(counts)).count() == 4

"""Outside programs over partitions, and streaming jobs that stop and resume."""

from __future__ import annotations

import datetime
import os
import shlex
import sys

import pytest
from pyspark.sql import functions as F

from tessera.operators import pipe
from tessera.operators import text as text_ops
from tessera.streaming import corpus_streams
from tessera.streaming.upsert import UpsertTable

CORPUS_SCHEMA = "doc_path string, line_no bigint, text string, ingested_at timestamp_ntz"


def _lookups(spark):
    tags = spark.createDataFrame([("ran", "VBD"), ("runs", "VBZ")], "word string, tag string")
    lexicon = spark.createDataFrame([("cats", "noun", "cat"), ("ran", "verb", "run"), ("runs", "verb", "run")],
                                    "word string, pos string, lemma string")
    stop = spark.createDataFrame([("the",)], "word string")
    return tags, lexicon, stop


def _corpus_rows(n_files=3, lines=40):
    """Corpus rows made up for the test, with null lines and out-of-order load times."""
    rows = []
    base = datetime.datetime(2024, 6, 1)
    for f in range(n_files):
        for i in range(lines):
            text = None if i % 13 == 0 else f"The cats ran {i % 5} times; the cat runs well-fed cats {f}"
            rows.append((f"doc{f}.txt", i + 1, text, base + datetime.timedelta(days=(i * 7 + f) % 30)))
    return rows


def test_piped_lemma_count_equals_the_native_count(spark):
    tags, lexicon, stop = _lookups(spark)
    lines = spark.createDataFrame([(r[2],) for r in _corpus_rows()], "text string").repartition(5)
    native = sorted(tuple(r) for r in text_ops.lemma_count(lines, tags, lexicon, stop).collect())
    piped = [tuple(r) for r in pipe.piped_lemma_count(lines, tags, lexicon, stop, num_partitions=3).collect()]
    assert piped == native
    assert [r[0] for r in piped] == sorted(r[0] for r in piped)


def test_failing_command_fails_the_job(spark):
    lines = spark.createDataFrame([("a b",), ("c",)], "text string")
    fail = shlex.join([sys.executable, "-c", "import sys; sys.stdin.read(); sys.exit(3)"])
    cat = pipe.program_command(spark, "count_reducer")
    with pytest.raises(Exception):
        pipe.pipe_map_reduce(lines, fail, cat).collect()


def _write_batches(spark, folder, rows, parts, first=0):
    size = len(rows) // parts + 1
    for k in range(parts):
        chunk = rows[k * size:(k + 1) * size]
        spark.createDataFrame(chunk, CORPUS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"batch{first + k}"))


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_streaming_word_count_resumes_without_double_counting(spark, scratch):
    rows = _corpus_rows()
    src = os.path.join(scratch, "src")
    work = os.path.join(scratch, "work")
    _write_batches(spark, src, rows[:60], 2)
    corpus_streams.streaming_word_count(spark, src + "/*", work, files_per_batch=1)
    _write_batches(spark, src, rows[60:], 2, first=2)
    again = corpus_streams.streaming_word_count(spark, src + "/*", work, files_per_batch=1)
    resumed = _as_dict(again, "word", "n")
    whole = _as_dict(text_ops.word_count(spark.createDataFrame(rows, CORPUS_SCHEMA)), "word", "n")
    assert resumed == whole


def test_streaming_daily_counts_and_dedupe(spark, scratch):
    rows = _corpus_rows()
    copies = rows[:10]
    src = os.path.join(scratch, "src")
    _write_batches(spark, src, rows + copies, 3)
    daily = corpus_streams.streaming_daily_line_counts(spark, src + "/*", os.path.join(scratch, "d"), files_per_batch=1)
    df = spark.createDataFrame(rows + copies, CORPUS_SCHEMA)
    expected = df.groupBy("doc_path", F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size(F.regexp_extract_all("text", F.lit(r"(?U)[^\s\x1c-\x1f]+"), 0))).alias("tokens"))
    got = sorted(tuple(r) for r in daily.select("doc_path", "day", "lines", "tokens").collect())
    want = sorted((r.doc_path, r.day, r.lines, r.tokens or 0) for r in expected.collect())
    assert got == want
    lines = corpus_streams.streaming_line_dedupe(spark, src + "/*", os.path.join(scratch, "u"), files_per_batch=1)
    assert lines.count() == len(rows)
    assert lines.select("doc_path", "line_no").distinct().count() == len(rows)


def test_streaming_lemma_upsert_matches_batch(spark, scratch):
    tags, lexicon, stop = _lookups(spark)
    rows = _corpus_rows()
    src = os.path.join(scratch, "src")
    _write_batches(spark, src, rows, 3)
    got = corpus_streams.streaming_lemma_upsert(spark, src + "/*", os.path.join(scratch, "l"), tags, lexicon, stop,
                                                files_per_batch=1)
    batch = text_ops.lemma_count(spark.createDataFrame(rows, CORPUS_SCHEMA), tags, lexicon, stop)
    assert _as_dict(got, "lemma", "n") == _as_dict(batch, "lemma", "n")


def test_upsert_table_rerun_of_a_version_is_idempotent(spark, scratch):
    table = UpsertTable(spark, os.path.join(scratch, "t"), ["k"], ["n"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    second = spark.createDataFrame([("b", 5), ("c", 1)], "k string, n bigint")
    table.merge(first, 0)
    table.merge(second, 1)
    table.merge(second, 1)
    assert _as_dict(table.read(), "k", "n") == {"a": 1, "b": 7, "c": 1}
    assert table.versions() == [0, 1]
    assert _as_dict(table.read(0), "k", "n") == {"a": 1, "b": 2}


def test_upsert_table_writes_only_the_keys_of_a_batch(spark, scratch):
    table = UpsertTable(spark, os.path.join(scratch, "t"), ["k"], ["n"], merge_after=3)
    total = {}
    for number in range(9):
        batch = {"all": 1, f"k{number % 4}": number}
        for key, value in batch.items():
            total[key] = total.get(key, 0) + value
        table.merge(spark.createDataFrame(list(batch.items()), "k string, n bigint"), number)
        written = spark.read.parquet(os.path.join(scratch, "t", f"v={number}", "attempt=*"))
        assert _as_dict(written, "k", "n") == batch
        assert _as_dict(table.read(), "k", "n") == total
    assert any(name.startswith("merged=") for name in os.listdir(os.path.join(scratch, "t")))

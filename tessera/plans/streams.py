"""Streaming corpus jobs bound to a folder of tables.

Each job streams the ``corpus_lines`` table, keeps its result in a fresh
work folder below the session's checkpoint folder and returns the result
table once every available row has been processed.  Pass ``work`` to reuse
a folder and resume a stopped run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.text import WORD_PATTERN_RE2
from tessera.plans import corpus
from tessera.plans.corpus import lookup_tables
from tessera.session import new_work_dir, table_path
from tessera.streaming import corpus_streams


def _source(data_dir: str) -> str:
    return table_path(data_dir, "corpus_lines")


def streaming_word_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Whitespace word counts over the corpus read as a stream."""
    return corpus_streams.streaming_word_count(spark, _source(data_dir), work or new_work_dir(spark, "stream_words"))


def streaming_daily_line_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Lines and tokens per file and load day over the corpus read as a stream."""
    return corpus_streams.streaming_daily_line_counts(spark, _source(data_dir),
                                                      work or new_work_dir(spark, "stream_daily"))


def streaming_line_dedupe(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each corpus file line written once, copies dropped, from the corpus read as a stream."""
    return corpus_streams.streaming_line_dedupe(spark, _source(data_dir), work or new_work_dir(spark, "stream_dedupe"))


def streaming_lemma_upsert(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """A lemma-count table maintained by upserts from the corpus read as a stream."""
    tags, lexicon, stop = lookup_tables(spark, data_dir)
    return corpus_streams.streaming_lemma_upsert(spark, _source(data_dir), work or new_work_dir(spark, "stream_lemmas"),
                                                 tags, lexicon, stop)


# SQL (DuckDB) stating the final tables over ``corpus_lines``.
STREAMING_WORD_COUNT_SQL = corpus.FILE_WORD_COUNT_SQL
STREAMING_DAILY_LINE_COUNTS_SQL = f"""
SELECT doc_path, CAST(ingested_at AS DATE) AS day, count(*) AS lines,
  coalesce(sum(len(regexp_extract_all(text, '{WORD_PATTERN_RE2}'))), 0)::BIGINT AS tokens
FROM corpus_lines GROUP BY doc_path, CAST(ingested_at AS DATE)"""
STREAMING_LINE_DEDUPE_SQL = corpus.DISTINCT_CORPUS_LINES_SQL
STREAMING_LEMMA_UPSERT_SQL = corpus.LEMMA_COUNT_SQL

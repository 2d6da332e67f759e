"""Structured Streaming jobs over corpus lines arriving as files of rows.

Each job reads a folder (or a single file) of corpus line rows as a file
stream, processes what is available in micro-batches and leaves its result
in a written table.  The streaming checkpoint and the result live under one
work folder; pointing a job at the same folder again resumes it after the
last committed batch, without losing or double-counting rows.

Nothing is dropped for lateness: late rows are counted under their own
``ingested_at`` day, so the aggregates keep no watermark; instead each batch
is aggregated on its own (partial aggregation) and merged into an upsert
table keyed like the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import whitespace_words, word_count_of
from tessera.operators import text as text_ops
from tessera.session import stream_source_path
from tessera.streaming.upsert import UpsertTable

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CORPUS_SCHEMA = T.StructType([
    T.StructField("doc_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])


def corpus_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Corpus line rows of the files under ``source`` as a stream."""
    reader = spark.readStream.schema(CORPUS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(spark, source))


def _run_upserts(stream: DataFrame, table: UpsertTable, work: str, batch_values) -> None:
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_values(batch), batch_id)

    query = (stream.writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _result(table: UpsertTable, spark: SparkSession, schema: str) -> DataFrame:
    current = table.read()
    return current if current is not None else spark.createDataFrame([], schema)


def streaming_word_count(spark: SparkSession, source: str, work: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Running whitespace word counts; returns the count table after the available rows."""
    table = UpsertTable(spark, f"{work}/counts", ["word"], ["n"])

    def batch_counts(batch: DataFrame) -> DataFrame:
        return batch.select(F.explode(whitespace_words("text")).alias("word")).groupBy("word").agg(
            F.count(F.lit(1)).alias("n"))

    _run_upserts(corpus_stream(spark, source, files_per_batch), table, work, batch_counts)
    return _result(table, spark, "word string, n bigint")


def streaming_daily_line_counts(spark: SparkSession, source: str, work: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Lines and whitespace tokens per (file, UTC load day); late rows count in their own day."""
    table = UpsertTable(spark, f"{work}/daily", ["doc_path", "day"], ["lines", "tokens"])

    def batch_counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy("doc_path", F.to_date("ingested_at").alias("day")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum(word_count_of("text")).alias("tokens"))

    _run_upserts(corpus_stream(spark, source, files_per_batch), table, work, batch_counts)
    return _result(table, spark, "doc_path string, day date, lines bigint, tokens bigint")


def streaming_lemma_upsert(spark: SparkSession, source: str, work: str, tags: DataFrame, lexicon: DataFrame,
                           stopwords: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """A lemma-count table kept current by merging each batch's lemma counts."""
    table = UpsertTable(spark, f"{work}/lemmas", ["lemma"], ["n"])

    def batch_counts(batch: DataFrame) -> DataFrame:
        return text_ops.lemma_count(batch, tags, lexicon, stopwords)

    _run_upserts(corpus_stream(spark, source, files_per_batch), table, work, batch_counts)
    return _result(table, spark, "lemma string, n bigint")


def streaming_line_dedupe(spark: SparkSession, source: str, work: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Append each (file, line) once to a written table, dropping re-ingested copies.

    The keys seen so far live in a RocksDB state store, which keeps them on
    disk instead of the executors' memory; the parquet file sink commits each
    batch exactly once.
    """
    out = f"{work}/lines"
    provider = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    stream = corpus_stream(spark, source, files_per_batch).dropDuplicates(["doc_path", "line_no"])
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", f"{work}/checkpoint")
             .option("path", out)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    try:
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, provider)
    return spark.read.schema(CORPUS_SCHEMA).parquet(out)

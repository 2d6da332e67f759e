"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    alignment,
    content_dedup,
    licences,
    neighbours,
    ngram_join,
    packing,
    personal_data,
    pieces,
    quality_classifier,
    quality_rules,
    toxicity,
    whitening,
)
from tessera.llm.tokens import vocabulary_path
from tessera.session import read_table


def _fold(parts: int) -> Column:
    """A stable share number of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stands for all documents of the same text."""
    return content_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for measuring."""
    held = F.coalesce(_fold(4) == 2, F.lit(False))
    labels = read_table(spark, data_dir, "labels").filter(~held)
    scores = toxicity.toxicity(read_table(spark, data_dir, "documents"), labels)
    return scores.select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for measuring."""
    held = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").filter(~held)
    scores = quality_classifier.quality(read_table(spark, data_dir, "documents"), labels)
    good = F.col("score") >= quality_classifier.GOOD_FROM
    return scores.select("doc_id", held.alias("held_out"), "score", good.cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it is good enough to keep."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as pieces of sequences of at most 1024 tokens."""
    documents = read_table(spark, data_dir, "documents")
    return packing.pack(documents, vocabulary_path("byte_bpe_50k.tiktoken"), with_ids=False).drop("ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of documents that share most of its five-word shingles."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the fixed forms, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return pieces.encode(read_table(spark, data_dir, "documents"), vocabulary_path("piece_bpe_32k.model"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document, line by line."""
    documents = read_table(spark, data_dir, "documents")
    return licences.find_licences(documents, licences.fit(documents))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align in every document."""
    documents = read_table(spark, data_dir, "documents")
    return alignment.align(documents, vocabulary_path("byte_bpe_50k.tiktoken"), vocabulary_path("piece_bpe_32k.model"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 100 == 0, queries_share=0.01)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of every vector."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))

"""Approximate aggregates backed by Spark's built-in sketches.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna summary; both are merged partially per map task, so a hot
group costs one small sketch per task rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.text import word_count


def approx_distinct(df: DataFrame, key: str, value: str, alias: str = "distinct", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``key`` (relative standard deviation ``rsd``)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(alias))


def approx_median(df: DataFrame, key: str, value: str, alias: str = "median", accuracy: int = 10000) -> DataFrame:
    """An element of each group's ``value`` whose rank is within ``1/accuracy`` of the middle."""
    return df.groupBy(key).agg(F.percentile_approx(value, 0.5, accuracy).alias(alias))


def frequent_words(lines: DataFrame, min_share: float = 0.001, text_col: str = "text") -> DataFrame:
    """Whitespace words making up at least ``min_share`` of all tokens, with their counts.

    Counts are exact (a partially aggregated word count), which meets any
    error bound an estimate would have to meet; only the threshold needs the
    total, a scalar subquery over the counts.
    """
    counts = word_count(lines, text_col)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(min_share)).select("word", F.col("n").cast("bigint").alias("n"))

"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_work_dir, write_and_read


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u")


def _rows_of(edges: DataFrame, *rows: tuple[str, str]) -> DataFrame:
    """``u, v`` for each of the given pairs of columns of every edge, read once."""
    listed = F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in rows])
    return edges.select(F.inline(listed))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node of the edges ``(a, b)``.

    Each round links every node's greater neighbours, then its smaller ones,
    to the least node known nearby, until nothing changes.  Edges only ever
    shrink to stars, and each round is written to the shared folder, so a lost
    executor never sets the work back by more than a round.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct()
    pairs, before, round_no = write_and_read(pairs, f"{folder}/0"), None, 0
    while True:
        size = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before, round_no = size, round_no + 1
        both = _rows_of(pairs, ("u", "v"), ("v", "u"))
        greater = _least_neighbours(both).filter("v > u").select(F.col("v").alias("u"), F.least("least", "u").alias("v"))
        near = _least_neighbours(greater.distinct())
        joined = _rows_of(near, ("u", "least"), ("v", "least")).filter("u <> v").distinct()
        pairs = write_and_read(joined, f"{folder}/{round_no}")

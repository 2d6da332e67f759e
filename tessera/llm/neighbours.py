"""Approximate nearest neighbours: inverted lists, scanned a few dimensions at a time.

Every vector belongs to the list of its nearest centre, and a query looks
through the lists of the nearest centres.  Vectors are turned by a random
rotation, which spreads distances evenly over the dimensions, and are read in
blocks of columns.  After each block a hypothesis test compares the distance
so far with the distance to beat; candidates that are almost surely farther
are abandoned before their other dimensions are read.

Of many equal vectors only those with the least ids can be among the nearest,
so a popular vector never fills a list, and equal queries are searched once.
Lists with many vectors or queries are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import finite, matrix, usual_length
from tessera.session import ship_package

#: Rows that one task compares at once, and queries that it compares them with.
LIST_PART = 20_000
QUERY_PART = 2_000
#: Dimensions that are read before the next test.
BLOCK = 16
#: How many deviations a partial distance may lie below its expectation before it counts as proof.
CAUTION = 2.1
#: Share of the neighbours in the fitting sample that the probed lists must hold.
SAMPLE_RECALL = 0.97


@dataclass(frozen=True)
class Lists:
    """Centres of the lists, in how many parts each is dealt, how many a query probes, and the rotation."""

    centres: np.ndarray
    parts: np.ndarray
    query_parts: np.ndarray
    probes: int
    rotation: np.ndarray

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of each vector."""
        distances = (self.centres**2).sum(axis=1) - 2 * vectors @ self.centres.T
        if count >= len(self.centres):
            return np.tile(np.arange(len(self.centres)), (len(vectors), 1))
        return np.argpartition(distances, count - 1, axis=1)[:, :count]


def _needed_probes(points: np.ndarray, member: np.ndarray, centres: np.ndarray, count: int, asked: int = 500) -> int:
    """How many lists hold most of the ``count`` nearest points of a point.

    Measured among the sampled points, whose neighbours lie farther off than
    those among all vectors, so that the lists hold even more of the latter.
    """
    queries = points[:asked]
    distances = (points**2).sum(axis=1) - 2 * queries @ points.T
    distances[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    near = np.argsort(distances, axis=1)[:, :count]
    order = np.argsort((centres**2).sum(axis=1) - 2 * queries @ centres.T, axis=1)
    place = np.argsort(order, axis=1)
    return 1 + int(np.quantile(np.take_along_axis(place, member[near], axis=1), SAMPLE_RECALL, method="higher"))


def fit(vectors: DataFrame, length: int, queries_share: float, count: int, max_lists: int = 4096, rows_per_list: int = 32,
        rounds: int = 8) -> Lists:
    """Centres fitted by k-means on a sample of ``rows_per_list`` rows for each list.

    There are about as many lists as the square root of the number of vectors,
    ``max_lists`` at most, which bounds the sample.  The number of lists that a
    query probes follows from how scattered the neighbours of the sampled rows are.
    """
    total = vectors.count()
    lists = max(1, min(max_lists, round(sqrt(total))))
    wanted = lists * rows_per_list
    fine = 1 << 30
    picked = F.pmod(F.xxhash64("vec_id"), F.lit(fine)) < ceil(fine * min(1.0, 1.2 * wanted / max(1, total)))
    sample = vectors.filter(picked).select("vector").limit(wanted).toArrow()["vector"].combine_chunks()
    points = matrix(sample, length).astype(np.float64)
    points = points if len(points) else np.zeros((1, length))
    generator = np.random.default_rng(0)
    centres = points[generator.permutation(len(points))[:lists]]
    for _ in range(rounds):
        member = np.concatenate([
            ((centres**2).sum(axis=1) - 2 * block @ centres.T).argmin(axis=1) for block in np.array_split(points, ceil(len(points) / 4096))
        ])
        sizes = np.bincount(member, minlength=len(centres))
        order = np.argsort(member, kind="stable")
        filled = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[filled]
        centres[filled] = np.add.reduceat(points[order], starts) / sizes[filled, None]
    rows = np.maximum(1, sizes) * (total / len(points))
    rotation, _ = np.linalg.qr(generator.standard_normal((length, length)))
    query_parts = np.ceil(rows * queries_share / QUERY_PART).astype(np.int64)
    probes = _needed_probes(points, member, centres, count)
    return Lists(centres, np.ceil(rows / LIST_PART).astype(np.int64), query_parts, probes, rotation)


def scan(candidates: np.ndarray, query: np.ndarray, count: int) -> np.ndarray:
    """Places of the rotated candidates that are about the ``count`` nearest to the rotated query, ties kept."""
    length = len(query)
    if len(candidates) <= count:
        return np.arange(len(candidates))
    ends = [*range(BLOCK, length, BLOCK), length]
    alive = np.arange(len(candidates))
    so_far = ((candidates[:, : ends[0]] - query[: ends[0]]) ** 2).sum(axis=1)
    likely = np.argpartition(so_far, count - 1)[:count]
    to_beat = ((candidates[likely] - query) ** 2).sum(axis=1).max()
    for start, end in zip(ends, [*ends[1:], None], strict=True):
        allowed = to_beat * (start / length) * (1 + CAUTION / sqrt(start)) ** 2 if end else to_beat
        near = so_far <= allowed * (1 + 1e-6)
        alive, so_far = alive[near], so_far[near]
        if end:
            so_far = so_far + ((candidates[alive, start:end] - query[start:end]) ** 2).sum(axis=1)
    if len(alive) > count:
        alive = alive[so_far <= np.partition(so_far, count - 1)[count - 1] * (1 + 1e-6)]
    return alive


def _searched(candidates: DataFrame, queries: DataFrame, lists: Lists, length: int, count: int) -> DataFrame:
    """``query`` (its number), ``vec_id`` and ``score`` of the nearest in each part of each probed list."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = lists.nearest(matrix(batch.column(1), length).astype(np.float64), 1)[:, 0]
            part = batch.column(0).to_numpy() % lists.parts[found]
            # Every part of the queries meets every part of the list.
            copies = lists.query_parts[found]
            row = np.repeat(np.arange(len(found)), copies)
            copy = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            columns = [pa.array(found[row]), pa.array(part[row]), pa.array(copy)]
            yield pa.RecordBatch.from_arrays([*columns, *[c.take(pa.array(row)) for c in batch.columns]], names=names)

    def probing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = lists.nearest(matrix(batch.column(1), length).astype(np.float64), lists.probes)
            row, near = np.repeat(np.arange(len(found)), found.shape[1]), found.ravel()
            copies = lists.parts[near]
            place = np.repeat(np.arange(len(near)), copies)
            part = np.arange(len(place)) - np.repeat(np.cumsum(copies) - copies, copies)
            row, near = row[place], near[place]
            copy = batch.column(0).to_numpy()[row] % lists.query_parts[near]
            columns = [pa.array(near), pa.array(part), pa.array(copy)]
            yield pa.RecordBatch.from_arrays([*columns, *[c.take(pa.array(row)) for c in batch.columns]], names=names)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        query, near, score = [], [], []
        if left.num_rows and right.num_rows:
            ids = left["id"].to_numpy()
            plain = matrix(left["vector"].combine_chunks(), length).astype(np.float64)
            asked = matrix(right["vector"].combine_chunks(), length).astype(np.float64)
            turned = np.asfortranarray(plain @ lists.rotation)
            for number, vector, rotated in zip(right["id"].to_numpy(), asked, asked @ lists.rotation, strict=True):
                kept = scan(turned, rotated, count)
                exact = np.sqrt(((plain[kept] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[kept], exact))[:count]
                query.append(np.full(len(best), number))
                near.append(ids[kept][best])
                score.append(exact[best])
        empty = np.empty(0, np.int64)
        return pa.table({
            "query": np.concatenate([empty, *query]), "vec_id": np.concatenate([empty, *near]),
            "score": np.concatenate([empty.astype(np.float64), *score]),
        })

    names = ["list", "part", "copy", "id", "vector"]
    element = candidates.schema["vector"].dataType.simpleString()
    schema = f"list long, part long, copy long, id long, vector {element}"
    keys = ["list", "part", "copy"]
    held = candidates.select("vec_id", "vector").mapInArrow(members, schema).groupBy(*keys)
    asked = queries.select("query", "vector").mapInArrow(probing, schema).groupBy(*keys)
    return held.cogroup(asked).applyInArrow(search, "query long, vec_id long, score double")


def nearest_neighbours(embeddings: DataFrame, is_query: Column, queries_share: float, count: int = 10) -> DataFrame:
    """The ``count`` nearest other rows of each query row of ``vec_id, embedding`` that a search finds.

    ``is_query`` marks the queries and ``queries_share`` is about their share
    of all rows.  Columns: ``query_id``; ``rank``, from 1; ``vec_id``; ``score``,
    the Euclidean distance in double precision.  Ties go to the smaller id.

    Rows without an id take no part, nor do vectors that are null, zero, hold
    null, infinite or undefined entries, or have another length than most.
    Rows that share the query's id are no neighbours of it; other repeated
    ids stay apart.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    zero = ~F.exists("embedding", lambda c: c != 0)
    usable = embeddings.filter(F.col("vec_id").isNotNull() & finite("embedding") & ~zero)
    length = usual_length(usable, "embedding")
    if not length:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = ["_one", "_other"]
    vectors = usable.filter(F.size("embedding") == length).select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), is_query.alias("_asks"),
        # Two hashes of 64 bits stand for the vector.
        F.xxhash64("embedding").alias("_one"), F.xxhash64(F.lit(1), "embedding").alias("_other"),
    )
    lists = fit(vectors, length, queries_share, count)

    # One more than asked for, since a query may meet itself.
    first = F.row_number().over(Window.partitionBy(*same).orderBy("vec_id"))
    candidates = vectors.select("vec_id", "vector", *same).withColumn("_n", first).filter(F.col("_n") <= count + 1)
    asking = vectors.filter("_asks").select(F.col("vec_id").alias("query_id"), "vector", *same)
    distinct = asking.groupBy(*same).agg(F.min("query_id").alias("query"), F.first("vector").alias("vector"))
    found = _searched(candidates, distinct, lists, length, count + 1)

    best = Window.partitionBy("query").orderBy("score", "vec_id")
    top = found.withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= count + 1)
    listed = top.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    asked = asking.select("query_id", *same).join(distinct.select("query", *same), same).join(listed, "query")
    others = F.filter("near", lambda n: n["vec_id"] != F.col("query_id"))
    ranked = asked.select("query_id", F.posexplode(F.slice(others, 1, count)).alias("place", "n"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "n.vec_id", "n.score")

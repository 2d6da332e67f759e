"""Lloyd's k-means over a DataFrame of points.

Points stay where they are: every round evaluates the distances to the k
current centroids as literal column expressions (no shuffle, no Python per
row) and aggregates per cluster with partial aggregation, so a round moves
only k partial sums per task.  Only the k centroids travel to the driver.

Rules: the start centroids are the first k valid points by id, numbered
0 .. k-1; a point goes to the centroid at the least Euclidean distance, an
exact tie going to the highest cluster number; a cluster left with no point
disappears and its number is never reused.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cache, ship_package

Centroids = list[tuple[int, tuple[float, ...]]]


@dataclass
class KMeansResult:
    """Final centroids, the assignments of the last round and the rounds run."""

    centroids: Centroids
    sizes: dict[int, int]
    previous: Centroids
    rounds: int

    def settled(self, tolerance: float) -> bool:
        """Whether the last round moved no centroid by more than ``tolerance``."""
        return not _moved(self.previous, self.centroids, tolerance)


def valid_points(points: DataFrame, dims: Sequence[str] = ("x", "y"), id_col: str = "point_id") -> DataFrame:
    """Points whose coordinates are all present."""
    cond = None
    for d in dims:
        c = F.col(d).isNotNull()
        cond = c if cond is None else cond & c
    return points.where(cond).select(id_col, *dims)


def initial_centroids(points: DataFrame, k: int, dims: Sequence[str] = ("x", "y"),
                      id_col: str = "point_id") -> Centroids:
    """The first ``k`` points by id as clusters 0 .. k-1 (a top-k, not a sort of all points)."""
    first = points.orderBy(id_col).limit(k).collect()
    return [(i, tuple(float(r[d]) for d in dims)) for i, r in enumerate(first)]


def _distance(dims: Sequence[str], center: Sequence[float]) -> Column:
    total = None
    for d, c in zip(dims, center):
        diff = F.col(d) - F.lit(float(c))
        sq = diff * diff
        total = sq if total is None else total + sq
    return F.sqrt(total)


def nearest(centroids: Centroids, dims: Sequence[str] = ("x", "y")) -> Column:
    """Struct ``(distance, neg_cluster)`` of the nearest centroid; ties to the highest number."""
    if not centroids:
        raise ValueError("no centroids")
    options = [F.struct(_distance(dims, c).alias("distance"), F.lit(-cid).alias("neg_cluster")) for cid, c in centroids]
    return options[0] if len(options) == 1 else F.least(*options)


def assign(points: DataFrame, centroids: Centroids, dims: Sequence[str] = ("x", "y")) -> DataFrame:
    """Points with ``cluster`` (int) and ``distance`` to its centroid."""
    best = nearest(centroids, dims)
    return points.withColumn("_best", best).select(
        *points.columns,
        (-F.col("_best.neg_cluster")).cast("int").alias("cluster"),
        F.col("_best.distance").alias("distance"),
    )


def update(assigned: DataFrame, dims: Sequence[str] = ("x", "y")) -> DataFrame:
    """``cluster, <mean of each dim>, size`` for every cluster with a point."""
    return assigned.groupBy("cluster").agg(
        *[F.avg(d).alias(d) for d in dims], F.count(F.lit(1)).alias("size")
    )


def _collect_update(assigned: DataFrame, dims: Sequence[str]) -> tuple[Centroids, dict[int, int]]:
    rows = update(assigned, dims).collect()
    rows.sort(key=lambda r: r["cluster"])
    return [(r["cluster"], tuple(float(r[d]) for d in dims)) for r in rows], {r["cluster"]: r["size"] for r in rows}


def _moved(old: Centroids, new: Centroids, tolerance: float) -> bool:
    before = dict(old)
    if set(before) != {cid for cid, _ in new}:
        return True
    return any(abs(a - b) > tolerance for cid, c in new for a, b in zip(c, before[cid]))


def kmeans(points: DataFrame, k: int = 3, iterations: int = 50, dims: Sequence[str] = ("x", "y"),
           id_col: str = "point_id", tolerance: float | None = None,
           start: Centroids | None = None) -> KMeansResult:
    """Lloyd rounds from the first ``k`` points.

    Runs exactly ``iterations`` rounds, or with ``tolerance`` stops after the
    first round that moves no centroid by more than ``tolerance`` in any
    coordinate (that round counts), with ``iterations`` as the cap.
    """
    pts = cache(valid_points(points, dims, id_col))
    centroids = start if start is not None else initial_centroids(pts, k, dims, id_col)
    previous = centroids
    sizes: dict[int, int] = {}
    rounds = 0
    while rounds < iterations and centroids:
        previous = centroids
        centroids, sizes = _collect_update(assign(pts, previous, dims), dims)
        rounds += 1
        if tolerance is not None and not _moved(previous, centroids, tolerance):
            break
    pts.unpersist(blocking=False)
    return KMeansResult(centroids, sizes, previous, rounds)


def kmeans_each(points: DataFrame, counts: Sequence[int], iterations: int = 50, dims: Sequence[str] = ("x", "y"),
                id_col: str = "point_id") -> dict[int, KMeansResult]:
    """``kmeans`` for several numbers of clusters at once.

    The models are trained side by side: a round is one scan and one grouped
    aggregate for all of them, so the number of jobs is that of one model.
    """
    pts = cache(valid_points(points, dims, id_col))
    first = initial_centroids(pts, max(counts), dims, id_col)
    results = {k: KMeansResult(first[:k], {}, first[:k], 0) for k in counts}
    for number in range(1, iterations + 1 if first else 1):
        rows = _sums_each(pts, {k: (r.centroids, r.centroids) for k, r in results.items()}, dims).collect()
        for k, result in results.items():
            mine = sorted((r for r in rows if r["k"] == k), key=lambda r: r["cluster"])
            moved = [(r["cluster"], tuple(r[d] / r["size"] for d in dims)) for r in mine]
            results[k] = KMeansResult(moved, {r["cluster"]: r["size"] for r in mine}, result.centroids, number)
    pts.unpersist(blocking=False)
    return results


def _sums_each(points: DataFrame, models: dict[int, tuple[Centroids, Centroids]], dims: Sequence[str]) -> DataFrame:
    """``k, cluster, <sum of each dim>, size, cost`` for several models.

    A model is the centroids that points are assigned by and those that their
    squared distances are taken to.  Batches of points meet all centroids at
    once in numpy, and only sums leave a task: as column expressions so many
    distances would make code that is compiled anew in every round.
    """
    ship_package(points.sparkSession)
    names = ["k", "cluster", *dims, "size", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xs = [column.to_numpy() for column in batch.columns]
            found = []
            for k, (centroids, measured) in models.items():
                # From the highest number down, so that the first least distance wins ties.
                ids = sorted(dict(centroids), reverse=True)
                centres, ends = dict(centroids), dict(measured)
                best = np.stack([np.sqrt(sum((x - c) ** 2 for x, c in zip(xs, centres[i]))) for i in ids]).argmin(axis=0)
                for place, cid in enumerate(ids):
                    mine = [x[best == place] for x in xs]
                    if len(mine[0]):
                        cost = sum(float(((x - c) ** 2).sum()) for x, c in zip(mine, ends[cid]))
                        found.append((k, cid, *[float(x.sum()) for x in mine], len(mine[0]), cost))
            columns = list(zip(*found)) or [()] * len(names)
            types = [pa.int32(), pa.int32(), *[pa.float64()] * len(dims), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    schema = f"k int, cluster int, {', '.join(f'`{d}` double' for d in dims)}, size long, cost double"
    parts = points.select(*[F.col(d).cast("double").alias(d) for d in dims]).mapInArrow(run, schema)
    return parts.groupBy("k", "cluster").agg(*[F.sum(c).alias(c) for c in names[2:]])


def costs(points: DataFrame, results: dict[int, KMeansResult], dims: Sequence[str] = ("x", "y"),
          id_col: str = "point_id") -> DataFrame:
    """``k, clusters, cost`` of each model: clusters with a point in the last round, and the
    sum of the points' squared distances to the final centroid of their cluster."""
    models = {k: (r.previous, r.centroids) for k, r in results.items() if r.previous}
    sums = _sums_each(valid_points(points, dims, id_col), models, dims)
    return sums.groupBy("k").agg(F.count(F.lit(1)).cast("int").alias("clusters"), F.sum("cost").alias("cost"))


def centroid_frame(spark, centroids: Centroids, dims: Sequence[str] = ("x", "y"),
                   prefix: str = "c") -> DataFrame:
    """The centroids as a small frame ``cluster, c<dim>...``."""
    schema = "cluster int, " + ", ".join(f"{prefix}{d} double" for d in dims)
    return spark.createDataFrame([(cid, *c) for cid, c in centroids], schema)


def cluster_report(points: DataFrame, result: KMeansResult, dims: Sequence[str] = ("x", "y"),
                   id_col: str = "point_id") -> DataFrame:
    """Every valid point with its last-round cluster and that cluster's final centroid.

    The final centroids are k literal values, so they are attached with
    expressions rather than a join.
    """
    pts = valid_points(points, dims, id_col)
    assigned = assign(pts, result.previous, dims)
    cols = []
    for j, d in enumerate(dims):
        expr = None
        for cid, c in result.centroids:
            cond = F.col("cluster") == F.lit(cid)
            expr = F.when(cond, F.lit(c[j])) if expr is None else expr.when(cond, F.lit(c[j]))
        cols.append((expr if expr is not None else F.lit(None).cast("double")).alias(f"c{d}"))
    return assigned.select(id_col, *dims, "cluster", *cols)

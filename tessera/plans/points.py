"""k-means jobs over the plane points (k = 3, two dimensions by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clustering
from tessera.session import read_table
from tessera.sources.points import read_points

K = 3
ROUNDS = 50
STABLE_TOLERANCE = 1e-12
MAX_ROUNDS = 1000


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plane_points").select("point_id", "x", "y")


def _centroid_rows(spark: SparkSession, result: clustering.KMeansResult, rounds: bool = False) -> DataFrame:
    rows = [(cid, c[0], c[1], int(result.sizes.get(cid, 0))) + ((result.rounds,) if rounds else ())
            for cid, c in result.centroids]
    schema = "cluster int, cx double, cy double, size bigint" + (", rounds int" if rounds else "")
    return spark.createDataFrame(rows, schema)


def kmeans_initial_centroids(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """The first ``k`` valid points by id as clusters 0 .. k-1."""
    pts = clustering.valid_points(_points(spark, data_dir))
    start = clustering.initial_centroids(pts, k)
    return spark.createDataFrame([(cid, c[0], c[1]) for cid, c in start], "cluster int, cx double, cy double")


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Every valid point with its nearest initial centroid and the distance to it."""
    pts = clustering.valid_points(_points(spark, data_dir))
    start = clustering.initial_centroids(pts, k)
    return clustering.assign(pts, start).select("point_id", "cluster", "distance")


def kmeans_update(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Mean position and size of each cluster after the first assignment."""
    pts = clustering.valid_points(_points(spark, data_dir))
    start = clustering.initial_centroids(pts, k)
    upd = clustering.update(clustering.assign(pts, start))
    return upd.select("cluster", F.col("x").alias("cx"), F.col("y").alias("cy"), F.col("size").cast("bigint"))


def _fixed(spark: SparkSession, data_dir: str, k: int, rounds: int) -> clustering.KMeansResult:
    return clustering.kmeans(_points(spark, data_dir), k, rounds)


def kmeans_fixed_rounds(spark: SparkSession, data_dir: str, k: int = K, rounds: int = ROUNDS) -> DataFrame:
    """Centroids and sizes after exactly ``rounds`` Lloyd rounds from the first k points."""
    return _centroid_rows(spark, _fixed(spark, data_dir, k, rounds))


def kmeans_fixed_rounds_from_lines(spark: SparkSession, path: str, k: int = K, rounds: int = ROUNDS) -> DataFrame:
    """The same job over a text file of ``x y`` lines numbered in file order."""
    result = clustering.kmeans(read_points(spark, path), k, rounds)
    return _centroid_rows(spark, result)


def kmeans_cluster_report(spark: SparkSession, data_dir: str, k: int = K, rounds: int = ROUNDS) -> DataFrame:
    """Every valid point with its round-``rounds`` cluster and that cluster's final centroid."""
    result = _fixed(spark, data_dir, k, rounds)
    return clustering.cluster_report(_points(spark, data_dir), result)


def kmeans_cost(spark: SparkSession, data_dir: str, k: int = K, rounds: int = ROUNDS) -> DataFrame:
    """Points, clusters and the within-cluster sum of squared distances of the result."""
    report = kmeans_cluster_report(spark, data_dir, k, rounds)
    dx = F.col("x") - F.col("cx")
    dy = F.col("y") - F.col("cy")
    return report.agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("cluster").cast("int").alias("clusters"),
        F.sum(dx * dx + dy * dy).alias("cost"),
    )


def kmeans_choose_k(spark: SparkSession, data_dir: str, max_k: int = 8, rounds: int = ROUNDS) -> DataFrame:
    """The cost of k-means for each number of clusters from 1 to ``max_k``, to choose one by."""
    points = _points(spark, data_dir)
    return clustering.costs(points, clustering.kmeans_each(points, range(1, max_k + 1), rounds))


def _stable(spark: SparkSession, data_dir: str, k: int) -> clustering.KMeansResult:
    return clustering.kmeans(_points(spark, data_dir), k, MAX_ROUNDS, tolerance=STABLE_TOLERANCE)


def kmeans_until_stable(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Lloyd rounds until no centroid moves (1e-12), at most 1000; with the rounds used."""
    return _centroid_rows(spark, _stable(spark, data_dir, k), rounds=True)


def kmeans_any_start(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """A settled 3-means solution: every point with its cluster and centroid."""
    result = _stable(spark, data_dir, k)
    if not result.settled(STABLE_TOLERANCE):
        raise RuntimeError(f"the centroids still move after {result.rounds} rounds")
    report = clustering.cluster_report(_points(spark, data_dir), result)
    return report.select("point_id", "cluster", "cx", "cy")


# SQL (DuckDB) stating the first round over ``plane_points``.
_START_SQL = """
WITH pts AS (SELECT point_id, x, y FROM plane_points WHERE x IS NOT NULL AND y IS NOT NULL),
start AS (
  SELECT (row_number() OVER (ORDER BY point_id) - 1)::INT AS cluster, x AS cx, y AS cy
  FROM pts ORDER BY point_id LIMIT 3
),
dist AS (
  SELECT p.point_id, p.x, p.y, s.cluster, sqrt((p.x - s.cx) * (p.x - s.cx) + (p.y - s.cy) * (p.y - s.cy)) AS distance
  FROM pts p, start s
),
assigned AS (
  SELECT point_id, x, y, arg_min(cluster, (distance, -cluster)) AS cluster, min(distance) AS distance
  FROM dist GROUP BY point_id, x, y
)"""
KMEANS_INITIAL_CENTROIDS_SQL = _START_SQL + "\nSELECT * FROM start"
KMEANS_ASSIGN_SQL = _START_SQL + "\nSELECT point_id, cluster, distance FROM assigned"
KMEANS_UPDATE_SQL = _START_SQL + """
SELECT cluster, avg(x) AS cx, avg(y) AS cy, count(*) AS size FROM assigned GROUP BY cluster"""

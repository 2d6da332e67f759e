"""Jobs over airline route records: airport sets, degrees, reachability and PageRank.

Route edges are the distinct (src_airport, dst_airport) pairs with both codes
present, taken exactly as stored: case and trailing spaces matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, relational
from tessera.session import read_table

# Seed airports of the reachability modes: modes 1 and 3 start from the
# Toronto airports, modes 2 and 4 from the Polish ones; mode 4 runs to the
# fixpoint, the others stop after k transfers.
TORONTO = ("YYZ", "YTO", "YTZ")
POLAND = ("BZG", "WAW")
MODE_SEEDS = {1: TORONTO, 2: POLAND, 3: TORONTO, 4: POLAND}
ALL_SEEDS = TORONTO + POLAND


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_routes")


def route_edges(routes: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` airport pairs with both codes present."""
    pairs = routes.select(F.col("src_airport").alias("src"), F.col("dst_airport").alias("dst"))
    return edges_of_pairs(pairs)


def edges_of_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` pairs with both codes present (e.g. from ``read_route_lines``)."""
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct()


def _seed_frame(spark: SparkSession, seeds: Sequence[str], by: str | None = None) -> DataFrame:
    rows = [(s,) for s in seeds]
    df = spark.createDataFrame(rows, "node string")
    return df.withColumn(by, F.col("node")) if by else df


def route_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct origin-destination pairs."""
    return route_edges(_routes(spark, data_dir))


def route_reach_k(spark: SparkSession, data_dir: str, seeds: Sequence[str] = TORONTO, k: int = 2) -> DataFrame:
    """Airports reachable from the seeds within k + 1 flights, seeds excluded."""
    edges = route_edges(_routes(spark, data_dir))
    return graph.reach(edges, _seed_frame(spark, seeds), max_depth=k + 1).select(F.col("node").alias("airport"))


def route_reach_fixpoint(spark: SparkSession, data_dir: str, seeds: Sequence[str] = POLAND) -> DataFrame:
    """Airports reachable from the seeds by any number of flights, seeds excluded."""
    edges = route_edges(_routes(spark, data_dir))
    return graph.reach(edges, _seed_frame(spark, seeds)).select(F.col("node").alias("airport"))


def route_reach_mode(spark: SparkSession, data_dir: str, mode: int | None = None, k: int = 2) -> DataFrame:
    """``mode, airport``: reachability by mode number, 1-3 bounded by ``k`` transfers, 4 the fixpoint.

    Without a mode all four are given.  The number of airports that each mode
    reaches is printed.  Modes that share their seeds share one search.
    """
    if mode is not None and mode not in MODE_SEEDS:
        raise ValueError(f"unknown mode {mode!r}; use 1, 2, 3 or 4")
    modes = list(MODE_SEEDS) if mode is None else [mode]
    edges = route_edges(_routes(spark, data_dir))
    searches = {}
    for seeds in {MODE_SEEDS[number] for number in modes}:
        bounded = all(number != 4 for number in modes if MODE_SEEDS[number] == seeds)
        searches[seeds] = graph.reach(edges, _seed_frame(spark, seeds), max_depth=k + 1 if bounded else None)
    found = []
    for number in modes:
        reached = searches[MODE_SEEDS[number]]
        reached = reached if number == 4 else reached.where(F.col("depth") <= k + 1)
        print(f"mode {number} reaches {reached.count()} airports")
        found.append(reached.select(F.lit(number).alias("mode"), F.col("node").alias("airport")))
    return relational.union_all(*found)


def route_reach_depth(spark: SparkSession, data_dir: str, seeds: Sequence[str] = TORONTO) -> DataFrame:
    """Every airport reachable from the seeds with the fewest flights needed."""
    edges = route_edges(_routes(spark, data_dir))
    return graph.reach(edges, _seed_frame(spark, seeds)).select(F.col("node").alias("airport"), "depth")


def route_itineraries(spark: SparkSession, data_dir: str, seeds: Sequence[str] = TORONTO) -> DataFrame:
    """For every airport reachable from the seeds, one itinerary with the fewest flights."""
    edges = route_edges(_routes(spark, data_dir))
    return graph.shortest_paths(edges, _seed_frame(spark, seeds)).select(
        F.col("node").alias("airport"), F.col("depth").cast("int").alias("flights"), "path")


def route_reach_count(spark: SparkSession, data_dir: str, seeds: Sequence[str] = TORONTO,
                      max_transfers: int = 5) -> DataFrame:
    """For k = 0 .. max_transfers: how many airports the seeds reach within k + 1 flights."""
    edges = route_edges(_routes(spark, data_dir))
    depths = graph.reach(edges, _seed_frame(spark, seeds), max_depth=max_transfers + 1)
    counts = depths.agg(*[F.count(F.when(F.col("depth") <= k + 1, 1)).alias(f"k{k}") for k in range(max_transfers + 1)])
    pairs = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"k{k}").alias("n")) for k in range(max_transfers + 1)])
    return counts.select(F.explode(pairs).alias("p")).select(F.col("p.k").cast("int").alias("k"),
                                                             F.col("p.n").cast("bigint").alias("n"))


def route_reach_per_seed(spark: SparkSession, data_dir: str, seeds: Sequence[str] = ALL_SEEDS) -> DataFrame:
    """For each seed separately, the airports it reaches by any number of flights."""
    edges = route_edges(_routes(spark, data_dir))
    found = graph.reach(edges, _seed_frame(spark, seeds, by="seed"), by="seed")
    return found.select("seed", F.col("node").alias("airport"))


def route_airport_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport: route records leaving and arriving, distinct airports linked each way."""
    routes = _routes(spark, data_dir).select("src_airport", "dst_airport")
    out = routes.where(F.col("src_airport").isNotNull()).groupBy(F.col("src_airport").alias("airport")).agg(
        F.count(F.lit(1)).alias("out_routes"), F.count_distinct("dst_airport").alias("out_airports")
    )
    inc = routes.where(F.col("dst_airport").isNotNull()).groupBy(F.col("dst_airport").alias("airport")).agg(
        F.count(F.lit(1)).alias("in_routes"), F.count_distinct("src_airport").alias("in_airports")
    )
    both = out.join(inc, "airport", "full_outer")
    return both.select(
        "airport",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("out_routes", "in_routes", "out_airports", "in_airports")]
    )


def _origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _routes(spark, data_dir).select(F.col("src_airport").alias("airport")).where(F.col("airport").isNotNull())


def _destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _routes(spark, data_dir).select(F.col("dst_airport").alias("airport")).where(F.col("airport").isNotNull())


def airports_origin_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes seen as an origin but never as a destination, ascending."""
    return relational.difference(_origins(spark, data_dir), _destinations(spark, data_dir)).orderBy("airport")


def airports_both_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes seen both as an origin and as a destination, ascending."""
    return relational.intersection(_origins(spark, data_dir), _destinations(spark, data_dir)).orderBy("airport")


def route_airport_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct code seen as an origin or a destination, ascending."""
    return relational.union_distinct(_origins(spark, data_dir), _destinations(spark, data_dir)).orderBy("airport")


def route_pagerank(spark: SparkSession, data_dir: str, iterations: int = 50, beta: float = 0.8) -> DataFrame:
    """Taxed PageRank of airports, each origin splitting its rank over its distinct destinations."""
    edges = graph.transition_weights(route_edges(_routes(spark, data_dir)))
    rank = graph.pagerank(edges, graph.all_nodes(edges), beta=beta, iterations=iterations)
    return rank.select(F.col("node").alias("airport"), "rank")


# SQL (DuckDB) stating the results over ``flight_routes``.
_EDGES_SQL = """
WITH edges AS (
  SELECT DISTINCT src_airport AS src, dst_airport AS dst FROM flight_routes
  WHERE src_airport IS NOT NULL AND dst_airport IS NOT NULL
)"""
ROUTE_EDGE_LIST_SQL = _EDGES_SQL + "\nSELECT src, dst FROM edges"
# Breadth-first depths; a shortest path never needs more edges than there are codes.
_DEPTHS_SQL = _EDGES_SQL.replace("WITH edges", "WITH RECURSIVE edges") + """,
r(node, depth) AS (
  SELECT DISTINCT dst, 1 FROM edges WHERE src IN ({seeds})
  UNION
  SELECT e.dst, r.depth + 1 FROM r JOIN edges e ON e.src = r.node
  WHERE r.depth < {bound}
),
depths AS (SELECT node, min(depth) AS depth FROM r WHERE node NOT IN ({seeds}) GROUP BY node)"""
_TORONTO = "'YYZ', 'YTO', 'YTZ'"
_POLAND = "'BZG', 'WAW'"
_NO_BOUND = "(SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges))"
ROUTE_REACH_K_SQL = _DEPTHS_SQL.format(seeds=_TORONTO, bound=3) + "\nSELECT node AS airport FROM depths"
ROUTE_REACH_FIXPOINT_SQL = _EDGES_SQL.replace("WITH edges", "WITH RECURSIVE edges") + f""",
r(node) AS (
  SELECT dst FROM edges WHERE src IN ({_POLAND})
  UNION
  SELECT e.dst FROM r JOIN edges e ON e.src = r.node
)
SELECT node AS airport FROM r WHERE node NOT IN ({_POLAND})"""
_POLAND_K_SQL = _DEPTHS_SQL.format(seeds=_POLAND, bound=3) + "\nSELECT node AS airport FROM depths"
ROUTE_REACH_MODE_SQL = "\nUNION ALL ".join(
    f"SELECT {mode} AS mode, airport FROM ({sql})" for mode, sql in
    enumerate((ROUTE_REACH_K_SQL, _POLAND_K_SQL, ROUTE_REACH_K_SQL, ROUTE_REACH_FIXPOINT_SQL), 1))
ROUTE_REACH_DEPTH_SQL = _DEPTHS_SQL.format(seeds=_TORONTO, bound=_NO_BOUND) + \
    "\nSELECT node AS airport, depth::INT AS depth FROM depths"
ROUTE_REACH_COUNT_SQL = _DEPTHS_SQL.format(seeds=_TORONTO, bound=6) + """
SELECT k::INT AS k, (SELECT count(*) FROM depths WHERE depth <= k + 1) AS n FROM range(6) t(k)"""
ROUTE_REACH_PER_SEED_SQL = _EDGES_SQL.replace("WITH edges", "WITH RECURSIVE edges") + """,
seeds(seed) AS (VALUES ('YYZ'), ('YTO'), ('YTZ'), ('BZG'), ('WAW')),
r(seed, node) AS (
  SELECT s.seed, e.dst FROM seeds s JOIN edges e ON e.src = s.seed
  UNION
  SELECT r.seed, e.dst FROM r JOIN edges e ON e.src = r.node
)
SELECT seed, node AS airport FROM r WHERE node <> seed"""
ROUTE_AIRPORT_DEGREES_SQL = """
WITH o AS (
  SELECT src_airport AS airport, count(*) AS out_routes, count(DISTINCT dst_airport) AS out_airports
  FROM flight_routes WHERE src_airport IS NOT NULL GROUP BY 1
),
i AS (
  SELECT dst_airport AS airport, count(*) AS in_routes, count(DISTINCT src_airport) AS in_airports
  FROM flight_routes WHERE dst_airport IS NOT NULL GROUP BY 1
)
SELECT coalesce(o.airport, i.airport) AS airport, coalesce(out_routes, 0) AS out_routes,
  coalesce(in_routes, 0) AS in_routes, coalesce(out_airports, 0) AS out_airports,
  coalesce(in_airports, 0) AS in_airports
FROM o FULL OUTER JOIN i ON o.airport = i.airport"""
AIRPORTS_ORIGIN_ONLY_SQL = """
SELECT src_airport AS airport FROM flight_routes WHERE src_airport IS NOT NULL
EXCEPT
SELECT dst_airport FROM flight_routes WHERE dst_airport IS NOT NULL
ORDER BY airport"""
AIRPORTS_BOTH_DIRECTIONS_SQL = """
SELECT src_airport AS airport FROM flight_routes WHERE src_airport IS NOT NULL
INTERSECT
SELECT dst_airport FROM flight_routes WHERE dst_airport IS NOT NULL
ORDER BY airport"""
ROUTE_AIRPORT_UNION_SQL = """
SELECT src_airport AS airport FROM flight_routes WHERE src_airport IS NOT NULL
UNION
SELECT dst_airport FROM flight_routes WHERE dst_airport IS NOT NULL
ORDER BY airport"""

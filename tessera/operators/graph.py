"""Link analysis: transition weights, blocked adjacency, PageRank and reachability.

PageRank runs as a driver loop of DataFrame rounds.  The edges are cached
once, hash-partitioned by source (``OutLinks``); the rank vector of every round comes out
of a grouped sum hash-partitioned by destination, which is exactly the
partitioning the next round's join on source needs, so a round costs one
shuffle of partially aggregated contributions.  Every node carries a
zero-weight self-link, so every node appears in every round without an
extra join.  Lineage is cut every few rounds with a reliable checkpoint
(or a written table when the vector of every round is kept).

Reachability is a semi-naive breadth-first search: each round expands only
the newly reached frontier and removes what was reached before.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import parse_fraction
from tessera.operators.linalg import stripe_of
from tessera.operators.out_links import OutLinks
from tessera.session import (
    claim_folder,
    complete_attempt,
    cut_lineage,
    default_parallelism,
    fingerprint,
    new_attempt,
    write_and_read,
)

DEFAULT_ITERATIONS = 50
DEFAULT_BETA = 0.8
CHECKPOINT_EVERY = 5
# Frontiers of a search that are kept apart before they are merged into one table.
MERGE_FRONTIERS = 8


# ---------------------------------------------------------------- edges ----

def parse_link_weights(links: DataFrame, weight_col: str = "weight") -> DataFrame:
    """``src, dst, weight``: weight text as a double (a decimal or a/b; else null)."""
    return links.select("src", "dst", parse_fraction(F.col(weight_col)).alias("weight"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``src, out_degree``: link rows per source, repeats and self-links included."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def transition_weights(edges: DataFrame) -> DataFrame:
    """``src, dst, out_degree, weight`` with weight 1 / out_degree, one row per link row."""
    deg = out_degrees(edges)
    joined = edges.select("src", "dst").join(deg, "src")
    return joined.select("src", "dst", "out_degree", (F.lit(1.0) / F.col("out_degree")).alias("weight"))


def all_nodes(edges: DataFrame) -> DataFrame:
    """``node``: every id occurring as a source or destination."""
    return edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()


def dead_ends(edges: DataFrame) -> DataFrame:
    """``node, in_links``: ids that occur as destination but never as source."""
    sources = edges.select(F.col("src").alias("_s")).distinct()
    incoming = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_links"))
    return incoming.join(sources, incoming["node"] == sources["_s"], "left_anti")


def adjacency_blocks(edges: DataFrame, width: int = 2) -> DataFrame:
    """``block_row, block_col, src, out_degree, dsts``: each source's destinations per block.

    A link src -> dst lies in block (dst div width + 1, src div width + 1);
    out_degree is the source's degree over the whole graph and dsts its
    destinations inside the block, ascending with repeats.  Empty blocks
    have no row.
    """
    deg = out_degrees(edges)
    placed = edges.select(
        (stripe_of("dst", width) + 1).alias("block_row"),
        (stripe_of("src", width) + 1).alias("block_col"),
        "src",
        "dst",
    )
    grouped = placed.groupBy("block_row", "block_col", "src").agg(F.sort_array(F.collect_list("dst")).alias("dsts"))
    return grouped.join(deg, "src").select("block_row", "block_col", "src", "out_degree", "dsts")


def adjacency_line(block: DataFrame) -> DataFrame:
    """``block_row, block_col, line``: each block row as ``src out_degree dst...``."""
    return block.select(
        "block_row",
        "block_col",
        F.concat_ws(" ", F.col("src").cast("string"), F.col("out_degree").cast("string"),
                    F.array_join(F.transform("dsts", lambda d: d.cast("string")), " ")).alias("line"),
    )


def parse_adjacency_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``src, out_degree, dst`` for every destination listed on ``src degree dst...`` lines."""
    parts = F.split(F.trim(F.col(line_col)), r"\s+")
    rows = lines.select(parts.alias("_p")).where(F.size("_p") >= 3)
    return rows.select(
        F.get("_p", 0).cast("bigint").alias("src"),
        F.get("_p", 1).cast("bigint").alias("out_degree"),
        F.explode(F.transform(F.slice("_p", 3, 1 << 30), lambda d: d.cast("bigint"))).alias("dst"),
    )


# ------------------------------------------------------------- pagerank ----

def _teleport(node_col: str, n, beta: float, topic: Sequence | None, uniform: bool):
    if topic is not None:
        members = list(topic)
        if not members:
            raise ValueError("the topic set is empty")
        share = (1.0 - beta) / len(members)
        return F.when(F.col(node_col).isin(members), F.lit(share)).otherwise(F.lit(0.0))
    if uniform:
        return F.lit(1.0 - beta) / F.lit(n)
    return F.lit(0.0)


class RankIteration:
    """State shared by the rounds of one PageRank run.

    ``edges`` are ``src, dst, weight`` rows (weights as given, repeats add);
    ``nodes`` are the ids that keep a rank.  Rows with a null weight are
    ignored.  A zero-weight self-link per node keeps every node in every
    round; dead-end rank is lost, never redistributed.
    """

    def __init__(self, edges: DataFrame, nodes: DataFrame, beta: float, topic: Sequence | None,
                 uniform_teleport: bool, partitions: int | None = None):
        self.parts = partitions or default_parallelism(edges.sparkSession)
        self.nodes = cut_lineage(nodes.select(F.col("node")).distinct().repartition(self.parts, "node"))
        self.n = self.nodes.count()
        self.beta = beta
        loops = self.nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("weight"))
        links = edges.where(F.col("weight").isNotNull()).select("src", "dst", F.col("weight").cast("double"))
        self.links = OutLinks(links.unionByName(loops), self.parts)
        self.teleport = _teleport("node", self.n, beta, topic, uniform_teleport)

    def start(self) -> DataFrame:
        return self.nodes.select("node", (F.lit(1.0) / F.lit(self.n)).alias("rank"))

    def step(self, rank: DataFrame) -> DataFrame:
        given = F.sum(F.col("weight") * F.col("rank")).alias("_s")
        summed = self.links.carry(rank).groupBy(F.col("dst").alias("node")).agg(given)
        return summed.select("node", (F.lit(self.beta) * F.col("_s") + self.teleport).alias("rank"))

    def release(self) -> None:
        self.links.release()


def pagerank(edges: DataFrame, nodes: DataFrame | None = None, beta: float = 1.0,
             iterations: int = DEFAULT_ITERATIONS, topic: Iterable | None = None,
             uniform_teleport: bool | None = None, checkpoint_every: int = CHECKPOINT_EVERY,
             partitions: int | None = None) -> DataFrame:
    """``node, rank`` after exactly ``iterations`` rounds from the uniform start 1/n.

    Round: rank'(v) = beta * sum over links u -> v of weight * rank(u) + t(v),
    where t(v) is (1 - beta) / n (taxation, the default when beta < 1), or
    (1 - beta) / |topic| for members of ``topic`` and 0 otherwise.  ``nodes``
    defaults to every link endpoint.
    """
    if nodes is None:
        nodes = all_nodes(edges)
    topic = list(topic) if topic is not None else None
    uniform = (beta < 1.0 and topic is None) if uniform_teleport is None else uniform_teleport
    it = RankIteration(edges, nodes, beta, topic, uniform, partitions)
    rank = it.start()
    for r in range(1, iterations + 1):
        rank = it.step(rank)
        if r % checkpoint_every == 0 or r == iterations:
            rank = cut_lineage(rank)
    it.release()
    return rank


def pagerank_trace(edges: DataFrame, path: str, nodes: DataFrame | None = None, beta: float = 1.0,
                   iterations: int = DEFAULT_ITERATIONS, topic: Iterable | None = None,
                   uniform_teleport: bool | None = None, resume: bool = True,
                   partitions: int | None = None) -> DataFrame:
    """``iteration, node, rank`` for the start vector and every round, written under ``path``.

    Round ``t`` is written to an attempt folder under ``path/iteration=t``
    and the next round reads it back, so each written round is also the
    lineage cut.  With ``resume``, a run that finds rounds already complete
    continues after the last one instead of starting again; nothing written
    before is deleted.  A folder belongs to one graph, beta, topic and
    teleport; a run with others is refused.
    """
    spark = edges.sparkSession
    if nodes is None:
        nodes = all_nodes(edges)
    topic = list(topic) if topic is not None else None
    uniform = (beta < 1.0 and topic is None) if uniform_teleport is None else uniform_teleport
    claim_folder(spark, path, f"{fingerprint(edges)} {fingerprint(nodes)} {beta} {topic} {uniform}")
    it = RankIteration(edges, nodes, beta, topic, uniform, partitions)

    def round_dir(t: int) -> str:
        return f"{path.rstrip('/')}/iteration={t}"

    written: list[str] = []
    if resume:
        while len(written) <= iterations:
            done = complete_attempt(spark, round_dir(len(written)))
            if done is None:
                break
            written.append(done)
    if not written:
        target = new_attempt(round_dir(0))
        rank = write_and_read(it.start(), target)
        written.append(target)
    else:
        rank = spark.read.parquet(written[-1])
    for t in range(len(written), iterations + 1):
        target = new_attempt(round_dir(t))
        rank = write_and_read(it.step(rank), target)
        written.append(target)
    it.release()
    trace = None
    for t, where in enumerate(written):
        part = spark.read.parquet(where).select(F.lit(t).alias("iteration"), "node", "rank")
        trace = part if trace is None else trace.unionByName(part)
    return trace


def pagerank_until_converged(edges: DataFrame, nodes: DataFrame | None = None, beta: float = DEFAULT_BETA,
                             tolerance: float = 1e-12, check_every: int = CHECKPOINT_EVERY,
                             max_iterations: int = 10_000, topic: Iterable | None = None,
                             partitions: int | None = None) -> tuple[DataFrame, int]:
    """``(node, rank), rounds``: rounds until no rank moves by more than ``tolerance`` (relative).

    The change is measured between checkpoints ``check_every`` rounds apart,
    which bounds the change of a single round from above.  Ranks that have
    not settled after ``max_iterations`` rounds raise an error.
    """
    if nodes is None:
        nodes = all_nodes(edges)
    topic = list(topic) if topic is not None else None
    it = RankIteration(edges, nodes, beta, topic, beta < 1.0 and topic is None, partitions)
    previous = cut_lineage(it.start())
    rounds = 0
    while rounds < max_iterations:
        rank = previous
        for _ in range(check_every):
            rank = it.step(rank)
        rounds += check_every
        rank = cut_lineage(rank)
        joined = rank.alias("c").join(previous.alias("p"), "node")
        change = joined.select(
            F.max(F.abs(F.col("c.rank") - F.col("p.rank")) / F.greatest(F.abs(F.col("c.rank")), F.lit(1e-300)))
        ).first()[0]
        previous = rank
        if change is None or change <= tolerance:
            it.release()
            return previous, rounds
    it.release()
    raise RuntimeError(f"ranks still change by more than {tolerance} after {rounds} rounds")


# --------------------------------------------------------- reachability ----

def _search(edges: DataFrame, seeds: DataFrame, max_depth: int | None, keys: list[str],
            parents: bool = False) -> tuple[DataFrame, list[DataFrame]]:
    """The distinct seeds, and what each round of a breadth-first search reaches first.

    Each round expands only the newest frontier and removes what was
    reached before; the new frontier is checkpointed, so every later plan
    starts from materialised frontiers and the lineage never grows.  With
    ``parents`` each node has a ``parent``, one node of the round before that
    links to it.
    """
    links = OutLinks(edges.select("src", "dst").distinct())
    start = cut_lineage(seeds.select(*keys, "node").distinct())
    reached = [start]
    found: list[DataFrame] = []
    frontier = start
    while max_depth is None or len(found) < max_depth:
        visited = reached[0]
        for part in reached[1:]:
            visited = visited.unionByName(part)
        step = links.carry(frontier, every_node=False)
        if parents:
            step = step.groupBy(*keys, F.col("dst").alias("node")).agg(F.min("src").alias("parent"))
        else:
            step = step.select(*keys, F.col("dst").alias("node")).distinct()
        fresh = cut_lineage(step.join(visited, [*keys, "node"], "left_anti").withColumn("depth", F.lit(len(found) + 1)))
        if fresh.isEmpty():
            break
        found.append(fresh)
        frontier = fresh.select(*keys, "node")
        reached.append(frontier)
        if len(reached) > MERGE_FRONTIERS:
            reached = [cut_lineage(visited.unionByName(frontier))]
    links.release()
    return start, found


def reach(edges: DataFrame, seeds: DataFrame, max_depth: int | None = None, by: str | None = None) -> DataFrame:
    """``[by,] node, depth``: nodes reachable from the seeds by 1 or more edges, seeds excluded.

    ``edges`` are ``src, dst`` pairs and ``seeds`` a ``node`` frame (with a
    ``by`` column to search from each seed separately, e.g. ``seed``).
    depth is the least number of edges; the search stops when a round
    reaches nothing new, or after ``max_depth`` rounds.
    """
    keys = [by] if by else []
    start, found = _search(edges, seeds, max_depth, keys)
    if not found:
        return start.where(F.lit(False)).select(*keys, "node", F.lit(0).alias("depth"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select(*keys, "node", F.col("depth").cast("int"))


def shortest_paths(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``node, depth, path``: one of the shortest paths from a seed to every node ``reach`` finds.

    ``path`` starts with the seed and ends with the node.  The search keeps
    one parent per node, so no path travels along an edge; afterwards the
    paths of each round are made from those of the round before.
    """
    start, found = _search(edges, seeds, None, [], parents=True)
    paths = start.select("node", F.array("node").alias("path"))
    out = start.where(F.lit(False)).select("node", F.lit(0).alias("depth"), F.array("node").alias("path"))
    for layer in found:
        before = paths.select(F.col("node").alias("parent"), F.col("path").alias("_before"))
        path = F.array_append("_before", F.col("node")).alias("path")
        layer = cut_lineage(layer.join(before, "parent").select("node", "depth", path))
        out = out.unionByName(layer)
        paths = layer.select("node", "path")
    return out

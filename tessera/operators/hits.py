"""Hub and authority scores of a link graph.

Nodes are dealt into parts and numbered within them, and the links from one
part to another are kept as one block.  A task adds up what a part has
received and passes it on along all blocks of that part, so each round moves
sums in arrays, not a row for every link.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import all_nodes
from tessera.session import cache, cut_lineage, default_parallelism, ship_package

ITERATIONS = 50
# Scores grow by at most the square of the number of links per round, so a few
# rounds stay far inside the range of a double before they are scaled.
SCALE_EVERY = 5
# About so many links start in one part.
PART_LINKS = 1 << 20

SUMS = "part int, places array<int>, scores array<double>"


def _numbered(nodes: DataFrame, parts: int) -> DataFrame:
    """``node, part, place``: every node with its part and its number there, from 0."""
    dealt = nodes.filter("node is not null").withColumn("part", F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int"))
    return dealt.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("node")) - 1)


def _blocks(links: DataFrame, start: str, end: str) -> DataFrame:
    """The links from each ``part`` to each ``other`` part as one list, kept by part."""
    listed = F.collect_list(F.struct(f"{start}_place", f"{end}_place")).alias("links")
    blocks = links.groupBy(F.col(f"{start}_part").alias("part"), F.col(f"{end}_part").alias("other")).agg(listed)
    return cache(blocks.repartition(default_parallelism(links.sparkSession), "part").sortWithinPartitions("part"))


def _added(sums: pa.Table, size: int) -> np.ndarray:
    """The scores of a part's first ``size`` places, or more, from the sums sent to it."""
    places, scores = (sums[c].combine_chunks().flatten().to_numpy() for c in ("places", "scores"))
    return np.bincount(places, weights=scores, minlength=size)


def _passing_on(scale: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What the blocks of a part send to other parts, from the sums sent to it divided by ``scale``."""

    def pass_on(blocks: pa.Table, sums: pa.Table) -> pa.Table:
        links = [[side.to_numpy() for side in block.values.flatten()] for block in blocks["links"]]
        scores = _added(sums, 1 + max((int(starts.max()) for starts, _ in links), default=0)) / scale
        sent = [np.bincount(ends, weights=scores[starts]) for starts, ends in links]
        places = [np.flatnonzero(s).astype(np.int32) for s in sent]
        columns = [blocks["other"].combine_chunks(), pa.array(places, pa.list_(pa.int32())),
                   pa.array([s[p] for s, p in zip(sent, places, strict=True)], pa.list_(pa.float64()))]
        return pa.table(columns, names=["part", "places", "scores"])

    return pass_on


def _scored(nodes: DataFrame, sums: DataFrame, column: str) -> DataFrame:
    """``node`` and its score, scaled so that the greatest is 1."""

    def scored(numbered: pa.Table, received: pa.Table) -> pa.Table:
        scores = _added(received, numbered.num_rows)
        return pa.table({"node": numbered["node"], column: scores[numbered["place"].to_numpy()]})

    every = nodes.groupBy("part").cogroup(sums.groupBy("part")).applyInArrow(scored, f"node long, {column} double")
    kept = cut_lineage(every)
    top = kept.agg(F.max(column)).first()[0]
    return kept.withColumn(column, F.col(column) / F.lit(top or 1.0))


def hits(edges: DataFrame, iterations: int = ITERATIONS, partitions: int | None = None) -> DataFrame:
    """``node, hub, authority`` after exactly ``iterations`` rounds from hubs of 1.

    A round sets each authority to the sum of the hubs that link to the node
    and each hub to the sum of the authorities it links to, both scaled so
    that the greatest is 1.  Repeated links count once, self-links count.

    Both sums are linear, so scaling every few rounds gives the same scores as
    scaling in each.  The links are kept twice, by source and by destination.
    """
    spark = edges.sparkSession
    ship_package(spark)
    links = cut_lineage(edges.select("src", "dst").distinct())
    parts = partitions or max(spark.sparkContext.defaultParallelism, -(-links.count() // PART_LINKS))
    nodes = cut_lineage(_numbered(all_nodes(links), parts))
    for end in ("src", "dst"):
        links = links.join(nodes.toDF(end, f"{end}_part", f"{end}_place"), end)
    links = cut_lineage(links.drop("src", "dst"))
    forward, backward = _blocks(links, "src", "dst"), _blocks(links, "dst", "src")

    def passed(along: DataFrame, sums: DataFrame, scale: float = 1.0) -> DataFrame:
        return along.groupBy("part").cogroup(sums.groupBy("part")).applyInArrow(_passing_on(scale), SUMS)

    ones = F.collect_list(F.lit(1.0)).alias("scores")
    hub, scale = nodes.groupBy("part").agg(F.collect_list("place").alias("places"), ones), 1.0
    authority = hub
    for number in range(1, iterations + 1):
        authority = passed(forward, hub, scale)
        if number == iterations:
            authority = cut_lineage(authority)
        hub, scale = passed(backward, authority), 1.0
        if number % SCALE_EVERY == 0 or number == iterations:
            hub = cut_lineage(hub)
            scale = hub.agg(F.max(F.array_max("scores"))).first()[0] or 1.0
    forward.unpersist(blocking=False)
    backward.unpersist(blocking=False)
    return _scored(nodes, hub, "hub").join(_scored(nodes, authority, "authority"), "node")

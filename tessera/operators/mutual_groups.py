"""Groups of nodes that reach each other: the strongly connected components of a link graph.

Each phase gives every node two colours, the least mark among all nodes that
reach it and the least mark among all nodes it reaches.  Where both are the
same node, that node reaches this one and is reached by it, so they belong
together.  Nodes of one group always get equal colours, so links between
nodes of different colours can't be part of a group and go.  Marks are hashes
of the ids, which deals the pivots at random: a phase leaves about half of a
long row of nodes together, and the number of phases grows with the logarithm
of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import all_nodes
from tessera.operators.out_links import OutLinks
from tessera.session import cut_lineage

# Steps that colours take between two looks at whether they still change.
STEPS = 3


def turned(edges: DataFrame) -> DataFrame:
    """Every link turned round."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def shortcuts(edges: DataFrame) -> DataFrame:
    """Links over 2, 4, 8, ... steps from nodes that link to one node only.

    They join only nodes that a path joins already, so they change no group,
    but colours cross a long row of such nodes in a few rounds.
    """
    single = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.min("dst").alias("dst")).filter("n = 1")
    jumps = cut_lineage(single.select("src", "dst"))
    found = edges.where(F.lit(False))
    length, nodes = 1, jumps.count()
    while length < nodes:
        onward = jumps.select(F.col("src").alias("dst"), F.col("dst").alias("end"))
        jumps = cut_lineage(jumps.join(onward, "dst").filter("src <> end").select("src", F.col("end").alias("dst")))
        if jumps.isEmpty():
            break
        found, length = found.unionByName(jumps), 2 * length
    return found


def _trimmed(edges: DataFrame) -> DataFrame:
    """The links between nodes that have both an incoming and an outgoing link."""
    inner = edges.select(F.col("src").alias("node")).intersect(edges.select(F.col("dst").alias("node")))
    kept = edges.join(inner.withColumnRenamed("node", "src"), "src", "left_semi")
    return kept.join(inner.withColumnRenamed("node", "dst"), "dst", "left_semi").select("src", "dst")


def _least_marks(edges: DataFrame, marks: DataFrame, partitions: int | None) -> DataFrame:
    """``node, mark``: the least mark among each node of ``marks`` and all nodes that reach it.

    A self-link keeps a node's own mark in the running.  So each step reads
    the marks of the one before it in one place only, and steps in a row cost
    what they cost one by one.
    """
    loops = marks.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    along = OutLinks(edges.select("src", "dst").unionByName(loops), partitions)
    before = None
    while True:
        # Marks only ever fall, so equal sums mean that none has changed.
        total = marks.agg(F.sum(F.col("mark").cast("decimal(38,0)"))).first()
        if total == before:
            along.release()
            return marks
        before = total
        for _ in range(STEPS):
            marks = along.carry(marks).groupBy(F.col("dst").alias("node")).agg(F.min("mark").alias("mark"))
        marks = cut_lineage(marks)


def _coloured(edges: DataFrame, phase: int, partitions: int | None) -> DataFrame:
    """``node, above, below``: the least mark that reaches each node, and the least it reaches."""
    # The hash of one integer is a permutation of the integers, so no two nodes share a mark.
    marks = cut_lineage(all_nodes(edges).select("node", F.xxhash64(F.lit(phase), "node").alias("mark")))
    above = _least_marks(edges, marks, partitions).withColumnRenamed("mark", "above")
    below = _least_marks(turned(edges), marks, partitions).withColumnRenamed("mark", "below")
    return cut_lineage(above.join(below, "node"))


def mutual_groups(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """``node, group_id, size`` of every node of the links ``src, dst`` (bigint ids).

    Two nodes are in one group when each can be reached from the other;
    ``group_id`` is the least id of the group.  Repeated links and self-links
    change nothing.
    """
    links = cut_lineage(edges.select("src", "dst").filter("src <> dst").distinct())
    short = shortcuts(links).unionByName(turned(shortcuts(turned(links))))
    links = links.unionByName(short)
    grouped = links.where(F.lit(False)).select(F.col("src").alias("node"), F.lit(0).alias("phase"), F.col("src").alias("pivot"))
    phase = 0
    while True:
        links = cut_lineage(_trimmed(links))
        if links.isEmpty():
            break
        colours = _coloured(links, phase, partitions)
        settled = colours.filter("above = below")
        grouped = grouped.unionByName(settled.select("node", F.lit(phase).alias("phase"), F.col("above").alias("pivot")))
        open_ = colours.filter("above <> below")
        starts = open_.select(F.col("node").alias("src"), "above", "below")
        ends = open_.select(F.col("node").alias("dst"), "above", "below")
        links = cut_lineage(links.join(starts, "src").join(ends, ["dst", "above", "below"]).select("src", "dst"))
        phase += 1
    groups = grouped.groupBy("phase", "pivot").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("size"))
    known = grouped.join(groups, ["phase", "pivot"]).select("node", "group_id", "size")
    return all_nodes(edges).join(known, "node", "left").select(
        "node", F.coalesce("group_id", "node").alias("group_id"), F.coalesce("size", F.lit(1)).cast("long").alias("size"))

"""Links held in memory by their source, for jobs that send values along them round after round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cache, cut_lineage, default_parallelism


class OutLinks:
    """Cached links, hash-partitioned by source.

    ``links`` has ``src``, ``dst`` and maybe more columns.  A source holding
    more than ``1 / partitions`` of all links would make its partition the
    straggler of every round, so such hot sources (fewer than ``partitions``
    of them) have their links split into pieces by destination, and what is
    sent from them is copied to each piece.
    """

    def __init__(self, links: DataFrame, partitions: int | None = None):
        self.parts = partitions or default_parallelism(links.sparkSession)
        self.hot = self._hot_sources(links)
        if self.hot is None:
            self._links = cache(links.repartition(self.parts, "src"))
        else:
            piece = F.coalesce(F.pmod(F.xxhash64("dst"), F.col("_pieces")), F.lit(0)).cast("int")
            split = links.join(F.broadcast(self.hot), "src", "left").withColumn("_piece", piece).drop("_pieces")
            self._links = cache(split.repartition(self.parts, "src", "_piece"))

    def _hot_sources(self, links: DataFrame) -> DataFrame | None:
        """``src, _pieces`` for sources with more than their share of links, or None."""
        if self.parts <= 1:
            return None
        degrees = cache(links.groupBy("src").agg(F.count(F.lit(1)).alias("_deg")))
        total, top = degrees.agg(F.sum("_deg"), F.max("_deg")).first()
        share = max(1, -(-(total or 0) // self.parts))
        hot = None
        if (top or 0) > share:
            pieces = F.least(F.lit(self.parts), F.ceil(F.col("_deg") / share)).cast("int")
            hot = cut_lineage(degrees.where(F.col("_deg") > share).select("src", pieces.alias("_pieces")))
        degrees.unpersist(blocking=False)
        return hot

    def carry(self, values: DataFrame, every_node: bool = True) -> DataFrame:
        """Every link whose source is a ``node`` of ``values``, with the other columns of that row.

        With ``every_node`` the values are a whole vector.  Coming out of a sum
        grouped by node they are partitioned as the links are, so the hash join
        reads both in place: no shuffle of the links, and no broadcast of a
        vector that grows with the graph.  Otherwise they are a frontier of any
        size, and Spark picks the join.
        """
        keys = ["src"]
        sent = values.withColumnRenamed("node", "src")
        if self.hot is not None:
            keys = ["src", "_piece"]
            pieces = F.sequence(F.lit(0), F.coalesce(F.col("_pieces"), F.lit(1)) - 1)
            sent = sent.join(F.broadcast(self.hot), "src", "left").withColumn("_piece", F.explode(pieces)).drop("_pieces")
            if every_node:
                sent = sent.repartition(self.parts, *keys)
        return self._links.join(sent.hint("shuffle_hash") if every_node else sent, keys).drop("_piece")

    def release(self) -> None:
        self._links.unpersist(blocking=False)

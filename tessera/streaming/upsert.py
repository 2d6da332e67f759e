"""Key-value tables kept current by merging batches of partial values (upserts).

A table is a log: batch ``n`` is written to ``v=<n>`` with the sums of its own
keys only, so a batch costs what it holds, however large the table is.  The
table's rows are the sums over all batches.  After every ``MERGE_AFTER`` batches
the log is merged into one folder, ``merged=<n>``, which stands for all batches
up to ``n`` and keeps reading cheap.

Each write goes to a new attempt folder and is complete when Spark's
``_SUCCESS`` marker is in it.  What a folder holds follows from its batches
alone, so running a batch again after a failure changes nothing: a streaming
restart neither loses nor double-counts rows, and nothing written before is
deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import complete_attempt, list_subdirs, new_attempt

MERGE_AFTER = 16


class UpsertTable:
    """A table keyed by ``keys`` whose ``values`` add up on merge."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                 merge_after: int = MERGE_AFTER):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.merge_after = merge_after

    def _complete(self, kind: str) -> dict[int, str]:
        """The complete folders ``<kind>=<n>`` by number, ascending."""
        found = {}
        for name in list_subdirs(self.spark, self.path):
            label, _, number = name.partition("=")
            where = complete_attempt(self.spark, f"{self.path}/{name}") if label == kind and number.isdigit() else None
            if where:
                found[int(number)] = where
        return dict(sorted(found.items()))

    def versions(self) -> list[int]:
        """Numbers of the complete batches, ascending."""
        return list(self._complete("v"))

    def _sums(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in self.values])

    def _parts(self, version: int | None = None) -> list[str]:
        """The folders that add up to the table after batch ``version`` (default: the last)."""
        def until(found: dict[int, str]) -> dict[int, str]:
            return {n: where for n, where in found.items() if version is None or n <= version}

        merged = until(self._complete("merged"))
        base = max(merged, default=-1)
        later = [where for n, where in until(self._complete("v")).items() if n > base]
        return [merged[base], *later] if merged else later

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table after batch ``version`` (default: the last), or None without batches."""
        parts = self._parts(version)
        if not parts:
            return None
        rows = self.spark.read.parquet(*parts)
        return rows.select(*self.keys, *self.values) if len(parts) == 1 else self._sums(rows)

    def merge(self, batch: DataFrame, version: int) -> None:
        """Add the values of batch number ``version``; a batch that is there already is not added again."""
        if version not in self._complete("v"):
            self._sums(batch).write.parquet(new_attempt(f"{self.path}/v={version}"))
        if len(self._parts(version)) > self.merge_after:
            self.write_merged(version)

    def write_merged(self, version: int) -> DataFrame:
        """Write the whole table after batch ``version`` to one folder and return it."""
        if version not in self._complete("merged"):
            self.read(version).write.parquet(new_attempt(f"{self.path}/merged={version}"))
        return self.read(version)

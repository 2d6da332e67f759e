"""Point files: ``x y`` lines, numbered from 0 in file order.

Numbering is distributed: each row is tagged with its file, the start of its
file split and its position inside the task; one row per split then gives
every split its starting number (a running sum over the splits in file
order), so no task ever sees more than its own split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cache


def number_lines(lines: DataFrame, id_col: str = "point_id") -> DataFrame:
    """Add a 0-based ``id_col`` in file order to rows freshly read by a file scan."""
    tagged = cache(lines.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
    ))
    splits = tagged.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_start", "_first", F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_offset"))
    numbered = tagged.join(offsets, ["_file", "_start"])
    numbered = numbered.withColumn(id_col, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
    return numbered.drop("_file", "_start", "_mid", "_first", "_offset")


def read_points(spark: SparkSession, path: str, dims: tuple[str, ...] = ("x", "y"),
                id_col: str = "point_id") -> DataFrame:
    """``point_id, x, y`` from ``x y`` lines; an unparsable coordinate is null (the line keeps its number)."""
    lines = spark.read.text(path)
    fields = F.split(F.trim(F.col("value")), r"\s+")
    numbered = number_lines(lines, id_col)
    return numbered.select(
        id_col, *[F.get(fields, i).try_cast("double").alias(d) for i, d in enumerate(dims)]
    )


def write_points(points: DataFrame, path: str, dims: tuple[str, ...] = ("x", "y"), id_col: str = "point_id",
                 mode: str = "errorifexists") -> str:
    """Write points as ``x y`` lines in id order (the order of the part files is id order)."""
    line = F.concat_ws(" ", *[F.coalesce(F.col(d).cast("string"), F.lit("?")) for d in dims])
    points.orderBy(id_col).select(line.alias("value")).write.mode(mode).text(path)
    return path

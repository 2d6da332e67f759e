"""Line-oriented text files and header CSV files.

Readers return DataFrames whose columns the operators understand; writers
emit plain text lines (no quoting, no header) with Spark's text writer, one
file per partition, so nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, paths: str | Sequence[str], column: str = "text") -> DataFrame:
    """One row per line of the given text file(s) or folder(s), without the newline."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths)).withColumnRenamed("value", column)


def write_lines(df: DataFrame, path: str, column: str | None = None, mode: str = "errorifexists") -> str:
    """Write one text line per row of the single string column (or ``column``)."""
    col = column or df.columns[0]
    df.select(F.col(col).alias("value")).write.mode(mode).text(path)
    return path


def delimited_line(columns: Sequence[str | Column], sep: str = "\t") -> Column:
    """One text line of the columns' values joined by ``sep`` (nulls as empty)."""
    cols = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws(sep, *cols)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> str:
    """Write every row as ``v1<sep>v2...`` text lines (e.g. ``word<TAB>count``)."""
    return write_lines(df.select(delimited_line(df.columns, sep).alias("value")), path, mode=mode)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "\t") -> DataFrame:
    """Read ``v1<sep>v2...`` lines back with the given schema (no header, no quoting)."""
    return spark.read.csv(path, sep=sep, schema=schema, header=False, quote="", escape="")


def read_header_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A comma-separated file with a header; every column is text unless a schema is given.

    A quoted empty cell (``""``) stays an empty string, so empty and missing
    cells remain distinguishable; surrounding spaces are kept.
    """
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("nullValue", "\u0000").option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)

"""Matrix and vector files: ``i;j;v`` or ``tag;i;j;v`` cells, ``i;v`` entries, stripes.

Stripes are a vector (or matrix) split by index range into one folder per
stripe (``stripe=<n>``), so a reader that filters on the stripe lists and
opens only that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.linalg import stripe_of
from tessera.session import path_exists
from tessera.sources.small_files import ParquetFile, mounted_folder, read_groups, write_groups


def read_matrix(spark: SparkSession, path: str, tagged: bool = False, sep: str = ";") -> DataFrame:
    """Cells from ``i;j;v`` lines (``tag;i;j;v`` when ``tagged``)."""
    schema = "tag string, i bigint, j bigint, v double" if tagged else "i bigint, j bigint, v double"
    return spark.read.csv(path, sep=sep, schema=schema, header=False)


def read_vector(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Entries from ``i;v`` lines."""
    return spark.read.csv(path, sep=sep, schema="i bigint, v double", header=False)


def write_matrix(df: DataFrame, path: str, sep: str = ";", mode: str = "errorifexists") -> str:
    df.write.mode(mode).csv(path, sep=sep, header=False)
    return path


def write_striped(df: DataFrame, path: str, index_col: str = "i", width: int = 3, mode: str = "errorifexists") -> str:
    """Write ``df`` with one folder per stripe ``index_col div width``."""
    striped = df.withColumn("stripe", stripe_of(index_col, width))
    folder = mounted_folder(df.sparkSession, path) if mode == "errorifexists" else None
    if folder is not None:
        write_groups(striped, folder, ["stripe"], ParquetFile)
    else:
        striped.write.mode(mode).partitionBy("stripe").parquet(path)
    return path


def read_striped(spark: SparkSession, path: str) -> DataFrame:
    """All stripes of a vector, with the ``stripe`` column recovered from the folder names."""
    return spark.read.schema("i bigint, v double, stripe bigint").parquet(path)


def read_every_stripe(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``read_striped`` for jobs that need all stripes; fast for very many small ones."""
    folder = mounted_folder(spark, path)
    return read_groups(spark, folder, ["stripe"], ParquetFile, "i bigint, v double") if folder else read_striped(spark, path)


def read_stripe(spark: SparkSession, path: str, stripe: int) -> DataFrame:
    """Only stripe ``stripe``: no other folder is listed or opened."""
    only = f"{path}/stripe={stripe}"
    if path_exists(spark, only):
        rows = spark.read.schema("i bigint, v double, stripe bigint").option("basePath", path).parquet(only)
    else:
        rows = read_striped(spark, path)
    return rows.where(F.col("stripe") == F.lit(stripe))

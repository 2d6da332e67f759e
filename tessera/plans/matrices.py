"""Jobs over the stored matrix cells (matrices A, B and M) and the sparse vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import linalg, relational
from tessera.session import default_parallelism, new_work_dir, read_table
from tessera.sources.matrix import read_every_stripe, read_stripe, read_striped, write_striped


def _cells(spark: SparkSession, data_dir: str, tag: str) -> DataFrame:
    return linalg.cells_of(read_table(spark, data_dir, "matrix_cells"), tag)


def _vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_entries").select("i", "v")


def matvec_in_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """M times the vector, the vector held whole by every task."""
    return linalg.matvec(_cells(spark, data_dir, "M"), _vector(spark, data_dir), broadcast=True)


def stripe_width(vector: DataFrame, stripes: int) -> int:
    """A stripe width that splits the vector's index range into about ``stripes`` stripes."""
    top = vector.agg(F.max("i")).first()[0]
    return max(1, -(-(int(top or 0) + 1) // max(1, stripes)))


def matvec_striped(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """M times the vector, the vector written in stripes of ``width`` indices and joined per stripe.

    The result does not depend on the width.  By default the width gives
    about one stripe per shuffle partition, so each stripe folder holds a
    sizeable file instead of three entries.
    """
    vector = _vector(spark, data_dir)
    if width is None:
        width = stripe_width(vector, default_parallelism(spark))
    out = new_work_dir(spark, "vector_stripes")
    write_striped(vector, out, "i", width)
    return linalg.matvec_striped(_cells(spark, data_dir, "M"), read_striped(spark, out), width)


def matmul_two_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """A times B, cells that cancel to 0 kept."""
    return linalg.matmul(_cells(spark, data_dir, "A"), _cells(spark, data_dir, "B"))


def matmul_one_pass(spark: SparkSession, data_dir: str, bound: int | None = None) -> DataFrame:
    """A times B without zero cells; with ``bound``, only cells with both indices below it."""
    return linalg.matmul(_cells(spark, data_dir, "A"), _cells(spark, data_dir, "B"), drop_zeros=True, bound=bound)


def matrix_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """A times A, zero sums kept."""
    a = _cells(spark, data_dir, "A")
    return linalg.matmul(a, a)


def matrix_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plus B: the sum and the number of the cells stored at each position of either."""
    cells = relational.union_all(_cells(spark, data_dir, "A"), _cells(spark, data_dir, "B"))
    return cells.groupBy("i", "j").agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("cells"))


def vector_stripes(spark: SparkSession, data_dir: str, width: int = 3) -> DataFrame:
    """Write the vector as stripes of ``width`` indices and read all stripes back.

    First the last stripe is read alone, which opens no other, and compared
    with the entries that belong in it.
    """
    out = new_work_dir(spark, "vector_stripes")
    vector = _vector(spark, data_dir)
    write_striped(vector, out, "i", width)
    last = (vector.agg(F.max("i")).first()[0] or 0) // width
    written = read_stripe(spark, out, last).count()
    if written != vector.where(F.col("i") >= last * width).count():
        raise RuntimeError(f"stripe {last} of {out} does not hold its entries")
    return read_every_stripe(spark, out).select("stripe", "i", "v")


# SQL (DuckDB) stating the results over ``matrix_cells`` and ``vector_entries``.
_MATVEC_SQL = """
SELECT m.i, sum(m.v * coalesce(x.v, 0)) AS v
FROM matrix_cells m LEFT JOIN vector_entries x ON x.i = m.j
WHERE m.tag = 'M' GROUP BY m.i"""
MATVEC_IN_MEMORY_SQL = _MATVEC_SQL
MATVEC_STRIPED_SQL = _MATVEC_SQL
_PRODUCT_SQL = """
SELECT a.i, b.j, sum(a.v * b.v) AS v
FROM (SELECT * FROM matrix_cells WHERE tag = '{left}') a
JOIN (SELECT * FROM matrix_cells WHERE tag = '{right}') b ON a.j = b.i
GROUP BY a.i, b.j"""
MATMUL_TWO_PASS_SQL = _PRODUCT_SQL.format(left="A", right="B")
MATMUL_ONE_PASS_SQL = f"SELECT * FROM ({MATMUL_TWO_PASS_SQL}) WHERE v <> 0"
MATRIX_SQUARE_SQL = _PRODUCT_SQL.format(left="A", right="A")
VECTOR_STRIPES_SQL = "SELECT i // 3 AS stripe, i, v FROM vector_entries"
MATRIX_SUM_SQL = "SELECT i, j, sum(v) AS v, count(*) AS cells FROM matrix_cells WHERE tag IN ('A', 'B') GROUP BY i, j"

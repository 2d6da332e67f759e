"""Set algebra over the tagged-set file (``TAG VALUE`` lines, tags A and B)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from tessera.functions.text import WORD_PATTERN_RE2
from tessera.operators import relational
from tessera.session import read_table
from tessera.sources.tagged import count_skipped_tagged_values, parse_tagged_values, values_of


def _set_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "set_lines").select("line")


def set_lines_parse(spark: SparkSession, data_dir: str, counts: Observation | None = None) -> DataFrame:
    """``tag, value`` of every valid line, repeats kept; malformed lines are skipped.

    ``counts.get["skipped"]`` tells how many once the result has been computed.
    """
    return parse_tagged_values(_set_lines(spark, data_dir), counts=counts or Observation("set lines"))


def set_lines_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the number of lines read, parsed and skipped."""
    return count_skipped_tagged_values(_set_lines(spark, data_dir))


SET_OPERATIONS = {
    "union": relational.union_distinct,
    "intersection": relational.intersection,
    "difference": relational.difference,
}


def set_algebra(tagged: DataFrame, operation: str) -> DataFrame:
    """Distinct ``value`` of A op B over parsed ``tag, value`` rows, ascending."""
    if operation not in SET_OPERATIONS:
        raise ValueError(f"unknown set operation {operation!r}; use one of {sorted(SET_OPERATIONS)}")
    return SET_OPERATIONS[operation](values_of(tagged, "A"), values_of(tagged, "B")).orderBy("value")


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_tagged_values(_set_lines(spark, data_dir))


def tagged_set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values under A or B, ascending."""
    return set_algebra(_tagged(spark, data_dir), "union")


def tagged_set_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values under both A and B, ascending."""
    return set_algebra(_tagged(spark, data_dir), "intersection")


def tagged_set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values under A and never under B, ascending."""
    return set_algebra(_tagged(spark, data_dir), "difference")


# SQL (DuckDB) stating the results over the ``set_lines`` table.
_TAGGED_VALUES_SQL = f"""
WITH fields AS (
  SELECT regexp_extract_all(line, '{WORD_PATTERN_RE2}') AS f FROM set_lines
),
tagged AS (
  SELECT f[1] AS tag, TRY_CAST(f[2] AS BIGINT) AS value FROM fields
  WHERE len(f) = 2 AND f[1] IN ('A', 'B') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
)"""
SET_LINES_PARSE_SQL = _TAGGED_VALUES_SQL + "\nSELECT tag, value FROM tagged"
TAGGED_SET_UNION_SQL = _TAGGED_VALUES_SQL + "\nSELECT DISTINCT value FROM tagged ORDER BY value"
TAGGED_SET_INTERSECTION_SQL = _TAGGED_VALUES_SQL + """
SELECT value FROM tagged WHERE tag = 'A'
INTERSECT
SELECT value FROM tagged WHERE tag = 'B'
ORDER BY value"""
TAGGED_SET_DIFFERENCE_SQL = _TAGGED_VALUES_SQL + """
SELECT value FROM tagged WHERE tag = 'A'
EXCEPT
SELECT value FROM tagged WHERE tag = 'B'
ORDER BY value"""

"""Files that mix several relations in one stream of lines, told apart by a tag.

* Tagged values: ``TAG<white space>VALUE`` lines, one unary relation per tag.
* Tagged tables: tab-separated lines whose first field names the table; each
  table has its own width and field types.

Lines that do not fit are skipped, never fatal; the ``valid`` expressions
let a job count what it skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parse import parse_iso_date, parse_long
from tessera.functions.text import whitespace_words
from tessera.sources.text_files import read_lines

# Field rules understood by ``parse_tagged_tables``.
FIELD_RULES = ("long", "date", "string")


def _tagged_value_fields(line: Column) -> Column:
    return whitespace_words(line)


def tagged_value_is_valid(line: Column, tags: Sequence[str] = ("A", "B")) -> Column:
    """True when the line is exactly ``TAG VALUE`` with a known tag and a 64-bit integer."""
    fields = _tagged_value_fields(line)
    value = parse_long(F.get(fields, 1), trim=False)
    return (F.size(fields) == 2) & F.get(fields, 0).isin(list(tags)) & value.isNotNull()


def parse_tagged_values(lines: DataFrame, line_col: str = "line", tags: Sequence[str] = ("A", "B"),
                        counts: Observation | None = None) -> DataFrame:
    """``tag, value`` for every valid tagged-value line, repeats kept.

    Fields are the runs of non-white-space characters, so tabs, spaces and
    leading blanks all separate; the tag must match exactly (case matters)
    and the value be an optional sign and digits fitting 64 bits.

    ``counts`` takes the number of ``lines`` and of those ``skipped`` from the
    same scan; they are there once the result has been computed.
    """
    fields = _tagged_value_fields(F.col(line_col))
    parsed = lines.select(fields.alias("_f")).select(
        F.get("_f", 0).alias("tag"),
        parse_long(F.get("_f", 1), trim=False).alias("value"),
        F.size("_f").alias("_n"),
    )
    valid = F.coalesce((F.col("_n") == 2) & F.col("tag").isin(list(tags)) & F.col("value").isNotNull(), F.lit(False))
    if counts is not None:
        parsed = parsed.observe(counts, F.count(F.lit(1)).alias("lines"), F.count_if(~valid).alias("skipped"))
    return parsed.where(valid).drop("_n")


def count_skipped_tagged_values(lines: DataFrame, line_col: str = "line", tags: Sequence[str] = ("A", "B")) -> DataFrame:
    """One row: ``lines`` read, ``parsed`` and ``skipped``."""
    ok = tagged_value_is_valid(F.col(line_col), tags)
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, 1)).alias("parsed"),
        F.count(F.when(~ok, 1)).alias("skipped"),
    )


def values_of(tagged: DataFrame, tag: str) -> DataFrame:
    """The ``value`` column of the rows with ``tag``."""
    return tagged.where(F.col("tag") == tag).select("value")


def _typed(field: Column, rule: str) -> Column:
    if rule == "long":
        return parse_long(field)
    if rule == "date":
        return parse_iso_date(field)
    if rule == "string":
        return field
    raise ValueError(f"unknown field rule {rule!r}; use one of {FIELD_RULES}")


def parse_tagged_table(lines: DataFrame, tag: str, fields: Sequence[tuple[str, str]],
                       line_col: str = "line", sep: str = "\t") -> DataFrame:
    """Rows of table ``tag``: lines whose first field is ``tag`` with exactly 1 + len(fields) fields.

    Fields are split at ``sep`` only and kept byte for byte; ids are typed
    after trimming surrounding spaces, dates must be valid YYYY-MM-DD.
    """
    split = F.split(F.col(line_col), sep, -1)
    picked = lines.select(split.alias("_f")).where(
        (F.size("_f") == len(fields) + 1) & (F.get("_f", 0) == tag)
    )
    return picked.select(*[_typed(F.get("_f", i + 1), rule).alias(name) for i, (name, rule) in enumerate(fields)])


def parse_tagged_tables(lines: DataFrame, layouts: Mapping[str, Sequence[tuple[str, str]]],
                        line_col: str = "line", sep: str = "\t") -> dict[str, DataFrame]:
    """One DataFrame per tag of ``layouts``; lines with other tags or widths are skipped."""
    return {tag: parse_tagged_table(lines, tag, fields, line_col, sep) for tag, fields in layouts.items()}


def read_tagged_values(spark: SparkSession, paths: str | Sequence[str], tags: Sequence[str] = ("A", "B"),
                       counts: Observation | None = None) -> DataFrame:
    """``tag, value`` from tagged-value text file(s); ``counts`` as in ``parse_tagged_values``."""
    return parse_tagged_values(read_lines(spark, paths, column="line"), "line", tags, counts)


def read_tagged_tables(spark: SparkSession, paths: str | Sequence[str], layouts: Mapping[str, Sequence[tuple[str, str]]],
                       sep: str = "\t") -> dict[str, DataFrame]:
    """One DataFrame per tag from tagged-table text file(s)."""
    return parse_tagged_tables(read_lines(spark, paths, column="line"), layouts, "line", sep)

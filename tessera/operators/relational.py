"""Relational algebra on DataFrames: selection, projection, joins, grouping, sets, order.

The operators keep the semantics of the classic MapReduce formulations
(selection and projection de-duplicate, set operations are true sets) but
leave the physical plan to Catalyst: filters reach the scan, aggregations are
split into partial and final steps, and joins are planned by size.
"""

from __future__ import annotations

import decimal
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import cut_lineage

# Comparison operators accepted by ``select_where``.
COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

AGGREGATES = ("count", "min", "max", "avg", "sum")


def _field(df: DataFrame, name: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name == name:
            return f
    raise ValueError(f"unknown column {name!r}; columns are {df.columns}")


def comparison(df: DataFrame, column: str, op: str, value) -> Column:
    """Predicate ``column op value`` compared in the column's own type.

    A numeric literal against a text column compares the text read as a
    number (unparsable text is null).  Nulls never match.
    """
    if op not in COMPARISONS:
        raise ValueError(f"unknown operator {op!r}; use one of {sorted(COMPARISONS)}")
    field = _field(df, column)
    col = F.col(column)
    numeric_literal = isinstance(value, (int, float, decimal.Decimal)) and not isinstance(value, bool)
    if isinstance(field.dataType, T.StringType) and numeric_literal:
        target = "double" if isinstance(value, float) else "decimal(38,10)"
        col = col.try_cast(target)
    return COMPARISONS[op](col, F.lit(value))


def select_where(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Distinct rows of ``df`` where ``column op value`` holds."""
    return df.where(comparison(df, column, op, value)).distinct()


def project(df: DataFrame, columns: Sequence[str], keep_source: bool = False) -> DataFrame:
    """Chosen columns of every distinct row of ``df``, in the order given.

    Distinct source rows with equal projections give equal output rows, so
    the result is a bag; follow with ``distinct_rows`` for a set.  With
    ``keep_source`` the whole source row is kept beside it as a struct.
    """
    for c in columns:
        _field(df, c)
    rows = df.distinct()
    cols = [F.col(c) for c in columns]
    if keep_source:
        cols.append(F.struct(*[F.col(c) for c in df.columns]).alias("source"))
    return rows.select(*cols)


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def inner_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Every pair of rows with equal, non-null keys; all columns of both sides."""
    return left.join(right, left[left_on] == right[right_on], "inner")


def outer_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str, side: str) -> DataFrame:
    """``inner_join`` plus the unmatched rows of the ``side`` ('left' or 'right') input.

    Adaptive execution can split a hot key of the kept side, so the right join
    is a plain one.  Hot keys are expected on the right, as in orders of
    customers; the left join is therefore the inner join, which can be split on
    either side, plus an anti-join with the distinct right keys.  Unmatched rows
    carry nulls in the other side's columns.
    """
    s = side.strip().lower() if isinstance(side, str) else side
    if s not in ("left", "right"):
        raise ValueError(f"unknown join side {side!r}; use 'left' or 'right'")
    columns = left.columns + right.columns
    if len(set(columns)) != len(columns):
        raise ValueError("outer_join needs distinct column names on the two sides")
    if s == "right":
        return left.join(right, left[left_on] == right[right_on], "right").select(*columns)
    matched = inner_join(left, right, left_on, right_on).select(*columns)
    keys = right.select(F.col(right_on).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    lonely = left.join(keys, left[left_on] == keys["_k"], "left_anti")
    pad = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    return matched.unionByName(lonely.select(*[F.col(c) for c in left.columns], *pad))


def exact_average(value: Column, scale: int) -> Column:
    """The average of numbers with ``scale`` decimals, rounded once, half up, to two places."""
    total = F.sum((value * F.lit(10**scale)).cast("decimal(38,0)"))
    parts = (F.count(value) * F.lit(2 * 10**scale)).cast("decimal(38,0)")
    doubled = (F.abs(total) * 200 + parts / 2).cast("decimal(38,0)")
    hundredths = ((doubled - doubled % parts) / parts).cast("decimal(38,0)")
    return F.when(F.count(value) > 0, (F.signum(total).cast("int") * hundredths / 100).cast("decimal(38,2)"))


def group_aggregate(df: DataFrame, keys: Sequence[str] | str, value: str, func: str,
                    alias: str = "result") -> DataFrame:
    """Group ``df`` by ``keys`` and apply one of count, min, max, avg, sum to ``value``.

    count counts rows; min and max skip nulls; sum is exact for integers and
    decimals and avg is that exact sum over the non-null count, both rounded
    half up to two places.  Aggregates over no value are null.
    """
    if func not in AGGREGATES:
        raise ValueError(f"unknown aggregate {func!r}; use one of {list(AGGREGATES)}")
    keys = [keys] if isinstance(keys, str) else list(keys)
    for k in keys:
        _field(df, k)
    vtype = _field(df, value).dataType
    v = F.col(value)
    exact = isinstance(vtype, (T.DecimalType, T.IntegralType))
    if func == "count":
        agg = F.count(F.lit(1))
    elif func == "min":
        agg = F.min(v)
    elif func == "max":
        agg = F.max(v)
    elif func == "sum":
        whole = v.cast("decimal(38,0)") if isinstance(vtype, T.IntegralType) else v
        agg = F.round(F.sum(whole), 2).cast("decimal(38,2)") if exact else F.round(F.sum(v), 2)
    else:
        if exact:
            agg = exact_average(v, vtype.scale if isinstance(vtype, T.DecimalType) else 0)
        else:
            agg = F.round(F.sum(v) / F.count(v), 2)
    return df.groupBy(*keys).agg(agg.alias(alias))


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Distinct rows occurring in any of the frames (matched by column name)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def union_all(*frames: DataFrame) -> DataFrame:
    """All rows of all frames, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def intersection(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows occurring in both frames (set semantics, nulls equal).

    Each side is made distinct first, so a value repeated many times crosses
    the shuffle once per map task instead of once per occurrence.
    """
    return a.distinct().intersect(b.distinct())


def difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that do not occur in ``b`` (set semantics)."""
    return a.distinct().subtract(b.distinct())


def sort_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Global ascending sort (a range-partitioned sort in Spark)."""
    return df.orderBy(*keys)


def most_frequent(counts: DataFrame, limit: int | None = None, key: str = "word", value: str = "n") -> DataFrame:
    """Rows ordered by descending count, ties broken by key; optionally the first ``limit``."""
    ordered = counts.orderBy(F.col(value).desc(), F.col(key).asc())
    return ordered.limit(limit) if limit is not None else ordered


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows 1, 2, ... in ``order`` without a single-task window.

    The frame is sorted (range-partitioned), each row is tagged with its
    partition and position, and the sorted frame is checkpointed so both
    passes see the same partitions.  Per-partition sizes (one row per
    partition) give each partition its starting offset.
    """
    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sorted_df = cut_lineage(sorted_df)
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    ranked = sorted_df.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(rank_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
    return ranked.drop("_part", "_mid", "_first", "_offset")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank.

    Spark plans ``row_number() <= k`` with a partial group limit before the
    shuffle, so a hot group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))

"""Typing text columns cell by cell, and quarantining the rows that fail.

A rule maps a column of text to a typed column; a cell that does not fit
its rule becomes null and the rest of its row is unaffected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import parse_fraction, parse_iso_date, parse_long, parse_money

# Typing rules by name.
RULES = {
    "int": parse_long,
    "money": parse_money,
    "date": parse_iso_date,
    "fraction": parse_fraction,
}


def typed_column(name: str, rule: str) -> Column:
    if rule not in RULES:
        raise ValueError(f"unknown typing rule {rule!r}; use one of {sorted(RULES)}")
    return RULES[rule](F.col(name))


def clean_numeric(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """``df`` with each column of ``rules`` typed by its rule; other columns unchanged."""
    for c in rules:
        if c not in df.columns:
            raise ValueError(f"unknown column {c!r}")
    return df.select(*[typed_column(c, rules[c]).alias(c) if c in rules else F.col(c) for c in df.columns])


def failed_columns(rules: Mapping[str, str], order: Sequence[str] | None = None) -> Column:
    """Array of the names of columns whose raw value is not null but whose typed value is."""
    names = list(order) if order is not None else list(rules)
    flags = [F.when(F.col(c).isNotNull() & typed_column(c, rules[c]).isNull(), F.lit(c)) for c in names]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def split_clean_and_failed(df: DataFrame, rules: Mapping[str, str],
                           order: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(typed rows that failed nothing, raw rows with a failed array)``."""
    flagged = df.withColumn("failed", failed_columns(rules, order))
    clean = clean_numeric(flagged.where(F.size("failed") == 0).drop("failed"), rules)
    bad = flagged.where(F.size("failed") > 0)
    return clean, bad

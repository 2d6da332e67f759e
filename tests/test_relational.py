"""Selection, projection, joins, grouping and set algebra on small inline tables."""

from __future__ import annotations

import decimal
import os

import pytest

from tessera.operators import cleaning, relational
from tessera.plans.shop import shop_tables
from tessera.sources.tagged import count_skipped_tagged_values, parse_tagged_values, values_of
from tessera.sources.text_files import read_header_csv

THREES, FIVES = set(range(0, 40, 3)), set(range(0, 40, 5))
# Workshops and the jobs they ordered, made up for the test: workshop n ordered n jobs.
WORKSHOPS = {n: f"Customers\t{n}\tWorkshop {n} \tclerk {n}\tNorway" for n in range(4)}
JOBS = [f"Orders\t{100 * n + i}\t{n}\t2031-0{n + 1}-1{i}" for n in range(4) for i in range(n)]
STRAY = ["Orders\t990\t42\t2031-07-01", "Orders\t991\t3\t2031-04-31"]  # no such workshop; no such day
BROKEN = ["Customers\t 8 \tonly a name", "Painters\t1\ta\tb\tc", "orders\t992\t1\t2031-01-01", ""]


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def _set(df):
    return sorted(r[0] for r in df.collect())


def test_tagged_set_algebra(spark):
    lines = [f"A\t{v}" for v in THREES] + [f"B\t{v}" for v in FIVES]
    tagged = parse_tagged_values(_lines(spark, lines))
    a, b = values_of(tagged, "A"), values_of(tagged, "B")
    assert _set(relational.union_distinct(a, b)) == sorted(THREES | FIVES)
    assert _set(relational.intersection(a, b)) == sorted(THREES & FIVES)
    assert _set(relational.difference(a, b)) == sorted(THREES - FIVES)
    assert _set(relational.union_all(a, b)) == sorted([*THREES, *FIVES])


def test_set_semantics_with_repeats(spark):
    tagged = parse_tagged_values(_lines(spark, ["A 1", "A 1", "A 2", "A 2", "B 2", "B 3"]))
    a, b = values_of(tagged, "A"), values_of(tagged, "B")
    assert _set(relational.union_distinct(a, b)) == [1, 2, 3]
    assert _set(relational.intersection(a, b)) == [2]
    assert _set(relational.difference(a, b)) == [1]


def test_malformed_tagged_lines_are_skipped_and_counted(spark):
    # Malformed lines made up for the test (the last one is split by a no-break space).
    rows = ["  A   007", "a 1", "C 2", "B x7", "B 3.5", "A 1 2", "B", "B -4", "A 9223372036854775808", "B +8"]
    lines = _lines(spark, rows)
    got = sorted(tuple(r) for r in parse_tagged_values(lines).collect())
    assert got == [("A", 7), ("B", -4), ("B", 8)]
    counts = count_skipped_tagged_values(lines).first()
    assert (counts.lines, counts.parsed, counts.skipped) == (10, 3, 7)


def test_shop_parse_and_joins(spark):
    customers, orders = shop_tables(_lines(spark, [*JOBS, *STRAY, *BROKEN, *WORKSHOPS.values()]))
    assert _set(customers.select("company")) == [f"Workshop {n} " for n in range(4)]
    assert orders.count() == len(JOBS) + len(STRAY)
    assert [r.order_date for r in orders.where("order_id = 991").collect()] == [None]
    o = orders.withColumnRenamed("customer_id", "order_customer_id")
    inner = relational.inner_join(customers, o, "customer_id", "order_customer_id")
    assert inner.count() == len(JOBS) + 1
    left = relational.outer_join(customers, o, "customer_id", "order_customer_id", "LEFT")
    assert [r.customer_id for r in left.where("order_id IS NULL").collect()] == [0]
    right = relational.outer_join(customers, o, "customer_id", "order_customer_id", "right")
    assert [r.order_id for r in right.where("customer_id IS NULL").collect()] == [990]
    with pytest.raises(ValueError):
        relational.outer_join(customers, o, "customer_id", "order_customer_id", "full")


# A small order sheet made up for the test.
SHEET = "id,city,qty,price\n1,Oslo,2,$3.50\n2,Oslo,10,$1.25\n2,Oslo,10,$1.25\n3,New York,9,$4.00\n"


def _sheet(spark, scratch):
    path = os.path.join(scratch, "sheet.csv")
    with open(path, "w") as fh:
        fh.write(SHEET)
    raw = read_header_csv(spark, path)
    return cleaning.clean_numeric(raw, {"id": "int", "qty": "int", "price": "money"})


def test_selection_compares_in_the_column_type_and_deduplicates(spark, scratch):
    sheet = _sheet(spark, scratch)
    assert sorted(r.id for r in relational.select_where(sheet, "qty", ">", 2).collect()) == [2, 3]
    assert [r.id for r in relational.select_where(sheet, "city", "==", "New York").collect()] == [3]
    with pytest.raises(ValueError):
        relational.select_where(sheet, "qty", "~", 2)
    with pytest.raises(ValueError):
        relational.select_where(sheet, "nope", ">", 2)


def test_numeric_literal_against_text_column(spark):
    df = spark.createDataFrame([("10.5",), ("9.5",), ("x",), (None,)], "s string")
    assert sorted(r.s for r in relational.select_where(df, "s", ">", 9.6).collect()) == ["10.5"]


def test_projection_is_per_distinct_source_row(spark, scratch):
    sheet = _sheet(spark, scratch)
    assert sorted(r.city for r in relational.project(sheet, ["city"]).collect()) == ["New York", "Oslo", "Oslo"]


def test_group_aggregates(spark, scratch):
    sheet = _sheet(spark, scratch)
    d = decimal.Decimal

    def agg(func):
        return {r.city: r.result for r in relational.group_aggregate(sheet, "city", "price", func).collect()}

    assert agg("count") == {"Oslo": 3, "New York": 1}
    assert agg("min") == {"Oslo": d("1.2500"), "New York": d("4.0000")}
    assert agg("max") == {"Oslo": d("3.5000"), "New York": d("4.0000")}
    assert agg("avg") == {"Oslo": d("2.00"), "New York": d("4.00")}
    assert agg("sum") == {"Oslo": d("6.00"), "New York": d("4.00")}
    with pytest.raises(ValueError):
        agg("median")


def test_average_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(decimal.Decimal("0.0050"),), (decimal.Decimal("0.0050"),)], "v decimal(18,4)")
    df = df.selectExpr("'k' AS k", "v")
    assert relational.group_aggregate(df, "k", "v", "avg").first().result == decimal.Decimal("0.01")


def test_money_and_integer_typing(spark):
    # Dirty cells made up for the test.
    rows = [("$12.50", " 7 ", "2024-02-30"), ("€1,299.00", "7.5", "2024-12-31"), ("12.50", "n/a", "31.12.2024"),
            ("", "+3", None), ("$1.23456", "0042", "2024-1-5")]
    df = spark.createDataFrame(rows, "price string, qty string, d string")
    typed = cleaning.clean_numeric(df, {"price": "money", "qty": "int", "d": "date"}).collect()
    assert [r.price for r in typed] == [decimal.Decimal("12.5000"), None, decimal.Decimal("2.5000"), None, None]
    assert [r.qty for r in typed] == [7, None, None, 3, 42]
    assert [str(r.d) if r.d else None for r in typed] == [None, "2024-12-31", None, None, None]
    flagged = df.select(cleaning.failed_columns({"price": "money", "qty": "int", "d": "date"}).alias("f")).collect()
    assert [r.f for r in flagged] == [["d"], ["price", "qty"], ["qty", "d"], ["price"], ["price", "d"]]


def test_integer_aggregates_are_exact(spark):
    many = spark.range(20001).selectExpr("'many' AS g", "IF(id < 100, 1L, 0L) AS v")
    large = spark.createDataFrame([("large", 9 * 10**18), ("large", 9 * 10**18), ("minus", -1), ("minus", 0), ("none", None)], "g string, v long")
    rows = many.unionByName(large)
    average = {r.g: r.result for r in relational.group_aggregate(rows, "g", "v", "avg").collect()}
    total = {r.g: r.result for r in relational.group_aggregate(rows, "g", "v", "sum").collect()}
    d = decimal.Decimal
    assert average == {"many": d("0.00"), "large": d(9 * 10**18), "minus": d("-0.50"), "none": None}
    assert total == {"many": d(100), "large": d(18 * 10**18), "minus": d(-1), "none": None}


def test_cells_ending_in_a_line_break_are_not_numbers(spark):
    from tessera.functions.parse import parse_long, parse_money

    cells = spark.createDataFrame([("5\n", "$12.50\r"), ("5", "$12.50")], "n string, m string")
    assert [r[0] for r in cells.select(parse_long("n")).collect()] == [None, 5]
    assert [r[0] for r in cells.select(parse_money("m")).collect()] == [None, decimal.Decimal("12.5000")]

"""Readers and writers of the text formats: exact round trips."""

from __future__ import annotations

import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tessera.plans.corpus import read_count_lines
from tessera.sources.matrix import read_matrix, read_vector, write_matrix
from tessera.sources.tagged import parse_tagged_values
from tessera.sources.text_files import read_lines, write_delimited, write_lines


def test_lines_round_trip(spark, scratch):
    rows = ["first line", "", "  spaced\tout  ", "ünïcödé ✓"]
    path = os.path.join(scratch, "lines")
    write_lines(spark.createDataFrame([(r,) for r in rows], "text string"), path)
    assert sorted(r.text for r in read_lines(spark, path).collect()) == sorted(rows)


def test_word_tab_count_lines_round_trip(spark, scratch):
    counts = spark.createDataFrame([("The", 3), ('"quoted"', 1), ("a,b", 2), ("back\\slash", 5)], "word string, n bigint")
    path = os.path.join(scratch, "counts")
    write_delimited(counts, path)
    raw = sorted(r.value for r in spark.read.text(path).collect())
    assert raw == sorted(["The\t3", '"quoted"\t1', "a,b\t2", "back\\slash\t5"])
    assert sorted(tuple(r) for r in read_count_lines(spark, path, "word").collect()) == sorted(
        tuple(r) for r in counts.collect())


def test_matrix_and_vector_files(spark, scratch):
    cells = spark.createDataFrame([("A", 0, 1, 2.5), ("B", 3, 0, -1.0)], "tag string, i bigint, j bigint, v double")
    path = os.path.join(scratch, "m")
    write_matrix(cells, path)
    assert sorted(tuple(r) for r in read_matrix(spark, path, tagged=True).collect()) == sorted(
        tuple(r) for r in cells.collect())
    vpath = os.path.join(scratch, "v")
    with open(vpath, "w") as fh:
        fh.write("0;2\n3;-1.5\n")
    assert sorted(tuple(r) for r in read_vector(spark, vpath).collect()) == [(0, 2.0), (3, -1.5)]


def test_whitespace_tokens_reach_the_scan_only_as_needed(spark, small_dir):
    from tessera.plans import corpus

    plan = corpus.lemma_count(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<text:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_selection_predicate_is_pushed_to_the_scan(spark, small_dir):
    from tessera.session import read_table

    df = read_table(spark, small_dir, "flight_routes").where(F.col("src_airport") == "WAW").select("dst_airport")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(src_airport), EqualTo(src_airport,WAW)]" in plan


def test_tagged_files_and_header_csv(spark, scratch):
    from tessera.plans.shop import SHOP_LAYOUTS
    from tessera.sources.tagged import read_tagged_tables, read_tagged_values
    from tessera.sources.text_files import read_header_csv

    sets_path = os.path.join(scratch, "sets.txt")
    with open(sets_path, "w") as fh:
        fh.write("A 1\n\nB\t2\nC 3\nA  x\n")
    assert sorted(tuple(r) for r in read_tagged_values(spark, sets_path).collect()) == [("A", 1), ("B", 2)]
    shop_path = os.path.join(scratch, "shop.tsv")
    with open(shop_path, "w") as fh:
        fh.write("Customers\t1\tAcme \tAna\tPL\nOrders\t7\t1\t2024-01-31\nOrders\t8\n")
    tables = read_tagged_tables(spark, shop_path, SHOP_LAYOUTS)
    assert [tuple(r) for r in tables["Customers"].collect()] == [(1, "Acme ", "Ana", "PL")]
    assert [r.order_id for r in tables["Orders"].collect()] == [7]
    csv_path = os.path.join(scratch, "sheet.csv")
    with open(csv_path, "w") as fh:
        fh.write('id,city,qty\n1,"",\n2, Oslo ,3\n')
    rows = [tuple(r) for r in read_header_csv(spark, csv_path).orderBy("id").collect()]
    assert rows == [("1", "", None), ("2", " Oslo ", "3")]


def test_skipped_lines_are_counted_in_the_same_scan(spark):
    lines = spark.createDataFrame([("A 1",), ("",), ("B x",), ("b 2",), ("B\t-7",)], "line string")
    counts = Observation("lines of the test")
    assert sorted(map(tuple, parse_tagged_values(lines, counts=counts).collect())) == [("A", 1), ("B", -7)]
    assert counts.get == {"lines": 5, "skipped": 3}

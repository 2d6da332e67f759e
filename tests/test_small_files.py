"""Groups of rows kept in one small file each."""

from __future__ import annotations

import os

import pytest
from tessera.sources.matrix import read_every_stripe, read_stripe, read_striped, write_striped


def _files(path):
    return {os.path.relpath(root, path): files for root, _, files in os.walk(path) if files}


def test_a_stripe_is_one_file_and_nothing_else(spark, scratch):
    path = os.path.join(scratch, "stripes")
    rows = [(i, i / 2) for i in (0, 2, 3, 30_000, 30_001)]
    write_striped(spark.createDataFrame(rows, "i long, v double").repartition(3), path)
    assert _files(path) == {".": ["_SUCCESS"], **{f"stripe={s}": ["part-0.parquet"] for s in (0, 1, 10_000)}}
    expected = sorted((i, v, i // 3) for i, v in rows)
    assert sorted(map(tuple, read_every_stripe(spark, path).collect())) == expected
    assert sorted(map(tuple, read_striped(spark, path).collect())) == expected
    assert [r.i for r in read_stripe(spark, path, 1).collect()] == [3] and read_stripe(spark, path, 2).isEmpty()


def test_groups_longer_than_a_batch_stay_whole(spark, scratch):
    path = os.path.join(scratch, "wide")
    write_striped(spark.range(25_000).selectExpr("id AS i", "id / 2 AS v"), path, width=24_000)
    assert sorted(r.i for r in read_every_stripe(spark, path).collect()) == list(range(25_000))
    assert len(_files(path)) == 3

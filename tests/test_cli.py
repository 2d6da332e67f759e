"""The command line lists the jobs and runs one into a new folder."""

from __future__ import annotations

import os

from tessera import cli


def test_list_and_run(spark, small_dir, scratch, capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "lemma_count" in names and "route_reach_k" in names
    out = os.path.join(scratch, "sets")
    assert cli.main(["run", "tagged_set_union", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
    reach = os.path.join(scratch, "reach")
    assert cli.main(["reach", "4", small_dir, reach]) == 0
    assert spark.read.parquet(reach).columns == ["airport"]

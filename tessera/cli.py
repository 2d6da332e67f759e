"""Command line: run a job over a folder of tables and write its result.

    python -m tessera.cli run JOB DATA_DIR OUT [--format parquet|csv]
    python -m tessera.cli reach MODE DATA_DIR OUT [--k K]
    python -m tessera.cli list

Reachability modes: 1 and 3 search from the Toronto airports within k
transfers, 2 from the Polish airports within k transfers, 4 from the Polish
airports to the fixpoint.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import corpus, links, matrices, points, routes, sets, sheet, shop, streams

MODULES = (corpus, links, matrices, points, routes, sets, sheet, shop, streams)


def jobs() -> dict[str, object]:
    """Every job of the plan modules by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def _write(df: DataFrame, out: str, fmt: str) -> None:
    writer = df.write
    if fmt == "csv":
        writer.option("header", True).csv(out)
    else:
        writer.parquet(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    reach = sub.add_parser("reach", help="airport reachability by mode")
    reach.add_argument("mode", type=int, choices=(1, 2, 3, 4))
    reach.add_argument("data_dir")
    reach.add_argument("out")
    reach.add_argument("--k", type=int, default=2)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = SparkSession.builder.appName("tessera").getOrCreate()
    if args.command == "run":
        table = jobs()
        if args.job not in table:
            parser.error(f"unknown job {args.job!r}")
        _write(table[args.job](spark, args.data_dir), args.out, args.format)
    else:
        _write(routes.route_reach_mode(spark, args.data_dir, args.mode, args.k).select("airport"), args.out, "parquet")
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one wardflow query or job from the command line.

    python -m wardflow list
    python -m wardflow window_scores /data/monitoring --out /warehouse/window_scores
    python -m wardflow batch_scoring /data/monitoring

A query's result is written as Parquet to ``--out`` (or counted when no ``--out`` is given);
jobs write their own tables under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from wardflow import session
from wardflow.plans import jobs, queries
from wardflow.streaming import jobs as streams


def runnable() -> dict:
    """Every ``(spark, base_dir)`` function of the query, job and streaming-job modules."""
    found = {}
    for module in (queries, jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardflow", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="query or job name, or 'list'")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write a query's result here as Parquet")
    args = parser.parse_args(argv)
    available = runnable()
    if args.name == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.name not in available or not args.base_dir:
        parser.error(f"unknown name {args.name!r} or missing base_dir; try 'list'")
    spark = session.configure(SparkSession.builder.appName(f"wardflow-{args.name}").getOrCreate())
    result = available[args.name](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(result.count())


if __name__ == "__main__":
    main()

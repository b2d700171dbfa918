"""Command line: run a job over a folder of tables.

    python -m podium list
    python -m podium run best_athlete_per_sport /data/tables --show 20
    python -m podium run user_report /data/tables --output /data/reports/users

``run`` builds the job's DataFrame and either shows its first rows or, with
``--write``, writes it as Parquet to a new folder. Jobs that write their own
report take ``--output`` as their report folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from typing import Callable

from podium.plans import judge_jobs, medal_jobs


def jobs() -> dict[str, Callable]:
    """Every public job of the medal and judge job modules, by name."""
    found = {}
    for module in (medal_jobs, judge_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m podium")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="report folder for jobs that write one")
    run.add_argument("--write", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see `python -m podium list`")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"podium-{args.job}").getOrCreate()
    fn = available[args.job]
    kwargs = {"output": args.output} if args.output and "output" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

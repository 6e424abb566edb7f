"""Command line: list the jobs or run one and write its result.

    python -m tallyflow list
    python -m tallyflow run tumbling_window_sum --data /data/tables --out /data/out/totals
"""

from __future__ import annotations

import argparse
import inspect

from tallyflow.plans import queries
from tallyflow.session import build_session


def _jobs() -> dict[str, object]:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == queries.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output folder for the result")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m tallyflow list'")
    spark = build_session(args.master)
    jobs[args.job](spark, args.data).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()

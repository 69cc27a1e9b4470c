"""Command line: list the batch jobs, or run one and store its result as parquet.

    python -m tidemark list
    python -m tidemark run monitor_url_status --tables /data/shop --out /data/out/status

Under ``spark-submit``, submit a two-line driver script that calls
``tidemark.__main__.main([...])``; the master and settings then come from the submit
command, and the package goes to the executors with ``--py-files``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidemark.plans import access_logs, logins, metrics, orders, topics

MODULES = (access_logs, metrics, logins, orders, topics)


def batch_jobs() -> dict:
    """Public plan functions whose first two parameters are the session and table folder."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job and write its result as parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="folder for the result")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m tidemark list'")
    from tidemark.session import build_session
    spark = build_session(f"tidemark-{args.job}", master=args.master)
    jobs[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

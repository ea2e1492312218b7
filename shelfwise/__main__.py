"""Command line: list the jobs, or run one and write its result.

    python -m shelfwise list
    python -m shelfwise run <job> <data_dir> <out_path> [--format parquet|json|csv]
    python -m shelfwise explain <job> <data_dir>

Every function of ``(spark, data_dir)`` in the plan and streaming modules is
a job. The result is written atomically to ``out_path``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shelfwise.plans import catalog, changes, export, learned, quality, reviews
from shelfwise.streaming import jobs as streams

MODULES = (quality, catalog, reviews, export, changes, learned, streams)


def available_jobs() -> dict:
    """Every job function, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and len(required) == 2 \
                    and not name.startswith("run_") and name not in ("title_tokens", "tune_tree_depth"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    """Run the command line."""
    parser = argparse.ArgumentParser(prog="python -m shelfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out_path")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    explain = sub.add_parser("explain", help="print a job's formatted physical plan")
    explain.add_argument("job")
    explain.add_argument("data_dir")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name}\t{summary}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from shelfwise.session import build_session
    from shelfwise.sources.sinks import write_table
    from shelfwise.sources.text_files import write_csv

    spark = build_session(f"shelfwise-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.command == "explain":
        result.explain("formatted")
        return 0
    if args.format == "csv":
        write_csv(result, args.out_path)
    else:
        write_table(result, args.out_path, fmt=args.format)
    print(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run one named job over a table folder and save its result.

    python -m riskdesk list
    python -m riskdesk <job> <table folder> <output path> [--format parquet|csv]
                                                          [--master local[8]]
                                                          [--state <folder>]

The result is written with overwrite; jobs that keep tables of their own
(ingestion, valuation, model runs, streams) also write those under
``spark.checkpoint.dir``. The loan refresh and the streams keep their progress in the
``--state`` folder; started again with the same one, they only process what is new.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from riskdesk.plans.catalog import JOBS
from riskdesk.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskdesk")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--state", help="folder in which a refresh or stream keeps its progress")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in JOBS:
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.data_dir or not args.output:
        parser.error("give a known job, a table folder and an output path")
    job = JOBS[args.job]
    if args.state and "state_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no state")
    spark = build_session(f"riskdesk-{args.job}", master=args.master)
    result = job(spark, args.data_dir, **({"state_dir": args.state} if args.state else {}))
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

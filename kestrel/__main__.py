"""Run one job over a folder of tables from the command line.

    python -m kestrel --list
    python -m kestrel top_tracks_by_streams /data/tables
    python -m kestrel customer_order_summary /data/tables --output /data/out/summary
    python -m kestrel stream_amount_by_customer /data/tables --run nightly
    python -m kestrel stream_amount_by_customer --run live --every 30 \\
        --kafka kafka.bootstrap.servers=broker:9092 --kafka subscribe=orders

With ``--output`` the result is written as Parquet (overwriting); without it
the first rows are shown.  Stream jobs take a run name to resume by, and Kafka
options to follow a live topic instead of replaying the topic table.  Under ``spark-submit``, pass this file's path as
the application and the same arguments after it.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from kestrel.plans import orders, people, streams, tracks, udfs
from kestrel.plans.streams import StreamRun

# Functions of (spark, tables_dir) that are building blocks rather than jobs.
HELPERS = {"load_catalog", "load_messages", "load_commits", "load_people", "records", "order_stream",
           "table_glob", "leaderboard", "run_job", "track_catalog_load"}


def jobs() -> dict:
    """Every job function of the plan modules, by name."""
    found = {}
    for module in (tracks, people, orders, streams, udfs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def stream_run(args: argparse.Namespace) -> StreamRun | None:
    """How to run a stream job, where any of its options is given."""
    if not (args.run or args.kafka or args.every):
        return None
    kafka = dict(option.split("=", 1) for option in args.kafka)
    if kafka:
        kafka.setdefault("startingOffsets", "earliest")
    trigger = {"processingTime": f"{args.every} seconds"} if args.every else None
    return StreamRun(name=args.run, kafka=kafka or None, trigger=trigger)


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="kestrel", description="Run a kestrel job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--run", help="stream jobs: a name under which a later run resumes this one")
    parser.add_argument("--kafka", action="append", default=[], metavar="OPTION=VALUE",
                        help="stream jobs: an option of Spark's Kafka source; repeat for more")
    parser.add_argument("--every", type=int, metavar="SECONDS",
                        help="stream jobs: keep running, with a batch this often, instead of stopping when caught up")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()[0]
            print(f"{name:40s} {doc}")
        return
    if args.job not in available or not (args.tables_dir or args.kafka):
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    run = stream_run(args)
    if run and "run" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} is not a stream job; it takes no --run, --kafka or --every")
    spark = SparkSession.builder.appName(f"kestrel-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir, **({"run": run} if run else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: list the named jobs, or run one over a folder of stored tables.

    python -m syncwright list
    python -m syncwright run validate_replicas /data/users --show 20
    python -m syncwright run ingest_raw_events /data/users --output /data/out/events

On a cluster, submit this module with ``spark-submit``; the session it builds
picks up the cluster's settings (master, ``spark.checkpoint.dir``, ...).
"""

from __future__ import annotations

import argparse
import sys

from syncwright.jobs import JOBS
from syncwright.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="syncwright", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding the stored tables (<name>.parquet)")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None, help="Spark master (default: the submitting environment's, else local[*])")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(args.master or (None if _has_master() else "local[*]"))
    result = JOBS[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    return 0


def _has_master() -> bool:
    from pyspark import SparkConf

    return SparkConf().contains("spark.master")


if __name__ == "__main__":
    sys.exit(main())

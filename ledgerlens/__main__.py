"""Run one job over a folder of Parquet tables and write its result.

    spark-submit --py-files ledgerlens.zip ledgerlens/__main__.py daily_trading_report /data/trading /out/report
    python -m ledgerlens daily_trading_report /data/trading /out/report
    python -m ledgerlens --list

The session comes from the environment (spark-submit settings, or a local
master when run directly); the result is written as Parquet, replacing the
output folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlens import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("source", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to, as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.source and args.output):
        parser.error("job, source and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"ledgerlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source)
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

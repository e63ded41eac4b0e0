"""Run one job from the command line and write its result as Parquet.

    python -m loadline <job> <data_dir> <output_dir>
    python -m loadline --list

``data_dir`` holds the usage tables as ``<table>.parquet``. The session must
name a shared folder in ``spark.checkpoint.dir`` (for example in
``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loadline.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loadline", description="Prepare daily usage series on Spark.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the usage tables")
    parser.add_argument("output_dir", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, job in sorted(JOBS.items()):
            summary = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:32s} {summary}")
        return 0
    if not (args.job and args.data_dir and args.output_dir):
        parser.error("job, data_dir and output_dir are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"loadline-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())

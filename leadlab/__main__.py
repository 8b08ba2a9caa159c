"""Run one job and write its result: ``python -m leadlab JOB DATA_DIR OUT_DIR``.

DATA_DIR holds the source tables as ``<name>.parquet``; the result goes to
OUT_DIR, which must not exist yet, as Parquet (or CSV with ``--format csv``,
written so that every cell survives). Use ``--list`` to see the job names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from leadlab.jobs import all_jobs
from leadlab.sources.csv import csv_sink


def main(argv: list[str] | None = None) -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="leadlab", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="print the job names and stop")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if not args.data_dir or not args.out_dir:
        parser.error("DATA_DIR and OUT_DIR are required")
    active = SparkSession.getActiveSession()
    spark = active or SparkSession.builder.appName(f"leadlab-{args.job}").getOrCreate()
    try:
        result = jobs[args.job](spark, args.data_dir)
        if args.format == "csv":
            csv_sink(result, args.out_dir)
        else:
            result.write.parquet(args.out_dir)
    finally:
        if active is None:
            spark.stop()


if __name__ == "__main__":
    main()

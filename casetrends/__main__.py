"""Run one report job from the command line and write its result.

    spark-submit --py-files casetrends.zip casetrends/__main__.py daily_increase /data/reports /data/out/di
    python -m casetrends --local 8 top_confirmed /data/reports /tmp/top --format csv

Under spark-submit the session comes from the cluster's settings; ``--local``
starts a local session with the library's recommended settings instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from casetrends.plans import jobs
from casetrends.session import local_session
from casetrends.sources.csv import write_csv
from casetrends.sources.sinks import write_parquet, write_table


def job_names() -> list[str]:
    out = []
    for name, f in vars(jobs).items():
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not name.startswith("_"):
            if list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]:
                out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="casetrends", description="Run a report job and write its result.")
    p.add_argument("job", metavar="JOB", choices=job_names(), help="job to run: " + ", ".join(job_names()))
    p.add_argument("data_dir", help="folder holding <table>.parquet for each input table")
    p.add_argument("out", help="folder to write the result to (replaced)")
    p.add_argument("--format", choices=("parquet", "csv", "both"), default="parquet")
    p.add_argument("--local", metavar="CORES", help="start a local session with this many cores")
    args = p.parse_args(argv)

    spark = local_session(args.local) if args.local else SparkSession.builder.appName("casetrends").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.format == "parquet":
        write_parquet(result, args.out)
    elif args.format == "csv":
        write_csv(result, args.out)
    else:
        write_table(result, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

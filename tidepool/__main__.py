"""Run one job from the command line.

    python -m tidepool hourly_order_totals /data/tables --output /data/out/hourly
    python -m tidepool --list

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (replacing what is there).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tidepool import jobs


# Helpers of the jobs module that return a stream rather than a result.
STREAM_HELPERS = {"order_stream"}


def job_names() -> list[str]:
    """Public functions of ``tidepool.jobs`` callable as ``(spark, folder)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name in STREAM_HELPERS:
            continue
        params = list(inspect.signature(fn).parameters.values())
        takes_folder = [p.name for p in params[:2]] == ["spark", "folder"]
        if takes_folder and all(p.default is not inspect.Parameter.empty for p in params[2:]):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidepool", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.folder:
        parser.error("a job and a folder are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"tidepool-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

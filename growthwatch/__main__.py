"""Run one job from the command line.

    python -m growthwatch monthly_trend /data/growth              # show the result
    python -m growthwatch monthly_trend /data/growth --out /out/x  # write it as Parquet
    python -m growthwatch refresh_warehouse /data/growth --store /data/warehouse  # keep its tables there
    python -m growthwatch --list                                   # list the jobs
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="growthwatch", description="Run a growthwatch job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--store", help="folder where a job that keeps tables finds and leaves them")
    parser.add_argument("--run-id", help="name of this run; give that of a stopped run to finish it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    kept = {k: v for k, v in (("out", args.store), ("run_id", args.run_id)) if v}
    if not kept.keys() <= inspect.signature(getattr(jobs, args.job)).parameters.keys():
        parser.error(f"{args.job} doesn't take --store or --run-id")
    spark = (SparkSession.builder.appName(f"growthwatch-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = getattr(jobs, args.job)(spark, args.folder, **kept)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

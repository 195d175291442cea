"""Run a stationlens job from the command line.

    python -m stationlens list
    python -m stationlens run dry_streaks --root /data/weather
    python -m stationlens run monthly_climate --root /data/weather --out /data/out/monthly_climate

`run` prints the first rows, or writes the whole result as Parquet to `--out`.
Jobs that store tables keep them in the folder `--store`, where a rerun replaces
them:

    python -m stationlens run acquire_observations --root /data/weather --store /data/landing
    python -m stationlens run clean_landed_files --root /data/landing --store /data/curated

The session comes from `SparkSession.builder.getOrCreate()`, so master,
memory and `spark.checkpoint.dir` come from spark-defaults or
PYSPARK_SUBMIT_ARGS as usual.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from stationlens import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stationlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--root", required=True, help="folder holding the input tables as <name>.parquet")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    run.add_argument("--store", help="folder for the tables of a job that stores some")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    job = getattr(jobs, args.job)
    stores = "out" in inspect.signature(job).parameters
    if args.store and not stores:
        parser.error(f"{args.job} stores no tables")

    from pyspark.sql import SparkSession

    logging.basicConfig()
    logging.getLogger("stationlens").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"stationlens-{args.job}").getOrCreate()
    result = job(spark, args.root, args.store) if stores else job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

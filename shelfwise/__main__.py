"""Run one job from the command line and save its result.

    spark-submit -m shelfwise JOB DATA_FOLDER OUTPUT_FOLDER [--format parquet|csv|json] [--as-of DAY]
        [--export-folder FOLDER] [--safety-days N] [--threshold-days N] ...
    python -m shelfwise restock_recommendations /data/supply-chain /out/recs

JOB is the name of a job in ``shelfwise.plans`` (restock, insights, feeds,
integrity, orders, streams). The result is written to OUTPUT_FOLDER by the executors.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shelfwise.plans import feeds, insights, integrity, orders, restock, streams

MODULES = (restock, insights, feeds, integrity, orders, streams)
POLICY = ("velocity_days", "safety_days", "threshold_days", "replenish_days")


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and job.__module__ == module.__name__:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--as-of", help="business day, yyyy-mm-dd (jobs that take one)")
    parser.add_argument("--export-folder", dest="out_dir", help="where jobs that export files or audit tables put them")
    for name in POLICY:
        parser.add_argument(f"--{name.replace('_', '-')}", type=int, help="restock policy (restock jobs)")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    options = {name: value for name in ("as_of", "out_dir", *POLICY) if (value := getattr(args, name)) is not None}
    taken = inspect.signature(job).parameters
    for name in options:
        if name not in taken and not (name in POLICY and "policy" in taken):
            raise SystemExit(f"{args.job} does not take {name}")
    spark = SparkSession.builder.appName(f"shelfwise-{args.job}").getOrCreate()
    result = job(spark, args.data_folder, **options)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output_folder)


if __name__ == "__main__":
    main()

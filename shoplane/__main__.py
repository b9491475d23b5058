"""Run one job and write its result.

    python -m shoplane <group>.<job> <data_dir> <output> [--format parquet|csv|json] [--mode overwrite]
    python -m shoplane shop.customer_activity /data/shop /out/customer_activity

The session comes from ``SparkSession.builder.getOrCreate()``, so the master
and settings come from ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``.

``<group>`` is a module of :mod:`shoplane.plans` (feed, shop, attrs, layout,
numbering, materialize, recipes, synthetic) or of :mod:`shoplane.streaming`
prefixed with ``streaming.`` (for example ``streaming.feed.stream_event_ingest``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module_name, _, job = name.rpartition(".")
    if not module_name:
        raise SystemExit("give the job as <group>.<job>, for example shop.customer_activity")
    package = "shoplane" if module_name.startswith("streaming.") else "shoplane.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    fn = getattr(module, job, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"no job {job} in {module.__name__}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplane", description="Run one shoplane job and write its result.")
    parser.add_argument("job", help="<group>.<job>, for example feed.event_type_summary")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "errorifexists"])
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"shoplane {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    writer = result.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)


if __name__ == "__main__":
    main()

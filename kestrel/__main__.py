"""Run one job and write its result as Parquet.

    python -m kestrel washer.sensor_profile /data/tables /data/out/sensor_profile
    spark-submit --py-files kestrel.zip kestrel/__main__.py washer.sensor_profile IN OUT

The session comes from the launcher (``spark-submit`` settings win); without
one, a local session on all cores is started.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark import SparkConf
from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kestrel", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under kestrel.plans, e.g. washer.sensor_profile")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    module = importlib.import_module(f"kestrel.plans.{module_name}")
    job = getattr(module, func_name)

    builder = SparkSession.builder.appName(f"kestrel {args.job}")
    if not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]")
    spark = builder.getOrCreate()
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()

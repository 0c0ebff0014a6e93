"""Run one job and write its result as Parquet.

    python -m haulpath JOB INPUT_DIR OUTPUT_PATH [--cores N]

INPUT_DIR holds the input tables as `<name>.parquet`; OUTPUT_PATH must not
exist yet.  On a cluster, submit the same module with spark-submit; the
session then comes from the cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from haulpath.plans import freight_jobs, shipment_jobs


def find_job(name: str):
    for module in (shipment_jobs, freight_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="haulpath")
    parser.add_argument("job")
    parser.add_argument("input_dir")
    parser.add_argument("output_path")
    parser.add_argument("--cores", type=int, default=0, help="run locally on this many cores")
    args = parser.parse_args()
    if args.cores:
        from haulpath.session import local_session

        spark = local_session(args.cores)
    else:
        spark = SparkSession.builder.getOrCreate()
    find_job(args.job)(spark, args.input_dir).write.mode("errorifexists").parquet(args.output_path)


if __name__ == "__main__":
    main()

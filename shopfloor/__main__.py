"""Run one job from the command line.

    python -m shopfloor loyalty.customer_spend_job /data/raw --show 20
    python -m shopfloor delivery.runner_speed_job /data/raw --output /data/out/runner_speed

A job is named ``<module>.<function>`` from ``shopfloor.plans`` or
``shopfloor.streaming`` (for example ``nodes.node_stays_job`` or
``balances.balance_stream_job``).  Its result is shown, or written as
Parquet to ``--output`` (replacing what is there).  Under ``spark-submit``
the session's master and settings come from the submit command.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module_name, _, function = job.rpartition(".")
    for package in ("shopfloor.plans", "shopfloor.streaming"):
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if function.endswith("_job") and hasattr(module, function):
            return getattr(module, function)
    raise SystemExit(f"unknown job {job!r}; expected <module>.<name>_job")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopfloor", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. loyalty.customer_spend_job")
    parser.add_argument("base_dir", help="folder holding the raw <table>.parquet files")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    run = resolve(args.job)
    spark = SparkSession.builder.appName(f"shopfloor {args.job}").getOrCreate()
    result = run(spark, args.base_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

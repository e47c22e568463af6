"""Run one job from the command line: ``python -m shelfline <job> <folder of raw tables>``.

The job's result is printed (the first rows by default).  Jobs that write store
their tables under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shelfline.config import AS_OF_SETTING
from shelfline.plans import builds, checks, incremental, queries, snapshots
from shelfline.streaming import jobs as streams

MODULES = (queries, checks, builds, snapshots, incremental, streams)


def jobs() -> dict:
    """Every public job, by name: functions of (spark, folder) in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_spark_and_folder = [p.name for p in params[:2]] == ["spark", "root"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_spark_and_folder and rest_optional:
                found[name] = fn
    return found


def main() -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m shelfline", description=__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--as-of", metavar="YYYY-MM-DD", help="run date; the default is that of RunConfig")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"shelfline-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set(AS_OF_SETTING, args.as_of)
    available[args.job](spark, args.folder).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

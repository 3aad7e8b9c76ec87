"""Run one batch job and write its result as Parquet.

    python -m rillet <job> <tables_dir> <out_path> [--master local[8]] [--partitions 200]

``<job>`` is a job function of :mod:`rillet.plans.retail`, :mod:`rillet.plans.published`,
:mod:`rillet.plans.market` or :mod:`rillet.plans.text` that takes ``(spark, tables_dir)``. The output folder must
not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from rillet.plans import market, published, retail, text
from rillet.session import build_session

MODULES = (retail, published, market, text)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if (inspect.isfunction(fn) and fn.__module__ == module.__name__
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
                and not name.startswith("_")):
            return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rillet", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("out_path")
    parser.add_argument("--master", default=None)
    parser.add_argument("--partitions", type=int, default=None)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    existing = SparkSession.getActiveSession()
    spark = build_session(app_name=f"rillet-{args.job}", master=args.master,
                          shuffle_partitions=args.partitions)
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_path)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job and write its result as Parquet.

    spark-submit --py-files roadflow.zip roadflow/__main__.py plans.reports.batch_latest_speeds <tables_dir> <out_dir>
    python -m roadflow plans.steps.hourly_section_speeds <tables_dir> <out_dir>

The job is named by its module path under `roadflow` and must take
(spark, tables_dir). The session comes from spark-submit when there is
one; otherwise a local session is built.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from roadflow.session import build_session, prepare_session


def resolve(job: str):
    module_name, _, func = job.rpartition(".")
    return getattr(importlib.import_module(f"roadflow.{module_name}"), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path of the job, e.g. plans.reports.batch_latest_speeds")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_dir", help="where to write the result (Parquet, overwritten)")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    prepare_session(spark)
    resolve(args.job)(spark, args.tables_dir).write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()

"""The command-line runner writes a job's result as Parquet."""

import os

from roadflow.__main__ import main, resolve
from roadflow.plans.reports import batch_latest_speeds


def test_resolve_finds_jobs_by_module_path():
    assert resolve("plans.reports.batch_latest_speeds") is batch_latest_speeds


def test_main_writes_the_result(spark, sf_small, scratch):
    out = os.path.join(scratch, "latest")
    main(["plans.reports.batch_latest_speeds", sf_small, out])
    written = spark.read.parquet(out)
    assert written.columns == ["plate", "arrived_at", "entry_gate", "exit_gate", "speed_kmh"]
    assert written.count() == batch_latest_speeds(spark, sf_small).count()

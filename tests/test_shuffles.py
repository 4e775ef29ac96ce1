"""Reads are shuffled once, by what later steps group by; all rows are made up for the test."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadflow.operators import ordering
from roadflow.plans import clusters, explore, traffic, windows
from roadflow.schemas import PLATE_READS

START = datetime(2021, 3, 1, 8)


@pytest.fixture
def tables(spark, scratch):
    rows = [(i, i % 7, 1 + i % 3, 1.0, START + timedelta(minutes=3 * i), "I", START + timedelta(minutes=3 * i)) for i in range(60)]
    spark.createDataFrame(rows, PLATE_READS).write.parquet(f"{scratch}/plate_reads.parquet")
    spark.createDataFrame([(1, 2, 5.0, "A1"), (2, 3, 4.0, "A1")], "entry_gate int, exit_gate int, length_km double, road string").write.parquet(
        f"{scratch}/road_sections.parquet")
    return scratch


def shuffles_of_reads(df):
    """Steps of the plan that send rows with a plate to other tasks."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning(" in line and "plate#" in line.split("hashpartitioning(")[1] for line in plan.splitlines())


def test_large_tables_are_dealt_to_more_tasks(spark, tables, monkeypatch):
    monkeypatch.setattr(ordering, "BYTES_PER_TASK", 50)
    reads = spark.read.parquet(f"{tables}/plate_reads.parquet")
    assert ordering.dealt_by(reads.select("plate"), ["plate"], reads).rdd.getNumPartitions() > 20


def test_traffic_cube_shuffles_no_plates_to_count_vehicles(spark, tables):
    assert shuffles_of_reads(traffic.traffic_cube(spark, tables)) == 1


def test_windowed_passages_shuffle_reads_once(spark, tables):
    assert shuffles_of_reads(windows.windowed_passages(spark, tables)) == 1


def test_profile_counts_each_column_on_its_own(spark, tables):
    profile = explore.export_plate_profile(spark, tables)
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert [(r[0], *r[2:]) for r in profile.collect()][:3] == [("read_id", 60, 60, 60), ("plate", 60, 60, 7), ("gate", 60, 60, 3)]


def test_vehicle_features_of_large_tables_shuffle_reads_once(spark, tables, monkeypatch):
    monkeypatch.setattr(ordering, "BYTES_PER_TASK", 50)
    # A second, small shuffle brings the sections of a plate together.
    assert shuffles_of_reads(clusters.table_features(spark, tables, F.col("ts").isNotNull())) == 2


def test_section_presence_shuffles_reads_once(spark, tables):
    assert shuffles_of_reads(windows.section_presence_batch(spark, tables)) == 1


def test_passage_updates_shuffle_reads_once(spark, tables):
    assert shuffles_of_reads(windows.passage_updates(spark, tables)) == 1

"""Merges into Parquet tables: batch by batch equals all at once, and re-applying is harmless."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from roadflow.operators.merge import PassageTable, last_record_per_key, merge_reads_batch, read_table_with_day
from roadflow.operators.records import good_passages
from roadflow.sources.tables import read_passage_messages, read_plate_reads


def test_passage_table_hourly_batches_equal_one_merge(spark, sf_small, scratch):
    records = good_passages(read_passage_messages(spark, sf_small)).filter(
        F.col("plate").isNotNull() & F.col("entry_gate").isNotNull() & F.col("exit_gate").isNotNull()
        & F.col("departed_at").isNotNull()
    )
    start = records.agg(F.min("msg_time")).first()[0]
    # Three hours of records in hourly batches keep the test quick.
    hours = [start.replace(minute=0, second=0) + timedelta(hours=h) for h in range(4)]
    batches = [
        (f"{a:%Y%m%d%H}", records.filter((F.col("msg_time") >= a) & (F.col("msg_time") < b)))
        for a, b in zip(hours, hours[1:])
    ]
    table = PassageTable(spark, os.path.join(scratch, "passages"))
    table.apply_all(batches[:2])
    table.apply_all(batches)  # restart: the first two batches are skipped
    table.apply(*batches[1])  # re-applying a batch changes nothing
    got = sorted(tuple(r) for r in table.table().collect())
    everything = records.filter((F.col("msg_time") >= hours[0]) & (F.col("msg_time") < hours[-1]))
    want = sorted(tuple(r) for r in last_record_per_key(everything).drop("_order").collect())
    assert got == want and len(got) > 0
    assert sorted(table.applied()) == [b for b, _ in batches]


def test_merge_reads_is_idempotent(spark, sf_small, scratch):
    reads = read_plate_reads(spark, sf_small)
    path = os.path.join(scratch, "reads")
    merge_reads_batch(spark, path, reads)
    merge_reads_batch(spark, path, reads)
    table = read_table_with_day(spark, path)
    assert table.count() == reads.select("read_id").distinct().count()
    assert table.groupBy("read_id").count().filter("count > 1").count() == 0

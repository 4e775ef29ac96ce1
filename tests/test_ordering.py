"""The bucketed order operators agree with plain window functions."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadflow.operators.ordering import global_positions, with_previous, with_running


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    base = datetime(2021, 3, 1)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 60)  # key 0 is a hot key
        rows.append((i, key, base + timedelta(seconds=rnd.randint(0, 4000)), rnd.randint(0, 5)))
    return rows


def test_with_previous_matches_lag(spark):
    df = spark.createDataFrame(_rows(), "id long, k long, ts timestamp, v int")
    got = with_previous(df, ["k"], ["ts", "id"], ["id", "v"], out="p", bucket_seconds=7)
    got = {r["id"]: (r["p"]["id"] if r["p"] else None) for r in got.collect()}
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = {r["id"]: r["p"] for r in df.select("id", F.lag("id").over(w).alias("p")).collect()}
    assert got == want


def test_with_running_matches_window(spark):
    df = spark.createDataFrame(_rows(seed=5), "id long, k long, ts timestamp, v int")
    got = with_running(df, ["k"], ["ts", "id"], {"s": ("sum", "v"), "lo": ("min", "v"), "hi": ("max", "id")},
                       bucket_seconds=11)
    got = {r["id"]: (r["s"], r["lo"], r["hi"]) for r in got.collect()}
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = {
        r["id"]: (r["s"], r["lo"], r["hi"])
        for r in df.select("id", F.sum("v").over(w).alias("s"), F.min("v").over(w).alias("lo"),
                           F.max("id").over(w).alias("hi")).collect()
    }
    assert got == want


def test_global_positions_are_consecutive_in_order(spark):
    df = spark.createDataFrame(_rows(seed=9), "id long, k long, ts timestamp, v int").repartition(7)
    got = global_positions(df, [F.asc("ts"), F.asc("id")]).collect()
    ordered = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in ordered] == list(range(1, len(got) + 1))
    keys = [(r["ts"], r["id"]) for r in ordered]
    assert keys == sorted(keys)


def test_default_plan_orders_mostly_unreadable_plates(spark):
    rnd = random.Random(4)
    rows = [(i, 0 if rnd.random() < 0.8 else rnd.randint(1, 5), datetime(2021, 3, 1) + timedelta(seconds=rnd.randint(0, 200_000)))
            for i in range(2000)]
    got = with_previous(spark.createDataFrame(rows, "read_id long, plate long, ts timestamp"), ["plate"], ["ts", "read_id"], ["read_id"])
    want, last = {}, {}
    for read_id, plate, _ in sorted(rows, key=lambda r: (r[2], r[0])):
        want[read_id], last[plate] = last.get(plate), read_id
    assert {r["read_id"]: r["prev"] and r["prev"]["read_id"] for r in got.collect()} == want


def test_bucketed_passage_updates_match_plain(spark, sf_small):
    from roadflow.operators.matching import match_sections
    from roadflow.operators.windows import passage_updates
    from roadflow.sources.tables import read_plate_reads, read_road_sections

    matched = match_sections(read_plate_reads(spark, sf_small).dropDuplicates(["read_id"]),
                             read_road_sections(spark, sf_small))
    plain = sorted(tuple(r) for r in passage_updates(matched, bucket_seconds=None).collect())
    bucketed = sorted(tuple(r) for r in passage_updates(matched, bucket_seconds=30).collect())
    assert plain == bucketed

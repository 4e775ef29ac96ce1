"""Day reports that replace single days, and the topic that exports are replayed into; all rows are made up for the test."""

import os

from roadflow.plans import daily
from roadflow.streaming import topic_log

SECTIONS = [(1, 2, 10.0)]


def lines_of(spark, day, rows):
    text = ["plate;gate;lane;timestamp;country", *rows]
    return spark.createDataFrame([(f"x/{day}.03.2021.csv", i, line) for i, line in enumerate(text, 1)], "file_name string, line_no long, line string")


def drive(plate, day, minutes=10):
    return [f"{plate};1;1.0;2021-03-0{day} 8:00:00;I", f"{plate};2;1.0;2021-03-0{day} 8:{minutes}:00;I"]


def test_a_second_run_replaces_only_its_days(spark, scratch):
    sections = spark.createDataFrame(SECTIONS, "entry_gate int, exit_gate int, length_km double")
    first = lines_of(spark, 1, drive(5, 1) + drive(6, 1)).union(lines_of(spark, 2, drive(5, 2))).union(lines_of(spark, 3, drive(5, 3)))
    rows = daily.update_day_reports(first, sections, scratch)
    assert sorted((r["file_day"].day, r["traversals"], r["vehicles"], round(r["mean_speed_kmh"], 6)) for r in rows.collect()) == [(1, 2, 2, 60.0), (2, 1, 1, 60.0), (3, 1, 1, 60.0)]
    untouched = {f: os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, files in os.walk(scratch) for f in files if "file_day=2021-03-01" in folder}
    second = lines_of(spark, 2, drive(5, 2, 20) + ["junk"]).union(lines_of(spark, 3, []))
    rows = daily.update_day_reports(second, sections, scratch)
    assert sorted((r["file_day"].day, r["traversals"], round(r["mean_speed_kmh"], 6)) for r in rows.collect()) == [(1, 2, 60.0), (2, 1, 30.0)]
    assert untouched == {f: os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, files in os.walk(scratch) for f in files if "file_day=2021-03-01" in folder}
    assert {(r["line"], r["reason"]) for r in spark.read.parquet(f"{scratch}/quarantine").where("line_no > 1").collect()} == {("junk", "field_count")}


def test_exports_are_published_in_time_order(spark, scratch):
    rows = ["5;1;1.0;2021-03-01 8:00:09;I", "6;2;;2021-03-01 08:00:00; D ", "7;2;2.0;2021-03-01 9:00:00;A,B", "8;2;2.0;2021-03-02 9:00:00;I"]
    sent = daily.replay(lines_of(spark, 1, rows), "2030-01-01 00:00:00", f"{scratch}/topic", f"{scratch}/bad")
    assert {(r["line_no"], r["value"]) for r in sent.collect()} == {(2, "5,1,1.0,2030-01-01 00:00:09,I"), (3, "6,2,,2030-01-01 00:00:00, D ")}
    published = topic_log.read(spark, f"{scratch}/topic").orderBy("msg_offset", "kafka_partition").collect()
    assert [r["value"][0] for r in published] == ["6", "5"]
    assert {(r["line_no"], r["reason"]) for r in spark.read.parquet(f"{scratch}/bad").collect()} == {(1, "header"), (4, "comma"), (5, "other_day")}


def test_readers_resume_at_an_offset(spark, scratch):
    path = f"{scratch}/topic"

    def records(first, n):
        return spark.range(first, first + n).selectExpr("timestamp_seconds(id) AS msg_time", "'k' AS msg_key", "CAST(id AS STRING) AS value").repartition(4)

    def values(offsets=None):
        rows = topic_log.read(spark, path, offsets).orderBy("msg_offset", "kafka_partition").collect()
        assert len({(r["kafka_partition"], r["msg_offset"]) for r in rows}) == len(rows)
        return [int(r["value"]) for r in rows]

    topic_log.publish(records(0, 10), ["msg_time"], path, batch=0, partitions=3)
    topic_log.publish(records(10, 7), ["msg_time"], path, batch=1, partitions=3)
    assert values() == list(range(17))
    topic_log.publish(records(10, 7), ["msg_time"], path, batch=1, partitions=3)
    assert values() == list(range(17))
    assert values({0: 4, 1: 4, 2: 4}) == list(range(12, 17)) and values({0: 99}) == [i for i in range(17) if i % 3]
    stream = topic_log.follow(spark, path, {0: 4, 1: 4, 2: 4}).writeStream.format("memory").queryName("resumed").trigger(availableNow=True).start()
    stream.awaitTermination()
    assert sorted(int(r["value"]) for r in spark.table("resumed").collect()) == list(range(12, 17))

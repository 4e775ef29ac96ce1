"""Structured Streaming jobs against their batch final states.

Streams read Parquet files of topic records; each test writes files, drains
them with an available-now trigger and compares what the sink saw with the
batch computation over the same records.
"""

import os
from datetime import datetime, timedelta

from roadflow.operators.matching import match_sections
from roadflow.operators.windows import windowed_passages
from roadflow.schemas import TOPIC_RECORDS
from roadflow.streaming import jobs, sinks
from roadflow.streaming.sources import read_plate_read_files, read_record_files
from sample import READ_SCHEMA, read_rows

BASE = datetime(2021, 3, 1, 8, 0, 0)


def detection_records(rows, start_offset=0):
    out = []
    for i, (read_id, plate, gate, lane, ts, country, received) in enumerate(rows):
        value = f"{plate},{gate},{lane},{ts:%Y-%m-%d %H:%M:%S},{country}"
        out.append((0, start_offset + i, received, None, value))
    return out


def land(df, folder, name):
    """Write one Parquet file into `folder` atomically: stage it, then move it in."""
    stage = os.path.join(folder + "-staging", name)
    df.coalesce(1).write.parquet(stage)
    os.makedirs(folder, exist_ok=True)
    part = [f for f in os.listdir(stage) if f.startswith("part-") and f.endswith(".parquet")][0]
    target = os.path.join(folder, name + ".parquet")
    os.rename(os.path.join(stage, part), target)
    # File streams take new files in modification-time order; make it explicit.
    stamp = 1_600_000_000 + len(os.listdir(folder))
    os.utime(target, (stamp, stamp))


def write_records(spark, folder, name, rows):
    land(spark.createDataFrame(rows, TOPIC_RECORDS), folder, name)


def drain(query):
    query.awaitTermination()


def test_passage_stream_matches_batch_after_restart(spark, sample_sections, scratch):
    rows = read_rows()
    source = os.path.join(scratch, "source")
    seen = []

    def collect(batch, batch_id):
        seen.extend(batch.collect())

    def run():
        stream = jobs.passage_stream(read_record_files(spark, source), sample_sections)
        drain(sinks.start(stream, collect, os.path.join(scratch, "ckpt"), available_now=True))

    write_records(spark, source, "part-0", detection_records(rows[:8]))
    run()
    write_records(spark, source, "part-1", detection_records(rows[8:], start_offset=8))
    run()  # restarts from the checkpoint and sees only the new file

    final = {}
    for r in seen:
        final[(r["window_start"], r["plate"], r["entry_gate"], r["exit_gate"])] = (
            r["departed_at"], r["arrived_at"], r["sightings"])
    batch_reads = spark.createDataFrame(rows, READ_SCHEMA)
    expected = {
        (r["window_start"], r["plate"], r["entry_gate"], r["exit_gate"]): (r["departed_at"], r["arrived_at"], r["sightings"])
        for r in windowed_passages(match_sections(batch_reads, sample_sections)).collect()
    }
    assert final == expected
    assert len(expected) == 24


def passage_record(plate, entry, exit_, km, dep, arr, n):
    return f"{plate},{entry},{exit_},{km},{dep:%Y-%m-%d %H:%M:%S},{arr:%Y-%m-%d %H:%M:%S},{n}"


def test_speeding_alerts_are_written_once(spark, scratch):
    source = os.path.join(scratch, "source")
    t0 = BASE
    fast = passage_record(3, 10, 11, 10.0, t0, t0 + timedelta(seconds=200), 2)  # 180 km/h
    slow = passage_record(4, 10, 11, 10.0, t0, t0 + timedelta(seconds=600), 2)  # 60 km/h
    write_records(spark, source, "part-0", [(0, 0, t0, "k", fast), (0, 1, t0, "k", slow), (0, 2, t0, "k", fast)])
    table = os.path.join(scratch, "alerts")
    for run in range(2):  # a second run with a fresh checkpoint replays everything
        drain(jobs.run_speeding_alerts(read_record_files(spark, source), table, os.path.join(scratch, f"ckpt{run}"),
                                       available_now=True))
    alerts = spark.read.parquet(table).collect()
    assert len(alerts) == 1
    assert alerts[0]["plate"] == 3 and abs(alerts[0]["speed_kmh"] - 180.0) < 1e-9


def test_section_flow_stream_chains_two_aggregations(spark, scratch):
    source = os.path.join(scratch, "source")
    t0 = BASE
    recs = [
        passage_record(1, 10, 11, 5.0, t0, t0 + timedelta(seconds=100), 2),
        passage_record(2, 10, 11, 5.0, t0, t0 + timedelta(seconds=120), 2),
        passage_record(2, 10, 11, 5.0, t0, t0 + timedelta(seconds=120), 2),  # copy
        passage_record(2, 10, 11, 5.0, t0, t0 + timedelta(seconds=400), 2),
        passage_record(5, 11, 12, 5.0, t0 + timedelta(hours=2), t0 + timedelta(hours=2, seconds=60), 2),
    ]
    for i, value in enumerate(recs):
        write_records(spark, source, f"part-{i}", [(0, i, t0 + timedelta(seconds=i), "k", value)])
    out = []
    stream = jobs.section_flow_stream(read_record_files(spark, source, max_files_per_trigger=1))
    drain(sinks.start(stream, lambda b, i: out.extend(b.collect()), os.path.join(scratch, "ckpt"),
                      output_mode="append", available_now=True))
    got = sorted((r["window_start"], r["entry_gate"], r["exit_gate"], r["traversals"], r["plates"]) for r in out)
    # The last record moves the watermark past the first window, which is then final.
    assert got == [(t0, 10, 11, 3, 2)]


def test_dedup_read_stream_drops_copies_and_very_late_reads(spark, scratch):
    source = os.path.join(scratch, "source")
    t0 = BASE
    first = [(1, 5, 10, 1.0, t0, "I", t0), (1, 5, 10, 1.0, t0, "I", t0), (2, 6, 10, 1.0, t0 + timedelta(hours=1), "I", t0)]
    on_time = [(4, 8, 10, 1.0, t0 + timedelta(hours=1), "I", t0 + timedelta(hours=1))]
    late = [(3, 7, 10, 1.0, t0 - timedelta(hours=1), "I", t0 + timedelta(hours=1)), (1, 5, 10, 1.0, t0, "I", t0)]
    # Spark drops late rows with the watermark of the batch before last, so
    # the late read lands two batches after the one that moved the watermark.
    land(spark.createDataFrame(first, READ_SCHEMA), source, "part-0")
    land(spark.createDataFrame(on_time, READ_SCHEMA), source, "part-1")
    land(spark.createDataFrame(late, READ_SCHEMA), source, "part-2")
    out = []
    stream = jobs.dedup_read_stream(read_plate_read_files(spark, source, max_files_per_trigger=1))
    drain(sinks.start(stream, lambda b, i: out.extend(b.collect()), os.path.join(scratch, "ckpt"),
                      output_mode="append", available_now=True))
    assert sorted(r["read_id"] for r in out) == [1, 2, 4]


def test_batch_folder_writer_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "table")
    writer = sinks.batch_folder_writer(path, partition_by=["day"])
    df = spark.createDataFrame([(1, "2021-03-01"), (2, "2021-03-02")], "id int, day string")
    writer(df, 7)
    writer(df, 7)  # the same batch again, as after a failure
    writer(df.limit(1), 8)
    assert spark.read.parquet(path).count() == 3


def test_pipeline_publishes_speeds_and_presence(spark, sample_sections, scratch):
    source = os.path.join(scratch, "source")
    rows = read_rows()
    write_records(spark, source, "part-0", detection_records(rows))
    root = os.path.join(scratch, "pipeline")
    queries = jobs.run_pipeline(spark, read_record_files(spark, source), sample_sections, root, available_now=True)
    for q in queries:
        q.awaitTermination()
    speeds = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(root, "topics", "speeds"))
    latest = {}
    for r in speeds.collect():
        fields = r["value"].split(",")
        latest[int(fields[0])] = (int(fields[2]), int(fields[3]), fields[5])
    assert latest == {71: (303, 304, "720.0"), 72: (304, 305, "360.0"), 73: (402, 403, "600.0")}
    presence = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(root, "topics", "presence"))
    # All reads came in one batch, so a traversal counts -1 and a lone sighting +1.
    net = {tuple(map(int, r["value"].split(",")[:3])) for r in presence.collect()}
    assert net == {(301, 302, 0), (302, 303, -2), (303, 304, -2), (304, 305, 0), (305, 306, 1),
                   (401, 402, -1), (402, 403, -1), (403, 404, 1)}


def test_ingest_table_matches_batch_and_quarantines(spark, scratch):
    source = os.path.join(scratch, "source")
    t0 = BASE
    # Records made up for the test, two of them deliberately undecodable.
    recs = [(0, 0, t0, None, "5,947,1.0,2021-03-01 08:00:00,I"),
            (0, 1, t0, None, "5,947,1.0,2021-03-01 08:00:00,I"),  # redelivered
            (0, 2, t0, None, "6,9x7,1.0,2021-03-01 08:00:00,I"),  # letters in the gate
            (0, 3, t0, None, None),
            (0, 4, t0 - timedelta(minutes=5), None, "5,947,1.0,2021-03-01 08:00:00,I"),  # the same, sent earlier
            (0, 5, t0, None, "7,947,1.0,2021-02-20 08:00:00,I")]  # more than a week late
    write_records(spark, source, "part-0", recs[:1] + recs[2:])
    write_records(spark, source, "part-1", recs[1:2])
    table, quarantine = os.path.join(scratch, "table"), os.path.join(scratch, "quarantine")
    for q in jobs.run_ingest(read_record_files(spark, source), table, quarantine, os.path.join(scratch, "ckpt"),
                             available_now=True):
        q.awaitTermination()
    got = sorted((r["plate"], r["gate"], r["day"], r["first_msg_time"]) for r in spark.read.parquet(table).collect())
    assert got == [(5, 947, datetime(2021, 3, 1).date(), t0 - timedelta(minutes=5)), (7, 947, datetime(2021, 2, 20).date(), t0)]
    assert sorted(r["msg_offset"] for r in spark.read.parquet(quarantine).collect()) == [2, 3]


def test_gate_count_stream_counts_distinct_plates(spark, scratch):
    source = os.path.join(scratch, "source")
    t0 = BASE
    first = [(1, 5, 10, 1.0, t0, "I", t0), (2, 5, 10, 1.0, t0 + timedelta(seconds=30), "I", t0),
             (3, 6, 10, 1.0, t0 + timedelta(seconds=60), "I", t0), (3, 6, 10, 1.0, t0 + timedelta(seconds=60), "I", t0)]
    later = [(4, 7, 10, 1.0, t0 + timedelta(hours=1), "I", t0 + timedelta(hours=1))]
    land(spark.createDataFrame(first, READ_SCHEMA), source, "part-0")
    land(spark.createDataFrame(later, READ_SCHEMA), source, "part-1")
    out = []
    stream = jobs.gate_count_stream(read_plate_read_files(spark, source, max_files_per_trigger=1))
    drain(sinks.start(stream, lambda b, i: out.extend(b.collect()), os.path.join(scratch, "ckpt"),
                      output_mode="append", available_now=True))
    assert [(r["window_start"], r["gate"], r["reads"], r["plates"]) for r in out] == [(t0, 10, 3, 2)]


def test_run_dedup_reads_restarts_without_duplicates(spark, scratch):
    source, table, ckpt = (os.path.join(scratch, n) for n in ("source", "table", "ckpt"))
    t0 = BASE
    first = [(1, 5, 10, 1.0, t0, "I", t0), (2, 6, 10, 1.0, t0 + timedelta(seconds=5), "I", t0)]
    again = [(2, 6, 10, 1.0, t0 + timedelta(seconds=5), "I", t0), (3, 7, 10, 1.0, t0 + timedelta(seconds=9), "I", t0)]
    land(spark.createDataFrame(first, READ_SCHEMA), source, "part-0")
    drain(jobs.run_dedup_reads(read_plate_read_files(spark, source), table, ckpt, available_now=True))
    land(spark.createDataFrame(again, READ_SCHEMA), source, "part-1")
    drain(jobs.run_dedup_reads(read_plate_read_files(spark, source), table, ckpt, available_now=True))
    rows = spark.read.parquet(table).collect()
    assert sorted(r["read_id"] for r in rows) == [1, 2, 3]
    assert {str(r["day"]) for r in rows} == {"2021-03-01"}


def test_pipeline_starts_before_any_passage_is_written(spark, sample_sections, scratch):
    source = os.path.join(scratch, "source")
    write_records(spark, source, "part-0", detection_records(read_rows()[:2]))
    root = os.path.join(scratch, "pipeline")
    queries = jobs.run_pipeline(spark, read_record_files(spark, source), sample_sections, root)
    try:
        queries[0].processAllAvailable()
        for q in queries:
            assert q.isActive and q.exception() is None
    finally:
        for q in queries:
            q.stop()


def test_preview_prints_tables_and_streams(spark, scratch, capsys):
    from roadflow.operators.records import decode_detections

    source = os.path.join(scratch, "source")
    write_records(spark, source, "part-0", detection_records(read_rows()[:3]))
    assert sinks.preview(decode_detections(spark.read.parquet(source)), rows=3) is None
    q = sinks.preview(decode_detections(read_record_files(spark, source)), rows=3,
                      checkpoint=os.path.join(scratch, "ckpt"))
    q.processAllAvailable()
    q.stop()
    printed = capsys.readouterr().out
    assert "plate" in printed and "-- batch 0" in printed

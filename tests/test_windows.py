"""Sliding windows, presence and record layouts on small hand-built inputs."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from roadflow.functions.speed import rounded_speed_kmh
from roadflow.operators import windows as W
from roadflow.operators.matching import match_sections
from sample import READ_SCHEMA, write_tables


def _reads(spark, rows, base=datetime(2021, 3, 1, 0, 0, 0)):
    return spark.createDataFrame(
        [(i + 1, plate, gate, 1.0, base + timedelta(seconds=s), "I", base) for i, (plate, gate, s) in enumerate(rows)],
        READ_SCHEMA,
    )


def test_window_phase_decides_pairing(spark, sample_sections):
    # 00:00 and 00:15 share the window [00:00, 00:20).
    paired = _reads(spark, [(1, 401, 0), (1, 402, 15 * 60)])
    # 00:09 and 00:24 share no 20-minute window starting on a 10-minute mark.
    apart = _reads(spark, [(2, 401, 9 * 60), (2, 402, 24 * 60)])
    for reads, expected in ((paired, 1), (apart, 0)):
        passages = W.windowed_passages(match_sections(reads, sample_sections))
        pairs = passages.filter((F.col("entry_gate") == 401) & (F.col("sightings") == 2)).count()
        assert pairs == expected


def test_sample_windows_and_presence(spark, sample_reads, sample_sections):
    matched = match_sections(sample_reads, sample_sections)
    passages = W.windowed_passages(matched)
    assert passages.count() == 24
    starts = {r[0] for r in passages.select("window_start").distinct().collect()}
    assert starts == {datetime(2022, 5, 2, 23, 50), datetime(2022, 5, 3, 0, 0)}
    presence = W.presence_from_updates(W.passage_updates(matched))
    by_window = {}
    for r in presence.collect():
        by_window.setdefault(r["window_start"], {})[(r["entry_gate"], r["exit_gate"])] = r["net_presence"]
    # A vehicle counts where it was seen at one end only.
    expected = {(301, 302): 1, (302, 303): 0, (303, 304): 0, (304, 305): 1, (305, 306): 1,
                (401, 402): 0, (402, 403): 0, (403, 404): 1}
    assert by_window[datetime(2022, 5, 3, 0, 0)] == expected
    assert by_window[datetime(2022, 5, 2, 23, 50)] == expected


def test_last_update_equals_windowed_passage(spark, sample_reads, sample_sections):
    matched = match_sections(sample_reads, sample_sections)
    updates = W.passage_updates(matched)
    key = ["window_start", "plate", "entry_gate", "exit_gate"]
    last = updates.groupBy(*key).agg(F.max_by(F.struct("departed_at", "arrived_at", "sightings"), "sightings").alias("u"))
    got = sorted((r["window_start"], r["plate"], r["entry_gate"], r["exit_gate"], *r["u"]) for r in last.collect())
    want = sorted(
        (r["window_start"], r["plate"], r["entry_gate"], r["exit_gate"], r["departed_at"], r["arrived_at"], r["sightings"])
        for r in W.windowed_passages(matched).collect()
    )
    assert got == want


def test_rounded_speed_halves_to_even(spark):
    # 0.25 km in 6 s is 150 km/h exactly; 0.125 km in 4 s is 112.5 -> 112; 0.1375 km in 4 s is 123.75 -> 124.
    df = spark.createDataFrame([(0.25, 6), (0.125, 4), (0.1375, 4), (1.0, 0)], "length_km double, travel_s long")
    got = [r[0] for r in df.select(rounded_speed_kmh("length_km", "travel_s")).collect()]
    assert got == [150.0, 112.0, 124.0, None]


def test_section_occupancy_counts_vehicles_between_gates(spark, sample_sections, scratch):
    from roadflow.plans.steps import section_occupancy

    # Vehicle 1 on 401->402 from 00:00:30 to 00:05:00, vehicle 2 from 00:02:00 to 00:03:00.
    reads = _reads(spark, [(1, 401, 30), (1, 402, 300), (2, 401, 120), (2, 402, 180), (0, 401, 10), (0, 402, 20)])
    folder = write_tables(scratch, reads, sample_sections)
    got = sorted((r["minute"], r["vehicles"]) for r in section_occupancy(spark, folder).collect())
    t = datetime(2021, 3, 1)
    assert got == [(t + timedelta(minutes=1), 1), (t + timedelta(minutes=2), 2), (t + timedelta(minutes=3), 1),
                   (t + timedelta(minutes=5), 0)]


def test_section_occupancy_skips_minutes_without_change(spark, sample_sections, scratch):
    from roadflow.plans.steps import section_occupancy

    # Vehicle 1 enters and leaves within one minute, while vehicle 2 stays from 00:01 to 00:04.
    reads = _reads(spark, [(1, 401, 130), (1, 402, 150), (2, 401, 60), (2, 402, 240)])
    got = sorted((r["minute"], r["vehicles"]) for r in section_occupancy(spark, write_tables(scratch, reads, sample_sections)).collect())
    t = datetime(2021, 3, 1)
    assert got == [(t + timedelta(minutes=1), 1), (t + timedelta(minutes=4), 0)]

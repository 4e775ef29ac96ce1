"""Streams of traversals and trips, cut into micro-batches in different ways; all reads are made up for the test."""

import random
from datetime import datetime, timedelta

import pytest

from roadflow.schemas import PLATE_READS
from roadflow.streaming import jobs, trips
from roadflow.streaming.sources import read_plate_read_files
from test_streaming import land

START = datetime(2021, 3, 1, 8)
SECTIONS = [(1, 2, 25.7), (2, 3, 4.0), (2, 3, 5.0)]
CLOSING = (-1, -1, 0, 1.0, datetime(2100, 1, 1), "I", START)


def read(read_id, plate, gate, minutes, arrival=None):
    """A read `minutes` after the start, received at once or `arrival` minutes after the start."""
    return (read_id, plate, gate, 1.0, None if minutes is None else START + timedelta(minutes=minutes), "I",
            START + timedelta(minutes=arrival if arrival is not None else minutes or 0))


def play(spark, rows, folder, cuts, run):
    """Land the rows in the order of arrival, cut at the given places, with a run of the job after each part."""
    rows = sorted(rows, key=lambda r: r[6])
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        part = rows[a:b] + [CLOSING] * (b == len(rows))
        land(spark.createDataFrame(part, PLATE_READS), folder, f"part-{i}")
        for query in run(read_plate_read_files(spark, folder)):
            query.awaitTermination()


@pytest.mark.parametrize("cuts", [[], [4], [1, 2, 5, 7]])
def test_slow_drives_are_traversals_however_the_stream_is_cut(spark, scratch, cuts):
    rows = [read(1, 7, 1, 0), read(2, 7, 2, 40), read(2, 7, 2, 40, 41), read(3, 7, 3, 44), read(4, 8, 1, 45), read(5, 8, 1, 50), read(6, 8, 2, 55),
            read(7, 8, 3, 176), read(8, 0, 1, 176), read(9, 0, 2, 177), read(10, 9, None, 177), read(11, 9, 2, None, 177)]
    sections = spark.createDataFrame(SECTIONS, "entry_gate int, exit_gate int, length_km double")
    play(spark, rows, f"{scratch}/in", cuts, lambda reads: [jobs.run_traversals(reads, sections, f"{scratch}/out", f"{scratch}/state", True)])
    got = sorted(tuple(r)[:2] + (r["length_km"], r["travel_s"]) for r in spark.read.parquet(f"{scratch}/out").select(
        "entry_read_id", "exit_read_id", "length_km", "travel_s").collect())
    assert got == [(1, 2, 25.7, 2400), (2, 3, 4.0, 240), (2, 3, 5.0, 240), (5, 6, 25.7, 300)]


def test_only_reads_of_the_last_hours_are_kept_for_the_next_run(spark, scratch):
    rows = [read(i, 7, 1 + i % 2, 60 * i) for i in range(20)]
    sections = spark.createDataFrame(SECTIONS, "entry_gate int, exit_gate int, length_km double")
    kept = []
    for n in (10, 20):
        land(spark.createDataFrame(rows[n - 10:n], PLATE_READS), f"{scratch}/in", f"part-{n}")
        jobs.run_traversals(read_plate_read_files(spark, f"{scratch}/in"), sections, f"{scratch}/out", f"{scratch}/state", True).awaitTermination()
        kept.append(sorted(r[0] for r in spark.read.parquet(f"{scratch}/state/open/{len(kept)}").select("read_id").collect()))
    assert kept == [[7, 8, 9], [17, 18, 19]]
    assert spark.read.parquet(f"{scratch}/out").count() == 9


def split_into_trips(rows):
    found, reads = set(), {}
    for read_id, plate, gate, _, ts, *_ in rows:
        if plate and ts:
            reads.setdefault(plate, set()).add((ts, read_id, gate))
    for plate, seen in reads.items():
        trip = []
        for one in [*sorted(seen), None]:
            if trip and (one is None or one[0] - trip[-1][0] > timedelta(minutes=30)):
                found.add((plate, trip[0][0], trip[-1][0], trip[0][2], trip[-1][2], len(trip)))
                trip = []
            trip.append(one)
    return found


@pytest.mark.parametrize("cuts", [[], [20, 60, 61, 90]])
def test_late_reads_correct_the_trips_that_were_published_without_them(spark, scratch, cuts):
    rnd = random.Random(6)
    rows = [read(i, rnd.choice([0, 5, 6, 7]), rnd.randint(1, 9), i * 6 + rnd.randint(0, 3), i * 6 + rnd.choice([3, 3, 3, 200])) for i in range(110)]
    rows += [read(200, 5, 1, None, 50), rows[3], (*rows[8][:6], START + timedelta(minutes=600)), read(201, 9, 1, 0), read(202, 9, 2, 30), read(203, 9, 3, 61)]
    play(spark, rows, f"{scratch}/in", cuts, lambda reads: trips.run_trips(reads, scratch, True))
    assert {tuple(r) for r in trips.current_trips(spark, scratch).collect()} == split_into_trips(rows)
    timely, late = ([r[0] for r in spark.read.schema(PLATE_READS).parquet(f"{scratch}/{name}").select("read_id").collect()] for name in ("timely", "late"))
    assert bool(late) == bool(cuts)
    assert sorted(timely + late) == sorted({r[0] for r in rows if r[1] and r[4]} | {-1})

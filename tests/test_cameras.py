"""Ways through the network, missed reads and impossible moves on a small road network made up for the test."""

import datetime

import pytest

from roadflow.operators.ways import distances, inner_gates
from roadflow.plans.cameras import missed_reads, too_fast
from roadflow.plans.trips import trip_paths

START = datetime.datetime(2021, 3, 1, 8)


@pytest.fixture(scope="module")
def sections(spark):
    """A fork at 1 that rejoins at 4, a detour over 9, a loop back from 5 to 1, and a road of its own."""
    rows = [(1, 3, 5.0), (1, 2, 9.0), (3, 4, 5.0), (2, 4, 1.0), (4, 5, 10.0), (4, 9, 1.0), (9, 5, 2.0), (5, 1, None), (4, 5, 12.0), (20, 21, 7.0), (None, 3, 1.0)]
    return spark.createDataFrame(rows, "entry_gate int, exit_gate int, length_km double")


def reads(spark, rows):
    """Rows of (read_id, plate, gate, minutes)."""
    return spark.createDataFrame([(i, p, g, None if m is None else START + datetime.timedelta(minutes=m)) for i, p, g, m in rows],
                                 "read_id long, plate long, gate int, ts timestamp")


def test_ways_have_fewest_sections_then_smallest_gates(sections):
    ways = {(r["from_gate"], r["to_gate"]): r["via"] for r in inner_gates(sections).collect()}
    assert ways[1, 4] == [2] and ways[1, 5] == [2, 4] and ways[1, 9] == [2, 4] and ways[4, 1] == [5]
    assert (1, 2) not in ways and (20, 21) not in ways and (1, 1) not in ways and (1, 20) not in ways


def test_distances_go_both_ways(sections):
    km = {(r["from_gate"], r["to_gate"]): (r["distance_km"], r["network"]) for r in distances(sections).collect()}
    # The section from 5 to 1 has no length, so it counts 0 km; 9 lies 2 km from 5.
    assert km[1, 9] == km[9, 1] == (2.0, 1) and km[3, 2] == (6.0, 1) and km[21, 20] == (7.0, 20) and km[4, 4] == (0.0, 1)
    assert (1, 20) not in km


def test_a_trip_misses_each_unseen_gate_once(spark, sections):
    rows = [(1, 7, 1, 0), (2, 7, None, 1), (3, 7, 5, 20), (4, 7, 1, 25), (5, 7, 4, 40), (6, 8, 1, 0), (7, 8, 1, 5), (8, 8, 77, 8), (9, 0, 1, 0), (10, 0, 5, 1), (11, 9, 1, None)]
    got = {tuple(r) for r in missed_reads(trip_paths(reads(spark, rows)), sections).collect()}
    day = START.date()
    assert got == {(1, day, 2, 0, 0.0), (5, day, 1, 0, 0.0), (4, day, 1, 0, 0.0), (2, day, 0, 1, 1.0), (77, day, 1, 0, 0.0)}


def test_moves_faster_than_a_car(spark, sections):
    rows = [(1, 7, 3, 0), (2, 7, 77, 1), (3, 7, 20, 1), (4, 7, 2, 1), (5, 7, 3, 1), (6, 8, 3, 0), (7, 8, 2, 10), (8, 8, None, 10), (9, 8, 21, 10)]
    got = [tuple(r) for r in too_fast(reads(spark, rows), sections).orderBy("read_id").collect()]
    assert got == [(4, 1, 7, 3, 2, 60, 6.0, 360.0), (5, 4, 7, 2, 3, 0, 6.0, None)]

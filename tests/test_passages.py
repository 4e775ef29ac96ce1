"""Passages, traversals and the per-plate reports on the three-vehicle sample."""

from datetime import datetime, timedelta

import pytest
from roadflow.operators.matching import attach_length, match_sections
from roadflow.operators.sections import load_sections
from sample import  READ_SCHEMA


def test_match_gives_one_row_per_section_end(sample_reads, sample_sections):
    assert match_sections(sample_reads, sample_sections).count() == 20


def _reads(spark, rows):
    base = datetime(2021, 3, 1, 8, 0, 0)
    return spark.createDataFrame(
        [(i + 1, plate, gate, 1.0, None if s is None else base + timedelta(seconds=s), "I", base)
         for i, (plate, gate, s) in enumerate(rows)],
        READ_SCHEMA,
    )


def test_fork_adds_no_rows_to_attach_length(spark, sample_sections):
    fork = sample_sections.unionByName(spark.createDataFrame([(301, 99, 3.0, "north")], sample_sections.schema))
    recs = spark.createDataFrame([(301, 302, 1), (301, 99, 2), (5, 6, 3)], "entry_gate int, exit_gate int, id int")
    out = {r["id"]: r["section_length_km"] for r in attach_length(recs, fork).collect()}
    assert out == {1: 5.0, 2: 3.0, 3: None}


def test_load_sections_flags(spark):
    rows = [(1, 2, 5.0, "r"), (1, 2, 5.0, "r"), (2, 3, None, "r"), (3, 3, 1.0, "r"), (4, 5, 1.0, "r"),
            (4, 5, 2.0, "r"), (1, 7, 0.0, "r")]
    df = spark.createDataFrame(rows, "entry_gate int, exit_gate int, length_km double, road string")
    out = {(r["entry_gate"], r["exit_gate"], r["length_km"]): (r["valid"], r["fork"]) for r in load_sections(df).collect()}
    assert len(out) == 6
    assert out[(1, 2, 5.0)] == (True, True)
    assert out[(2, 3, None)] == (False, False)
    assert out[(3, 3, 1.0)] == (False, False)
    assert out[(4, 5, 1.0)] == (False, False)
    assert out[(1, 7, 0.0)] == (False, True)

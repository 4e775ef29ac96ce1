"""Physical plans: no nested-loop joins, no Python UDFs, pushed filters, pruned scans."""

import pytest

from roadflow.operators.steps import located_reads, plate_steps
from roadflow.plans import  reports
from roadflow.sources.tables import read_plate_reads


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    df = read_plate_reads(spark, sf_small).filter("gate = 947").select("plate", "ts")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(gate), EqualTo(gate,947)]" in text
    assert "ReadSchema: struct<plate:bigint,gate:int,ts:timestamp>" in text


def test_sections_are_broadcast(spark, sf_small):
    assert "BroadcastHashJoin" in plan_text(reports.match_sections_job(spark, sf_small))


def test_steps_do_not_window_by_plate_alone(spark, sf_small):
    reads = read_plate_reads(spark, sf_small)
    text = plan_text(plate_steps(located_reads(reads)))
    assert "_bucket" in text

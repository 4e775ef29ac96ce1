"""Approximate answers stay within their stated error."""

import math

from pyspark.sql import functions as F

from roadflow.plans import steps
from roadflow.plans.quality import distinct_plates_per_gate_day
from roadflow.sources.tables import read_plate_reads


def test_distinct_plates_within_five_percent_and_exact_when_small(spark, sf_mid):
    got = {(r["gate"], r["day"]): (r["reads"], r["plates"]) for r in distinct_plates_per_gate_day(spark, sf_mid).collect()}
    reads = read_plate_reads(spark, sf_mid).filter(F.col("gate").isNotNull() & F.col("ts").isNotNull())
    exact = reads.groupBy("gate", F.to_date("ts").alias("day")).agg(
        F.countDistinct("read_id").alias("reads"), F.countDistinct("plate").alias("plates"))
    for r in exact.collect():
        n_reads, plates = got[(r["gate"], r["day"])]
        assert n_reads == r["reads"]
        if r["plates"] < 100:
            assert plates == r["plates"]
        else:
            assert abs(plates - r["plates"]) <= 0.05 * r["plates"]


def test_speed_quantiles_within_rank_error(spark, sf_small):
    got = {(r["entry_gate"], r["exit_gate"]): r for r in steps.section_speed_quantiles(spark, sf_small).collect()}
    speeds = steps.section_steps_of(spark, sf_small).filter(F.col("speed_kmh").isNotNull())
    lists = speeds.groupBy("entry_gate", "exit_gate").agg(F.sort_array(F.collect_list("speed_kmh")).alias("s"))
    for r in lists.collect():
        row = got[(r["entry_gate"], r["exit_gate"])]
        values = r["s"]
        n = len(values)
        assert row["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, name in ((0.5, "p50_kmh"), (0.85, "p85_kmh"), (0.95, "p95_kmh")):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_weekly_plates_merge_daily_sketches(spark, sf_mid):
    from compare import duck

    from roadflow.plans.quality import DISTINCT_PLATES_PER_GATE_WEEK_EXACT_SQL, distinct_plates_per_gate_week

    got = {(r["gate"], r["week"]): (r["reads"], r["plates"]) for r in distinct_plates_per_gate_week(spark, sf_mid).collect()}
    exact = duck(sf_mid).execute(DISTINCT_PLATES_PER_GATE_WEEK_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for gate, week, reads, plates in exact:
        n_reads, est = got[(gate, week)]
        assert n_reads == reads
        assert est == plates if plates < 100 else abs(est - plates) <= 0.05 * plates

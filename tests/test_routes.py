"""Common runs of gates against a count of all runs, and limits that change over time; all rows are made up for the test."""

import datetime
import random
from collections import Counter

from roadflow.operators.limits import by_limit_period
from roadflow.operators.routes import common_runs


def test_common_runs_have_no_greatest_length(spark):
    rnd = random.Random(2)
    long = [rnd.randrange(40) for _ in range(30)]
    paths = [long[rnd.randrange(3):] for _ in range(30)] + [[rnd.randrange(40) for _ in range(rnd.randint(0, 6))] for _ in range(200)]
    kept = [p for p in paths if p]
    counts = Counter(run for p in kept for run in {tuple(p[i:j]) for i in range(len(p)) for j in range(i + 2, len(p) + 1)})
    want = {(run, n, n / len(kept)) for run, n in counts.items() if n * 100 >= 5 * len(kept)}
    assert max(len(run) for run, *_ in want) > 25
    table = spark.createDataFrame([(p,) for p in paths], "path array<int>").repartition(3)
    assert {(tuple(r["route"]), r["trips"], r["share"]) for r in common_runs(table, 5).collect()} == want
    assert common_runs(table.limit(0)).count() == 0


def test_a_traversal_counts_under_the_limit_valid_when_it_began(spark):
    def at(hour):
        return datetime.datetime(2021, 3, 1, hour)

    limits = spark.createDataFrame([(1, 2, at(6), at(12), 100), (1, 2, at(12), None, 80), (3, 4, at(0), at(1), 50)],
                                   "entry_gate long, exit_gate long, valid_from timestamp, valid_to timestamp, limit_kmh int")
    drives = spark.createDataFrame([(1, 2, at(5), 90.0), (1, 2, at(6), 90.0), (1, 2, at(11), 110.0), (1, 2, at(12), 90.0), (1, 2, at(13), None), (8, 9, at(6), 70.0)],
                                   "entry_gate int, exit_gate int, departed_at timestamp, speed_kmh double")
    got = {(r["entry_gate"], r["valid_from"].hour): tuple(r)[5:] for r in by_limit_period(drives, limits).collect()}
    assert got == {(1, 6): (2, 1, 100.0), (1, 12): (1, 1, 90.0), (3, 0): (0, 0, None)}

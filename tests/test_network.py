"""Section chains on networks whose answers follow from how they are built."""

from __future__ import annotations

from roadflow.plans.network import chains

SCHEMA = "entry_gate int, exit_gate int, length_km double, road string"


def walked(spark, sections):
    rows = chains(spark.createDataFrame([(*s, "made up") for s in sections], SCHEMA)).collect()
    return {(r.entry_gate, r.exit_gate): (r.start_gate, r.position, r.km_from_start) for r in rows}


def test_long_chain_and_rejoining_forks(spark):
    chain = [(i, i + 1, 2.0) for i in range(1, 106)]
    # Each fork has two ways to the next one: 2**30 paths in all.
    forks = [s for i in range(1000, 1090, 3) for s in ((i, i + 1, 1.0), (i, i + 2, 5.0), (i + 1, i + 3, 1.0), (i + 2, i + 3, 5.0))]
    found = walked(spark, chain + forks)
    assert len(found) == len(chain) + len(forks)
    assert found[(105, 106)] == (1, 105, 208.0)
    assert found[(1087, 1088)] == (1000, 59, 58.0)
    assert found[(1089, 1090)] == (1000, 60, 63.0)


def test_cycles_unknown_lengths_and_repeated_sections(spark):
    found = walked(spark, [
        (1, 2, None), (1, 2, 3.0),  # the known length counts
        (2, 3, None), (3, 4, 1.0),  # what lies behind an unknown length has no distance
        (4, 2, 1.0),  # leads back into the chain
        (5, 3, 7.0),  # a shorter way to gate 3
        (8, 9, 1.0), (9, 8, 1.0),  # a circle without a start
    ])
    assert found == {
        (1, 2): (1, 1, 0.0), (2, 3): (1, 2, 3.0), (5, 3): (5, 1, 0.0), (3, 4): (5, 2, 7.0), (4, 2): (5, 3, 8.0),
    }


def test_no_sections(spark):
    assert walked(spark, []) == {}

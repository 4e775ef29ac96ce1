"""Ways through the road network between any two gates.

The section list describes the network and does not grow with traffic, so every
task gets all of it; the gates that ways start from are spread over the tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.sections import section_gates

Links = dict[int, dict[int, float]]


def _from_every_gate(road_sections: DataFrame, links: Links, walk: Callable[[Links, int], list[tuple]], schema: str) -> DataFrame:
    shared = road_sections.sparkSession.sparkContext.broadcast(links)
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([row for gate in batch["gate"].tolist() for row in walk(shared.value, gate)], columns=names)

    return section_gates(road_sections).mapInPandas(run, schema)


def _fewest_sections(links: Links, start: int) -> list[tuple[int, int, list[int]]]:
    found = {start: (start,)}
    ends = [start]
    while ends:
        onward: dict[int, tuple[int, ...]] = {}
        for gate in ends:
            for to in links.get(gate, ()):
                if to not in found:
                    onward[to] = min(onward.get(to, (*found[gate], to)), (*found[gate], to))
        found |= onward
        ends = list(onward)
    return [(start, gate, list(way[1:-1])) for gate, way in found.items() if len(way) > 2]


def inner_gates(road_sections: DataFrame) -> DataFrame:
    """Gates passed between any two gates that are two sections apart or more (`from_gate`, `to_gate`, `via`).

    The way is the one with the fewest sections, driven from entry to exit; of
    several such ways the one with the smallest gates counts, compared in order.
    """
    links: Links = {}
    for entry, exit in road_sections.select("entry_gate", "exit_gate").dropna().distinct().collect():
        links.setdefault(entry, {})[exit] = 1.0
    return _from_every_gate(road_sections, links, _fewest_sections, "from_gate int, to_gate int, via array<int>")


def _least_km(links: Links, start: int) -> list[tuple[int, int, float, int]]:
    km: dict[int, float] = {}
    heap = [(0.0, start)]
    while heap:
        far, gate = heapq.heappop(heap)
        if gate not in km:
            km[gate] = far
            for to, length in links.get(gate, {}).items():
                heapq.heappush(heap, (far + length, to))
    network = min(km)
    return [(start, gate, round(far, 3), network) for gate, far in km.items()]


def distances(road_sections: DataFrame) -> DataFrame:
    """Least km between any two connected gates, to the metre, and the smallest gate of their network.

    Columns: from_gate, to_gate, distance_km, network. Sections can be driven
    both ways. One listed with several lengths has its smallest positive one; one
    without a positive length counts 0 km.
    """
    length = F.coalesce(F.min(F.when(F.col("length_km") > 0, F.col("length_km"))), F.lit(0.0))
    links: Links = {}
    for entry, exit, km in road_sections.dropna(subset=["entry_gate", "exit_gate"]).groupBy("entry_gate", "exit_gate").agg(length).collect():
        for a, b in ((entry, exit), (exit, entry)):
            links.setdefault(a, {})[b] = min(km, links.get(a, {}).get(b, km))
    return _from_every_gate(road_sections, links, _least_km, "from_gate int, to_gate int, distance_km double, network int")

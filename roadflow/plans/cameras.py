"""Jobs that judge cameras and plates by where vehicles can and cannot have been."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.functions.speed import travel_seconds
from roadflow.operators.sections import sized_broadcast
from roadflow.operators.steps import located_reads
from roadflow.operators.ways import distances, inner_gates
from roadflow.plans.common import reads_and_sections
from roadflow.plans.trips import TRIPS_SQL, trip_paths


def missed_reads(paths: DataFrame, road_sections: DataFrame) -> DataFrame:
    """Per gate and day, trips that a camera saw and trips that passed it unseen.

    `paths` is the result of `trip_paths`. Between two gates that a trip was
    seen at one after the other it took the shortest way.
    """
    path, day = F.col("path"), F.to_date("start_ts").alias("day")
    legs = F.transform(F.slice(path, 2, F.greatest(F.size(path), F.lit(1))), lambda gate, i: F.struct(F.get(path, i).alias("from_gate"), gate.alias("to_gate")))
    seen = F.transform(path, lambda gate: F.struct(gate.alias("from_gate"), gate.alias("to_gate")))
    places = paths.select("plate", "trip_no", day, "path", F.inline(F.array_union(seen, legs)))
    was_seen = F.col("from_gate") == F.col("to_gate")
    gates = F.when(was_seen, F.array("from_gate")).otherwise(F.array_except("via", "path"))
    trips = places.join(sized_broadcast(inner_gates(road_sections)), ["from_gate", "to_gate"], "left").select(
        "plate", "trip_no", "day", was_seen.alias("seen"), F.explode(gates).alias("gate")).distinct()
    return trips.groupBy("gate", "day").agg(F.count_if("seen").alias("seen"), F.count_if(~F.col("seen")).alias("missed")).withColumn(
        "missed_share", F.col("missed") / (F.col("seen") + F.col("missed")))


def missed_reads_by_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vehicles each camera missed on each day, to find cameras that need service."""
    reads, sections = reads_and_sections(spark, tables_dir)
    return missed_reads(trip_paths(reads), sections)


MISSED_READS_BY_GATE_SQL = TRIPS_SQL.replace("WITH r AS", "WITH RECURSIVE r AS", 1) + """
, s AS (SELECT DISTINCT entry_gate AS a, exit_gate AS b FROM road_sections),
walk(a, b, gates) AS (
  SELECT a, b, [a, b] FROM s WHERE a <> b
  UNION ALL
  SELECT w.a, s.b, list_append(w.gates, s.b) FROM walk w JOIN s ON s.a = w.b WHERE NOT list_contains(w.gates, s.b)
),
ways AS (SELECT a, b, arg_min(gates, (len(gates), gates)) AS gates FROM walk GROUP BY a, b),
located AS (SELECT *, lag(gate) OVER (PARTITION BY plate, trip_no ORDER BY ts, read_id) AS previous FROM n WHERE gate IS NOT NULL AND plate <> 0),
seen AS (SELECT DISTINCT plate, trip_no, gate FROM located),
passed AS (SELECT DISTINCT plate, trip_no, unnest(gates[2:-2]) AS gate FROM located JOIN ways ON previous = a AND gate = b),
both_kinds AS (
  SELECT *, 1 AS seen FROM seen UNION ALL (SELECT *, 0 FROM passed ANTI JOIN seen USING (plate, trip_no, gate))
)
SELECT gate, CAST(start_ts AS DATE) AS day, CAST(sum(seen) AS BIGINT) AS seen, CAST(sum(1 - seen) AS BIGINT) AS missed,
       sum(1 - seen) / count(*) AS missed_share
FROM both_kinds JOIN trips USING (plate, trip_no) GROUP BY ALL
"""


def too_fast(reads: DataFrame, road_sections: DataFrame, max_kmh: float = 250.0) -> DataFrame:
    """Reads of a plate that no car could have reached from the plate's read before.

    `reads` has one row for each read, of real plates. Reads outside the road
    network, or in a part of it that no road connects, are not compared.
    """
    between = distances(road_sections)
    networks = between.where("from_gate = to_gate").select(F.col("from_gate").alias("gate"), "network")
    order = Window.partitionBy("plate", "network").orderBy("ts", "read_id")
    placed = located_reads(reads).join(sized_broadcast(networks), "gate").select(
        "*", *[F.lag(c).over(order).alias(f"earlier_{c}") for c in ("read_id", "gate", "ts")])
    pairs = sized_broadcast(between.select(F.col("from_gate").alias("earlier_gate"), F.col("to_gate").alias("gate"), "distance_km"))
    moves = placed.join(pairs, ["earlier_gate", "gate"]).withColumn("gap_s", travel_seconds("earlier_ts", "ts"))
    return moves.where(F.col("distance_km") * 3600 > max_kmh * F.col("gap_s")).select(
        "read_id", "earlier_read_id", "plate", "earlier_gate", "gate", "gap_s", "distance_km",
        F.try_divide(F.col("distance_km") * 3600, "gap_s").alias("needed_kmh"))


def impossible_moves(spark: SparkSession, tables_dir: str, max_kmh: float = 250.0) -> DataFrame:
    """Pairs of reads that point to a cloned plate, a misread plate or a wrong camera clock."""
    reads, sections = reads_and_sections(spark, tables_dir)
    return too_fast(reads.where("plate != 0"), sections, max_kmh)


IMPOSSIBLE_MOVES_SQL = """
WITH RECURSIVE
one AS (SELECT entry_gate AS a, exit_gate AS b, coalesce(min(length_km) FILTER (length_km > 0), 0) AS km FROM road_sections GROUP BY ALL),
s AS (SELECT a, b, min(km) AS km FROM (SELECT * FROM one UNION ALL SELECT b, a, km FROM one) GROUP BY ALL),
walk(a, b, km, gates) AS (
  SELECT DISTINCT a, a, CAST(0 AS DOUBLE), [a] FROM s
  UNION ALL
  SELECT w.a, s.b, w.km + s.km, list_append(w.gates, s.b) FROM walk w JOIN s ON s.a = w.b WHERE NOT list_contains(w.gates, s.b)
),
ways AS (SELECT a, b, round(min(km), 3) AS km FROM walk GROUP BY a, b),
r AS (
  SELECT DISTINCT read_id, plate, gate, ts, (SELECT min(b) FROM ways WHERE a = gate) AS network
  FROM plate_reads WHERE ts IS NOT NULL AND gate IS NOT NULL AND plate <> 0
),
o AS (
  SELECT *, lag(read_id) OVER w AS earlier_read_id, lag(gate) OVER w AS earlier_gate, CAST(epoch(ts) - epoch(lag(ts) OVER w) AS BIGINT) AS gap_s
  FROM r WHERE network IS NOT NULL WINDOW w AS (PARTITION BY plate, network ORDER BY ts, read_id)
)
SELECT read_id, earlier_read_id, plate, earlier_gate, gate, gap_s, km AS distance_km, km * 3600 / nullif(gap_s, 0) AS needed_kmh
FROM o JOIN ways ON earlier_gate = a AND gate = b WHERE km * 3600 > 250 * gap_s
"""

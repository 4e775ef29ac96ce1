"""The road network as chains of sections, walked outward from the start gates.

Each step reaches the sections one further from a start gate. A section keeps
the first path that reaches it, so the table never outgrows the section list,
however many paths fork and rejoin, and cycles end the walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.session import checkpointed
from roadflow.sources.tables import read_road_sections

# Walk every section reachable from a start gate (an entry gate that is no
# section's exit gate); keep, per section, the shortest path by section
# count, then the smaller start gate.
SECTION_CHAINS_SQL = """
WITH RECURSIVE
s AS (SELECT entry_gate, exit_gate, max(length_km) AS length_km FROM road_sections GROUP BY entry_gate, exit_gate),
n AS (SELECT count(*) AS sections FROM s),
walk(entry_gate, exit_gate, start_gate, position, km_from_start, length_km) AS (
  SELECT entry_gate, exit_gate, entry_gate, 1, CAST(0.0 AS DOUBLE), length_km
  FROM s WHERE entry_gate NOT IN (SELECT exit_gate FROM s)
  UNION ALL
  SELECT s.entry_gate, s.exit_gate, walk.start_gate, walk.position + 1, walk.km_from_start + walk.length_km, s.length_km
  FROM walk JOIN s ON s.entry_gate = walk.exit_gate
  WHERE walk.position < (SELECT sections FROM n)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entry_gate, exit_gate
                               ORDER BY position, start_gate, km_from_start) AS rn
  FROM walk
)
SELECT entry_gate, exit_gate, start_gate, CAST(position AS INT) AS position, km_from_start
FROM ranked WHERE rn = 1
"""


def chains(road_sections: DataFrame) -> DataFrame:
    """For each section reachable from a start gate: start gate, position and km from the start."""
    sections = road_sections.groupBy("entry_gate", "exit_gate").agg(F.max("length_km").alias("length_km"))
    ends = sections.select(F.col("exit_gate").alias("entry_gate")).distinct().withColumn("_reached", F.lit(True))
    starts = F.col("_reached").isNull()
    walked = sections.join(ends, "entry_gate", "left").select(
        "entry_gate", "exit_gate", "length_km", F.when(starts, F.col("entry_gate")).alias("start_gate"),
        F.when(starts, 1).alias("position"), F.when(starts, 0.0).alias("km_from_start"))
    position = 1
    while True:
        walked = checkpointed(walked)
        last = walked.filter(F.col("position") == position)
        if last.isEmpty():
            break
        position += 1
        km = F.col("km_from_start") + F.col("length_km")
        onward = last.groupBy(F.col("exit_gate").alias("entry_gate")).agg(
            F.min(F.struct("start_gate", km.isNull().alias("unknown"), km.alias("km"))).alias("_via"))
        new = F.col("position").isNull() & F.col("_via").isNotNull()
        walked = walked.join(onward, "entry_gate", "left").select(
            "entry_gate", "exit_gate", "length_km",
            F.when(new, F.col("_via.start_gate")).otherwise(F.col("start_gate")).alias("start_gate"),
            F.when(new, position).otherwise(F.col("position")).alias("position"),
            F.when(new, F.col("_via.km")).otherwise(F.col("km_from_start")).alias("km_from_start"))
    return walked.filter(F.col("position").isNotNull()).select("entry_gate", "exit_gate", "start_gate", "position", "km_from_start")


def section_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section chains of the section list in `tables_dir`."""
    return chains(read_road_sections(spark, tables_dir))

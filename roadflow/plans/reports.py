"""Whole-input batch reports over plate reads and the section list.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame. The SQL constants state the same results in portable SQL
(DuckDB dialect) and serve as independent checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import passages as P
from roadflow.operators.matching import match_sections
from roadflow.operators.sections import load_sections
from roadflow.plans.common import passages_of, reads_and_sections, traversals_of
from roadflow.sources.tables import read_road_sections

# Shared SQL prelude: one row per read, distinct sections, matched reads,
# passages and traversals with their speed.
PASSAGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM plate_reads),
s AS (SELECT DISTINCT entry_gate, exit_gate, length_km FROM road_sections),
m AS (
  SELECT r.read_id, r.plate, r.gate, r.lane, r.ts, r.country, s.entry_gate, s.exit_gate, s.length_km
  FROM r JOIN s ON r.gate = s.entry_gate
  UNION ALL
  SELECT r.read_id, r.plate, r.gate, r.lane, r.ts, r.country, s.entry_gate, s.exit_gate, s.length_km
  FROM r JOIN s ON r.gate = s.exit_gate AND s.exit_gate <> s.entry_gate
  UNION ALL
  SELECT r.read_id, r.plate, r.gate, r.lane, r.ts, r.country, NULL, NULL, NULL
  FROM r WHERE r.gate IS NULL
     OR r.gate NOT IN (SELECT entry_gate FROM s UNION SELECT exit_gate FROM s)
),
p AS (
  SELECT plate, entry_gate, exit_gate, length_km, min(ts) AS departed_at, max(ts) AS arrived_at,
         count(ts) AS sightings
  FROM m GROUP BY plate, entry_gate, exit_gate, length_km
),
t AS (
  SELECT *, CAST(epoch(arrived_at) - epoch(departed_at) AS BIGINT) AS travel_s
  FROM p WHERE sightings = 2 AND entry_gate IS NOT NULL
),
v AS (SELECT *, length_km * 1000 / NULLIF(travel_s, 0) * 3.6 AS speed_kmh FROM t),
latest AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY plate
    ORDER BY departed_at DESC, arrived_at DESC, entry_gate DESC, exit_gate DESC) = 1
)
"""


def match_sections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every read (once per read_id) matched to every section it starts or ends."""
    reads, sections = reads_and_sections(spark, tables_dir)
    return match_sections(reads, sections).select(
        "read_id", "plate", "gate", "lane", "ts", "country", "entry_gate", "exit_gate", "length_km"
    )


MATCH_SECTIONS_SQL = PASSAGES_SQL + """
SELECT read_id, plate, gate, lane, timezone('UTC', ts) AS ts, country, entry_gate, exit_gate, length_km FROM m
"""


def plate_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plate and section over the whole input: first and last sighting and count."""
    return passages_of(spark, tables_dir)


PLATE_PASSAGES_SQL = PASSAGES_SQL + """
SELECT plate, entry_gate, exit_gate, length_km, timezone('UTC', departed_at) AS departed_at,
       timezone('UTC', arrived_at) AS arrived_at, sightings FROM p
"""


def traversal_speeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every traversal with travel time and unrounded speed."""
    return P.traversal_speeds(passages_of(spark, tables_dir))


TRAVERSAL_SPEEDS_SQL = PASSAGES_SQL + """
SELECT plate, entry_gate, exit_gate, length_km, timezone('UTC', departed_at) AS departed_at,
       timezone('UTC', arrived_at) AS arrived_at, travel_s, speed_kmh FROM v
"""


def batch_latest_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every plate, the speed on the last section it fully traversed."""
    return P.latest_speeds(traversals_of(spark, tables_dir))


BATCH_LATEST_SPEEDS_SQL = PASSAGES_SQL + """
SELECT plate, timezone('UTC', arrived_at) AS arrived_at, entry_gate, exit_gate, speed_kmh FROM latest
"""


def batch_average_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plate, the plain mean of its traversal speeds and its latest section."""
    return P.average_speeds(traversals_of(spark, tables_dir))


BATCH_AVERAGE_SPEEDS_SQL = PASSAGES_SQL + """
SELECT l.plate, l.entry_gate, l.exit_gate, a.avg_speed_kmh
FROM latest l JOIN (SELECT plate, avg(speed_kmh) AS avg_speed_kmh FROM v GROUP BY plate) a USING (plate)
"""


def batch_vehicles_per_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many plates have each section as their latest traversed section."""
    return P.vehicles_per_section(traversals_of(spark, tables_dir))


BATCH_VEHICLES_PER_SECTION_SQL = PASSAGES_SQL + """
SELECT entry_gate, exit_gate, count(*) AS vehicles FROM latest GROUP BY entry_gate, exit_gate
"""


def latest_section_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plate, the last section it fully traversed and when."""
    return P.latest_section(traversals_of(spark, tables_dir))


LATEST_SECTION_SQL = PASSAGES_SQL + """
SELECT plate, entry_gate, exit_gate, timezone('UTC', departed_at) AS departed_at,
       timezone('UTC', arrived_at) AS arrived_at FROM latest
"""


def section_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All traversals of each section and their mean speed."""
    return P.section_flow(traversals_of(spark, tables_dir))


SECTION_FLOW_SQL = PASSAGES_SQL + """
SELECT entry_gate, exit_gate, count(*) AS traversals, avg(speed_kmh) AS mean_speed_kmh
FROM v GROUP BY entry_gate, exit_gate
"""


def overcounted_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per section, how many whole-input passages have more than two sightings."""
    return P.overcounted_passages(passages_of(spark, tables_dir))


OVERCOUNTED_PASSAGES_SQL = PASSAGES_SQL + """
SELECT entry_gate, exit_gate, count(*) AS passages,
       count(*) FILTER (WHERE sightings = 1) AS single,
       count(*) FILTER (WHERE sightings = 2) AS traversals,
       count(*) FILTER (WHERE sightings >= 3) AS overcounted,
       count(*) FILTER (WHERE sightings >= 3) / count(*) AS overcounted_share
FROM p WHERE entry_gate IS NOT NULL GROUP BY entry_gate, exit_gate
"""


def load_sections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated section table with its valid and fork flags."""
    return load_sections(read_road_sections(spark, tables_dir))


LOAD_SECTIONS_SQL = """
WITH s AS (SELECT DISTINCT entry_gate, exit_gate, length_km, road FROM road_sections),
n AS (SELECT entry_gate, exit_gate, count(DISTINCT length_km) AS lengths FROM s GROUP BY ALL),
f AS (SELECT entry_gate, count(DISTINCT exit_gate) AS exits FROM s GROUP BY ALL)
SELECT s.entry_gate, s.exit_gate, s.length_km, s.road,
       coalesce(s.length_km > 0 AND s.entry_gate <> s.exit_gate AND n.lengths <= 1, false) AS valid,
       f.exits > 1 AS fork
FROM s JOIN n USING (entry_gate, exit_gate) JOIN f USING (entry_gate)
"""

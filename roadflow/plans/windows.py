"""Batch forms of the sliding-window passage stream and its derived counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import windows as W
from roadflow.plans.common import matched_reads, traversals_of
from roadflow.plans.reports import PASSAGES_SQL


def windowed_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sliding 20-minute window, plate and section: first and last sighting and count."""
    return W.windowed_passages(matched_reads(spark, tables_dir))


def passage_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog of windowed passages, one update per read, window and section."""
    return W.passage_updates(matched_reads(spark, tables_dir), bucket_seconds=None)


def section_presence_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net section presence per arrival window, each read taken as its own micro-batch."""
    updates = W.passage_updates(matched_reads(spark, tables_dir), bucket_seconds=None)
    return W.presence_from_updates(updates)


def windowed_vehicles_per_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles per latest section within each sliding arrival window."""
    return W.windowed_vehicles_per_section(traversals_of(spark, tables_dir))


# Matched reads expanded to their two sliding windows (20 minutes every 10).
WINDOWED_SQL = PASSAGES_SQL + """
, mw AS (
  SELECT m.*, to_timestamp((CAST(floor(epoch(ts) / 600) AS BIGINT) - k) * 600) AS ws
  FROM m, (SELECT unnest([0, 1]) AS k)
  WHERE entry_gate IS NOT NULL AND ts IS NOT NULL
)
"""

WINDOWED_PASSAGES_SQL = WINDOWED_SQL + """
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 20 MINUTE) AS window_end,
       plate, entry_gate, exit_gate, length_km, timezone('UTC', min(ts)) AS departed_at,
       timezone('UTC', max(ts)) AS arrived_at, count(*) AS sightings
FROM mw GROUP BY ws, plate, entry_gate, exit_gate, length_km
"""

UPDATES_SQL = WINDOWED_SQL + """
, u AS (
  SELECT read_id, ws, plate, entry_gate, exit_gate, length_km,
         min(ts) OVER w AS departed_at, ts AS arrived_at, count(*) OVER w AS sightings
  FROM mw
  WINDOW w AS (PARTITION BY ws, plate, entry_gate, exit_gate ORDER BY ts, read_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

PASSAGE_UPDATES_SQL = UPDATES_SQL + """
SELECT read_id, timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 20 MINUTE) AS window_end,
       plate, entry_gate, exit_gate, length_km, timezone('UTC', departed_at) AS departed_at,
       timezone('UTC', arrived_at) AS arrived_at, sightings
FROM u
"""

SECTION_PRESENCE_BATCH_SQL = UPDATES_SQL + """
, k AS (
  SELECT plate, entry_gate, exit_gate, departed_at, arrived_at,
         arg_min(sightings, (arrived_at, read_id)) AS sightings
  FROM u GROUP BY plate, entry_gate, exit_gate, departed_at, arrived_at
),
kw AS (
  SELECT k.*, to_timestamp((CAST(floor(epoch(arrived_at) / 600) AS BIGINT) - o) * 600) AS ws2
  FROM k, (SELECT unnest([0, 1]) AS o)
)
SELECT timezone('UTC', ws2) AS window_start, timezone('UTC', ws2 + INTERVAL 20 MINUTE) AS window_end,
       entry_gate, exit_gate, sum(CASE WHEN sightings = 2 THEN -1 ELSE 1 END) AS net_presence
FROM kw GROUP BY ALL
"""

WINDOWED_VEHICLES_PER_SECTION_SQL = PASSAGES_SQL + """
, tw AS (
  SELECT t.*, to_timestamp((CAST(floor(epoch(arrived_at) / 600) AS BIGINT) - o) * 600) AS ws
  FROM t, (SELECT unnest([0, 1]) AS o)
),
lw AS (
  SELECT * FROM tw
  QUALIFY row_number() OVER (PARTITION BY ws, plate
    ORDER BY departed_at DESC, arrived_at DESC, entry_gate DESC, exit_gate DESC) = 1
)
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 20 MINUTE) AS window_end,
       entry_gate, exit_gate, count(*) AS vehicles
FROM lw GROUP BY ALL
"""

"""Exploration of the reads: lanes, routes, counts, ordering and profiles.

These are the first checks a data team runs on a new delivery of reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadflow.operators.ordering import global_positions
from roadflow.operators.reads import unique_reads
from roadflow.operators.sections import section_gates, sized_broadcast
from roadflow.operators.steps import located_reads, plate_steps
from roadflow.plans.common import reads_and_sections
from roadflow.sources.tables import read_plate_reads

UNIQUE_READS_SQL = "WITH r AS (SELECT DISTINCT * FROM plate_reads)\n"


def gate_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gate and lane: the first read (by ts, then read_id, NULL ts last) and the read count."""
    reads = unique_reads(read_plate_reads(spark, tables_dir)).filter(F.col("gate").isNotNull())
    order = F.struct(F.col("ts").isNull(), F.col("ts"), F.col("read_id"))
    return reads.groupBy("gate", "lane").agg(
        F.min_by(F.struct("read_id", "ts"), order).alias("_first"), F.count(F.lit(1)).alias("reads")
    ).select("gate", "lane", F.col("_first.read_id").alias("first_read_id"), F.col("_first.ts").alias("first_ts"), "reads")


GATE_LANES_SQL = UNIQUE_READS_SQL + """
SELECT gate, lane, read_id AS first_read_id, timezone('UTC', ts) AS first_ts,
       count(*) OVER (PARTITION BY gate, lane) AS reads
FROM r WHERE gate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gate, lane ORDER BY ts NULLS LAST, read_id) = 1
"""


def plate_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plate's (ts, gate, read_id) sequence in time order."""
    reads = unique_reads(read_plate_reads(spark, tables_dir)).filter(F.col("ts").isNotNull())
    route = F.transform(
        F.sort_array(F.collect_list(F.struct("ts", "read_id", "gate"))),
        lambda x: F.struct(x["ts"].alias("ts"), x["gate"].alias("gate"), x["read_id"].alias("read_id")),
    )
    return reads.groupBy("plate").agg(route.alias("route")).withColumn("reads", F.size("route").cast("long"))


PLATE_ROUTES_SQL = UNIQUE_READS_SQL + """
SELECT plate, list(struct_pack(ts := timezone('UTC', ts), gate := gate, read_id := read_id) ORDER BY ts, read_id) AS route,
       count(*) AS reads
FROM r WHERE ts IS NOT NULL GROUP BY plate
"""


def sightings_per_plate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plate, rows (copies included) and the non-null count of each other column."""
    reads = read_plate_reads(spark, tables_dir)
    return reads.groupBy("plate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("gate").alias("gate_n"),
        F.count("lane").alias("lane_n"),
        F.count("ts").alias("ts_n"),
        F.count("country").alias("country_n"),
    )


SIGHTINGS_PER_PLATE_SQL = """
SELECT plate, count(*) AS rows, count(gate) AS gate_n, count(lane) AS lane_n, count(ts) AS ts_n,
       count(country) AS country_n
FROM plate_reads GROUP BY plate
"""


def top_plates(reads: DataFrame, k: int) -> DataFrame:
    """The k plates with most reads (ties to the smaller plate), ranked 1..k.

    `orderBy(...).limit(k)` runs as a per-partition top-k and a merge of at
    most k rows per partition; the ranking window then sees at most k rows.
    """
    counts = reads.groupBy("plate").agg(F.count(F.lit(1)).alias("reads"))
    top = counts.orderBy(F.desc("reads"), F.asc("plate")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("reads"), F.asc("plate")))
    return top.select(rank.cast("int").alias("rank"), "plate", "reads")


def most_seen_plates(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k plates with the most reads, for picking route examples."""
    return top_plates(unique_reads(read_plate_reads(spark, tables_dir)), k)


MOST_SEEN_PLATES_SQL = UNIQUE_READS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, plate) AS INTEGER) AS rank, plate, count(*) AS reads
FROM r GROUP BY plate ORDER BY reads DESC, plate LIMIT 20
"""


def plate_history(spark: SparkSession, tables_dir: str, plates: list[int] | None = None) -> DataFrame:
    """All reads of the chosen plates in (plate, ts, read_id) order.

    By default the five most-read real plates (plate 0 is not a plate).
    """
    reads = unique_reads(read_plate_reads(spark, tables_dir))
    if plates is None:
        plates = [r["plate"] for r in top_plates(reads.filter(F.col("plate") != 0), 5).collect()]
    # The chosen plates are literals, so the filter reaches the scan.
    return reads.filter(F.col("plate").isin([int(p) for p in plates])).select(
        "read_id", "plate", "gate", "lane", "ts", "country", "received_at"
    ).orderBy("plate", F.asc_nulls_last("ts"), "read_id")


PLATE_HISTORY_SQL = UNIQUE_READS_SQL + """
, top AS (SELECT plate FROM r WHERE plate <> 0 GROUP BY plate ORDER BY count(*) DESC, plate LIMIT 5)
SELECT read_id, plate, gate, lane, timezone('UTC', ts) AS ts, country, timezone('UTC', received_at) AS received_at
FROM r WHERE plate IN (SELECT plate FROM top) ORDER BY plate, ts NULLS LAST, read_id
"""


def reads_in_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The read table sorted by (ts, read_id), NULL ts last, with 1-based positions."""
    reads = unique_reads(read_plate_reads(spark, tables_dir)).select("read_id", "plate", "gate", "ts")
    numbered = global_positions(reads, [F.asc_nulls_last("ts"), F.asc("read_id")])
    return numbered.select("position", "read_id", "plate", "gate", "ts")


READS_IN_TIME_ORDER_SQL = UNIQUE_READS_SQL + """
SELECT row_number() OVER (ORDER BY ts NULLS LAST, read_id) AS position, read_id, plate, gate, timezone('UTC', ts) AS ts
FROM r
"""


def lane_directions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per section and lane, steps seen in driving order versus reverse order."""
    reads, sections = reads_and_sections(spark, tables_dir)
    steps = plate_steps(located_reads(reads)).filter(F.col("prev_gate") != F.col("gate"))
    pairs = sections.select("entry_gate", "exit_gate").distinct()
    # Each section as two oriented gate pairs, so one equi-join finds both directions.
    oriented = sized_broadcast(
        pairs.select(F.col("entry_gate").alias("prev_gate"), F.col("exit_gate").alias("gate"),
                     "entry_gate", "exit_gate", F.lit(1).alias("f"), F.lit(0).alias("b"))
        .unionByName(pairs.select(F.col("exit_gate").alias("prev_gate"), F.col("entry_gate").alias("gate"),
                                  "entry_gate", "exit_gate", F.lit(0).alias("f"), F.lit(1).alias("b")))
    )
    return steps.join(oriented, ["prev_gate", "gate"]).groupBy("entry_gate", "exit_gate", "lane").agg(
        F.sum("f").cast("long").alias("forward"), F.sum("b").cast("long").alias("backward")
    )


LANE_DIRECTIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM plate_reads WHERE ts IS NOT NULL AND gate IS NOT NULL),
o AS (SELECT *, lag(gate) OVER (PARTITION BY plate ORDER BY ts, read_id) AS prev_gate FROM r),
st AS (SELECT * FROM o WHERE prev_gate IS NOT NULL AND prev_gate <> gate),
s AS (SELECT DISTINCT entry_gate, exit_gate FROM road_sections)
SELECT s.entry_gate, s.exit_gate, st.lane,
       count(*) FILTER (WHERE st.prev_gate = s.entry_gate AND st.gate = s.exit_gate) AS forward,
       count(*) FILTER (WHERE st.prev_gate = s.exit_gate AND st.gate = s.entry_gate) AS backward
FROM st JOIN s ON (st.prev_gate = s.entry_gate AND st.gate = s.exit_gate)
               OR (st.prev_gate = s.exit_gate AND st.gate = s.entry_gate)
GROUP BY ALL
"""


def unmapped_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gates seen by cameras that bound no section, with their read volume."""
    reads, sections = reads_and_sections(spark, tables_dir)
    known = sized_broadcast(section_gates(sections))
    return (
        reads.filter(F.col("gate").isNotNull())
        .join(known, "gate", "left_anti")
        .groupBy("gate")
        .agg(
            F.count(F.lit(1)).alias("reads"),
            F.countDistinct("plate").alias("plates"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


UNMAPPED_GATES_SQL = UNIQUE_READS_SQL + """
SELECT gate, count(*) AS reads, count(DISTINCT plate) AS plates, timezone('UTC', min(ts)) AS first_ts,
       timezone('UTC', max(ts)) AS last_ts
FROM r WHERE gate IS NOT NULL
  AND gate NOT IN (SELECT entry_gate FROM road_sections UNION SELECT exit_gate FROM road_sections)
GROUP BY gate
"""


def export_plate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per column of plate_reads: type, rows, non-null and distinct values.

    Each column is read and counted on its own, so no task holds the values of
    more than one.
    """
    reads = read_plate_reads(spark, tables_dir)

    def profile(name: str, dtype: str) -> DataFrame:
        n = F.coalesce(F.sum("n"), F.lit(0))
        return reads.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
            F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"), n.alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"), F.count("value").alias("distinct_values"))

    return reduce(DataFrame.unionAll, [profile(*column) for column in reads.dtypes])


EXPORT_PLATE_PROFILE_SQL = """
SELECT 'read_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(read_id) AS non_null, count(DISTINCT read_id) AS distinct_values FROM plate_reads
UNION ALL SELECT 'plate', 'bigint', count(*), count(plate), count(DISTINCT plate) FROM plate_reads
UNION ALL SELECT 'gate', 'int', count(*), count(gate), count(DISTINCT gate) FROM plate_reads
UNION ALL SELECT 'lane', 'double', count(*), count(lane), count(DISTINCT lane) FROM plate_reads
UNION ALL SELECT 'ts', 'timestamp', count(*), count(ts), count(DISTINCT ts) FROM plate_reads
UNION ALL SELECT 'country', 'string', count(*), count(country), count(DISTINCT country) FROM plate_reads
UNION ALL SELECT 'received_at', 'timestamp', count(*), count(received_at), count(DISTINCT received_at) FROM plate_reads
"""

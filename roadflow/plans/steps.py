"""Reports built on steps between consecutive reads of a plate.

Steps keep every repeat drive, so these reports count real traffic per
section, hour, day and road rather than one passage per plate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadflow.functions.text import normalize_country
from roadflow.operators.ordering import dealt_by
from roadflow.operators.reads import unique_reads
from roadflow.operators.sections import gate_roads, sized_broadcast
from roadflow.operators.steps import located_reads, plate_steps, section_steps
from roadflow.plans.common import reads_and_sections
from roadflow.sources.tables import read_plate_reads, read_road_sections

SECTION = ["entry_gate", "exit_gate"]

# Consecutive located reads per plate and the sections they traverse.
STEPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM plate_reads WHERE ts IS NOT NULL AND gate IS NOT NULL),
o AS (
  SELECT *, lag(gate) OVER w AS prev_gate, lag(ts) OVER w AS prev_ts
  FROM r WINDOW w AS (PARTITION BY plate ORDER BY ts, read_id)
),
s AS (SELECT DISTINCT entry_gate, exit_gate, length_km FROM road_sections),
st AS (
  SELECT o.plate, s.entry_gate, s.exit_gate, s.length_km, o.prev_ts AS departed_at, o.ts AS arrived_at,
         o.country, o.lane,
         CAST(epoch(o.ts) - epoch(o.prev_ts) AS BIGINT) AS travel_s
  FROM o JOIN s ON o.prev_gate = s.entry_gate AND o.gate = s.exit_gate
),
sp AS (SELECT *, length_km * 3600 / NULLIF(travel_s, 0) AS speed_kmh FROM st)
"""


def section_steps_of(spark: SparkSession, tables_dir: str, real_plates: bool = False) -> DataFrame:
    """Section steps of all plates, or of real ones only (plate 0 then never reaches the window)."""
    if real_plates:
        table = read_plate_reads(spark, tables_dir).drop("received_at")
        # One shuffle by plate serves the dropping of copies, the order of reads and later steps by plate.
        reads = unique_reads(dealt_by(located_reads(table.filter(F.col("plate") != 0)), ["plate"], table))
        return section_steps(plate_steps(reads, bucket_seconds=None), read_road_sections(spark, tables_dir))
    reads, sections = reads_and_sections(spark, tables_dir)
    return section_steps(plate_steps(located_reads(reads)), sections)


def hourly_section_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per section and arrival hour: steps and mean, min and max speed."""
    steps = section_steps_of(spark, tables_dir)
    return steps.groupBy(*SECTION, F.date_trunc("hour", "arrived_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("traversals"),
        F.avg("speed_kmh").alias("mean_speed_kmh"),
        F.min("speed_kmh").alias("min_speed_kmh"),
        F.max("speed_kmh").alias("max_speed_kmh"),
    )


HOURLY_SECTION_SPEEDS_SQL = STEPS_SQL + """
SELECT entry_gate, exit_gate, timezone('UTC', date_trunc('hour', arrived_at)) AS hour, count(*) AS traversals,
       avg(speed_kmh) AS mean_speed_kmh, min(speed_kmh) AS min_speed_kmh, max(speed_kmh) AS max_speed_kmh
FROM sp GROUP BY ALL
"""


def section_speed_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 85th and 95th percentile step speed per section.

    `percentile_approx` keeps a mergeable sketch per section, so the result
    is computed with partial aggregation; relative rank error is 1/accuracy.
    """
    steps = section_steps_of(spark, tables_dir).filter(F.col("speed_kmh").isNotNull())
    q = F.percentile_approx("speed_kmh", [0.5, 0.85, 0.95], accuracy)
    return steps.groupBy(*SECTION).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *SECTION,
        "n",
        F.col("_q")[0].alias("p50_kmh"),
        F.col("_q")[1].alias("p85_kmh"),
        F.col("_q")[2].alias("p95_kmh"),
    )


def speeding_traversals(spark: SparkSession, tables_dir: str, limit_kmh: float = 130.0) -> DataFrame:
    """Every section step above `limit_kmh`, plate 0 excluded, with the excess."""
    steps = section_steps_of(spark, tables_dir, real_plates=True)
    return steps.filter(F.col("speed_kmh") > F.lit(limit_kmh)).select(
        "plate", *SECTION, "departed_at", "arrived_at", "travel_s", "speed_kmh",
        (F.col("speed_kmh") - F.lit(limit_kmh)).alias("excess_kmh"),
    )


SPEEDING_TRAVERSALS_SQL = STEPS_SQL + """
SELECT plate, entry_gate, exit_gate, timezone('UTC', departed_at) AS departed_at,
       timezone('UTC', arrived_at) AS arrived_at, travel_s, speed_kmh, speed_kmh - 130 AS excess_kmh
FROM sp WHERE plate <> 0 AND speed_kmh > 130
"""


def congestion_windows(
    spark: SparkSession, tables_dir: str, min_traversals: int = 5, slow_kmh: float = 60.0
) -> DataFrame:
    """Sections and 15-minute arrival windows with enough steps and a low mean speed."""
    steps = section_steps_of(spark, tables_dir).filter(F.col("speed_kmh").isNotNull())
    w = F.window("arrived_at", "15 minutes")
    agg = steps.groupBy(*SECTION, w.alias("w")).agg(
        F.count(F.lit(1)).alias("traversals"), F.avg("speed_kmh").alias("mean_speed_kmh")
    )
    return agg.filter(
        (F.col("traversals") >= min_traversals) & (F.col("mean_speed_kmh") < F.lit(slow_kmh))
    ).select(
        *SECTION,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "traversals",
        "mean_speed_kmh",
    )


CONGESTION_WINDOWS_SQL = STEPS_SQL + """
, cw AS (
  SELECT entry_gate, exit_gate, to_timestamp(floor(epoch(arrived_at) / 900) * 900) AS ws,
         count(*) AS traversals, avg(speed_kmh) AS mean_speed_kmh
  FROM sp WHERE speed_kmh IS NOT NULL GROUP BY ALL
)
SELECT entry_gate, exit_gate, timezone('UTC', ws) AS window_start,
       timezone('UTC', ws + INTERVAL 15 MINUTE) AS window_end, traversals, mean_speed_kmh
FROM cw WHERE traversals >= 5 AND mean_speed_kmh < 60
"""


def section_travel_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical travel time per section by UTC hour of departure, over all days."""
    steps = section_steps_of(spark, tables_dir).filter(F.col("travel_s") > 0)
    return steps.groupBy(*SECTION, F.hour("departed_at").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("traversals"),
        F.avg("travel_s").alias("mean_travel_s"),
        F.max("travel_s").alias("max_travel_s"),
    )


SECTION_TRAVEL_TIME_PROFILE_SQL = STEPS_SQL + """
SELECT entry_gate, exit_gate, CAST(hour(departed_at) AS INTEGER) AS hour_of_day, count(*) AS traversals,
       avg(travel_s) AS mean_travel_s, max(travel_s) AS max_travel_s
FROM sp WHERE travel_s > 0 GROUP BY ALL
"""


def country_mix_per_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per section and day, steps by normalised plate country."""
    steps = section_steps_of(spark, tables_dir)
    return steps.groupBy(
        *SECTION, F.to_date("arrived_at").alias("day"), normalize_country("country").alias("country")
    ).agg(F.count(F.lit(1)).alias("traversals"), F.countDistinct("plate").alias("plates"))


COUNTRY_MIX_PER_SECTION_SQL = STEPS_SQL + """
SELECT entry_gate, exit_gate, CAST(arrived_at AS DATE) AS day,
       nullif(upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')), '') AS country,
       count(*) AS traversals, count(DISTINCT plate) AS plates
FROM sp GROUP BY ALL
"""


def plate_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plate and day, kilometres over traversed sections and the number of steps."""
    steps = section_steps_of(spark, tables_dir).filter(
        F.col("length_km").isNotNull() & (F.col("plate") != 0)
    )
    return steps.groupBy("plate", F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("traversals"),
        F.sum("length_km").alias("distance_km"),
        F.countDistinct("entry_gate", "exit_gate").alias("sections"),
    )


PLATE_DAILY_DISTANCE_SQL = STEPS_SQL + """
SELECT plate, CAST(arrived_at AS DATE) AS day, count(*) AS traversals, sum(length_km) AS distance_km,
       count(DISTINCT (entry_gate, exit_gate)) AS sections
FROM sp WHERE length_km IS NOT NULL AND plate <> 0 GROUP BY ALL
"""


def daily_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road and day: reads, distinct plates, steps and mean step speed."""
    reads, sections = reads_and_sections(spark, tables_dir)
    located = located_reads(reads)
    roads = sized_broadcast(gate_roads(sections))
    volume = (
        located.join(roads, "gate")
        .groupBy("road", F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("reads"), F.countDistinct("plate").alias("plates"))
    )
    section_road = sized_broadcast(sections.select("entry_gate", "exit_gate", "road").distinct())
    steps = section_steps(plate_steps(located), sections).join(section_road, SECTION)
    speed = steps.groupBy("road", F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("traversals"), F.avg("speed_kmh").alias("mean_speed_kmh")
    )
    return volume.join(speed, ["road", "day"], "left").select(
        "road", "day", "reads", "plates",
        F.coalesce("traversals", F.lit(0)).alias("traversals"), "mean_speed_kmh",
    )


DAILY_TRAFFIC_SUMMARY_SQL = STEPS_SQL + """
, gr AS (
  SELECT DISTINCT gate, road FROM (
    SELECT entry_gate AS gate, road FROM road_sections UNION ALL SELECT exit_gate, road FROM road_sections)
),
vol AS (
  SELECT gr.road, CAST(r.ts AS DATE) AS day, count(*) AS reads, count(DISTINCT r.plate) AS plates
  FROM r JOIN gr ON r.gate = gr.gate GROUP BY ALL
),
sr AS (SELECT DISTINCT entry_gate, exit_gate, road FROM road_sections),
spd AS (
  SELECT sr.road, CAST(sp.arrived_at AS DATE) AS day, count(*) AS traversals, avg(speed_kmh) AS mean_speed_kmh
  FROM sp JOIN sr USING (entry_gate, exit_gate) GROUP BY ALL
)
SELECT vol.road, vol.day, reads, plates, coalesce(traversals, 0) AS traversals, mean_speed_kmh
FROM vol LEFT JOIN spd USING (road, day)
"""


def _minute_ceiling(ts: str) -> F.Column:
    """The first minute boundary at or after `ts`."""
    return F.timestamp_seconds(F.ceil(F.unix_seconds(F.col(ts)) / F.lit(60)) * F.lit(60))


def section_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles on each section at each minute boundary where the count changes.

    A traversal step puts its vehicle on the section from departed_at
    (inclusive) to arrived_at (exclusive). Changes are summed per section
    and minute (a table bounded by sections x minutes in the time span,
    reduced with a partial aggregate), then a running sum per section gives
    the occupancy. Plate 0 is left out: it is not one vehicle.
    """
    steps = section_steps_of(spark, tables_dir, real_plates=True)
    both_ends = F.array(
        F.struct(_minute_ceiling("departed_at").alias("minute"), F.lit(1).alias("d")),
        F.struct(_minute_ceiling("arrived_at").alias("minute"), F.lit(-1).alias("d")),
    )
    changes = steps.select(*SECTION, F.inline(both_ends))
    per_minute = changes.groupBy(*SECTION, "minute").agg(F.sum("d").alias("change")).filter("change != 0")
    running = Window.partitionBy(*SECTION).orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_minute.select(
        *SECTION, "minute", F.sum("change").over(running).cast("long").alias("vehicles")
    )


SECTION_OCCUPANCY_SQL = STEPS_SQL + """
, ch AS (
  SELECT entry_gate, exit_gate, to_timestamp(ceil(epoch(departed_at) / 60) * 60) AS minute, 1 AS d FROM sp WHERE plate <> 0
  UNION ALL
  SELECT entry_gate, exit_gate, to_timestamp(ceil(epoch(arrived_at) / 60) * 60), -1 FROM sp WHERE plate <> 0
),
pm AS (SELECT entry_gate, exit_gate, minute, sum(d) AS change FROM ch GROUP BY ALL HAVING sum(d) <> 0)
SELECT entry_gate, exit_gate, timezone('UTC', minute) AS minute,
       CAST(sum(change) OVER (PARTITION BY entry_gate, exit_gate ORDER BY minute
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vehicles
FROM pm
"""

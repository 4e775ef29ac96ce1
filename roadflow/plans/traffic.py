"""Traffic jams as events, and speeding judged by each section's own limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.functions.text import normalize_country
from roadflow.operators.limits import over_limit
from roadflow.operators.sections import sized_broadcast
from roadflow.plans.steps import STEPS_SQL, section_steps_of
from roadflow.sources.tables import read_road_sections, read_section_limits

SECTION = ["entry_gate", "exit_gate", "length_km"]
WINDOW_S = 15 * 60


def jams(steps: DataFrame, min_traversals: int = 5, slow_kmh: float = 60.0) -> DataFrame:
    """Unbroken runs of slow 15-minute windows of a section, with the hours lost against its usual travel time.

    The usual travel time is the median over all steps; travel times are whole
    seconds, so a median keeps few different values in memory. The run of
    windows is found in a table of windows, which only grows with the time span.
    """
    known = steps.filter(F.col("speed_kmh").isNotNull())
    usual = known.groupBy(*SECTION).agg(F.median("travel_s").alias("usual_travel_s"))
    start = F.floor(F.unix_seconds("arrived_at") / WINDOW_S)
    lost = F.greatest(F.col("travel_s") - F.col("usual_travel_s"), F.lit(0.0))
    slow = known.join(sized_broadcast(usual), SECTION).groupBy(*SECTION, "usual_travel_s", start.alias("window")).agg(
        F.count(F.lit(1)).alias("traversals"), F.avg("speed_kmh").alias("mean_kmh"), F.sum(lost).alias("lost_s")
    ).filter((F.col("traversals") >= min_traversals) & (F.col("mean_kmh") < slow_kmh))
    run = F.col("window") - F.row_number().over(Window.partitionBy(*SECTION).orderBy("window"))
    return slow.withColumn("run", run).groupBy(*SECTION, "usual_travel_s", "run").agg(
        F.timestamp_seconds(F.min("window") * WINDOW_S).alias("started_at"),
        F.timestamp_seconds((F.max("window") + 1) * WINDOW_S).alias("ended_at"),
        F.sum("traversals").alias("traversals"), (F.sum("lost_s") / 3600).alias("delay_h"),
    ).select(*SECTION, "started_at", "ended_at", "traversals", "usual_travel_s", "delay_h")


def traffic_jams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every traffic jam that real plates were caught in."""
    return jams(section_steps_of(spark, tables_dir, real_plates=True))


TRAFFIC_JAMS_SQL = STEPS_SQL + """
, k AS (SELECT * FROM sp WHERE plate <> 0 AND speed_kmh IS NOT NULL),
u AS (SELECT entry_gate, exit_gate, length_km, median(travel_s) AS usual_travel_s FROM k GROUP BY ALL),
w AS (
  SELECT entry_gate, exit_gate, length_km, usual_travel_s, CAST(floor(epoch(arrived_at) / 900) AS BIGINT) AS n,
         count(*) AS traversals, sum(greatest(travel_s - usual_travel_s, 0)) AS lost_s
  FROM k JOIN u USING (entry_gate, exit_gate, length_km) GROUP BY ALL
  HAVING count(*) >= 5 AND avg(speed_kmh) < 60
),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY entry_gate, exit_gate, length_km ORDER BY n) AS run FROM w)
SELECT entry_gate, exit_gate, length_km, timezone('UTC', to_timestamp(min(n) * 900)) AS started_at,
       timezone('UTC', to_timestamp((max(n) + 1) * 900)) AS ended_at, CAST(sum(traversals) AS BIGINT) AS traversals,
       usual_travel_s, sum(lost_s) / 3600 AS delay_h
FROM runs GROUP BY entry_gate, exit_gate, length_km, usual_travel_s, run
"""


def speeding_by_section(spark: SparkSession, tables_dir: str, default_kmh: int = 130) -> DataFrame:
    """Every step of a real plate above the limit of its section."""
    return over_limit(section_steps_of(spark, tables_dir, real_plates=True), read_section_limits(spark, tables_dir), default_kmh).select(
        "plate", *SECTION[:2], "departed_at", "arrived_at", "length_km", "travel_s", "limit_kmh", "speed_kmh", "excess_kmh")


SPEEDING_BY_SECTION_SQL = STEPS_SQL + """
, l AS (SELECT entry_gate, exit_gate, min(limit_kmh) AS limit_kmh FROM section_limits GROUP BY ALL),
j AS (SELECT sp.*, CAST(coalesce(l.limit_kmh, 130) AS INTEGER) AS limit_kmh FROM sp LEFT JOIN l USING (entry_gate, exit_gate) WHERE plate <> 0)
SELECT plate, entry_gate, exit_gate, timezone('UTC', departed_at) AS departed_at, timezone('UTC', arrived_at) AS arrived_at,
       length_km, travel_s, limit_kmh, speed_kmh, speed_kmh - limit_kmh AS excess_kmh
FROM j WHERE speed_kmh > limit_kmh
"""


PLACES = {"all": [], "road": ["road"], "section": ["road", "entry_gate", "exit_gate"]}
TIMES = {"all": [], "day": ["day"], "hour": ["hour"], "day_hour": ["day", "hour"]}
CUBE = [*PLACES["section"], *TIMES["day_hour"], "country"]
# Each mix of place, time and country is the beginning of one of these orders.
ORDERS = [
    CUBE, ["day", "road", "hour", "country"], ["hour", "road", "entry_gate", "exit_gate", "country"], ["country", "road", "entry_gate", "exit_gate", "day"],
    ["day", "hour", "country"], ["day", "country", "road"], ["hour", "country", "road"],
]


def cube(steps: DataFrame, road_sections: DataFrame) -> DataFrame:
    """Traversals, vehicles and mean speed by every mix of road or section, day, hour and country.

    The columns place_level, time_level and by_country say which columns a row
    is grouped by; the others are NULL. A NULL in a column in use is a group of its own.
    A section on two roads, or with two lengths, counts for each.

    A plate's rows are put in a few orders, which show where it enters a group
    for the first time. So vehicles are counted by adding up, and only groups
    are shuffled, not the plates in each of them.
    """
    roads = sized_broadcast(road_sections.select(*SECTION, "road").distinct())
    on_roads = steps.join(roads, [steps[c].eqNullSafe(roads[c]) for c in SECTION]).select(
        "plate", "road", *[steps[c] for c in SECTION[:2]], F.to_date("arrived_at").alias("day"), F.hour("arrived_at").alias("hour"),
        normalize_country("country").alias("country"), "speed_kmh")
    driven = on_roads.groupBy("plate", *CUBE).agg(F.count(F.lit(1)).alias("steps"), F.sum("speed_kmh").alias("kmh"), F.count("speed_kmh").alias("timed"))
    for i, order in enumerate(ORDERS):
        # How many columns of this order a row shares with the plate's row before it, or -1 for the plate's first row.
        last = F.lag(F.struct(*order)).over(Window.partitionBy("plate").orderBy(*order))
        shared = F.when(F.col("_last").isNull(), -1)
        for n, column in enumerate(order):
            shared = shared.when(~F.col(f"_last.{column}").eqNullSafe(F.col(column)), n)
        driven = driven.withColumn("_last", last).withColumn(f"_shared{i}", shared.otherwise(len(order))).drop("_last")

    levels = [(place, time, by_country) for place in PLACES for time in TIMES for by_country in (False, True)]
    columns = [[*PLACES[place], *TIMES[time], *["country"] * by_country] for place, time, by_country in levels]

    def enters(group: list[str]) -> Column:
        i = next(i for i, order in enumerate(ORDERS) if set(order[:len(group)]) == set(group))
        return (F.col(f"_shared{i}") < len(group)).cast("int") if group else (F.col("_shared0") < 0).cast("int")

    def used(column: str) -> Column:
        return F.when(F.col("level").isin([i for i, group in enumerate(columns) if column in group]), F.col(column)).alias(column)

    def named(part: int) -> Column:
        return F.get(F.array(*[F.lit(level[part]) for level in levels]), F.col("level"))

    each = driven.select("*", F.posexplode(F.array(*map(enters, columns))).alias("level", "vehicles"))
    return each.select("level", *map(used, CUBE), "vehicles", "steps", "kmh", "timed").groupBy("level", *CUBE).agg(
        F.sum("steps").alias("traversals"), F.sum("vehicles").alias("vehicles"), F.try_divide(F.sum("kmh"), F.sum("timed")).alias("mean_speed_kmh"),
    ).select(named(0).alias("place_level"), named(1).alias("time_level"), named(2).alias("by_country"), *CUBE, "traversals", "vehicles", "mean_speed_kmh")


def traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One table with all subtotals that the traffic dashboard shows, of real plates."""
    steps = section_steps_of(spark, tables_dir, real_plates=True).select("plate", *SECTION, "arrived_at", "country", "speed_kmh")
    return cube(steps, read_road_sections(spark, tables_dir))


TRAFFIC_CUBE_SQL = STEPS_SQL + """
, d AS (
  SELECT plate, road, sp.entry_gate, sp.exit_gate, CAST(arrived_at AS DATE) AS day, CAST(hour(arrived_at) AS INTEGER) AS hour,
         nullif(upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')), '') AS country, speed_kmh
  FROM sp JOIN (SELECT DISTINCT * FROM road_sections) q
    ON sp.entry_gate = q.entry_gate AND sp.exit_gate = q.exit_gate AND sp.length_km IS NOT DISTINCT FROM q.length_km
  WHERE plate <> 0
)
SELECT CASE WHEN grouping(entry_gate) = 0 THEN 'section' WHEN grouping(road) = 0 THEN 'road' ELSE 'all' END AS place_level,
       CASE WHEN grouping(day) + grouping(hour) = 0 THEN 'day_hour' WHEN grouping(day) = 0 THEN 'day'
            WHEN grouping(hour) = 0 THEN 'hour' ELSE 'all' END AS time_level,
       grouping(country) = 0 AS by_country, road, entry_gate, exit_gate, day, hour, country,
       count(*) AS traversals, count(DISTINCT plate) AS vehicles, avg(speed_kmh) AS mean_speed_kmh
FROM d GROUP BY GROUPING SETS ((), road, (road, entry_gate, exit_gate)), GROUPING SETS ((), day, hour, (day, hour)), GROUPING SETS ((), country)
HAVING count(*) > 0
"""

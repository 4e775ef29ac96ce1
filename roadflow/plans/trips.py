"""Trips: a plate's reads split wherever it is unseen for longer than a gap.

Trip numbers come from a running count of trip starts per plate. Real plates
are windowed by plate alone, so all their steps share one shuffle and one sort;
plate 0 goes its own way through time buckets, so that no task gets all of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.speed import travel_seconds
from roadflow.operators.ordering import DEFAULT_BUCKET_SECONDS, HOT_KEY, with_previous, with_running_sum
from roadflow.operators.routes import common_runs
from roadflow.operators.steps import plate_steps, section_steps
from roadflow.plans.common import reads_and_sections
from roadflow.session import checkpointed

DEFAULT_GAP_SECONDS = 30 * 60

TRIPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM plate_reads WHERE ts IS NOT NULL),
o AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS start
  FROM r WINDOW w AS (PARTITION BY plate ORDER BY ts, read_id)
),
n AS (SELECT *, sum(start) OVER (PARTITION BY plate ORDER BY ts, read_id ROWS UNBOUNDED PRECEDING) AS trip_no FROM o),
trips AS (
  SELECT plate, CAST(trip_no AS INTEGER) AS trip_no, min(ts) AS start_ts, max(ts) AS end_ts,
         arg_min_null(gate, (ts, read_id)) AS first_gate, arg_max_null(gate, (ts, read_id)) AS last_gate, count(*) AS reads
  FROM n GROUP BY plate, trip_no
)
"""


def numbered_reads(
    reads: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Reads with non-null ts, each with its plate's `trip_no` (1-based)."""
    timed = reads.filter(F.col("ts").isNotNull())
    prev = with_previous(timed, ["plate"], ["ts", "read_id"], ["ts"], out="_prev", bucket_seconds=bucket_seconds)
    started = prev.withColumn(
        "_start",
        F.when(
            F.col("_prev").isNull() | (travel_seconds(F.col("_prev.ts"), F.col("ts")) > gap_seconds), 1
        ).otherwise(0),
    ).drop("_prev")
    return with_running_sum(
        started, ["plate"], ["ts", "read_id"], "_start", "trip_no", bucket_seconds=bucket_seconds
    ).withColumn(
        "trip_no", F.col("trip_no").cast("int")
    ).drop("_start")


def real_and_unreadable(reads: DataFrame) -> list[tuple[DataFrame, int | None]]:
    """Reads of real plates and of plate 0, each with the width of its time buckets.

    Ordering by buckets reads its input several times, so plate 0 is written out once.
    """
    unreadable = F.col("plate").eqNullSafe(F.lit(HOT_KEY))
    return [(reads.filter(~unreadable), None), (checkpointed(reads.filter(unreadable)), DEFAULT_BUCKET_SECONDS)]


def trips_from_reads(numbered: DataFrame) -> DataFrame:
    order = F.struct("ts", "read_id")
    return numbered.groupBy("plate", "trip_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.min_by("gate", order).alias("first_gate"),
        F.max_by("gate", order).alias("last_gate"),
        F.count(F.lit(1)).alias("reads"),
    )


def trip_paths(reads: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """The gates of each real plate's trips in driving order (`path`), with the trip's number and start.

    A gate read several times in a row counts once; reads without a gate are
    passed over. A vehicle can only drive so far without a pause, so paths stay
    short however much data there is.
    """
    numbered = numbered_reads(reads.where(F.col("plate") != HOT_KEY), gap_seconds, None)
    gates = F.transform(F.sort_array(F.collect_list(F.when(F.col("gate").isNotNull(), F.struct("ts", "read_id", "gate")))), lambda read: read["gate"])
    trips = numbered.groupBy("plate", "trip_no").agg(F.min("ts").alias("start_ts"), gates.alias("_gates"))
    path = F.filter("_gates", lambda gate, i: (i == 0) | (gate != F.get("_gates", i - 1)))
    return trips.select("plate", "trip_no", "start_ts", path.alias("path"))


def real_trips(reads: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per trip of a real plate."""
    return trips_from_reads(numbered_reads(reads.filter(F.col("plate") != HOT_KEY), gap_seconds, None))


def plate_trips(spark: SparkSession, tables_dir: str, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per trip: number, start and end time, first and last gate, reads."""
    reads, _ = reads_and_sections(spark, tables_dir)
    real, unreadable = [trips_from_reads(numbered_reads(part, gap_seconds, width)) for part, width in real_and_unreadable(reads)]
    return real.union(unreadable)


PLATE_TRIPS_SQL = TRIPS_SQL + """
SELECT plate, trip_no, timezone('UTC', start_ts) AS start_ts, timezone('UTC', end_ts) AS end_ts,
       first_gate, last_gate, reads FROM trips
"""


def trip_od_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between each first and last gate, with distinct plates and mean duration."""
    reads, _ = reads_and_sections(spark, tables_dir)
    trips = real_trips(reads).filter(F.col("reads") > 1)
    return trips.groupBy(
        F.col("first_gate").alias("origin_gate"), F.col("last_gate").alias("destination_gate")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("plate").alias("plates"),
        F.avg(travel_seconds("start_ts", "end_ts")).alias("mean_duration_s"),
    )


TRIP_OD_MATRIX_SQL = TRIPS_SQL + """
SELECT first_gate AS origin_gate, last_gate AS destination_gate, count(*) AS trips,
       count(DISTINCT plate) AS plates, avg(epoch(end_ts) - epoch(start_ts)) AS mean_duration_s
FROM trips WHERE plate <> 0 AND reads > 1 GROUP BY ALL
"""


def trip_section_steps(
    spark: SparkSession, tables_dir: str, gap_seconds: int = DEFAULT_GAP_SECONDS, real_plates: bool = False
) -> DataFrame:
    """Section traversal steps that lie inside one trip (both reads in the same trip), of all plates or of real ones."""
    reads, sections = reads_and_sections(spark, tables_dir)

    def steps_of(numbered: DataFrame, width: int | None) -> DataFrame:
        return plate_steps(numbered.filter(F.col("gate").isNotNull()), width, extra_carry=("trip_no",))

    if real_plates:
        steps = steps_of(numbered_reads(reads.filter(F.col("plate") != HOT_KEY), gap_seconds, None), None)
    else:
        (real, _), (unreadable, width) = real_and_unreadable(reads)
        steps = steps_of(numbered_reads(real, gap_seconds, None), None).union(
            steps_of(checkpointed(numbered_reads(unreadable, gap_seconds, width)), width))
    return section_steps(steps.filter(F.col("prev_trip_no") == F.col("trip_no")), sections)


def trip_speeds(spark: SparkSession, tables_dir: str, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per trip, distance over traversed sections and true average speed."""
    crossed = trip_section_steps(spark, tables_dir, gap_seconds).filter(F.col("length_km").isNotNull())
    return crossed.groupBy("plate", "trip_no").agg(
        F.count(F.lit(1)).alias("sections"),
        F.sum("length_km").alias("distance_km"),
        F.sum("travel_s").alias("travel_s"),
    ).withColumn("avg_speed_kmh", F.try_divide(F.col("distance_km") * F.lit(3600.0), F.col("travel_s")))


TRIP_SPEEDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM plate_reads WHERE ts IS NOT NULL),
o AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS start
  FROM r WINDOW w AS (PARTITION BY plate ORDER BY ts, read_id)
),
n AS (SELECT *, sum(start) OVER (PARTITION BY plate ORDER BY ts, read_id ROWS UNBOUNDED PRECEDING) AS trip_no FROM o),
g AS (
  SELECT *, lag(gate) OVER w AS prev_gate, lag(ts) OVER w AS prev_ts, lag(trip_no) OVER w AS prev_trip
  FROM n WHERE gate IS NOT NULL WINDOW w AS (PARTITION BY plate ORDER BY ts, read_id)
),
s AS (SELECT DISTINCT entry_gate, exit_gate, length_km FROM road_sections),
st AS (
  SELECT g.plate, g.trip_no, s.length_km, CAST(epoch(g.ts) - epoch(g.prev_ts) AS BIGINT) AS travel_s
  FROM g JOIN s ON g.prev_gate = s.entry_gate AND g.gate = s.exit_gate
  WHERE g.prev_trip = g.trip_no AND s.length_km IS NOT NULL
)
SELECT plate, CAST(trip_no AS INTEGER) AS trip_no, count(*) AS sections, sum(length_km) AS distance_km,
       sum(travel_s) AS travel_s, sum(length_km) * 3600 / NULLIF(sum(travel_s), 0) AS avg_speed_kmh
FROM st GROUP BY plate, trip_no
"""


def trip_routes(spark: SparkSession, tables_dir: str, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Each real plate's trips as ordered lists of traversed sections with times and speeds.

    A trip of a real vehicle is bounded by how long one can drive without a
    30-minute gap, so each row stays small however much data there is.
    Plate 0 (unreadable) is left out: its reads belong to many vehicles.
    """
    steps = trip_section_steps(spark, tables_dir, gap_seconds, real_plates=True)
    legs = F.sort_array(F.collect_list(F.struct("departed_at", "arrived_at", "entry_gate", "exit_gate", "speed_kmh")))
    return steps.groupBy("plate", "trip_no").agg(legs.alias("sections")).select(
        "plate", "trip_no", "sections", F.size("sections").cast("long").alias("traversals")
    )


TRIP_ROUTES_SQL = """
WITH r AS (SELECT DISTINCT * FROM plate_reads WHERE ts IS NOT NULL),
o AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS start
  FROM r WINDOW w AS (PARTITION BY plate ORDER BY ts, read_id)
),
n AS (SELECT *, sum(start) OVER (PARTITION BY plate ORDER BY ts, read_id ROWS UNBOUNDED PRECEDING) AS trip_no FROM o),
g AS (
  SELECT *, lag(gate) OVER w AS prev_gate, lag(ts) OVER w AS prev_ts, lag(trip_no) OVER w AS prev_trip
  FROM n WHERE gate IS NOT NULL WINDOW w AS (PARTITION BY plate ORDER BY ts, read_id)
),
s AS (SELECT DISTINCT entry_gate, exit_gate, length_km FROM road_sections),
st AS (
  SELECT g.plate, g.trip_no, g.prev_ts AS departed_at, g.ts AS arrived_at, s.entry_gate, s.exit_gate,
         s.length_km * 3600 / NULLIF(CAST(epoch(g.ts) - epoch(g.prev_ts) AS BIGINT), 0) AS speed_kmh
  FROM g JOIN s ON g.prev_gate = s.entry_gate AND g.gate = s.exit_gate
  WHERE g.prev_trip = g.trip_no AND g.plate <> 0
)
SELECT plate, CAST(trip_no AS INTEGER) AS trip_no,
       list(struct_pack(departed_at := timezone('UTC', departed_at), arrived_at := timezone('UTC', arrived_at),
                        entry_gate := entry_gate, exit_gate := exit_gate, speed_kmh := speed_kmh)
            ORDER BY departed_at, arrived_at, entry_gate, exit_gate) AS sections,
       count(*) AS traversals
FROM st GROUP BY plate, trip_no
"""


def common_routes(spark: SparkSession, tables_dir: str, min_percent: float = 1.0) -> DataFrame:
    """Routes that at least `min_percent` % of the trips of real plates follow, to plan signs and diversions."""
    reads, _ = reads_and_sections(spark, tables_dir)
    return common_runs(trip_paths(reads), min_percent)


COMMON_ROUTES_SQL = TRIPS_SQL + """
, g AS (
  SELECT plate, trip_no, ts, read_id, gate, lag(gate) OVER (PARTITION BY plate, trip_no ORDER BY ts, read_id) AS before
  FROM n WHERE gate IS NOT NULL AND plate <> 0
),
p AS (SELECT plate, trip_no, list(gate ORDER BY ts, read_id) AS path FROM g WHERE before IS NULL OR before <> gate GROUP BY ALL),
ends AS (SELECT *, unnest(generate_series(2, len(path))) AS last FROM p),
runs AS (SELECT DISTINCT plate, trip_no, path[first:last] AS route FROM (SELECT *, unnest(generate_series(1, last - 1)) AS first FROM ends))
SELECT route, count(*) AS trips, count(*) / (SELECT count(*) FROM p) AS share
FROM runs GROUP BY route HAVING count(*) * 100 >= (SELECT count(*) FROM p)
"""


def anonymous_trips(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Trip counts between gates that can be given away: no row tells of fewer than `k` vehicles, but for the one withheld.

    Trips are counted by hour; hours with too few vehicles are counted by day, and then over
    all days. Groups that stay too small are summed up in one row without gates.
    """
    reads, _ = reads_and_sections(spark, tables_dir)
    gates = [F.col("first_gate").alias("origin_gate"), F.col("last_gate").alias("destination_gate")]
    rest = real_trips(reads).filter("reads > 1").select(*gates, F.col("start_ts").alias("starts_at"), "plate", F.lit(1).cast("long").alias("trips"))
    published = []
    for level in ("hour", "day", "all"):
        start = F.lit(None).cast("timestamp") if level == "all" else F.date_trunc(level, "starts_at")
        # One row for each vehicle of a group: what is left over is grouped again by the vehicles in it.
        vehicles = checkpointed(rest.groupBy(F.struct("origin_gate", "destination_gate", start.alias("starts_at")).alias("group"), "plate").agg(F.sum("trips").alias("trips")))
        groups = vehicles.groupBy("group").agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("plates"))
        published.append(groups.filter(F.col("plates") >= k).select(F.lit(level).alias("level"), "group.*", "trips", "plates"))
        rest = vehicles.join(groups.filter(F.col("plates") < k).select("group"), "group").select("group.*", "plate", "trips")
    nothing = [F.lit(None).cast(kind).alias(c) for c, kind in (("origin_gate", "int"), ("destination_gate", "int"), ("starts_at", "timestamp"))]
    withheld = rest.agg(F.sum("trips").alias("trips"), F.countDistinct("plate").alias("plates")).filter("plates > 0")
    return reduce(DataFrame.union, [*published, withheld.select(F.lit("withheld").alias("level"), *nothing, "trips", "plates")])


ANONYMOUS_TRIPS_SQL = TRIPS_SQL + """
, t AS (SELECT plate, first_gate AS o, last_gate AS d, timezone('UTC', start_ts) AS s FROM trips WHERE plate <> 0 AND reads > 1),
h AS (SELECT *, date_trunc('hour', s) AS h, date_trunc('day', s) AS day FROM t),
by_hour AS (SELECT o, d, h, count(*) AS trips, count(DISTINCT plate) AS plates FROM h GROUP BY ALL),
r1 AS (SELECT h.* FROM h JOIN by_hour b ON h.o IS NOT DISTINCT FROM b.o AND h.d IS NOT DISTINCT FROM b.d AND h.h = b.h WHERE plates < 5),
by_day AS (SELECT o, d, day, count(*) AS trips, count(DISTINCT plate) AS plates FROM r1 GROUP BY ALL),
r2 AS (SELECT r1.* FROM r1 JOIN by_day b ON r1.o IS NOT DISTINCT FROM b.o AND r1.d IS NOT DISTINCT FROM b.d AND r1.day = b.day WHERE plates < 5),
overall AS (SELECT o, d, count(*) AS trips, count(DISTINCT plate) AS plates FROM r2 GROUP BY ALL),
r3 AS (SELECT r2.* FROM r2 JOIN overall b ON r2.o IS NOT DISTINCT FROM b.o AND r2.d IS NOT DISTINCT FROM b.d WHERE plates < 5)
SELECT 'hour' AS level, o AS origin_gate, d AS destination_gate, h AS starts_at, trips, plates FROM by_hour WHERE plates >= 5
UNION ALL SELECT 'day', o, d, day, trips, plates FROM by_day WHERE plates >= 5
UNION ALL SELECT 'all', o, d, NULL, trips, plates FROM overall WHERE plates >= 5
UNION ALL SELECT 'withheld', NULL, NULL, NULL, count(*), count(DISTINCT plate) FROM r3 HAVING count(*) > 0
"""

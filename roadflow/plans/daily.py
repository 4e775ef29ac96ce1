"""Whole batches over the daily export files: the section report of each day, and their replay as a topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.functions.speed import speed_kmh, travel_seconds
from roadflow.functions.timeparse import combine_day_time, format_wire_ts
from roadflow.operators.matching import match_sections
from roadflow.plans.exports import EXPORT_LINES_SQL, cleaned_rows, read_cleaned, scan_export_lines, write_cleaned_days
from roadflow.session import checkpointed, work_dir
from roadflow.sources.exports import file_day
from roadflow.sources.tables import read_road_sections
from roadflow.streaming import topic_log

SECTION = ["entry_gate", "exit_gate", "length_km"]


def day_report(detections: DataFrame, road_sections: DataFrame) -> DataFrame:
    """Traversals, vehicles and mean speed of each section on each `file_day`, every day by itself.

    A vehicle counts on the section of its latest traversal of the day.
    """
    passages = match_sections(detections, road_sections).where("entry_gate IS NOT NULL").groupBy("file_day", "plate", *SECTION).agg(
        F.min("ts").alias("departed_at"), F.max("ts").alias("arrived_at"), F.count("ts").alias("sightings"))
    # A plate has one passage of each section and day at most, plate 0 as well.
    latest = Window.partitionBy("file_day", "plate").orderBy(*[F.desc(c) for c in ("departed_at", "arrived_at", *SECTION)])
    traversals = passages.where("sightings = 2").withColumn("latest", F.row_number().over(latest) == 1)
    return traversals.groupBy("file_day", *SECTION).agg(
        F.count(F.lit(1)).alias("traversals"), F.count_if("latest").alias("vehicles"),
        F.avg(speed_kmh("length_km", travel_seconds("departed_at", "arrived_at"))).alias("mean_speed_kmh"))


def update_day_reports(lines: DataFrame, road_sections: DataFrame, root: str) -> DataFrame:
    """Replace the days that `lines` has files of, and return the reports of all days kept under `root`.

    `lines` holds all lines of the files of its days. Cleaned files (`days`), rejected lines
    with their reason (`quarantine`) and reports (`reports`) have one folder for
    each day, and only the given days are read and analysed again. A day that
    is left without rows keeps one blank row, which readers skip.
    """
    spark = lines.sparkSession
    kept, rejected = cleaned_rows(lines)
    days = [r[0] for r in lines.select(file_day("file_name").alias("file_day")).distinct().collect() if r[0] is not None]
    blank = spark.createDataFrame([(d,) for d in days], "file_day date")
    write_cleaned_days(kept.unionByName(blank, allowMissingColumns=True), os.path.join(root, "days"))
    _replace_days(rejected.withColumn("file_day", file_day("file_name")), os.path.join(root, "quarantine"))
    cleaned = read_cleaned(spark, os.path.join(root, "days"), days).where("plate IS NOT NULL AND corrupt_line IS NULL")
    detections = cleaned.withColumn("ts", combine_day_time("file_day", "time_of_day"))
    report = day_report(detections.select("file_day", "plate", "gate", "ts"), road_sections)
    _replace_days(report.unionByName(blank, allowMissingColumns=True), os.path.join(root, "reports"))
    return spark.read.schema(report.schema).parquet(os.path.join(root, "reports")).where("entry_gate IS NOT NULL").select(report.columns)


def _replace_days(rows: DataFrame, path: str) -> None:
    rows.repartition("file_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_day").parquet(path)


def export_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The section report of every day, from the raw export files to the finished table."""
    return update_day_reports(scan_export_lines(spark, tables_dir), read_road_sections(spark, tables_dir), work_dir(spark, "export_day_report"))


KEPT_LINES_SQL = EXPORT_LINES_SQL + """
, k AS (SELECT * FROM c WHERE n = 5 AND plate IS NOT NULL AND gate IS NOT NULL AND ts IS NOT NULL AND CAST(ts AS DATE) = file_day)
"""

EXPORT_DAY_REPORT_SQL = KEPT_LINES_SQL + """
, s AS (SELECT DISTINCT entry_gate, exit_gate, length_km FROM road_sections),
v AS (
  SELECT file_day, plate, entry_gate, exit_gate, length_km, min(ts) AS departed_at, max(ts) AS arrived_at
  FROM k JOIN s ON gate = entry_gate OR gate = exit_gate GROUP BY ALL HAVING count(*) = 2
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY file_day, plate ORDER BY departed_at DESC, arrived_at DESC, entry_gate DESC, exit_gate DESC,
                               length_km DESC NULLS LAST) = 1 AS latest
  FROM v
)
SELECT file_day, entry_gate, exit_gate, length_km, count(*) AS traversals, count_if(latest) AS vehicles,
       avg(length_km * 1000 / nullif(epoch(arrived_at) - epoch(departed_at), 0) * 3.6) AS mean_speed_kmh
FROM o GROUP BY ALL
"""


def replay(lines: DataFrame, start: str, topic: str, quarantine: str) -> DataFrame:
    """Publish the detections of export lines to a topic in time order, moved so that the first is sent at `start`.

    Returns file_name, line_no, sent_at and value of every record. Lines that are no
    detections of their day, and those whose country holds a comma, which
    would read as one more field, go to `quarantine` with a reason.
    """
    kept, rejected = cleaned_rows(lines)
    dated = checkpointed(kept.withColumn("ts", combine_day_time("file_day", "time_of_day")))
    first = dated.agg(F.min(F.unix_seconds("ts"))).first()[0] or 0
    sent_at = F.timestamp_seconds(F.unix_seconds(F.lit(start).cast("timestamp")) + F.unix_seconds("ts") - first)
    comma = F.coalesce(F.contains("country", F.lit(",")), F.lit(False))
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("plate", "gate", "lane")]
    records = dated.where(~comma).withColumn("sent_at", sent_at).select(
        "file_name", "line_no", "sent_at", "gate", F.concat_ws(",", *fields, format_wire_ts("sent_at"), F.coalesce("country", F.lit(""))).alias("value"))
    topic_log.publish(records.select("file_name", "line_no", F.col("sent_at").alias("msg_time"), F.col("gate").alias("msg_key"), "value"),
                      ["msg_time", "file_name", "line_no"], topic)
    unsent = dated.where(comma).select("file_name", "line_no", F.lit("comma").alias("reason")).join(lines, ["file_name", "line_no"])
    rejected.unionByName(unsent.select(rejected.columns)).write.mode("overwrite").parquet(quarantine)
    return records.drop("gate")


def replay_exports(spark: SparkSession, tables_dir: str, start: str = "2030-01-01 00:00:00") -> DataFrame:
    """Replay the daily export files into a detection topic of their own."""
    root = work_dir(spark, "replay_exports")
    return replay(scan_export_lines(spark, tables_dir), start, os.path.join(root, "topic"), os.path.join(root, "quarantine"))


REPLAY_EXPORTS_SQL = KEPT_LINES_SQL + """
, m AS (SELECT *, TIMESTAMP '2030-01-01' + (ts - (SELECT min(ts) FROM k)) AS sent_at FROM k)
SELECT file_name, line_no, sent_at,
       concat(plate, ',', gate, ',', lane, ',', strftime(sent_at, '%Y-%m-%d %H:%M:%S'), ',', country) AS value
FROM m WHERE NOT coalesce(contains(country, ','), false)
"""

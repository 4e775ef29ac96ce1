"""Jobs over the daily export files: scan, day attribution, cleaning, re-reading.

Cleaning writes one folder per day (`file_day=YYYY-MM-DD`) of CSV files with
a header and only a time of day per row, ordered by time within the day, as
downstream replay tools expect. Rejected lines go to a quarantine table with
their file, line number and reason. A rerun replaces the days it writes and
leaves other days alone (dynamic partition overwrite).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from roadflow.functions.timeparse import combine_day_time
from roadflow.schemas import CLEANED_DETECTIONS
from roadflow.session import checkpointed, work_dir
from roadflow.sources.exports import (
    file_day,
    lines_of_their_day,
    split_export_lines,
    typed_export_lines,
    with_file_day,
)
from roadflow.sources.tables import read_export_lines as _scan_export_lines
from roadflow.sources.tables import spread

def scan_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines, spread over all cores (lines are long and parsing is CPU-bound)."""
    return spread(_scan_export_lines(spark, tables_dir))


CLEANED_SCHEMA = StructType(
    [StructField("file_day", DateType(), True)] + [f for f in CLEANED_DETECTIONS.fields if f.name != "file_day"]
)


def read_export_lines(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed detections of every data line, flagging malformed ones.

    Corrupt lines also go to a quarantine output (`quarantine_path`, by
    default a fresh folder under the shared checkpoint folder).
    """
    typed = checkpointed(typed_export_lines(scan_export_lines(spark, tables_dir)))
    target = quarantine_path or os.path.join(work_dir(spark, "read_export_lines"), "quarantine")
    typed.filter("corrupt").write.mode("overwrite").parquet(target)
    return typed


def file_day_of_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export line with the day of its file."""
    return with_file_day(scan_export_lines(spark, tables_dir)).select(
        "file_name", "line_no", "line", "file_day", "day_text"
    )


def drop_other_day_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed export rows dated on the day of their file."""
    return lines_of_their_day(scan_export_lines(spark, tables_dir))


def cleaned_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rejected lines) of the export cleaning step.

    Rejected: headers, empty lines, lines without exactly five fields, and
    lines whose plate, gate or time does not parse; lines of another day are
    rejected with reason `other_day`.
    """
    parsed = split_export_lines(lines).withColumn("file_day", file_day("file_name"))
    reason = (
        F.when(F.col("is_header"), "header")
        .when(F.col("is_empty"), "empty")
        .when(F.col("field_count") != 5, "field_count")
        .when(F.col("plate").isNull(), "plate")
        .when(F.col("gate").isNull(), "gate")
        .when(F.col("ts").isNull(), "time")
        .when(F.col("file_day").isNull(), "file_name")
        .when(F.to_date("ts") != F.col("file_day"), "other_day")
    )
    tagged = parsed.withColumn("reason", reason)
    kept = tagged.filter(F.col("reason").isNull()).select(
        "file_day", "plate", "gate", "lane",
        F.date_format("ts", "HH:mm:ss").alias("time_of_day"), "country", "file_name", "line_no",
    )
    rejected = tagged.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    return kept, rejected


def write_cleaned_days(kept: DataFrame, out_path: str, partitions: int | None = None) -> None:
    """Write kept rows as one CSV folder per day, ordered by time within the day.

    A range partitioning on (day, time, file, line) splits big days over many
    tasks; part files of a day follow each other in that order.
    """
    order = ["file_day", "time_of_day", "file_name", "line_no"]
    spark = kept.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = kept.repartitionByRange(n, *order).sortWithinPartitions(*order)
    (
        ordered.drop("file_name", "line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_day")
        .option("header", True)
        # Fields stay as written, blanks included.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_path)
    )


def clean_daily_exports_to(lines: DataFrame, out_path: str, quarantine_path: str) -> None:
    """Clean export lines into `out_path` (per day) and rejected lines into `quarantine_path`."""
    kept, rejected = cleaned_rows(lines)
    write_cleaned_days(kept, out_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)


def read_cleaned(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """Read cleaned daily files with their fixed schema and header; only `days` if given.

    A filter on file_day prunes whole day folders before any file is opened.
    Lines that do not fit keep their text in `corrupt_line`.
    """
    schema = StructType([*CLEANED_SCHEMA.fields, StructField("corrupt_line", StringType(), True)])
    df = spark.read.schema(schema).option("header", True).option("columnNameOfCorruptRecord", "corrupt_line").csv(path)
    if days is not None:
        df = df.filter(F.col("file_day").isin([F.lit(d).cast("date") for d in days]))
    return df


def detections_from_cleaned(cleaned: DataFrame) -> DataFrame:
    """Full timestamps for cleaned rows: their day plus their time of day, no rollover."""
    return cleaned.select(
        "plate", "gate", "lane", combine_day_time("file_day", "time_of_day").alias("ts"), "country"
    )


def clean_daily_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the export lines into per-day folders and return the cleaned table."""
    out = work_dir(spark, "clean_daily_exports")
    clean_daily_exports_to(
        scan_export_lines(spark, tables_dir), os.path.join(out, "days"), os.path.join(out, "quarantine")
    )
    # Part files of a day are numbered in row order, and lines keep their order within a file.
    return read_cleaned(spark, os.path.join(out, "days")).withColumns({
        "_file": F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1), "_line": F.monotonically_increasing_id(),
    }).orderBy("file_day", "time_of_day", "_file", "_line").select(
        "file_day", "plate", "gate", "lane", "time_of_day", "country"
    )


def read_cleaned_detections(spark: SparkSession, tables_dir: str, days: list[str] | None = None) -> DataFrame:
    """Clean the exports, then read the days back as full detections."""
    out = work_dir(spark, "read_cleaned_detections")
    clean_daily_exports_to(
        scan_export_lines(spark, tables_dir), os.path.join(out, "days"), os.path.join(out, "quarantine")
    )
    return detections_from_cleaned(read_cleaned(spark, os.path.join(out, "days"), days))


# Typed export lines in portable SQL: strict patterns, empty fields NULL.
EXPORT_LINES_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS text
  FROM export_lines
),
p AS (SELECT *, string_split(text, ';') AS parts FROM l),
f AS (
  SELECT *, len(parts) AS n, parts[1] AS f0, parts[2] AS f1, parts[3] AS f2, parts[4] AS f3, parts[5] AS f4
  FROM p
),
t AS (
  SELECT *, TRY_CAST(nullif(f0, '') AS BIGINT) AS plate, TRY_CAST(nullif(f1, '') AS INTEGER) AS gate,
         TRY_CAST(nullif(f2, '') AS DOUBLE) AS lane,
         CASE WHEN regexp_full_match(f3, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
              THEN TRY_STRPTIME(f3, '%Y-%m-%d %H:%M:%S') END AS ts,
         nullif(f4, '') AS country
  FROM f
),
c AS (
  SELECT *, n <> 5
         OR (coalesce(f0, '') <> '' AND plate IS NULL) OR (coalesce(f1, '') <> '' AND gate IS NULL)
         OR (coalesce(f2, '') <> '' AND lane IS NULL) OR (coalesce(f3, '') <> '' AND ts IS NULL) AS corrupt,
         CASE WHEN regexp_matches(file_name, '(^|/)\d{1,2}\.\d{2}\.\d{4}\.csv$')
              THEN TRY_STRPTIME(regexp_extract(file_name, '(\d{1,2})\.(\d{2})\.(\d{4})\.csv$', 0), '%d.%m.%Y.csv')::DATE
         END AS file_day
  FROM t WHERE coalesce(f0, '') <> 'plate' AND text <> ''
)
"""

READ_EXPORT_LINES_SQL = EXPORT_LINES_SQL + """
SELECT file_name, line_no, plate, gate, lane, ts, country, corrupt, CASE WHEN corrupt THEN line END AS raw FROM c
"""

DROP_OTHER_DAY_LINES_SQL = EXPORT_LINES_SQL + """
SELECT file_name, line_no, file_day, plate, gate, lane, ts, country FROM c
WHERE NOT corrupt AND CAST(ts AS DATE) = file_day
"""

FILE_DAY_OF_LINES_SQL = r"""
WITH d AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_matches(file_name, '(^|/)\d{1,2}\.\d{2}\.\d{4}\.csv$')
              THEN TRY_STRPTIME(regexp_extract(file_name, '(\d{1,2})\.(\d{2})\.(\d{4})\.csv$', 0), '%d.%m.%Y.csv')::DATE
         END AS file_day
  FROM export_lines
)
SELECT file_name, line_no, line, file_day, strftime(file_day, '%d.%m.%Y') AS day_text FROM d
"""

CLEAN_DAILY_EXPORTS_SQL = EXPORT_LINES_SQL + """
SELECT file_day, plate, gate, lane, strftime(ts, '%H:%M:%S') AS time_of_day, country FROM c
WHERE n = 5 AND plate IS NOT NULL AND gate IS NOT NULL AND ts IS NOT NULL AND CAST(ts AS DATE) = file_day
"""

READ_CLEANED_DETECTIONS_SQL = EXPORT_LINES_SQL + """
SELECT plate, gate, lane, ts, country FROM c
WHERE n = 5 AND plate IS NOT NULL AND gate IS NOT NULL AND ts IS NOT NULL AND CAST(ts AS DATE) = file_day
"""

"""Daily export files: ';'-separated lines, one file per day.

Lines are parsed with built-in string functions only (split, try_cast,
strict time patterns), so parsing runs inside whole-stage codegen. A line
that does not fit the fixed layout is flagged, never guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.text import empty_to_null, field_fails, typed_field, with_fields_once
from roadflow.functions.timeparse import parse_flexible_ts

EXPORT_FIELDS = 5
BOM = "\ufeff"  # byte-order mark some export files start with
# Last path part of an export file name: D.MM.YYYY.csv, D with one or two digits, MM with two.
FILE_DAY_PATTERN = r"(?:^|/)(\d{1,2})\.(\d{2})\.(\d{4})\.csv$"


def file_day(file_name: Column | str) -> Column:
    """The day named by an export file (1.03.2021.csv and 01.03.2021.csv give 2021-03-01)."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    d = F.regexp_extract(name, FILE_DAY_PATTERN, 1)
    m = F.regexp_extract(name, FILE_DAY_PATTERN, 2)
    y = F.regexp_extract(name, FILE_DAY_PATTERN, 3)
    return F.when(d != "", F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d"))


def with_file_day(lines: DataFrame) -> DataFrame:
    """Add file_day and day_text ('dd.MM.yyyy') from each line's file name."""
    return lines.withColumn("file_day", file_day("file_name")).withColumn(
        "day_text", F.date_format("file_day", "dd.MM.yyyy")
    )


def _clean_line() -> Column:
    # Drop a trailing carriage return and a leading byte-order mark.
    return F.regexp_replace(F.regexp_replace(F.col("line"), "\r$", ""), f"^{BOM}", "")


def split_export_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of each line plus flags: is_header, is_empty, field_count, corrupt.

    Keeps every input column. Typed fields are NULL when empty or unparseable.
    """
    text = _clean_line()
    parts = F.split(text, ";", -1)
    raw = [F.get(F.col("_parts"), i) for i in range(EXPORT_FIELDS)]
    plate = typed_field(raw[0], "bigint")
    gate = typed_field(raw[1], "int")
    lane = typed_field(raw[2], "double")
    ts = F.when(raw[3] != "", parse_flexible_ts(raw[3]))
    country = empty_to_null(raw[4])
    staged = lines.withColumn("_text", text).withColumn("_parts", parts)
    parsed = with_fields_once(staged, lines.columns, [
        (F.col("_parts")[0] == "plate").alias("is_header"),
        (F.col("_text") == "").alias("is_empty"),
        F.size("_parts").alias("field_count"),
        plate.alias("plate"),
        gate.alias("gate"),
        lane.alias("lane"),
        ts.alias("ts"),
        country.alias("country"),
        F.struct(*[r.alias(f"f{i}") for i, r in enumerate(raw)]).alias("_raw"),
    ])
    fails = (
        field_fails(F.col("_raw.f0"), F.col("plate"))
        | field_fails(F.col("_raw.f1"), F.col("gate"))
        | field_fails(F.col("_raw.f2"), F.col("lane"))
        | field_fails(F.col("_raw.f3"), F.col("ts"))
    )
    return parsed.withColumn(
        "corrupt", (F.col("field_count") != EXPORT_FIELDS) | F.coalesce(fails, F.lit(False))
    )


def typed_export_lines(lines: DataFrame) -> DataFrame:
    """One typed row per data line (headers and empty lines dropped), with corrupt and raw."""
    parsed = split_export_lines(lines).filter(~F.col("is_header") & ~F.col("is_empty"))
    return parsed.select(
        "file_name", "line_no", "plate", "gate", "lane", "ts", "country", "corrupt",
        F.when(F.col("corrupt"), F.col("line")).alias("raw"),
    )


def lines_of_their_day(lines: DataFrame) -> DataFrame:
    """Well-formed data lines whose UTC date equals the day of their file."""
    typed = typed_export_lines(lines).withColumn("file_day", file_day("file_name"))
    return typed.filter(~F.col("corrupt") & (F.to_date("ts") == F.col("file_day"))).select(
        "file_name", "line_no", "file_day", "plate", "gate", "lane", "ts", "country"
    )


# Raw export file layout; the time is read as text and parsed strictly.
RAW_EXPORT_SCHEMA = (
    "plate BIGINT, gate INT, lane DOUBLE, timestamp STRING, country STRING, raw STRING"
)


def read_export_files(spark, path: str) -> DataFrame:
    """Scan raw ';'-separated export files (with a header) into typed detections.

    A fixed schema, no inference. Lines that do not fit it keep their text in
    `raw` (Spark's corrupt-record column) and are flagged `corrupt`; the
    source file name is kept for day attribution.
    """
    df = (
        spark.read.schema(RAW_EXPORT_SCHEMA)
        .option("sep", ";")
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "raw")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    ts = parse_flexible_ts(F.regexp_replace(F.col("timestamp"), "\r$", ""))
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        "plate", "gate", "lane", ts.alias("ts"),
        empty_to_null(F.regexp_replace("country", "\r$", "")).alias("country"),
        (F.col("raw").isNotNull() | (F.col("timestamp").isNotNull() & ts.isNull())).alias("corrupt"),
        "raw",
    )

"""Fixed schemas of the input tables and of the decoded record layouts.

Jobs never infer types: every scan applies one of these schemas, so a file
with a drifted type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One camera read: plate 0 is the code for an unreadable plate.
PLATE_READS = _schema(
    ("read_id", LongType()),
    ("plate", LongType()),
    ("gate", IntegerType()),
    ("lane", DoubleType()),
    ("ts", TimestampType()),
    ("country", StringType()),
    ("received_at", TimestampType()),
)

# The section list: a directed stretch of road between two camera gates.
ROAD_SECTIONS = _schema(
    ("entry_gate", IntegerType()),
    ("exit_gate", IntegerType()),
    ("length_km", DoubleType()),
    ("road", StringType()),
)

# Speed limits of sections.
SECTION_LIMITS = _schema(
    ("entry_gate", LongType()),
    ("exit_gate", LongType()),
    ("limit_kmh", IntegerType()),
)

# A raw topic record as a table (partition, offset, broker time, key, text).
TOPIC_RECORDS = _schema(
    ("kafka_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("msg_time", TimestampType()),
    ("msg_key", StringType()),
    ("value", StringType()),
)

READ_MESSAGES = TOPIC_RECORDS
PASSAGE_MESSAGES = TOPIC_RECORDS

# One line of a daily export file.
EXPORT_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

# Cleaned daily exports: the day lives in the folder, the row keeps the time.
CLEANED_DETECTIONS = _schema(
    ("file_day", StringType()),
    ("plate", LongType()),
    ("gate", IntegerType()),
    ("lane", DoubleType()),
    ("time_of_day", StringType()),
    ("country", StringType()),
)

TABLES = {
    "plate_reads": PLATE_READS,
    "road_sections": ROAD_SECTIONS,
    "section_limits": SECTION_LIMITS,
    "read_messages": READ_MESSAGES,
    "passage_messages": PASSAGE_MESSAGES,
    "export_lines": EXPORT_LINES,
}

# Plate reads as stored in day-partitioned tables.
PLATE_READS_BY_DAY = StructType(PLATE_READS.fields + [StructField("day", DateType(), True)])

"""Topic records: decoding detection and passage records, encoding results.

Records are headerless comma-separated text. Decoding splits by position and
casts each field with `try_cast` or a strict time pattern, so a malformed
field becomes NULL and flags the record as corrupt instead of failing the
job. Encoding uses `to_csv`, which writes NULL fields as empty and keeps the
field count (plain `concat` would blank the whole record).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.text import empty_to_null, field_fails, typed_field, with_fields_once
from roadflow.functions.timeparse import WIRE_TS_FORMAT, parse_fixed_ts, parse_flexible_ts

TOPIC_COLUMNS = ["kafka_partition", "msg_offset", "msg_time"]
# Arrival order of records: broker time, then partition and offset.
RECORD_ORDER = ["msg_time", "kafka_partition", "msg_offset"]
PASSAGE_KEY = ["plate", "entry_gate", "exit_gate", "departed_at", "arrived_at"]


def _decode(records: DataFrame, fields: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    parts = F.split(F.col("value"), ",", -1)
    staged = records.withColumn("_parts", parts)
    typed: list[Column] = []
    fails: list[Column] = []
    for i, (name, kind) in enumerate(fields):
        raw = F.get(F.col("_parts"), i)
        if kind == "flex_ts":
            value = F.when(raw != "", parse_flexible_ts(raw))
        elif kind == "ts":
            value = F.when(raw != "", parse_fixed_ts(raw))
        elif kind == "string":
            value = empty_to_null(raw)
        else:
            value = typed_field(raw, kind)
        typed.append(value.alias(name))
        if kind != "string":
            fails.append(field_fails(raw, value))
    corrupt = (
        F.col("value").isNull()
        | (F.size(F.col("_parts")) != len(fields))
        | F.coalesce(F.greatest(*[f.cast("int") for f in fails]) == 1, F.lit(False))
    )
    return with_fields_once(staged, keep, [*typed, corrupt.alias("corrupt")])


DETECTION_LAYOUT = [("plate", "bigint"), ("gate", "int"), ("lane", "double"), ("ts", "flex_ts"), ("country", "string")]
PASSAGE_LAYOUT = [
    ("plate", "bigint"), ("entry_gate", "int"), ("exit_gate", "int"), ("length_km", "double"),
    ("departed_at", "ts"), ("arrived_at", "ts"), ("sightings", "int"),
]


def decode_detections(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """plate, gate, lane, ts, country and corrupt from detection records (batch or stream)."""
    keep = TOPIC_COLUMNS if keep is None else keep
    return _decode(records, DETECTION_LAYOUT, keep)


def decode_passages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The seven passage fields and corrupt from passage records (batch or stream)."""
    keep = TOPIC_COLUMNS if keep is None else keep
    return _decode(records, PASSAGE_LAYOUT, keep)


def good_passages(records: DataFrame) -> DataFrame:
    """Decoded passage records that are not corrupt."""
    return decode_passages(records).filter(~F.col("corrupt")).drop("corrupt")


def passage_traversals(decoded: DataFrame) -> DataFrame:
    """Records of a traversal: two sightings on a known pair of gates."""
    return decoded.filter(
        (F.col("sightings") == 2) & F.col("entry_gate").isNotNull() & F.col("exit_gate").isNotNull()
    )


def dedup_passage_records(decoded: DataFrame) -> DataFrame:
    """One row per (plate, gates, times), NULLs equal; values from the first copy by arrival.

    The first copy is the one with the smallest (msg_time, partition, offset).
    """
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    payload = F.struct("length_km", "sightings", "msg_time")
    return decoded.groupBy(*PASSAGE_KEY).agg(
        F.min_by(payload, order).alias("_first"), F.count(F.lit(1)).alias("copies")
    ).select(
        *PASSAGE_KEY, "_first.length_km", "_first.sightings",
        F.col("_first.msg_time").alias("first_msg_time"), "copies",
    )


def encode_passage_value() -> Column:
    """plate,entry_gate,exit_gate,length_km,departed_at,arrived_at,sightings; NULLs empty."""
    return encode_fields(
        F.col("plate").cast("string"),
        F.col("entry_gate").cast("string"),
        F.col("exit_gate").cast("string"),
        F.col("length_km").cast("string"),
        render_ts("departed_at"),
        render_ts("arrived_at"),
        F.col("sightings").cast("string"),
    )


def encode_fields(*cols: Column) -> Column:
    """Join already-rendered text fields with ',' keeping empty fields for NULLs."""
    return F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in cols])


def render_ts(c: str) -> Column:
    return F.date_format(F.col(c), WIRE_TS_FORMAT)

"""Travel time and speed expressions.

All arithmetic stays in JVM expressions so it runs inside whole-stage
codegen. Zero durations give NULL rather than an error (`try_divide`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def travel_seconds(departed: Column | str, arrived: Column | str) -> Column:
    """Whole seconds from `departed` to `arrived`."""
    return F.unix_seconds(_col(arrived)) - F.unix_seconds(_col(departed))


def speed_kmh(length_km: Column | str, travel_s: Column | str) -> Column:
    """length_km * 1000 / travel_s * 3.6, NULL for a zero duration or a missing length."""
    return F.try_divide(_col(length_km) * F.lit(1000.0), _col(travel_s)) * F.lit(3.6)


def rounded_speed_kmh(length_km: Column | str, travel_s: Column | str) -> Column:
    """`speed_kmh` rounded to a whole number, halves to even."""
    return F.rint(speed_kmh(length_km, travel_s))


def step_speed_kmh(length_km: Column | str, travel_s: Column | str) -> Column:
    """Speed of one step between consecutive reads: length_km * 3600 / travel_s."""
    return F.try_divide(_col(length_km) * F.lit(3600.0), _col(travel_s))

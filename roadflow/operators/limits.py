"""Speed limits of sections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.sections import sized_broadcast

SECTION = ["entry_gate", "exit_gate"]


def over_limit(traversals: DataFrame, section_limits: DataFrame, default_kmh: int = 130) -> DataFrame:
    """Traversals faster than their section's limit, with limit_kmh and excess_kmh (batch or stream).

    Sections without a limit have the default one; of several limits for one
    section the lowest counts.
    """
    limits = section_limits.groupBy(*[F.col(c).cast("int").alias(c) for c in SECTION]).agg(F.min("limit_kmh").alias("limit_kmh"))
    judged = traversals.join(sized_broadcast(limits), SECTION, "left").withColumn(
        "limit_kmh", F.coalesce(F.col("limit_kmh").cast("int"), F.lit(default_kmh)))
    return judged.filter("speed_kmh > limit_kmh").withColumn("excess_kmh", F.col("speed_kmh") - F.col("limit_kmh"))


def by_limit_period(traversals: DataFrame, dated_limits: DataFrame) -> DataFrame:
    """How fast each section was driven under each of its limits, by the limit valid when a traversal began.

    `dated_limits` has entry_gate, exit_gate, valid_from, valid_to (NULL: no
    end) and limit_kmh; the periods of a section do not overlap. They are joined
    as one list for each section, so no traversal is multiplied; one outside all periods
    counts nowhere. Every period gives a row, also without traversals.
    """
    period = F.struct("valid_from", "valid_to", "limit_kmh")
    lists = dated_limits.groupBy(*SECTION).agg(F.collect_list(period).alias("periods"))
    valid = F.filter("periods", lambda p: (p["valid_from"] <= F.col("departed_at")) & (p["valid_to"].isNull() | (F.col("departed_at") < p["valid_to"])))
    judged = traversals.where("speed_kmh IS NOT NULL").join(sized_broadcast(lists), SECTION).select(
        *SECTION, "speed_kmh", F.get(valid, F.lit(0)).alias("period")).select(*SECTION, "speed_kmh", "period.valid_from", "period.limit_kmh")
    totals = judged.groupBy(*SECTION, "valid_from").agg(
        F.count(F.lit(1)).alias("traversals"), F.count_if(F.col("speed_kmh") > F.col("limit_kmh")).alias("speeding"), F.avg("speed_kmh").alias("mean_speed_kmh"))
    return dated_limits.join(totals, [*SECTION, "valid_from"], "left").select(
        *SECTION, "valid_from", "valid_to", "limit_kmh", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("traversals", "speeding")], "mean_speed_kmh")

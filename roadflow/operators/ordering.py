"""Order-dependent operators that stay balanced when one key is huge.

"The previous read of the same plate" is naturally a window partitioned by
plate, but a plain `Window.partitionBy("plate")` sends every read of plate 0
(the unreadable-plate code, a tenth or more of all reads) to a single task.

Reads of a real plate are bounded by what one vehicle can drive, so they are
windowed by key alone. Reads of plate 0 are split into time buckets of a fixed
width. Only the first row of each bucket needs help from outside: it takes the
last row of the previous non-empty bucket, found with a second window over a
summary with one row per bucket. That summary is bounded by the time span, not
by the number of reads. The plan is the same at every size of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadflow.operators.sections import plan_size_bytes, sized_broadcast
from roadflow.session import checkpointed

# The key value that may hold a large share of all rows: plate 0, an unreadable plate.
HOT_KEY = 0
# Width of its time buckets: an hour of unreadable plates sorts within one task.
DEFAULT_BUCKET_SECONDS = 3600
# Summary rows (buckets of the hot key) that are broadcast; more are joined by a shuffle.
MAX_BROADCAST_BUCKETS = 500_000


# File bytes of reads that one task groups or orders: about 400,000 reads.
BYTES_PER_TASK = 4 << 20


def many_parts(source: DataFrame) -> int | None:
    """How many tasks a table of reads needs, if that is more than a shuffle has anyway."""
    parts = -(-(plan_size_bytes(source) or 0) // BYTES_PER_TASK)
    return parts if parts > int(source.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt_by(df: DataFrame, keys: list[str], source: DataFrame) -> DataFrame:
    """Deal the rows to tasks by `keys`, in more parts the larger the table `source` is that they come from.

    Later steps that group or order by these keys, alone or with others, need
    no shuffle of their own, and each task holds the same amount however large
    the table is.
    """
    parts = many_parts(source)
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)


def _hot(keys: list[str]) -> Column:
    return F.col("plate" if "plate" in keys else keys[0]) == HOT_KEY


def _bucket(keys: list[str], ts: str, bucket_seconds: int) -> Column:
    """The time bucket of a hot row; all rows of other keys share one."""
    return F.when(_hot(keys), F.floor(F.unix_seconds(F.col(ts)) / F.lit(bucket_seconds))).otherwise(F.lit(-1))


def _join_keys(left: str, right: str, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    out: str = "prev",
    ts: str = "ts",
    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add `out`: a struct of `carry` columns from the previous row of the same key.

    Rows are ordered by `order`, whose first column must be the non-null
    timestamp `ts`. The first row of each key gets NULL. `bucket_seconds`
    None splits no key: for callers that have left plate 0 out.
    """
    payload = F.struct(*[F.col(c) for c in carry])
    if bucket_seconds is None:
        return df.withColumn(out, F.lag(payload).over(Window.partitionBy(*keys).orderBy(*order)))
    b = df.withColumn("_bucket", _bucket(keys, ts, bucket_seconds))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn(out, F.lag(payload).over(in_bucket))

    last = b.filter(_hot(keys)).groupBy(*keys, "_bucket").agg(
        F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(across).alias("_carried")).filter("_carried IS NOT NULL")
    c = sized_broadcast(carried, MAX_BROADCAST_BUCKETS).alias("_c")
    joined = b.alias("_b").join(c, _join_keys("_b", "_c", keys + ["_bucket"]), "left")
    return joined.select(*[F.col(f"_b.{name}") for name in df.columns], F.coalesce(F.col(f"_b.{out}"), F.col("_c._carried")).alias(out))


def with_running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: dict[str, tuple[str, str]],
    ts: str = "ts",
    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add inclusive running aggregates per key in `order`: aggs = {out: (sum|min|max, column)}.

    Same layout as `with_previous`: the running value inside each (key,
    bucket) is combined with the aggregate of the key's earlier buckets,
    taken from a window over the per-bucket summary.
    """
    funcs = {"sum": F.sum, "min": F.min, "max": F.max}
    if bucket_seconds is None:
        running = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select("*", *[funcs[fn](col).over(running).alias(out) for out, (fn, col) in aggs.items()])
    b = df.withColumn("_bucket", _bucket(keys, ts, bucket_seconds))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    for out, (fn, col) in aggs.items():
        b = b.withColumn(f"_local_{out}", funcs[fn](col).over(in_bucket))
    totals = b.filter(_hot(keys)).groupBy(*keys, "_bucket").agg(
        *[funcs[fn](col).alias(f"_total_{out}") for out, (fn, col) in aggs.items()]
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket",
        *[funcs[fn](f"_total_{out}").over(before).alias(f"_offset_{out}") for out, (fn, col) in aggs.items()],
    )
    o = sized_broadcast(offsets, MAX_BROADCAST_BUCKETS).alias("_o")
    joined = b.alias("_b").join(o, _join_keys("_b", "_o", keys + ["_bucket"]), "left")
    combined = []
    for out, (fn, _) in aggs.items():
        local, offset = F.col(f"_b._local_{out}"), F.col(f"_o._offset_{out}")
        if fn == "sum":
            combined.append((local + F.coalesce(offset, F.lit(0))).alias(out))
        elif fn == "min":
            combined.append(F.least(local, offset).alias(out))
        else:
            combined.append(F.greatest(local, offset).alias(out))
    return joined.select(*[F.col(f"_b.{name}") for name in df.columns], *combined)


def with_running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str,
    ts: str = "ts",
    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add `out`: the inclusive running sum of `value` per key in `order`."""
    return with_running(df, keys, order, {out: ("sum", value)}, ts=ts, bucket_seconds=bucket_seconds)


def global_positions(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Sort the whole table and number its rows 1..n in that order, without one-task windows.

    The sort is a range-partitioned shuffle. The sorted result is
    checkpointed (to the shared checkpoint folder) so that partition
    boundaries are fixed; each row's position is then the number of rows in
    earlier partitions (a table with one row per partition) plus its index
    within its own partition.
    """
    ordered = checkpointed(df.orderBy(*order))
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_index", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_index") + F.lit(1))
        .drop("_part", "_index", "_offset")
    )

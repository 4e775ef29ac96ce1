"""Time normalisation: attach, strip and rebase."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from roadflow.operators.cleaning import attach_date, rebase_history, strip_dates
from roadflow.sources.tables import read_plate_reads


def test_attach_date_reads_one_digit_parts_and_never_rolls_over(spark):
    # Times made up for the test, including malformed ones.
    df = spark.createDataFrame(
        [(date(2016, 2, 1), "0:00:01"), (date(2016, 2, 1), "23:59:40"), (date(2016, 2, 1), "24:00:00"),
         (date(2016, 2, 1), "7:5:9"), (None, "01:00:00"), (date(2016, 2, 1), "1.023:59:02")],
        "day date, time_text string",
    )
    got = [r["ts"] for r in attach_date(df).collect()]
    assert got == [datetime(2016, 2, 1, 0, 0, 1), datetime(2016, 2, 1, 23, 59, 40), None,
                   datetime(2016, 2, 1, 7, 5, 9), None, None]
    # Midnight rollover is not guessed: 23:59:40 then 00:00:00 on the same day is -86,380 s.
    assert (got[0] - timedelta(seconds=1) - got[1]).total_seconds() == -86380


def test_strip_dates_round_trip(spark, sf_small):
    reads = read_plate_reads(spark, sf_small)
    stripped = strip_dates(reads).withColumnRenamed("time_of_day", "time_text")
    back = attach_date(stripped).select("read_id", "ts")
    diff = back.join(reads.select("read_id", F.col("ts").alias("orig")), "read_id").filter(
        ~F.col("ts").eqNullSafe(F.col("orig")))
    assert diff.count() == 0


def test_rebase_keeps_gaps(spark, sf_small):
    reads = read_plate_reads(spark, sf_small)
    moved = rebase_history(reads, "2030-01-01 00:00:00")
    assert moved.agg(F.min("ts")).first()[0] == datetime(2030, 1, 1)
    shift = moved.select("read_id", F.unix_seconds("ts").alias("a"), F.unix_seconds("received_at").alias("r")).join(
        reads.select("read_id", F.unix_seconds("ts").alias("b"), F.unix_seconds("received_at").alias("q")), "read_id")
    deltas = shift.select((F.col("a") - F.col("b")).alias("d"), (F.col("r") - F.col("q")).alias("e"))
    assert deltas.filter("d IS NOT NULL").select("d").distinct().count() == 1
    assert deltas.filter("d IS NOT NULL AND d <> e").count() == 0

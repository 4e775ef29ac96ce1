"""Export lines: parsing edge cases, day attribution and per-day cleaning."""

import os
from datetime import date, datetime

from roadflow.plans.exports import cleaned_rows, clean_daily_exports_to, detections_from_cleaned, read_cleaned
from roadflow.sources.exports import typed_export_lines, with_file_day

# Export lines made up for the test, several deliberately malformed.
LINES = [
    ("x/1.03.2021.csv", 1, "\ufeffplate;gate;lane;timestamp;country"),  # byte-order mark, then header
    ("x/1.03.2021.csv", 2, "5;947;1.0;2021-03-01 02:03:52;I"),
    ("x/1.03.2021.csv", 3, "6;359;;2021-03-01 7:05:09;\r"),
    ("x/1.03.2021.csv", 4, "7;359;1.02021-03-01 02:00:55;D"),
    ("x/1.03.2021.csv", 5, "8;359"),
    ("x/1.03.2021.csv", 6, ""),
    ("x/1.03.2021.csv", 7, "9A;359;1.0;2021-03-01 02:00:55;I"),
    ("x/1.03.2021.csv", 8, "10;359;2.0;2021-03-02 00:10:00;F"),
    ("x/1.03.2021.csv", 9, "11;359;2.0;2021-03-01 01:00:00;F"),
    ("x/12.03.2021.csv", 1, "12;359;2.0;2021-03-12 01:00:00;F"),
]
SCHEMA = "file_name string, line_no long, line string"


def test_parsing_flags_and_types(spark):
    out = {(r["file_name"], r["line_no"]): r for r in typed_export_lines(spark.createDataFrame(LINES, SCHEMA)).collect()}
    assert ("x/1.03.2021.csv", 1) not in out and ("x/1.03.2021.csv", 6) not in out
    ok = out[("x/1.03.2021.csv", 2)]
    assert (ok["plate"], ok["gate"], ok["lane"], ok["ts"], ok["country"], ok["corrupt"]) == (
        5, 947, 1.0, datetime(2021, 3, 1, 2, 3, 52), "I", False)
    one_digit = out[("x/1.03.2021.csv", 3)]
    assert one_digit["ts"] == datetime(2021, 3, 1, 7, 5, 9) and one_digit["lane"] is None
    assert one_digit["country"] is None and not one_digit["corrupt"]
    fused = out[("x/1.03.2021.csv", 4)]
    assert fused["corrupt"] and fused["plate"] == 7 and fused["lane"] is None and fused["raw"] == LINES[3][2]
    assert out[("x/1.03.2021.csv", 5)]["corrupt"]
    letters = out[("x/1.03.2021.csv", 7)]
    assert letters["corrupt"] and letters["plate"] is None


def test_file_day_pads_one_digit_days(spark):
    days = {r["file_name"]: (r["file_day"], r["day_text"]) for r in with_file_day(spark.createDataFrame(LINES, SCHEMA)).collect()}
    assert days["x/1.03.2021.csv"] == (date(2021, 3, 1), "01.03.2021")
    assert days["x/12.03.2021.csv"] == (date(2021, 3, 12), "12.03.2021")


def test_cleaning_keeps_own_day_and_rerun_replaces_days(spark, scratch):
    lines = spark.createDataFrame(LINES, SCHEMA)
    kept, rejected = cleaned_rows(lines)
    reasons = {r["line_no"]: r["reason"] for r in rejected.filter("file_name = 'x/1.03.2021.csv'").collect()}
    assert reasons == {1: "header", 4: "field_count", 5: "field_count", 6: "empty", 7: "plate", 8: "other_day"}
    out, quarantine = os.path.join(scratch, "days"), os.path.join(scratch, "q")
    clean_daily_exports_to(lines, out, quarantine)
    clean_daily_exports_to(lines, out, quarantine)  # a rerun replaces, never appends
    rows = read_cleaned(spark, out).collect()
    assert sorted((r["file_day"], r["time_of_day"]) for r in rows) == [
        (date(2021, 3, 1), "01:00:00"), (date(2021, 3, 1), "02:03:52"), (date(2021, 3, 1), "07:05:09"),
        (date(2021, 3, 12), "01:00:00")]
    only = detections_from_cleaned(read_cleaned(spark, out, days=["2021-03-12"])).collect()
    assert [(r["plate"], r["ts"]) for r in only] == [(12, datetime(2021, 3, 12, 1, 0, 0))]
    assert sorted(d for d in os.listdir(out) if d.startswith("file_day=")) == [
        "file_day=2021-03-01", "file_day=2021-03-12"]


def test_read_export_files_from_disk(spark, scratch):
    from roadflow.sources.exports import read_export_files

    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    # A made-up export file; the last line is deliberately malformed.
    with open(os.path.join(folder, "1.03.2021.csv"), "w", encoding="utf-8") as f:
        f.write("plate;gate;lane;timestamp;country\n")
        f.write("5;947;1.0;2021-03-01 02:03:52;I\n")
        f.write("6;359;;2021-03-01 7:05:09;\n")
        f.write("7;359;1.02021-03-01 02:00:55;D\n")
    rows = sorted(read_export_files(spark, folder).collect(), key=lambda r: r["plate"])
    assert [(r["plate"], r["ts"], r["corrupt"]) for r in rows] == [
        (5, datetime(2021, 3, 1, 2, 3, 52), False),
        (6, datetime(2021, 3, 1, 7, 5, 9), False),
        (7, None, True),
    ]
    assert rows[0]["file_name"].endswith("1.03.2021.csv")


def test_country_keeps_its_blanks_and_rows_come_in_order(spark, scratch):
    from roadflow.plans.exports import clean_daily_exports

    # Made up for the test: blanks around countries, and a file whose month has one digit.
    lines = [("x/2.03.2021.csv", 1, "3;1;1.0;2021-03-02 09:00:00;d "), ("x/2.03.2021.csv", 2, "4;1;1.0;2021-03-02 08:00:00; I"),
             ("x/1.03.2021.csv", 1, "5;1;1.0;2021-03-01 10:00:00;F"), ("x/1.3.2021.csv", 1, "6;1;1.0;2021-03-01 07:00:00;F"),
             ("a/2.03.2021.csv", 7, "8;1;1.0;2021-03-02 09:00:00;H")]
    spark.createDataFrame(lines, SCHEMA).write.parquet(os.path.join(scratch, "export_lines.parquet"))
    rows = [(r["file_day"].day, r["plate"], r["country"]) for r in clean_daily_exports(spark, scratch).collect()]
    assert rows == [(1, 5, "F"), (2, 4, " I"), (2, 8, "H"), (2, 3, "d ")]


def test_cleaned_lines_that_do_not_fit_are_shown(spark, scratch):
    folder = os.path.join(scratch, "file_day=2021-03-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as out:
        out.write("plate,gate,lane,time_of_day,country\n7,1,1.0,08:00:00,I\n7x,1,1.0,08:00:00,I\n")  # a letter in the plate
    got = {r["corrupt_line"]: r["plate"] for r in read_cleaned(spark, scratch).collect()}
    assert got == {None: 7, "7x,1,1.0,08:00:00,I": None}

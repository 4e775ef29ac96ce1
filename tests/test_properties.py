"""Property test: the latest-speed report equals a plain-Python computation on random reads."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sample import READ_SCHEMA

# A made-up network: a chain 1->2->3->4, a fork 2->5, and a section without length.
SECTIONS = [(1, 2, 5.0, "r"), (2, 3, 7.5, "r"), (3, 4, 2.0, "r"), (2, 5, 4.0, "s"), (4, 6, None, "r")]
BASE = datetime(2021, 3, 1, 8, 0, 0)

read = st.tuples(
    st.integers(min_value=0, max_value=3),                        # plate (0 = unreadable)
    st.one_of(st.none(), st.sampled_from([1, 2, 3, 4, 5, 6, 9])),  # gate (9 is on no section)
    st.one_of(st.none(), st.integers(min_value=0, max_value=900)),  # seconds after BASE
)


def brute_force(rows):
    by_id = {}
    for read_id, plate, gate, seconds in rows:
        by_id.setdefault(read_id, (plate, gate, seconds))
    passages = {}
    for plate, gate, seconds in by_id.values():
        for entry, exit_, km in {s[:3] for s in SECTIONS}:
            if gate is not None and gate in (entry, exit_):
                p = passages.setdefault((plate, entry, exit_, km), [])
                if seconds is not None:
                    p.append(seconds)
    latest = {}
    for (plate, entry, exit_, km), times in passages.items():
        if len(times) != 2:
            continue
        d, a = min(times), max(times)
        key = (d, a, entry, exit_)
        if plate not in latest or key > latest[plate][0]:
            speed = None if a == d or km is None else km * 1000 / (a - d) * 3.6
            latest[plate] = (key, (entry, exit_, a, speed))
    return {plate: v[1] for plate, v in latest.items()}


trip_read = st.tuples(
    st.integers(min_value=0, max_value=2),                        # plate
    st.one_of(st.none(), st.sampled_from([1, 2, 3])),             # gate
    st.integers(min_value=0, max_value=4 * 3600),                 # seconds after BASE
)


def brute_force_trips(rows, gap=1800):
    by_plate = {}
    for read_id, plate, gate, seconds in rows:
        by_plate.setdefault(plate, []).append((seconds, read_id, gate))
    trips = {}
    for plate, reads in by_plate.items():
        reads.sort()
        trip, prev = 0, None
        for seconds, read_id, gate in reads:
            if prev is None or seconds - prev > gap:
                trip += 1
            prev = seconds
            t = trips.setdefault((plate, trip), [])
            t.append((seconds, gate))
    return {
        key: (ts[0][0], ts[-1][0], ts[0][1], ts[-1][1], len(ts))
        for key, ts in trips.items()
    }


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip_read, min_size=1, max_size=30))
def test_trips_match_brute_force_with_small_buckets(spark, reads):
    from roadflow.plans.trips import numbered_reads, trips_from_reads

    rows = [(i, plate, gate, s) for i, (plate, gate, s) in enumerate(reads)]
    df = spark.createDataFrame(
        [(i, plate, gate, 1.0, BASE + timedelta(seconds=s), "I", BASE) for i, plate, gate, s in rows], READ_SCHEMA
    )
    # Ten-minute buckets force the boundary stitching that protects hot plates.
    trips = trips_from_reads(numbered_reads(df, bucket_seconds=600))
    got = {
        (r["plate"], r["trip_no"]): (int((r["start_ts"] - BASE).total_seconds()), int((r["end_ts"] - BASE).total_seconds()),
                                     r["first_gate"], r["last_gate"], r["reads"])
        for r in trips.collect()
    }
    assert got == brute_force_trips(rows)


# Fields for made-up export lines, valid and deliberately malformed.
plate_text = st.sampled_from(["5", "123456", "", "12A4", "0"])
gate_text = st.sampled_from(["947", "9", "", "9x7"])
lane_text = st.sampled_from(["1.0", "2.0", "", "x"])
time_text = st.one_of(
    st.tuples(st.integers(1, 12), st.integers(1, 28), st.integers(0, 25), st.integers(0, 59), st.integers(0, 60),
              st.booleans()).map(
        lambda t: (f"2021-{t[0]:02d}-{t[1]:02d} {t[2]:02d}:{t[3]:02d}:{t[4]:02d}" if t[5]
                   else f"2021-{t[0]}-{t[1]} {t[2]}:{t[3]}:{t[4]}")),
    st.sampled_from(["", "1.02021-03-01 02:00:55", "2021-03-01T02:00:55", "2021-03-01 002:00:55"]),
)
country_text = st.sampled_from(["I", "", "ch "])


def parse_line(line):
    """Plain-Python reading of one export line: (plate, gate, lane, ts, country, corrupt)."""
    import re

    fields = line.split(";")
    def get(i):
        return fields[i] if i < len(fields) else None

    bad = False

    def typed(text, pattern, cast):
        nonlocal bad
        if text is None or text == "":
            return None
        if re.fullmatch(pattern, text):
            return cast(text)
        bad = True
        return None

    plate = typed(get(0), r"\d+", int)
    gate = typed(get(1), r"\d+", int)
    lane = typed(get(2), r"\d+(\.\d+)?", float)
    ts = None
    if get(3):
        m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", get(3))
        try:
            ts = datetime(*map(int, m.groups())) if m else None
        except ValueError:
            ts = None
        bad = bad or ts is None
    country = get(4) or None
    return plate, gate, lane, ts, country, bad or len(fields) != 5


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(plate_text, gate_text, lane_text, time_text, country_text, st.integers(3, 6)),
                min_size=1, max_size=20))
def test_export_parsing_matches_plain_python(spark, specs):
    from roadflow.sources.exports import typed_export_lines

    lines = [";".join([p, g, l, t, c, "extra"][:n]) for p, g, l, t, c, n in specs]
    df = spark.createDataFrame([("x/1.03.2021.csv", i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no long, line string")
    got = {r["line_no"]: (r["plate"], r["gate"], r["lane"], r["ts"], r["country"], r["corrupt"])
           for r in typed_export_lines(df).collect()}
    want = {i + 1: parse_line(line) for i, line in enumerate(lines) if line != ""}
    assert got == want


passage = st.tuples(
    st.one_of(st.none(), st.integers(0, 10**7)),
    st.one_of(st.none(), st.integers(1, 999)),
    st.one_of(st.none(), st.integers(1, 999)),
    st.one_of(st.none(), st.floats(min_value=0.1, max_value=60, allow_nan=False).map(lambda x: round(x, 2))),
    st.one_of(st.none(), st.integers(0, 7 * 86400)),
    st.one_of(st.none(), st.integers(0, 3600)),
    st.one_of(st.none(), st.integers(1, 4)),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(passage, min_size=1, max_size=20))
def test_passage_records_round_trip(spark, items):
    from roadflow.operators.records import decode_passages, encode_passage_value

    rows = [
        (plate, entry, exit_, km,
         None if dep is None else BASE + timedelta(seconds=dep),
         None if dep is None or dur is None else BASE + timedelta(seconds=dep + dur), n)
        for plate, entry, exit_, km, dep, dur, n in items
    ]
    schema = ("plate long, entry_gate int, exit_gate int, length_km double, departed_at timestamp, "
              "arrived_at timestamp, sightings int")
    values = spark.createDataFrame(rows, schema).select(encode_passage_value().alias("value"))
    records = values.selectExpr("0 AS kafka_partition", "CAST(0 AS BIGINT) AS msg_offset",
                                "CAST(NULL AS TIMESTAMP) AS msg_time", "CAST(NULL AS STRING) AS msg_key", "value")
    decoded = decode_passages(records).collect()
    assert not any(r["corrupt"] for r in decoded)
    back = sorted((tuple(r)[3:10] for r in decoded), key=repr)
    assert back == sorted(rows, key=repr)

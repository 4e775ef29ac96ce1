"""A small road network and three vehicles, with results worked out by hand.

All plates, gates, lengths and times are made up for the tests. Vehicles pass
one gate a minute, so a section of n km is driven at 60 * n km/h.
"""

import os
from datetime import datetime, timedelta

SECTIONS = [
    (301, 302, 5.0, "north"),
    (302, 303, 8.0, "north"),
    (303, 304, 12.0, "north"),
    (304, 305, 6.0, "north"),
    (305, 306, 9.0, "north"),
    (401, 402, 4.0, "south"),
    (402, 403, 10.0, "south"),
    (403, 404, 7.0, "south"),
]

DAY = datetime(2022, 5, 3)
# (plate, lane, country, gates, first second after midnight)
VEHICLES = [
    (71, 2.0, "D", [302, 303, 304], 0),
    (72, 1.0, "I", [301, 302, 303, 304, 305], 10),
    (73, 1.0, "CH", [401, 402, 403], 20),
]

# Latest section, arrival second, latest speed, mean speed.
EXPECTED = {
    71: ((303, 304), 120, 720.0, 600.0),
    72: ((304, 305), 250, 360.0, 465.0),
    73: ((402, 403), 140, 600.0, 420.0),
}

READ_SCHEMA = "read_id bigint, plate bigint, gate int, lane double, ts timestamp, country string, received_at timestamp"
SECTION_SCHEMA = "entry_gate int, exit_gate int, length_km double, road string"


def section_rows():
    return list(SECTIONS)


def read_rows():
    passed = [(plate, gate, lane, country, DAY + timedelta(seconds=first + 60 * i))
              for plate, lane, country, gates, first in VEHICLES for i, gate in enumerate(gates)]
    return [(i, plate, gate, lane, ts, country, ts + timedelta(seconds=5))
            for i, (plate, gate, lane, country, ts) in enumerate(passed, 1)]


def write_tables(folder, reads=None, sections=None):
    """Write the given DataFrames as a tables folder the jobs can read."""
    if reads is not None:
        reads.write.mode("overwrite").parquet(os.path.join(folder, "plate_reads.parquet"))
    if sections is not None:
        sections.write.mode("overwrite").parquet(os.path.join(folder, "road_sections.parquet"))
    return folder

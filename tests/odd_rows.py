"""Synthetic edge-case rows for each feed, including intentionally malformed records."""

from __future__ import annotations

import math
from datetime import datetime

from tests.builders import (
    at,
    envelope,
    ingest_run,
    measurement,
    page,
    poll,
    raw_file,
    reading,
    readings,
    reply,
    measurement_series,
)

_NEXT_YEAR = datetime(2025, 1, 3)

MEASUREMENTS = [
    *[
        measurement("invalid", at(1), value)
        for value in (None, math.nan, 0.0, -1.0, -999.0)
    ],
    *[
        measurement("invalid", at(1), 5.0, parameter=name)
        for name in (None, "PM25", "pm25 ")
    ],
    measurement("invalid", None, 5.0),
    # Near-identical sensor IDs, plus the equivalent pair None and "unknown".
    *[
        measurement(sensor, at(4), 6.0)
        for sensor in ("123", "00123", " 123", "", None, "unknown")
    ],
    *[measurement("copies", at(3), 7.5)] * 40,
    # Updates, a duplicate value, a revert, and two versions with the same arrival time.
    *[
        measurement("revised", at(4), value, at(5 + delay))
        for delay, value in zip(
            [0, 1, 2, 3, 4, 4, 5], [1.0, 2.0, 2.0, 1.0, 3.0, 4.0, -999.0]
        )
    ],
    *[
        measurement("flapping", at(4), 1.0 + step // 2 % 2, at(5 + 7 * step))
        for step in range(30)
    ],
    # A series with gaps and late records that arrive the following year.
    *measurement_series(
        "gaps", [*range(30), *range(33, 70), 94, 119, *range(400, 430)]
    ),
    *measurement_series("gaps", [-5, 31, 40, 399], received_at=_NEXT_YEAR),
    *measurement_series("short", range(20)),
    *measurement_series("short", range(20, 27), received_at=_NEXT_YEAR),
    *measurement_series("bulk", range(50), received_at=at(60)),
    *measurement_series("bulk", [10.5, 55], received_at=at(61)),
    *[measurement("constant", at(hour), 18.0) for hour in range(60)],
    # Event times that are microseconds apart, and exactly one day apart.
    *[
        measurement("burst", at(microseconds=step), 1.0 + step, at(1 + step))
        for step in range(30)
    ],
    *[measurement("burst", at(24, microseconds=step), 2.0) for step in (-1, 0, 7)],
    measurement("old", datetime(1969, 12, 31, 23, 59, 59, 500_000), 3.0, at(0)),
    *[
        measurement("new year", datetime(2024, 12, day, 23, 30), 9.0)
        for day in (29, 30, 31)
    ],
    *measurement_series("77", range(0, 96, 6)),
]

_EDGE_CASE_READINGS = [
    None,
    {},
    reading("2024-03-08T10:00:00+05:30"),
    reading("2024-03-10T02:30:00"),
    reading("2024-03-08T10:00:00.250Z", math.nan),
    reading("2024-02-30T10:00:00Z"),
    reading("n/a", None, 'say "value":"NaN"'),
]

RAW_FILES = [
    raw_file("sensor_1_hourly_20240308_000000.json", envelope(1, _EDGE_CASE_READINGS)),
    raw_file(
        "sensor_2_daily_20241399_000000.json",
        envelope("däch", [reading(at(1))], count=5),
    ),
    raw_file("sensor_3_hourly_20240310_023000.json", envelope(None, [], count="3")),
    raw_file(
        "_hidden/.a:b %20+[c]/pm25_sensor_4_page_1.json",
        {"results": readings("4", [1, 2])},
    ),
    raw_file("sensor__x.json", reading(at(2))),
    raw_file(
        "sensor_mixed-1.json",
        [reading(at(3)), 7, None, {"results": [reading(at(4))]}],
        1,
    ),
    raw_file(
        "sensor_5_types.json", envelope(5, [1, reading(at(5), "12"), reading(at(6))]), 1
    ),
    raw_file("sensor_6_error.json", {"detail": "made-up refusal", "results": None}, 2),
    raw_file("sensor_7_scalar.json", "42", 2),
    raw_file("sensor_8_empty.json", "", 3),
    raw_file("sensor_8_blank.json", " \n\t", 3),
    raw_file("sensor_8_cut.json", envelope(8, readings("8", [1, 2]))[:-20], 3),
    raw_file("sensor_8_twice.json", envelope(8, readings("8", [1])) * 2, 3),
    raw_file("sensor_9/notes.json", envelope(9, readings("9", [1]))),
    raw_file("Sensor_9_hourly.json", envelope(9, readings("9", [1]))),
]

INGEST_RUNS = [
    ingest_run(
        9001, " gaps ,\t, gaps,bulk,a/b, absent", "2024-03-08T02:00:00Z", "2024-03-09"
    ),
    ingest_run(9002, " , ", None, "2024-03-10T06:00:00"),
    ingest_run(9003, "gaps,copies,123", "2024-03-08T03:00:00", ""),
    ingest_run(9004, "short", "last week", ""),
    ingest_run(9005, "short", "2024-03-09", "2024-03-08"),
    ingest_run(9006, "constant", "2024-02-30", None),
    ingest_run(9007, "old", "", None),
]

_FULL_PAGE_REPLY = reply(readings("page", [1, 2]))

API_PAGES = [
    page(90_001, 9001, "gaps", 1, reply(None, 500)),
    page(90_002, 9001, "gaps", 1, reply(_EDGE_CASE_READINGS)),
    page(90_003, 9001, "gaps", 2, reply(readings("gaps", [3]))),
    page(90_004, 9001, "gaps", 3, _FULL_PAGE_REPLY),
    page(90_005, 9001, "bulk", 0, _FULL_PAGE_REPLY),
    page(90_006, 9001, "bulk", 1, _FULL_PAGE_REPLY),
    page(90_007, 9001, "bulk", 3, _FULL_PAGE_REPLY),
    page(90_008, 9001, "a/b", 1, reply(readings("a/b", [1, 2]), limit=None)),
    page(90_009, 9001, "unlisted", 2, _FULL_PAGE_REPLY),
    page(90_010, 9002, "77", 1, _FULL_PAGE_REPLY),
    page(90_011, 9002, "77", 2, _FULL_PAGE_REPLY),
    page(90_012, 9002, "77", 2, reply(None, None)),
    page(90_013, 9003, "gaps", 1, reply([], limit=0)),
    page(90_014, 9003, "copies", 1, reply(readings("copies", [1, 2]), 503)),
    page(90_015, 9999, "gaps", 1, _FULL_PAGE_REPLY),
]

POLLS = [
    *[poll(90_001, 123, at(50.5), reply(_EDGE_CASE_READINGS))] * 3,
    poll(
        90_002,
        123,
        at(80),
        reply([]),
        reply(_EDGE_CASE_READINGS + readings("123", [0])),
    ),
    poll(90_003, 124, at(30), reply(None), reply(None, 500)),
    poll(90_004, 124, at(31), reply([]), reply([])),
    poll(90_005, 125, at(32), reply(None, None)),
    poll(90_006, 125, at(33), reply(readings("125", [1]), 429)),
    poll(90_007, 126, at(34), reply([None, reading("")])),
    poll(90_008, 126, at(34, microseconds=5), reply(readings("126", [1]))),
]

FEEDS = {
    "measurements": MEASUREMENTS,
    "raw_files": RAW_FILES,
    "ingest_runs": INGEST_RUNS,
    "api_pages": API_PAGES,
    "polls": POLLS,
}

"""Test queries on small synthetic datasets against hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from seriesflow.plans.catalog import all_queries
from tests.builders import (
    at,
    ingest_run,
    measurement,
    page,
    poll,
    raw_file,
    reading,
    reply,
    write_feeds,
)
from tests.comparing import as_tuples

FRIDAY, SATURDAY = at(0).date(), at(24).date()


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes the input feeds and returns a query runner for them."""

    def make_query_runner(**feeds):
        data_dir = write_feeds(tmp_path, **feeds)
        return lambda name, *columns: as_tuples(
            all_queries()[name](spark, data_dir), *columns
        )

    return make_query_runner


def test_explodes_unions_and_consolidates_sources(given):
    tz_offset_reading = reading("2024-03-08T03:00:00.5+02:00", 4.0)
    poll_row = poll(
        5, 7, at(12), reply([reading(at(2), 6.0)]), reply([reading(at(3))], 500)
    )
    run = given(
        api_pages=[
            page(1, 9, "7", 1, reply([tz_offset_reading, None, reading(at(2), 6.0)])),
            page(2, 9, "7", 2, reply([reading(at(4))], 500)),
        ],
        polls=[poll_row, poll_row],
        measurements=[
            measurement("7", at(2), 9.0, at(11)),
            measurement(None, at(2), 1.0, at(11)),
        ],
    )
    assert run("explode_readings", "item_no", "datetime", "utc_text", "value") == [
        (0, at(1, seconds=0.5), "2024-03-08T01:00:00Z", 4.0),
        (1, None, None, None),
        (2, at(2), "2024-03-08T02:00:00Z", 6.0),
    ]
    assert run(
        "union_sources", "source", "run_id", "poll_id", "sensor_id", "value"
    ) == [
        *[("api_pages", 9, None, "7", value) for value in (4.0, 6.0, None)],
        ("measurements", None, None, "7", 9.0),
        ("measurements", None, None, "unknown", 1.0),
        ("polls", None, 5, "7", 6.0),
    ]
    assert run("consolidate_sources") == [
        ("7", at(1, seconds=0.5), 4.0, at(12), "api_pages", 1),
        ("7", at(2), 6.0, at(12), "api_pages", 3),
        ("unknown", at(2), 1.0, at(11), "measurements", 1),
    ]


def test_incomplete_pulls_reports_failed_and_missing_pages(given):
    full = reply([None, None])
    partial = reply([None])
    failed = reply(None, 503)
    responses = {
        "failed": [(1, full), (2, full), (2, failed)],
        "hole": [(1, full), (3, partial)],
        "retried": [(1, failed), (1, partial)],
        "timeout": [(1, reply(None, None))],
    }
    requests = [
        (sensor, *entry) for sensor, entries in responses.items() for entry in entries
    ]
    run = given(api_pages=[page(i, 1, *fields) for i, fields in enumerate(requests)])
    assert run("incomplete_pulls") == [
        (1, "failed", "failed_page", 2, 503, 2, 2),
        (1, "hole", "missing_page", 2, None, 2, 2),
        (1, "timeout", "failed_page", 1, None, 0, None),
    ]


def test_poll_cursors_health_and_requests(given):
    empty, error = reply([]), reply(None, 500)
    run = given(
        polls=[
            poll(1, 1, at(30), reply([reading(at(5)), reading(at(5)), reading(at(6))])),
            poll(
                2,
                1,
                at(50),
                empty,
                reply([reading(at(5)), reading(at(0), parameter="o3")]),
            ),
            poll(3, 1, at(50), error),
            poll(4, 2, at(30), empty),
            poll(5, 2, at(31), error),
            *[poll(6, 3, at(60, seconds=0.7), error)] * 2,
        ]
    )
    assert run("ingest_cursor") == [
        (1, at(6), at(6, seconds=1), "2024-03-08T06:00:01Z"),
        (2, None, at(6), "2024-03-08T06:00:00Z"),
        (3, None, at(12, seconds=0.7), "2024-03-08T12:00:00Z"),
    ]
    assert run("poll_health") == [
        (1, SATURDAY, 1, 0, 0, 3, 2),
        (1, at(48).date(), 2, 1, 1, 2, 1),
        (2, SATURDAY, 2, 1, 0, 0, 0),
        (3, at(48).date(), 1, 1, 0, 0, 0),
    ]
    columns = (
        "poll_id",
        "interval_asked",
        "datetime_from",
        "datetime_to",
        "matching_records",
    )
    assert run("poll_requests", *columns) == [
        (1, "hourly", at(-18), at(6), 2),
        (2, "daily", at(26, days=-30), at(26), 1),
        (2, "hourly", at(6, seconds=1), at(26), 0),
        (3, "hourly", at(5, seconds=1), at(26), 0),
        (4, "hourly", at(-18), at(6), 0),
        (5, "hourly", at(6), at(7), 0),
        (6, "hourly", at(12), at(36), 0),
    ]


def test_rejection_reasons_stage_counts_gaps_and_coverage(given):
    invalid = [
        measurement("b", at(0), None, parameter="PM25"),
        *[
            measurement("b", at(1 + n), value)
            for n, value in enumerate([None, math.nan, -999, 0])
        ],
        measurement("b", None, 1.0),
    ]
    run = given(
        measurements=invalid
        + [measurement("a", at(h), 1.0) for h in [0.5, *range(28), 57]]
    )
    assert [reason for _, reason in run("rejected_readings", "datetime", "reason")] == [
        *(
            "other_parameter",
            "null_value",
            "nan_value",
            "sentinel",
            "not_positive",
            "no_datetime",
        )
    ]
    counts = {"raw": 36, "clean": 30, "rejected": 6, "hourly": 29, "features": 5}
    assert dict(run("stage_counts")) == {**counts, "train": 4, "test": 1}
    assert run("series_gaps") == [("a", at(28), at(57), 29)]
    assert run("sensor_coverage") == [
        ("a", 30, 30, 29, at(0), at(57), 0.5, 5, 4),
        ("b", 6, 0, 0, None, None, None, 0, 0),
    ]


def test_revised_and_missed_readings(given):
    values_and_arrivals = [(1.0, 10), (1.0, 11), (2.0, 12), (3.0, 12), (1.0, 13)]
    run = given(
        measurements=[
            *[
                measurement("a", at(5), value, at(hour))
                for value, hour in values_and_arrivals
            ],
            measurement("a", at(4), 7.0, at(10)),
            *[measurement("a", at(3), value, at(11)) for value in (8.0, 9.0)],
        ]
    )
    assert run("revised_readings") == [
        ("a", at(5), 1, 1.0, at(10), at(12)),
        ("a", at(5), 2, 3.0, at(12), at(13)),
        ("a", at(5), 3, 1.0, at(13), None),
    ]
    assert run("cursor_missed_readings") == [
        ("a", at(3), 9.0, at(11), at(5, seconds=1))
    ]


def test_daily_and_weekly_rollups_across_year_boundary(given):
    days = jan_first, sunday, monday, next_sunday = [
        date(2024, 1, 1),
        date(2024, 12, 29),
        date(2024, 12, 30),
        date(2025, 1, 5),
    ]
    values = [("a", jan_first, 9), ("a", sunday, 1), ("a", next_sunday, 7)]
    values += [("a", monday, 2), ("a", monday, 4), ("b", monday, 9)]
    run = given(
        measurements=[
            measurement(s, datetime(d.year, d.month, d.day, 23), v)
            for s, d, v in values
        ]
    )
    means = list(zip(days, [9, 1, 5, 7], [1, 1, 3, 1]))
    assert run("daily_trend") == [
        (*row, avg) for row, avg in zip(means, [9, 5, 5, 5.5])
    ]
    assert run("daily_trend_calendar") == [
        (*row, *week_stats)
        for row, week_stats in zip(means, [(9, 1), (1, 1), (3, 2), (6, 2)])
    ]
    assert [row[-1] for row in run("daily_trend_by_sensor")] == approx(
        [9, 5, 13 / 3, 5, 9]
    )
    assert run("daily_mean_of_sensors")[2] == (monday, 3, 2, 5, 6, approx(2 / 3))
    assert run("weekly_trend") == [(2024, 1, 6, 4), (2024, 52, 1, 1), (2025, 1, 7, 1)]
    assert run("weekly_trend_iso") == [
        (2024, 1, jan_first, 9, 1),
        (2024, 52, date(2024, 12, 23), 1, 1),
        (2025, 1, monday, 5.5, 4),
    ]
    assert run("seasonal_profile")[:4] == [
        ("a", 23, 1, 1, 7, 1),
        ("a", 23, 1, 12, 1, 1),
        ("a", 23, 2, 1, 9, 1),
        ("a", 23, 2, 12, 3, 2),
    ]


def test_moving_average_and_lags_at_24_hour_boundary(given):
    values = {
        at(0): 1.0,
        at(microseconds=1): 3.0,
        at(23): 5.0,
        at(24): 10.0,
        at(49): 6.0,
    }
    run = given(measurements=[measurement("a", *entry) for entry in values.items()])
    window_stats = [row[2:] for row in run("moving_average_24h")]
    assert window_stats == [(1, 1), (2, 2), (3, 3), (3, 6), (1, 6)]
    assert run("lag_features_time_true", "datetime", "lag_1", "lag_23", "lag_24") == [
        (at(0), None, None, None),
        (at(23), None, 2, None),
        (at(24), 5, None, 2),
        (at(49), None, None, None),
    ]


def test_features_and_baselines_for_alternating_series(given):
    run = given(
        measurements=[measurement("a", at(n), [1.0, 3.0][n % 2]) for n in range(34)]
    )
    assert run("lag_autocorrelation") == [
        (n, 34 - n, approx((-1) ** n)) for n in range(1, 25)
    ]
    vectors = run("training_vectors")
    assert vectors[0] == ("a", at(24), 1, [0, 7, 3, *[3, 1] * 12], "train")
    assert [row[-1] for row in vectors] == ["train"] * 8 + ["test"] * 2
    assert run("baseline_metrics") == [
        ("lag_1", 2, 2, 2, -3),
        ("lag_24", 2, 0, 0, 1),
        ("sensor_hour_mean", 2, 1, 1, 0),
        ("train_mean", 2, 1, 1, 0),
    ]


def test_pull_keeps_latest_version_of_each_reading(given):
    old_page = page(
        9, 1, "a", 1, reply([reading(at(1), 50.0), reading(at(3), math.inf)])
    )
    valid = [
        reading(at(1), 1.0),
        reading("2024-03-08T02:00:00+01:00", 2.0),
        reading(at(2), 4.0),
    ]
    excluded = [
        reading(at(1), 9.0, None),
        reading("2025-01-01T00:00:00Z"),
        reading("n/a"),
        None,
    ]
    run = given(
        ingest_runs=[ingest_run(1, " a,b"), ingest_run(2, None)],
        api_pages=[
            {**old_page, "fetched_at": at(11)},
            page(1, 5, "a", 8, reply(valid + excluded)),
        ],
    )
    assert run("pull_chosen_sensors") == [
        ("a", 4, at(1), at(3), 2, 3),
        ("b", 0, None, None, 0, None),
    ]


def test_stuck_period_ends_at_missing_hour_or_value_change(given):
    rows = [
        measurement("a", at(hour), 7.0, at(99))
        for hour in [0, *range(6), *range(7, 20)]
    ]
    rows += [measurement("a", at(12.5), 7.5, at(99))]
    rows += [measurement("b", at(hour), 7.0 + hour % 2, at(99)) for hour in range(20)]
    assert given(measurements=rows)("stuck_sensors") == [
        ("a", at(0), at(6), 6, 7.0, 7),
        ("a", at(13), at(20), 7, 7.0, 7),
    ]


def test_spike_detection_flags_outliers_but_ignores_sparse_windows_and_step_changes(
    given,
):
    series = {
        "edge": [10.0] * 12 + [15.0],
        "flat": [10.0] * 12 + [15.5],
        "noisy": [100.0, 104.0] * 5 + [102.0, 90.0, 80.0],
        "sparse": [10.0] * 11 + [900.0],
        "step": [10.0] * 30 + [80.0] * 30,
    }
    rows = [
        measurement(sensor, at(hour), value, at(99))
        for sensor, values in series.items()
        for hour, value in enumerate(values)
    ]
    assert given(measurements=rows)("sensor_spikes") == [
        ("flat", at(12), 15.5, 10.0, 1.0)
    ]

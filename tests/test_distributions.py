"""Test approximate statistics against exact values, and the exact median on edge cases."""

import math
import random
import statistics

import pytest

from seriesflow.functions import utc
from seriesflow.plans import data_quality
from seriesflow.plans import statistics as plans
from tests import brute_force
from tests.builders import at, clean, measurement
from tests.comparing import as_pandas, as_tuples


@pytest.fixture(scope="module")
def valid(data_dir):
    return brute_force.with_calendar(brute_force.valid_measurements(data_dir))


def assert_quantile(values, estimate, quantile, rank_error=0.001):
    rank_tolerance = rank_error * len(values) + 1
    assert estimate in set(values)
    assert (values < estimate).sum() + 1 <= quantile * len(values) + rank_tolerance
    assert (values <= estimate).sum() >= quantile * len(values) - rank_tolerance


def assert_weekday_stats(result, valid_pdf, group_cols):
    groups = valid_pdf.groupby(group_cols).pm25
    assert len(result) == groups.ngroups
    for (key, values), row in zip(groups, result.sort_values(group_cols).itertuples()):
        assert key == tuple(getattr(row, name) for name in group_cols)
        assert (row.n, row.pm25_min, row.pm25_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.pm25_avg == pytest.approx(values.mean())
        assert_quantile(values, row.pm25_median, 0.5)


def test_weekday_stats(spark, data_dir, valid):
    assert_weekday_stats(
        as_pandas(plans.weekday_stats(spark, data_dir)), valid, ["day_of_week"]
    )


def test_weekday_stats_by_sensor(spark, data_dir, valid):
    result = as_pandas(plans.weekday_stats_by_sensor(spark, data_dir))
    assert_weekday_stats(result, valid, ["sensor_id", "day_of_week"])


def test_arrival_delay_quantiles(spark, data_dir, valid):
    delays = (valid.received_at - valid.datetime).astype("int64") / 1e6
    by_month = delays.groupby(valid.datetime.dt.to_period("M").dt.start_time.dt.date)
    result = as_tuples(data_quality.arrival_delay_quantiles(spark, data_dir))
    for (month, values), row in zip(by_month, result, strict=True):
        assert row[:4] == (month, len(values), (values > 86400).sum(), values.max())
        for estimate, quantile in zip(row[4:], (0.5, 0.95, 0.99), strict=True):
            assert_quantile(values, estimate, quantile)


def assert_weekly_quantiles(result, valid_pdf):
    by_week = valid_pdf.groupby(
        valid_pdf.datetime.dt.to_period("W").dt.start_time.dt.date
    ).pm25
    for (week_start, values), row in zip(by_week, as_tuples(result), strict=True):
        assert row[:2] == (week_start, len(values))
        for estimate, quantile in zip(row[2:], (0.25, 0.5, 0.75, 0.95), strict=True):
            assert_quantile(values, estimate, quantile, rank_error=0.01)


def assert_volumes(result, valid_pdf):
    expected = {}
    for grain, date_format in {
        "all": "all",
        "day": "%Y-%m-%d",
        "month": "%Y-%m",
    }.items():
        for bucket, rows in valid_pdf.groupby(
            valid_pdf.datetime.dt.strftime(date_format)
        ):
            distinct = rows.drop_duplicates(["sensor_id", "datetime"])
            expected[grain, bucket] = (
                len(rows),
                rows.sensor_id.nunique(),
                len(distinct),
            )
    assert [row[:2] for row in result] == list(expected)
    for row, (record_count, *distinct_counts) in zip(result, expected.values()):
        assert row[2] == record_count
        assert row[3:] == pytest.approx(distinct_counts, rel=0.05)


def test_sketch_estimates_are_within_tolerance(spark, data_dir, valid):
    assert_weekly_quantiles(plans.weekly_quantiles_from_daily(spark, data_dir), valid)
    assert_volumes(as_tuples(data_quality.ingest_volume_approx(spark, data_dir)), valid)

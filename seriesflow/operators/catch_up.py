"""Detect missing feed data and generate backfill runs for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import utc
from seriesflow.functions.readings import UNKNOWN_SENSOR
from seriesflow.operators import coverage, deliveries, pulls, rollups, run_requests


def find_missing_ranges(
    readings_df: DataFrame, pages_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Return the ranges to backfill as `sensor_id`, `start` and `end` (epoch microseconds).

    Ranges may overlap. They cover gaps in the hourly series, hours with readings that a time cursor
    would have missed, and the full requested range of each incomplete pull.
    """
    gaps_df = coverage.find_gaps(rollups.hourly(readings_df)).select(
        "sensor_id",
        F.unix_micros("gap_start").alias("start"),
        F.unix_micros("gap_end").alias("end"),
    )
    hour_start = utc.floor_micros("datetime", utc.HOUR)
    missed_df = deliveries.find_missed_by_cursor(readings_df).select(
        "sensor_id", hour_start, hour_start + utc.HOUR
    )
    incomplete_df = pulls.incomplete_pulls(pages_df).join(
        run_requests.with_bounds(runs_df), "run_id"
    )
    ranges_df = gaps_df.union(missed_df).union(incomplete_df.select(*gaps_df.columns))
    return ranges_df.filter(F.col("start") < F.col("end"))


def is_listable_sensor_id(sensor_id: Column) -> Column:
    """Check that the sensor ID is known and round-trips through a comma-separated list."""
    return (sensor_id != UNKNOWN_SENSOR) & ~sensor_id.rlike(r"(?U)\A\z|,|\A\s|\s\z")


def ranges_to_runs(ranges_df: DataFrame, started_at: Column, salt: int) -> DataFrame:
    """Create one run per range, with a hash of the range and `salt` as its `run_id`."""

    def format_bound(col_name: str) -> Column:
        is_unbounded = F.abs(col_name) == run_requests.FOREVER
        return F.when(is_unbounded, "").otherwise(
            utc.format_iso(F.timestamp_micros(col_name))
        )

    run_id = F.shiftrightunsigned(
        F.xxhash64(F.lit(salt), "sensor_id", "start", "end"), 1
    )
    return ranges_df.select(
        run_id.alias("run_id"),
        started_at.alias("started_at"),
        F.col("sensor_id").alias("sensor_ids"),
        F.lit(run_requests.FALLBACK_SENSOR_ID)
        .cast("bigint")
        .alias("fallback_sensor_id"),
        format_bound("start").alias("date_from"),
        format_bound("end").alias("date_to"),
    )

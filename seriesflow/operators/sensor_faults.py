"""Detect stuck values and spikes that pass validation but would distort lag features and models.

Both detectors run on hourly rows, so the time range bounds each sensor's row count in a task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions import utc

MIN_STUCK_HOURS = 6
SPIKE_REACH_HOURS = 12
SPIKE_DEVIATIONS = 5.0
# In micrograms per cubic metre. Prevents noise in a near-constant series from being flagged.
MIN_SPREAD = 1.0
# Scales the median absolute deviation (MAD) to the standard deviation for Gaussian noise.
MAD_TO_SIGMA = 1.4826

_TASK_READINGS = 500_000
_WEEK_HOURS = 7 * 24


def find_stuck_runs(readings: DataFrame, min_hours: int = MIN_STUCK_HOURS) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours in which a sensor's value is constant.

    A missing hour or a single different value ends a run. `stuck_until` is exclusive, and `n`
    counts the run's readings, including duplicates.
    """
    constant_hours_df = _find_constant_hours(readings)
    if min_hours > 1:
        constant_hours_df = _drop_isolated_hours(constant_hours_df)
    # Gaps and islands: the hour minus the row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("sensor_id", "pm25").orderBy("datetime")
    )
    return (
        constant_hours_df.withColumn("run", utc.epoch_hour("datetime") - row_number)
        .groupBy("sensor_id", "pm25", "run")
        .agg(
            F.min("datetime").alias("stuck_from"),
            utc.add_micros(F.max("datetime"), utc.HOUR).alias("stuck_until"),
            F.count("*").alias("hours"),
            F.sum("n").alias("n"),
        )
        .filter(F.col("hours") >= min_hours)
        .select("sensor_id", "stuck_from", "stuck_until", "hours", "pm25", "n")
    )


def _find_constant_hours(readings: DataFrame) -> DataFrame:
    """Find the hours in which a sensor reports a single distinct value.

    Partitions by sensor and week, scaling the partition count with the input to limit task size.
    """
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(readings.count() / _TASK_READINGS))
    week = F.floor(utc.epoch_hour("datetime") / _WEEK_HOURS).alias("week")
    return (
        readings.select(
            "sensor_id", week, utc.hour_start("datetime").alias("datetime"), "pm25"
        )
        .repartition(num_partitions, "sensor_id", "week")
        .groupBy("sensor_id", "week", "datetime")
        .agg(
            F.min("pm25").alias("pm25"),
            F.max("pm25").alias("highest"),
            F.count("*").alias("n"),
        )
        .filter("pm25 = highest")
    )


def _drop_isolated_hours(constant_hours_df: DataFrame) -> DataFrame:
    """Drop hours whose value matches neither adjacent row.

    Hours on a week boundary are kept, since their run may continue in the adjacent week.
    """
    week_window = Window.partitionBy("sensor_id", "week").orderBy("datetime")
    matches_adjacent = F.col("pm25").isin(
        F.lag("pm25").over(week_window), F.lead("pm25").over(week_window)
    )
    is_boundary = F.pmod(utc.epoch_hour("datetime"), F.lit(_WEEK_HOURS)).isin(
        0, _WEEK_HOURS - 1
    )
    return constant_hours_df.withColumn(
        "may_repeat", matches_adjacent | is_boundary
    ).filter("may_repeat")


def find_spikes(
    hourly: DataFrame,
    radius_hours: int = SPIKE_REACH_HOURS,
    num_sigmas: float = SPIKE_DEVIATIONS,
) -> DataFrame:
    """Find hours more than `num_sigmas * spread` from the rolling median (a Hampel filter).

    The window covers the sensor's rows within `radius_hours`, including the current row.
    `expected` is the window median, and `spread` its scaled median absolute deviation, floored at
    `MIN_SPREAD`. An hour is evaluated only if more than half of its window is present.
    """
    window = Window.partitionBy("sensor_id").orderBy(utc.epoch_hour("datetime"))
    window_values = F.col("nearby")
    pm25 = F.col("pm25")
    median = F.col("expected")
    abs_deviations = F.sort_array(
        F.transform(window_values, lambda value: F.abs(value - median))
    )
    scaled_mad = F.greatest(
        MAD_TO_SIGMA * _median(F.col("distances")), F.lit(MIN_SPREAD)
    )
    collected_values = F.collect_list(pm25).over(
        window.rangeBetween(-radius_hours, radius_hours)
    )
    return (
        hourly.withColumn("nearby", collected_values)
        .withColumn("nearby", _evaluate_once(F.sort_array(window_values)))
        .withColumn("expected", _median(window_values))
        # Most hours are too close to the median to be spikes, so filter before computing the MAD.
        .filter(
            (F.size(window_values) > radius_hours)
            & (F.abs(pm25 - median) > num_sigmas * MIN_SPREAD)
        )
        .withColumn("distances", _evaluate_once(abs_deviations))
        .select("sensor_id", "datetime", pm25, median, scaled_mad.alias("spread"))
        .filter(F.abs(pm25 - median) > num_sigmas * F.col("spread"))
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so that Spark does not inline the expression into each filter."""
    return F.explode(F.array(value))


def _median(sorted_values: Column) -> Column:
    mid = F.shiftright(F.size(sorted_values), 1)
    return (
        F.get(sorted_values, F.size(sorted_values) - 1 - mid)
        + F.get(sorted_values, mid)
    ) / 2

"""Completeness metrics for hourly series and row counts per pipeline stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import utc
from seriesflow.functions.readings import coalesce_sensor_id
from seriesflow.operators import cleaning, split
from seriesflow.operators.lags import hours_since_row
from seriesflow.schemas import LAG_COUNT


def find_gaps(hourly: DataFrame) -> DataFrame:
    """Find the ranges of missing hours between each sensor's consecutive hourly rows."""
    missing_hours = F.col("missing_hours")
    return (
        hourly.withColumn("missing_hours", hours_since_row(1) - 1)
        .filter(missing_hours > 0)
        .select(
            "sensor_id",
            utc.add_micros("datetime", missing_hours * -utc.HOUR).alias("gap_start"),
            F.col("datetime").alias("gap_end"),
            missing_hours,
        )
    )


def _count_by_sensor_hour(measurements: DataFrame) -> DataFrame:
    """Count rows per sensor and hour as `n`, grouping invalid rows under a null hour.

    `span` is the number of hours covered by the row's 24 lags, or null if it has fewer lags.
    """
    hour = F.when(cleaning.is_valid(), utc.hour_start("datetime"))
    return (
        measurements.groupBy(
            coalesce_sensor_id("sensor_id").alias("sensor_id"), hour.alias("datetime")
        )
        .agg(F.count("*").alias("n"))
        .withColumn("span", hours_since_row(LAG_COUNT))
    )


def sensor_coverage(measurements: DataFrame) -> DataFrame:
    """Compute hourly coverage and feature row counts per sensor, even if it has no valid rows."""
    hours_present = F.count("datetime")
    first_hour = F.min("datetime")
    last_hour = F.max("datetime")
    valid_rows = F.when(F.col("datetime").isNotNull(), F.col("n")).otherwise(0)
    return (
        _count_by_sensor_hour(measurements)
        .groupBy("sensor_id")
        .agg(
            F.sum("n").alias("raw_rows"),
            F.sum(valid_rows).alias("valid_rows"),
            hours_present.alias("hours_present"),
            first_hour.alias("first_hour"),
            last_hour.alias("last_hour"),
            (
                hours_present
                / (utc.epoch_hour(last_hour) - utc.epoch_hour(first_hour) + 1)
            ).alias("coverage"),
            F.count("span").alias("feature_rows"),
            F.count_if(F.col("span") == LAG_COUNT).alias("gap_free_rows"),
        )
    )


def stage_counts(measurements: DataFrame) -> DataFrame:
    """Count the rows at each stage, from the raw feed to the test set, in a single scan."""
    hourly_counts_df = (
        _count_by_sensor_hour(measurements)
        .groupBy("datetime")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("sensors"),
            F.count("span").alias("n_rows"),
        )
    )
    is_valid = F.col("datetime").isNotNull()
    split_side = F.col("side")
    stage_counts = {
        "raw": F.col("n"),
        "clean": F.when(is_valid, F.col("n")),
        "rejected": F.when(~is_valid, F.col("n")),
        "hourly": F.when(is_valid, F.col("sensors")),
        "features": F.col("n_rows"),
        "train": F.when(split_side == split.TRAIN, F.col("n_rows")),
        "test": F.when(split_side == split.TEST, F.col("n_rows")),
    }
    totals_df = split.with_split_side(hourly_counts_df, "datetime").agg(
        *[
            F.coalesce(F.sum(count), F.lit(0)).alias(stage)
            for stage, count in stage_counts.items()
        ]
    )
    return totals_df.unpivot([], list(stage_counts), "stage", "n_rows")

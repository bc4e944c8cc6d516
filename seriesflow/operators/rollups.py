"""Per-sensor rollups of cleaned readings. All readings, including duplicates, have equal weight.

Every rollup uses map-side aggregation, so a high-frequency sensor contributes at most one row per
period and task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions import utc
from seriesflow.operators.deliveries import AVAILABILITY_LAG_HOURS

# Lookback windows for the recent view. Sensors without recent hourly data fall back to daily data.
WINDOW_HOURS = 24
FALLBACK_DAYS = 30


def _mean_and_count() -> list[Column]:
    return [F.avg("pm25").alias("pm25"), F.count("*").alias("n")]


def compute_hourly_totals(readings: DataFrame) -> DataFrame:
    """Compute the additive aggregates `pm25_sum` and `n` per sensor and hour."""
    return readings.groupBy(
        "sensor_id", utc.hour_start("datetime").alias("datetime")
    ).agg(F.sum("pm25").alias("pm25_sum"), F.count("*").alias("n"))


def compute_hourly_means(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert hourly totals to means in the schema of the hourly table."""
    return totals.select(
        "sensor_id",
        "datetime",
        *utc.calendar_fields("datetime"),
        (F.col("pm25_sum") / F.col("n")).alias("pm25"),
        "n",
        *extra_cols,
    )


def hourly(readings: DataFrame) -> DataFrame:
    """Compute the mean `pm25` and reading count `n` per sensor and hour, with calendar fields."""
    return compute_hourly_means(compute_hourly_totals(readings))


def daily(readings: DataFrame) -> DataFrame:
    """Compute the mean `pm25` and reading count `n` per sensor and date."""
    return readings.groupBy("sensor_id", "date").agg(*_mean_and_count())


def seasonal_profile(readings: DataFrame) -> DataFrame:
    """Compute each sensor's mean `pm25` by hour of day, weekday and month."""
    return readings.groupBy("sensor_id", *utc.calendar_fields("datetime")).agg(
        *_mean_and_count()
    )


def build_recent_view(
    readings: DataFrame,
    lag_hours: int = AVAILABILITY_LAG_HOURS,
    window_hours: int = WINDOW_HOURS,
    fallback_days: int = FALLBACK_DAYS,
) -> DataFrame:
    """Return recent hourly means, falling back to daily means for sensors that have none.

    Both windows end `lag_hours` before the latest reading across all sensors.
    """
    latest_micros = readings.agg(F.unix_micros(F.max("datetime"))).first()[0] or 0
    window_end = latest_micros - lag_hours * utc.HOUR
    hourly_start = window_end - window_hours * utc.HOUR
    daily_start = window_end - fallback_days * utc.DAY

    def is_at_or_after(micros: int) -> Column:
        return F.col("datetime") >= F.timestamp_micros(F.lit(micros))

    hourly_totals_df = (
        readings.filter(
            is_at_or_after(min(hourly_start, daily_start)) & ~is_at_or_after(window_end)
        )
        .groupBy(
            "sensor_id",
            utc.hour_start("datetime").alias("hour"),
            is_at_or_after(hourly_start).alias("is_recent"),
        )
        .agg(F.sum("pm25").alias("pm25_sum"), F.count("*").alias("n"))
        .withColumn(
            "has_recent", F.max("is_recent").over(Window.partitionBy("sensor_id"))
        )
    )
    has_recent = F.col("has_recent")
    return (
        hourly_totals_df.filter(F.col("is_recent") | ~has_recent)
        .groupBy(
            "sensor_id",
            F.when(has_recent, F.col("hour"))
            .otherwise(utc.day_start("hour"))
            .alias("datetime"),
            F.when(has_recent, "hourly").otherwise("daily").alias("interval_used"),
        )
        .agg((F.sum("pm25_sum") / F.sum("n")).alias("pm25"), F.sum("n").alias("n"))
    )

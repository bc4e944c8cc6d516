"""Streaming jobs that each maintain one output from the flat measurements feed.

Outputs that must accept arbitrarily late readings keep their history in date-partitioned tables
rather than the state store. Streaming state is only used where it is bounded by the watermark,
the number of days or the number of sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesflow import schemas
from seriesflow.functions import utc
from seriesflow.jobs.maintained_tables import FeatureTables, HourlyTable
from seriesflow.operators import cleaning, deliveries, trends
from seriesflow.operators.deliveries import AVAILABILITY_LAG_HOURS
from seriesflow.session import cached
from seriesflow.sources.incremental import AppendTable
from seriesflow.sources.tables import write_table
from seriesflow.streaming.runner import for_each_load, start

INACTIVITY_HOURS = 24

CLOSED_HOURS_SCHEMA = "sensor_id string, datetime timestamp, pm25 double, n bigint"
SENSOR_STATUS_SCHEMA = (
    "sensor_id string, readings bigint, last_datetime timestamp, last_pm25 double, "
    "next_from timestamp, is_silent boolean"
)


def upsert_hours(
    measurements: DataFrame,
    path: str,
    checkpoint: str,
    every_seconds: int | None = None,
    parameter: str = cleaning.PARAMETER,
) -> StreamingQuery:
    """Upsert hourly aggregates, updating earlier hours when late readings arrive."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        HourlyTable(batch_df.sparkSession, path).merge(batch_df, load_id)

    readings = cleaning.clean(measurements, parameter=parameter)
    return for_each_load(readings, process_batch, checkpoint, every_seconds)


def upsert_features(
    measurements: DataFrame,
    folder: str,
    checkpoint: str,
    every_seconds: int | None = None,
    parameter: str = cleaning.PARAMETER,
) -> StreamingQuery:
    """Merge new readings into the hourly and feature tables under `folder`."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        FeatureTables(batch_df.sparkSession, folder).merge(batch_df, load_id)

    readings = cleaning.clean(measurements, parameter=parameter)
    return for_each_load(readings, process_batch, checkpoint, every_seconds)


def append_closed_hours(
    measurements: DataFrame,
    path: str,
    checkpoint: str,
    every_seconds: int | None = None,
    lag_hours: int = AVAILABILITY_LAG_HOURS,
    parameter: str = cleaning.PARAMETER,
) -> StreamingQuery:
    """Append each hour's final mean once the watermark, delayed by `lag_hours`, passes its end."""
    hourly_means = (
        cleaning.clean(measurements, parameter=parameter)
        .withWatermark("datetime", f"{lag_hours} hours")
        .groupBy("sensor_id", F.window("datetime", "1 hour"))
        .agg(F.avg("pm25").alias("pm25"), F.count("*").alias("n"))
        .select("sensor_id", F.col("window.start").alias("datetime"), "pm25", "n")
    )
    writer = (
        hourly_means.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
    )
    return start(writer, checkpoint, every_seconds)


def first_deliveries_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(
        spark, path, f"{schemas.CLEAN}, received_at timestamp, load_id string"
    )


def append_first_deliveries(
    measurements: DataFrame,
    path: str,
    checkpoint: str,
    every_seconds: int | None = None,
    parameter: str = cleaning.PARAMETER,
) -> StreamingQuery:
    """Append the first delivery of each reading, dropping duplicates however late they arrive."""
    event_date = utc.to_date("datetime")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        table = first_deliveries_table(batch_df.sparkSession, path)
        with cached(
            deliveries.get_first_deliveries(batch_df).withColumn("date", event_date)
        ) as deduplicated:
            existing = table.read_others(load_id, table.partitions_of(deduplicated))
            table.append(
                deliveries.filter_new_readings(deduplicated, existing), load_id
            )

    readings = cleaning.clean(measurements, "received_at", parameter=parameter)
    return for_each_load(readings, process_batch, checkpoint, every_seconds)


def update_daily_trend(
    measurements: DataFrame,
    path: str,
    checkpoint: str,
    every_seconds: int | None = None,
    parameter: str = cleaning.PARAMETER,
) -> StreamingQuery:
    """Maintain a table of daily means and their moving average."""

    def write_trend(batch_df: DataFrame, _load_id: str) -> None:
        write_table(trends.with_moving_average(batch_df), path)

    daily_means = trends.daily_means(cleaning.clean(measurements, parameter=parameter))
    return for_each_load(
        daily_means, write_trend, checkpoint, every_seconds, output_mode="complete"
    )


def update_sensor_status(
    measurements: DataFrame,
    path: str,
    checkpoint: str,
    every_seconds: int | None = None,
    silence_hours: int = INACTIVITY_HOURS,
    parameter: str = cleaning.PARAMETER,
) -> StreamingQuery:
    """Track each sensor's latest reading and cursor, and flag inactive sensors.

    An inactive sensor sends nothing to trigger an update, so every batch rewrites all rows.
    """

    def write_status(batch_df: DataFrame, _load_id: str) -> None:
        with cached(batch_df):
            last_event_time = F.col("last.datetime")
            max_event_micros = batch_df.agg(
                F.unix_micros(F.max(last_event_time))
            ).first()[0]
            inactive_micros = F.lit(max_event_micros) - F.unix_micros(last_event_time)
            status = batch_df.select(
                "sensor_id",
                "readings",
                last_event_time.alias("last_datetime"),
                F.col("last.pm25").alias("last_pm25"),
                utc.add_micros(last_event_time, utc.SECOND).alias("next_from"),
                (inactive_micros > silence_hours * utc.HOUR).alias("is_silent"),
            )
            write_table(status, path)

    latest_reading = F.max(F.struct("datetime", "received_at", "pm25"))
    sensor_stats = (
        cleaning.clean(measurements, "received_at", parameter=parameter)
        .groupBy("sensor_id")
        .agg(F.count("*").alias("readings"), latest_reading.alias("last"))
    )
    return for_each_load(
        sensor_stats, write_status, checkpoint, every_seconds, output_mode="complete"
    )

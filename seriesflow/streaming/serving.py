"""Streaming inference on the flat feed. Each job loads a saved model once and never retrains it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesflow.errors import InvalidSettingError
from seriesflow.jobs import train
from seriesflow.jobs.maintained_tables import FeatureTables
from seriesflow.models import evaluation, forecasting, regressors
from seriesflow.operators import cleaning, rollups
from seriesflow.session import cached
from seriesflow.sources.incremental import MergeTable, SensorTable
from seriesflow.streaming.runner import for_each_load


def _forecast_table(spark: SparkSession, path: str) -> SensorTable:
    schema = (
        "sensor_id string, datetime timestamp, predicted_pm25 double, "
        "recent array<struct<datetime timestamp, pm25_sum double, n bigint>>"
    )
    return SensorTable(spark, path, schema)


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Return the current forecast for each sensor that has 24 hours of history."""
    forecasts = _forecast_table(spark, path).read()
    return forecasts.select("sensor_id", "datetime", regressors.PREDICTION).filter(
        F.col(regressors.PREDICTION).isNotNull()
    )


def update_forecasts(
    measurements: DataFrame,
    linear_model: str,
    path: str,
    checkpoint: str,
    every_seconds: int | None = None,
    parameter: str = cleaning.PARAMETER,
) -> StreamingQuery:
    """Maintain the next-hour forecast for each sensor.

    An hour that drops out of a sensor's latest 24 can never re-enter that window. The 24 hourly
    totals stored with the forecast are therefore enough to handle arbitrarily late readings.
    """
    model = regressors.load(measurements.sparkSession, linear_model)
    if not regressors.is_linear(model):
        raise InvalidSettingError(f"{linear_model} holds no linear model")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        table = _forecast_table(batch_df.sparkSession, path)
        recent_hours = forecasting.get_recent_hours(
            rollups.compute_hourly_totals(batch_df)
        )
        with cached(recent_hours.withColumn("bucket", table.bucket())) as incoming:

            def merge_forecasts(existing: DataFrame) -> DataFrame:
                history = existing.join(incoming, "sensor_id", "left_semi").select(
                    *incoming.columns
                )
                totals = (
                    history.unionByName(incoming)
                    .select("sensor_id", F.inline("recent"))
                    .groupBy("sensor_id", "datetime")
                    .agg(F.sum("pm25_sum").alias("pm25_sum"), F.sum("n").alias("n"))
                )
                updated = forecasting.with_next_hour_forecast(
                    model, forecasting.get_recent_hours(totals)
                )
                unchanged = existing.join(incoming, "sensor_id", "left_anti")
                return unchanged.unionByName(
                    updated.withColumn("bucket", table.bucket())
                )

            table.merge(load_id, table.partitions_of(incoming), merge_forecasts)

    readings = cleaning.clean(measurements, parameter=parameter)
    return for_each_load(readings, process_batch, checkpoint, every_seconds)


def _error_table(spark: SparkSession, folder: str) -> MergeTable:
    schema = "date date, n bigint, rmse double, mae double, year int"
    path = f"{folder}/daily_errors"
    return MergeTable(spark, path, schema, partition_by="year", order_by=["date"])


def read_daily_errors(spark: SparkSession, folder: str) -> DataFrame:
    return _error_table(spark, folder).read().drop("year")


def monitor_errors(
    measurements: DataFrame,
    saved_model: str,
    folder: str,
    checkpoint: str,
    every_seconds: int | None = None,
    parameter: str = cleaning.PARAMETER,
) -> StreamingQuery:
    """Maintain a model's daily error metrics for all hours from its train/test split onward.

    Each batch updates the hourly table under `folder` and the feature rows from the split date
    onward, then rescores the dates whose features changed.
    """
    model = regressors.load(measurements.sparkSession, saved_model)
    split = train.load_split(measurements.sparkSession, saved_model)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        tables = FeatureTables(batch_df.sparkSession, folder)
        changed_dates = tables.merge(batch_df, load_id, since=split.at.date())
        errors = evaluation.daily_errors(
            model, split.test(tables.features.read(changed_dates))
        )
        _error_table(batch_df.sparkSession, folder).upsert(
            errors.withColumn("year", F.year("date")),
            ["date"],
            load_id,
            {day.year for day in changed_dates},
        )

    readings = cleaning.clean(measurements, parameter=parameter)
    return for_each_load(readings, process_batch, checkpoint, every_seconds)

"""Forecast future values of each sensor's time series."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions import metrics, utc
from seriesflow.models import regressors
from seriesflow.operators.split import Split
from seriesflow.schemas import CALENDAR_COLUMNS, LAG_COLUMNS, LAG_COUNT

HORIZON_HOURS = 24


def get_recent_hours(totals_df: DataFrame) -> DataFrame:
    """Collect up to 24 latest hourly totals per sensor into a `recent` array, newest first."""
    latest_first_window = Window.partitionBy("sensor_id").orderBy(F.desc("datetime"))
    hourly_totals = F.collect_list(F.struct("datetime", "pm25_sum", "n"))
    return (
        totals_df.withColumn("age", F.row_number().over(latest_first_window))
        .filter(F.col("age") <= LAG_COUNT)
        .groupBy("sensor_id")
        .agg(F.sort_array(hourly_totals, asc=False).alias("recent"))
    )


def _recursive_forecast(model: PipelineModel, steps: int) -> Column:
    """Predict the `steps` hours after `recent` with a linear model; null if `recent` is too short.

    Each prediction is prepended to the series and becomes `lag_1` for the next step.
    """
    terms = regressors.get_linear_terms(model)

    def prepend_prediction(series: Column, step: Column) -> Column:
        features = dict(
            zip(CALENDAR_COLUMNS, utc.calendar_fields(_forecast_timestamp(step)))
        )
        features.update({name: series[i] for i, name in enumerate(LAG_COLUMNS)})
        products = (value * terms[name] for name, value in features.items())
        return F.concat(F.array(sum(products, F.lit(terms["intercept"]))), series)

    history = F.transform("recent", lambda hour: hour["pm25_sum"] / hour["n"])
    extended = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), history, prepend_prediction
    )
    return F.when(F.size("recent") >= LAG_COUNT, F.reverse(F.slice(extended, 1, steps)))


def _forecast_timestamp(step: Column) -> Column:
    return utc.add_micros(
        F.col("recent")[0]["datetime"], step.cast("bigint") * utc.HOUR
    )


def with_next_hour_forecast(model: PipelineModel, recent_df: DataFrame) -> DataFrame:
    """Add each sensor's next-hour `datetime` and prediction (null without 24 recent hours)."""
    return recent_df.withColumns(
        {
            "datetime": _forecast_timestamp(F.lit(1)),
            regressors.PREDICTION: _recursive_forecast(model, 1)[0],
        }
    )


def forecast(
    model: PipelineModel, recent_df: DataFrame, hours: int = HORIZON_HOURS
) -> DataFrame:
    """Return one row per `step` from 1 to `hours` for each sensor with 24 recent hours."""
    predictions = F.posexplode(_recursive_forecast(model, hours)).alias(
        "position", regressors.PREDICTION
    )
    step = F.col("position") + 1
    return recent_df.select("sensor_id", "recent", predictions).select(
        "sensor_id",
        step.alias("step"),
        _forecast_timestamp(step).alias("datetime"),
        regressors.PREDICTION,
    )


def backtest_by_step(
    model: PipelineModel, totals_df: DataFrame, split: Split, hours: int = HORIZON_HOURS
) -> DataFrame:
    """Compute the forecast error per `step`, alongside a naive last-value baseline.

    Every test hour with enough history is a forecast origin. Only observed hours are scored, and
    `n` is their count.
    """
    window = Window.partitionBy("sensor_id").orderBy(utc.epoch_hour("datetime"))
    hourly_totals = F.collect_list(F.struct("datetime", "pm25_sum", "n"))
    origins_df = totals_df.withColumns(
        {
            "recent": F.reverse(
                hourly_totals.over(window.rowsBetween(1 - LAG_COUNT, 0))
            ),
            "upcoming": hourly_totals.over(window.rangeBetween(1, hours)),
        }
    )
    step = (utc.epoch_hour("target.datetime") - utc.epoch_hour("datetime")).cast("int")
    actual = F.col("target.pm25_sum") / F.col("target.n")
    prediction = F.get("estimates", step - 1)
    return (
        split.test(origins_df)
        .filter(F.size("recent") == LAG_COUNT)
        .withColumn("estimates", _recursive_forecast(model, hours))
        .withColumn("target", F.explode("upcoming"))
        .groupBy(step.alias("step"))
        .agg(
            F.count("*").alias("n"),
            metrics.rmse(actual, prediction).alias("rmse"),
            metrics.mae(actual, prediction).alias("mae"),
            metrics.rmse(actual, F.col("pm25_sum") / F.col("n")).alias(
                "last_value_rmse"
            ),
        )
    )

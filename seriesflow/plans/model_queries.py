"""Queries that train, evaluate and apply models on features from the measurements feed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from seriesflow.jobs import daily_model as daily_model_job
from seriesflow.models import evaluation, forecasting, per_sensor, regressors, tuning
from seriesflow.operators import lags, rollups
from seriesflow.operators.split import Split, compute_split
from seriesflow.plans import shared_sql as sql
from seriesflow.plans.inputs import (
    cached_hourly_means,
    split_features,
    read_valid_readings,
)
from seriesflow.sources.storage import new_work_path
from seriesflow.sources.tables import create_local_df, materialize


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for the naive baselines that a trained model should outperform."""
    with split_features(spark, data_dir) as (features, split):
        return materialize(evaluation.baselines(features, split), "baselines")


BASELINE_METRICS_SQL = f"""
WITH {sql.FEATURES_CTE}, {sql.build_split_cte("features")},
train AS (SELECT * FROM sided WHERE side = 'train'),
usual AS (SELECT sensor_id, hour, avg(pm25) AS level FROM train GROUP BY 1, 2),
test AS (
    SELECT pm25, lag_1, lag_24, level, (SELECT avg(pm25) FROM train) AS train_mean
    FROM sided LEFT JOIN usual USING (sensor_id, hour) WHERE side = 'test'
),
errors AS (
    SELECT pm25, unnest(['lag_1', 'lag_24', 'train_mean', 'sensor_hour_mean']) AS model,
           unnest([lag_1, lag_24, train_mean, coalesce(level, train_mean)]) - pm25 AS error
    FROM test WHERE train_mean IS NOT NULL
)
SELECT model, count(*) AS test_rows, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       CASE WHEN min(pm25) < max(pm25) THEN 1 - avg(error * error) / var_pop(pm25) END AS r2
FROM errors GROUP BY model
"""


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's intercept and 27 coefficients; empty without training rows."""
    terms = {}
    with split_features(spark, data_dir) as (features, split):
        if split.train_rows:
            terms = regressors.get_linear_terms(
                regressors.fit_linear(split.train(features))
            )
    coefficients = create_local_df(
        spark, terms.items(), "term string, coefficient double"
    )
    return materialize(coefficients.coalesce(1), "coefficients")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top ten features by importance."""
    with split_features(spark, data_dir) as (features, split):
        forest = regressors.fit_forest(split.require_both_sides().train(features))
    return regressors.top_inputs(spark, forest)


def daily_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sensor-day with a linear model on weekday, month and the previous daily value."""
    return daily_model_job.run(
        read_valid_readings(spark, data_dir), new_work_path(spark, "daily-model")
    )


def linear_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one linear model per sensor, and return their test metrics."""
    with cached_hourly_means(spark, data_dir) as hourly:
        models = materialize(per_sensor.fit(hourly), "sensor-models")
        return materialize(per_sensor.evaluate(models, hourly), "sensor-metrics")


def errors_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global linear model's test error for each sensor."""
    with split_features(spark, data_dir) as (features, split):
        model = regressors.fit_linear(split.require_both_sides().train(features))
        return materialize(
            evaluation.errors_by_sensor(model, split.test(features)), "errors"
        )


def backtest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model, retraining it at the start of each month."""
    with cached_hourly_means(spark, data_dir) as hourly:
        return materialize(
            evaluation.monthly_backtest(lags.build_row_lags(hourly)), "backtest"
        )


def tune_linear_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's validation error for four regularization penalties."""
    with split_features(spark, data_dir) as (features, split):
        return materialize(
            tuning.evaluate_linear_penalties(split.train(features)), "penalties"
        )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error of the default random forest and three smaller ones."""
    with split_features(spark, data_dir) as (features, split):
        return materialize(
            tuning.evaluate_forest_sizes(split.train(features)), "forest-sizes"
        )


@contextmanager
def _forecaster(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[PipelineModel, DataFrame, Split]]:
    """Yield the fitted linear model, the cached hourly totals to forecast from, and the split."""
    hourly = rollups.compute_hourly_totals(read_valid_readings(spark, data_dir))
    with lags.cached_series(hourly, "pm25_sum", "n") as totals:
        features = lags.build_row_lags(rollups.compute_hourly_means(totals))
        split = compute_split(features).require_both_sides()
        yield regressors.fit_linear(split.train(features)), totals, split


def forecast_24_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast each sensor's next 24 hours with the linear model."""
    with _forecaster(spark, data_dir) as (model, totals, _):
        recent_hours = forecasting.get_recent_hours(totals)
        return materialize(forecasting.forecast(model, recent_hours), "forecasts")


def forecast_errors_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test-period error at each step of the 24-hour forecast horizon."""
    with _forecaster(spark, data_dir) as (model, totals, split):
        return materialize(
            forecasting.backtest_by_step(model, totals, split), "forecast-errors"
        )

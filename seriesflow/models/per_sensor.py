"""Per-sensor linear models, each with its own chronological train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions import metrics
from seriesflow.models import ridge
from seriesflow.models.regressors import RIDGE_PENALTY, PREDICTION, linear_prediction
from seriesflow.operators import lags, split
from seriesflow.schemas import LAG_COUNT


def _per_sensor_split() -> Column:
    """Assign each feature row to its sensor's train or test set, reusing the lag window."""
    window = lags.series_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = F.row_number().over(window) - LAG_COUNT
    return split.side_for_rank(
        rank, F.count("*").over(unbounded_window) - LAG_COUNT
    ).alias("side")


def _build_split_features(hourly_df: DataFrame, split_name: str) -> DataFrame:
    return lags.build_row_lags(hourly_df, _per_sensor_split()).filter(
        F.col("side") == split_name
    )


def fit(hourly_df: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit a ridge model for each sensor that has training data.

    Each output row contains `train_rows`, `intercept` and the 27 `coefficients`.
    """
    return ridge.fit_by_key(
        _build_split_features(hourly_df, split.TRAIN), "sensor_id", penalty=penalty
    )


def evaluate(models_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Evaluate each sensor's model on that sensor's test set."""
    return (
        _build_split_features(hourly_df, split.TEST)
        .join(models_df, "sensor_id")
        .withColumn(
            PREDICTION, linear_prediction(F.col("intercept"), F.col("coefficients"))
        )
        .groupBy("sensor_id", "train_rows")
        .agg(F.count("*").alias("test_rows"), *metrics.regression_metrics())
    )

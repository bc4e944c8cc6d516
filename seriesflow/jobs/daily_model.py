"""Daily variant of the pipeline: features, a linear model and predictions per sensor and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.models import regressors
from seriesflow.operators import lags, rollups
from seriesflow.operators.split import compute_split
from seriesflow.schemas import DAILY_INPUTS
from seriesflow.sources.tables import write_table


def run(readings: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the daily features, model and predictions in `output_dir`; return the predictions."""
    features = write_table(
        lags.build_daily_lags(rollups.daily(readings)), f"{output_dir}/daily_features"
    )
    split = compute_split(features, "date").require_both_sides()
    model_path = f"{output_dir}/daily_model"
    regressors.save(
        regressors.fit_linear(split.train(features), DAILY_INPUTS), model_path
    )
    predictions = regressors.score(
        regressors.load(readings.sparkSession, model_path), features
    ).select(
        "sensor_id",
        "date",
        split.side().alias("side"),
        F.col(regressors.LABEL).alias("actual_pm25"),
        regressors.PREDICTION,
    )
    return write_table(predictions, f"{output_dir}/daily_predictions")

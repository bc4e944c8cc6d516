"""Reference implementations of the features and the linear model in pandas and NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from seriesflow.schemas import HOURLY_INPUTS, LAG_COLUMNS
from tests.builders import Record, feed_table
from tests.comparing import as_pandas


def valid_measurements(source: str | Sequence[Record]) -> pd.DataFrame:
    """Load the valid measurements from a data directory or a list of records."""
    if isinstance(source, str):
        df = as_pandas(pq.read_table(f"{source}/measurements.parquet"))
    else:
        df = as_pandas(feed_table("measurements", source))
    df = df[(df.parameter == "pm25") & (df.value > 0) & df.datetime.notna()]
    return df.fillna({"sensor_id": "unknown"}).rename(columns={"value": "pm25"})


def with_calendar(df: pd.DataFrame) -> pd.DataFrame:
    dt = df.datetime.dt
    return df.assign(
        hour=dt.hour, day_of_week=(dt.dayofweek + 1) % 7 + 1, month=dt.month
    )


def compute_means(readings: pd.DataFrame, period: str = "h") -> pd.DataFrame:
    periods = readings.datetime.dt.floor(period)
    return readings.groupby(["sensor_id", periods]).pm25.mean().reset_index()


def features(readings: pd.DataFrame, period: str = "h", lags: int = 24) -> pd.DataFrame:
    df = with_calendar(compute_means(readings, period))
    for offset, column in enumerate(LAG_COLUMNS[:lags], 1):
        df[column] = df.groupby("sensor_id").pm25.shift(offset)
    return df.dropna()


def split(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    split_time = sorted(df.datetime)[len(df) * 4 // 5]
    return df[df.datetime < split_time], df[df.datetime >= split_time]


class Ridge:
    """Ridge regression, solved by least squares on a design matrix augmented with penalty rows."""

    def __init__(
        self,
        train: pd.DataFrame,
        inputs: Sequence[str] = HOURLY_INPUTS,
        penalty: float = 0.1,
    ) -> None:
        self.inputs = list(inputs)
        x = train[self.inputs].to_numpy(float)
        y = train.pm25.to_numpy()
        self.coefficients = np.zeros(len(inputs))
        if np.ptp(y) > 1e-9:
            penalty_weights = x.std(axis=0) * np.sqrt(len(y) * penalty / y.std())
            design_matrix = np.vstack([x - x.mean(axis=0), np.diag(penalty_weights)])
            target = np.concatenate([y - y.mean(), np.zeros(len(inputs))])
            self.coefficients = np.linalg.lstsq(design_matrix, target, rcond=None)[0]
        self.intercept = y.mean() - x.mean(axis=0) @ self.coefficients

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return self.intercept + df[self.inputs].to_numpy(float) @ self.coefficients


def compute_metrics(
    actual: pd.Series, predicted: np.ndarray | pd.Series | float
) -> dict[str, float | None]:
    errors = predicted - actual
    mse = (errors**2).mean()
    r2 = 1 - mse / actual.var(ddof=0) if np.ptp(actual) > 1e-9 else None
    return {"rmse": mse**0.5, "mae": errors.abs().mean(), "r2": r2}


def linear_predictions(readings: pd.DataFrame) -> pd.DataFrame:
    """Compute the expected predictions table for the linear model."""
    features_df = features(readings)
    return features_df[["sensor_id", "datetime"]].assign(
        date=features_df.datetime.dt.date,
        actual_pm25=features_df.pm25,
        predicted_pm25=Ridge(split(features_df)[0]).predict(features_df),
    )


def compute_forecasts(
    model: Ridge, readings: pd.DataFrame, horizon_hours: int
) -> pd.DataFrame:
    forecasts = []
    for sensor_id, history in compute_means(readings).groupby("sensor_id"):
        values = list(history.pm25)
        for step in range(1, horizon_hours + 1 if len(values) >= 24 else 0):
            forecast_time = history.datetime.max() + pd.Timedelta(hours=step)
            row = pd.DataFrame(
                [
                    {
                        "datetime": forecast_time,
                        **dict(zip(LAG_COLUMNS, reversed(values))),
                    }
                ]
            )
            values.append(model.predict(with_calendar(row))[0])
            forecasts.append((sensor_id, step, forecast_time, values[-1]))
    return pd.DataFrame(
        forecasts, columns=["sensor_id", "step", "datetime", "predicted_pm25"]
    )


def daily_errors(model: Ridge, test_df: pd.DataFrame) -> pd.DataFrame:
    daily_metrics = [
        {
            "date": date,
            "n": len(day_df),
            **compute_metrics(day_df.pm25, model.predict(day_df)),
        }
        for date, day_df in test_df.groupby(test_df.datetime.dt.date)
    ]
    return pd.DataFrame(daily_metrics).drop(columns="r2")

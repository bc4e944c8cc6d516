"""Test linear model queries against a NumPy least-squares reference implementation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from seriesflow.errors import EmptySplitError
from seriesflow.functions.metrics import regression_metrics
from seriesflow.models import regressors, ridge
from seriesflow.operators import lags, rollups
from seriesflow.plans import model_queries, streams
from seriesflow.schemas import DAILY_INPUTS, HOURLY_INPUTS
from seriesflow.sources.tables import create_local_df
from tests import brute_force, builders
from tests.brute_force import Ridge, compute_metrics
from tests.comparing import as_tuples, assert_same_rows

TOLERANCE = 1e-6


@pytest.fixture(scope="module")
def valid(data_dir):
    return brute_force.valid_measurements(data_dir)


@pytest.fixture(scope="module")
def features(valid):
    return brute_force.features(valid)


@pytest.fixture(scope="module")
def model(features):
    return Ridge(brute_force.split(features)[0])


def test_coefficients(spark, data_dir, model):
    expected = pd.DataFrame(
        {
            "term": ["intercept", *HOURLY_INPUTS],
            "coefficient": [model.intercept, *model.coefficients],
        }
    )
    assert_same_rows(
        model_queries.linear_coefficients(spark, data_dir), expected, TOLERANCE
    )


def test_single_pass_fit_matches_mllib_linear_regression(spark):
    features_df = lags.build_row_lags(
        rollups.hourly(
            builders.clean(spark, builders.measurement_series("a", range(90)))
        )
    )
    assembled_df = VectorAssembler(
        inputCols=HOURLY_INPUTS, outputCol="features"
    ).transform(features_df)
    mllib_model = LinearRegression(labelCol="pm25", regParam=0.1).fit(assembled_df)
    terms = regressors.get_linear_terms(regressors.fit_linear(features_df))
    assert list(terms.values()) == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients]
    )


def test_errors_by_sensor(spark, data_dir, features, model):
    expected = [
        {
            "sensor_id": sensor_id,
            "test_rows": len(group),
            **compute_metrics(group.pm25, model.predict(group)),
            "bias": (model.predict(group) - group.pm25).mean(),
            "lag_1_rmse": compute_metrics(group.pm25, group.lag_1)["rmse"],
        }
        for sensor_id, group in brute_force.split(features)[1].groupby("sensor_id")
    ]
    result = model_queries.errors_by_sensor(spark, data_dir)
    assert_same_rows(result, pd.DataFrame(expected), TOLERANCE)


def reference_model_metrics(train, test):
    row_counts = {"train_rows": len(train), "test_rows": len(test)}
    return {**row_counts, **compute_metrics(test.pm25, Ridge(train).predict(test))}


def test_one_model_per_sensor(spark, data_dir, features):
    expected = [
        {
            "sensor_id": sensor_id,
            **reference_model_metrics(group[:train_size], group[train_size:]),
        }
        for sensor_id, group in features.groupby("sensor_id")
        if (train_size := len(group) * 4 // 5)
    ]
    result = model_queries.linear_per_sensor(spark, data_dir)
    assert_same_rows(result, pd.DataFrame(expected), TOLERANCE)


def test_monthly_backtest(spark, data_dir, features):
    months = features.datetime.dt.to_period("M").dt.start_time.dt.date
    expected = [
        {
            "month_start": month,
            **reference_model_metrics(features[months < month], group),
        }
        for month, group in list(features.groupby(months))[1:]
    ]
    result = model_queries.backtest_monthly(spark, data_dir)
    assert_same_rows(result, pd.DataFrame(expected), TOLERANCE)


def test_penalty_grid_search(spark, data_dir, features):
    train, validation = brute_force.split(brute_force.split(features)[0])
    expected = pd.DataFrame(
        {
            "penalty": penalty,
            "fit_rows": len(train),
            "validation_rows": len(validation),
            **compute_metrics(
                validation.pm25, Ridge(train, penalty=penalty).predict(validation)
            ),
        }
        for penalty in (0.01, 0.1, 1.0, 10.0)
    ).drop(columns="r2")
    expected["is_best"] = expected.rmse == expected.rmse.min()
    assert_same_rows(
        model_queries.tune_linear_penalty(spark, data_dir), expected, TOLERANCE
    )


def test_daily_model(spark, data_dir, valid):
    daily_features = brute_force.features(valid, period="D", lags=1)
    train, _ = brute_force.split(daily_features)
    expected = daily_features[["sensor_id"]].assign(
        date=daily_features.datetime.dt.date,
        side=np.where(daily_features.index.isin(train.index), "train", "test"),
        actual_pm25=daily_features.pm25,
        predicted_pm25=Ridge(train, DAILY_INPUTS).predict(daily_features),
    )
    assert_same_rows(model_queries.daily_model(spark, data_dir), expected, TOLERANCE)


def test_recursive_forecast(spark, data_dir, valid, model):
    expected = brute_force.compute_forecasts(model, valid, 24)
    assert_same_rows(
        model_queries.forecast_24_hours(spark, data_dir), expected, TOLERANCE
    )


def test_forecast_errors_by_step(spark, tmp_path):
    rows = [
        *builders.measurement_series("a", [*range(60), 60.5, 61, 64, 83, 88]),
        *builders.measurement_series(None, [*range(38, 63), 62, 66]),
        builders.measurement("a", builders.at(65), -999.0),
    ]
    valid = brute_force.valid_measurements(rows)
    train, test = brute_force.split(brute_force.features(valid))
    hourly_means = brute_force.compute_means(valid)
    forecasts = [
        brute_force.compute_forecasts(Ridge(train), history, 24).assign(
            last=origin.pm25
        )
        for origin in hourly_means[
            hourly_means.datetime >= test.datetime.min()
        ].itertuples()
        if len(
            history := hourly_means.query("sensor_id == @origin.sensor_id").loc[
                : origin.Index
            ]
        )
        >= 24
    ]
    expected = pd.DataFrame(
        {
            "step": step,
            "n": len(scored),
            **compute_metrics(scored.pm25, scored.predicted_pm25),
            "last_value_rmse": compute_metrics(scored.pm25, scored["last"])["rmse"],
        }
        for step, scored in pd.concat(forecasts).merge(hourly_means).groupby("step")
    ).drop(columns="r2")
    input_dir = builders.write_feeds(tmp_path, measurements=rows)
    assert_same_rows(
        model_queries.forecast_errors_by_step(spark, input_dir), expected, TOLERANCE
    )


def test_streaming_forecasts(spark, data_dir, valid, model):
    expected = brute_force.compute_forecasts(model, valid, 1).drop(columns="step")
    assert_same_rows(
        streams.stream_next_hour_forecast(spark, data_dir), expected, TOLERANCE
    )


def test_streaming_daily_errors(spark, data_dir, features, model):
    expected = brute_force.daily_errors(model, brute_force.split(features)[1])
    assert_same_rows(streams.stream_error_monitor(spark, data_dir), expected, TOLERANCE)


def test_empty_training_set(spark, tmp_path):
    input_dir = builders.write_feeds(
        tmp_path, measurements=builders.measurement_series("a", range(25))
    )
    assert model_queries.linear_coefficients(spark, input_dir).count() == 0
    assert model_queries.baseline_metrics(spark, input_dir).count() == 0
    assert model_queries.linear_per_sensor(spark, input_dir).count() == 0
    assert model_queries.backtest_monthly(spark, input_dir).count() == 0
    for query in (model_queries.forecast_24_hours, model_queries.daily_model):
        with pytest.raises(EmptySplitError):
            query(spark, input_dir)


def test_constant_series_is_detected_despite_rounding_error(spark, tmp_path):
    rows = [
        builders.measurement("a", builders.at(hour), 12.3)
        for hour in range(60)
        for _ in range(1 + hour % 3)
    ]
    input_dir = builders.write_feeds(tmp_path, measurements=rows)
    result = model_queries.linear_per_sensor(spark, input_dir)
    assert as_tuples(result) == [("a", 28, 8, pytest.approx(0), pytest.approx(0), None)]


def test_merged_moments_are_numerically_stable_with_large_mean():
    samples = 1e9 + np.random.default_rng(5).normal(size=(300, 4))
    merged = ridge.Moments.of(samples[:1]).merge(ridge.Moments.of(samples[1:]))
    deserialized = ridge.Moments.from_bytes(merged.to_bytes())
    np.testing.assert_allclose(
        deserialized.scatter / 300, np.cov(samples.T, bias=True), atol=1e-6
    )


def test_metrics_match_mllib_evaluator(spark):
    pairs = [(1.0, 2.5), (4.0, 3.0), (9.0, 9.5)]
    df = create_local_df(spark, pairs, "label double, prediction double")
    result = df.agg(*regression_metrics("label", "prediction")).first().asDict()
    expected = {
        name: RegressionEvaluator(metricName=name).evaluate(df) for name in result
    }
    assert result == pytest.approx(expected)


@pytest.mark.parametrize("label", ["12.3D", "double(id % 7)"])
def test_constant_features_have_zero_coefficients(spark, label):
    df = spark.range(5_000).selectExpr(
        f"{label} AS pm25", "12.3D AS flat", "id % 7 AS moving"
    )
    terms = regressors.get_linear_terms(regressors.fit_linear(df, ["flat", "moving"]))
    assert terms["flat"] == 0
    if label == "12.3D":
        assert (terms["intercept"], terms["moving"]) == (
            pytest.approx(12.3, abs=1e-9),
            0,
        )
    else:
        assert terms["moving"] > 0.9

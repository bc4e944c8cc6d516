"""Random forests have no closed-form solution, so tests check holdout accuracy and invariants."""

from unittest import mock

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor

from seriesflow.models import regressors
from seriesflow.models import forest as growing
from seriesflow.operators import lags, rollups
from seriesflow.plans import model_queries
from seriesflow.schemas import HOURLY_INPUTS, METRICS
from tests import brute_force, builders
from tests.brute_force import compute_metrics
from tests.comparing import as_pandas, as_tuples, assert_same_rows
from tests.costs import list_shuffle_files, count_remaining_shuffles

ROWS = [
    *builders.measurement_series("a", range(110)),
    *builders.measurement_series(None, [*range(50), *range(53, 110)]),
    *builders.measurement_series("short", range(5)),
    builders.measurement("a", builders.at(30), float("nan")),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return builders.write_feeds(tmp_path_factory.mktemp("cycles"), measurements=ROWS)


@pytest.fixture(scope="module")
def sides(folder):
    return brute_force.split(
        brute_force.features(brute_force.valid_measurements(folder))
    )


def mean_baseline_rmse(train, test):
    return compute_metrics(test.pm25, train.pm25.mean())["rmse"]


def test_most_correlated_feature_is_in_top_ten_importances(spark, folder, sides):
    ranks, features, scores = zip(
        *as_tuples(model_queries.feature_importance(spark, folder))
    )
    assert ranks == tuple(range(1, 11)) and len(set(features)) == 10
    assert (
        list(scores) == sorted(scores, reverse=True)
        and 0 <= scores[-1] < sum(scores) <= 1
    )
    train = sides[0]
    non_constant_cols = [name for name in HOURLY_INPUTS if train[name].nunique() > 1]
    assert train[non_constant_cols].corrwith(train.pm25).abs().idxmax() in features


def test_grid_search_evaluates_on_validation_split(spark, folder, sides):
    train, validation = brute_force.split(sides[0])
    result = as_pandas(model_queries.tune_forest(spark, folder))
    assert sorted(zip(result.trees, result.max_depth)) == [
        (20, 5),
        (20, 10),
        (100, 5),
        (100, 10),
    ]
    assert set(zip(result.fit_rows, result.validation_rows)) == {
        (len(train), len(validation))
    }
    assert (result.mae <= result.rmse).all()
    assert (result.rmse < mean_baseline_rmse(train, validation)).all()
    assert list(result[result.is_best].rmse) == [result.rmse.min()]


def test_predictions_are_invariant_to_row_order_and_save_load(spark, tmp_path):
    features = lags.build_row_lags(rollups.hourly(builders.clean(spark, ROWS)))
    forest = regressors.fit_forest(features, trees=5, max_depth=4)
    reordered = regressors.fit_forest(
        features.repartition(3, "lag_5"), trees=5, max_depth=4
    )
    regressors.save(reordered, str(tmp_path))
    loaded = regressors.load(spark, str(tmp_path))
    assert_same_rows(
        regressors.score(loaded, features), regressors.score(forest, features), 0
    )


@pytest.fixture(scope="module")
def feature_rows(spark):
    return lags.build_row_lags(rollups.hourly(builders.clean(spark, ROWS)))


def test_training_blocks_use_one_byte_per_feature_value(feature_rows):
    bytes_per_level = []
    original_next_splits = growing._next_splits

    def next_splits_spy(blocks, *args):
        size_expr = "sum(length(draws) + length(labels) + length(bins))"
        bytes_per_level.append(blocks.selectExpr(size_expr).first()[0])
        return original_next_splits(blocks, *args)

    with mock.patch.object(growing, "_next_splits", next_splits_spy):
        forest = regressors.fit_forest(feature_rows, max_depth=2).stages[-1]
    assert bytes_per_level == [feature_rows.count() * (len(HOURLY_INPUTS) + 16)] * 2
    assert [tree.depth for tree in forest.trees] == [2] * 100


def test_training_rmse_is_close_to_spark_ml(feature_rows):
    model = regressors.fit_forest(feature_rows, max_depth=4)
    vectors = model.stages[0].transform(feature_rows)
    col_params = {"featuresCol": model.stages[0].getOutputCol(), "labelCol": "pm25"}
    reference = RandomForestRegressor(
        numTrees=100, maxDepth=4, seed=42, **col_params
    ).fit(vectors)
    scored = reference.transform(model.stages[-1].transform(vectors))
    scored = as_pandas(scored.select("pm25", "prediction", "predicted_pm25"))
    expected = compute_metrics(scored.pm25, scored.prediction)["rmse"]
    assert compute_metrics(scored.pm25, scored.predicted_pm25)["rmse"] == pytest.approx(
        expected, rel=0.15
    )


def test_multiple_forests_share_training_passes(feature_rows):
    with mock.patch.object(
        growing, "_next_splits", wraps=growing._next_splits
    ) as next_splits_spy:
        small, large = regressors.fit_forests(feature_rows, [(2, 2), (5, 3)])
    assert next_splits_spy.call_count == 3
    assert [tree.depth for tree in large.stages[-1].trees] == [3] * 5
    standalone = regressors.fit_forest(feature_rows, trees=2, max_depth=2)
    expected = regressors.score(standalone, feature_rows)
    assert_same_rows(regressors.score(small, feature_rows), expected, 0)


def test_histogram_shuffle_files_are_removed_after_each_level(feature_rows):
    remaining_shuffles = []
    original_next_splits = growing._next_splits

    def next_splits_spy(blocks, *args):
        blocks.count()
        files_before = list_shuffle_files()
        splits = original_next_splits(blocks, *args)
        remaining_shuffles.append(count_remaining_shuffles(files_before))
        return splits

    with mock.patch.object(growing, "_next_splits", next_splits_spy):
        growing.train_forest(
            feature_rows, ["sensor_id", "datetime"], HOURLY_INPUTS, "pm25", 2, 3, 1
        )
    assert remaining_shuffles == [0, 0, 0]


def assert_scores_batches_like_spark_ml(forest, df):
    expected = forest.transform(df).drop(forest.stages[0].getOutputCol())
    with mock.patch.object(
        PipelineModel, "transform", side_effect=AssertionError("row by row")
    ):
        assert_same_rows(regressors.score(forest, df), expected, 0)


def test_batch_scoring_matches_spark_ml_for_loaded_forest(
    spark, feature_rows, tmp_path
):
    regressors.save(
        regressors.fit_forest(feature_rows, trees=7, max_depth=6), str(tmp_path)
    )
    loaded = regressors.load(spark, str(tmp_path))
    assert_scores_batches_like_spark_ml(loaded, feature_rows)
    nan_df = feature_rows.withColumn("lag_3", feature_rows.lag_3 * float("nan"))
    with pytest.raises(PythonException, match="null or NaN"):
        regressors.score(loaded, nan_df).collect()


def test_batch_scoring_matches_spark_ml_for_newly_trained_forests(feature_rows):
    for forest in regressors.fit_forests(feature_rows, [(2, 0), (3, 2), (7, 6)]):
        assert_scores_batches_like_spark_ml(forest, feature_rows)

"""Test physical plan properties that determine performance at scale."""

import pytest

from seriesflow.operators import deliveries
from seriesflow.plans import feature_queries, feed_queries, inputs, statistics
from seriesflow.plans.catalog import all_queries
from seriesflow.session import default_settings
from tests import builders


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            query(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(statistics.daily_trend)
    assert "EqualTo(parameter,pm25)" in plan and "GreaterThan(value,0.0)" in plan
    assert (
        "ReadSchema: struct<datetime:timestamp,parameter:string,value:double>" in plan
    )


def test_recent_view_pushes_down_time_filter(plan_of):
    assert "GreaterThanOrEqual(datetime," in plan_of(statistics.fallback_fill)


def test_lag_features_use_single_window_after_aggregation(plan_of):
    plan = plan_of(feature_queries.lag_features)
    assert (plan.count("Exchange "), plan.count("Window ")) == (2, 1)
    assert "partial_sum" in plan and "Python" not in plan


def test_reusing_features_avoids_shuffle_and_sort(spark, data_dir, plan_of):
    with inputs.split_features(spark, data_dir) as (features_df, _):
        plan_above_cache, _ = plan_of(lambda *_: features_df).split(
            "InMemoryTableScan", 1
        )
    assert "Window" in plan_above_cache
    assert "Exchange" not in plan_above_cache and "Sort" not in plan_above_cache


def test_few_requested_ranges_use_broadcast_join_without_shuffle(plan_of):
    plan = plan_of(feed_queries.select_requested_readings)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.usefixtures("no_broadcasts")
def test_many_requested_ranges_are_matched_without_join(plan_of):
    assert "Join" not in plan_of(feed_queries.select_requested_readings)


def test_pagination_check_uses_nested_schema_pruning(plan_of):
    assert "results:array<struct<value:double>>" in plan_of(
        feed_queries.incomplete_pulls
    )


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize(
    "name",
    [
        "revised_readings",
        "moving_average_24h",
        "lag_features_readings",
        "cursor_missed_readings",
    ],
)
def test_skewed_windows_read_materialized_input(plan_of, name):
    plan = plan_of(all_queries()[name])
    assert "ordered-rows" in plan and "measurements.parquet" not in plan


def test_small_batch_prefilters_existing_readings_before_shuffle(
    spark, data_dir, plan_of
):
    existing_df = inputs.read_valid_readings(spark, data_dir)
    batch_df = builders.clean(spark, builders.measurement_series("a", range(3)))
    plan = plan_of(lambda *_: deliveries.filter_new_readings(batch_df, existing_df))
    semi_join_plan = plan[plan.index("LeftSemi") : plan.index("FileScan")]
    assert "BuildRight" in semi_join_plan and "Exchange" not in semi_join_plan

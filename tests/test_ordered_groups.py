import random

import pytest
from pyspark.sql import functions as F

from seriesflow.operators.ordered_groups import (
    OrderedGroups,
    agg_following,
    agg_preceding,
)
from seriesflow.session import default_settings
from seriesflow.sources.tables import create_local_df
from tests.builders import at
from tests.comparing import as_tuples

SCHEMA = "key string, time timestamp, value bigint"

# Timestamp offsets, in microseconds, of the hot key's rows in each test case.
SKEWED_GROUP_OFFSETS = {
    "few": [0, 1, 2],
    "over days": [step * 40_000_000_000 for step in range(-10, 10)],
    "over minutes": [step * 40_000_000 for step in range(-20, 20)],
    "within a second": [step * 7_000 for step in range(-20, 20)],
    "burst": [*range(-10, 10), 5_000_000, 900_000_000_000],
}


def make_skewed_rows(offsets):
    rng = random.Random(1)
    key_offsets = [("hot", offset) for offset in offsets] + [
        ("calm", 5),
        ("calm", 10**12),
    ]
    return [
        (key, at(microseconds=offset), rng.randrange(1000))
        for key, offset in key_offsets
    ]


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize("shape", SKEWED_GROUP_OFFSETS)
def test_running_aggregates_match_brute_force(spark, shape):
    ties = SKEWED_GROUP_OFFSETS[shape][:1] * (30 if shape == "burst" else 1)
    rows = make_skewed_rows(SKEWED_GROUP_OFFSETS[shape] + ties)
    df = create_local_df(spark, rows, SCHEMA).repartition(4, "value")
    groups = OrderedGroups.measure(df, ["key"], "time")
    value_col = F.col("value")
    result = groups.running(
        df,
        a=agg_preceding(F.sum, value_col),
        b=agg_preceding(F.max, value_col),
        c=agg_following(F.min, value_col),
    )

    expected = []
    for key, time, value in rows:
        preceding = [v for k, t, v in rows if k == key and t < time]
        following = [v for k, t, v in rows if k == key and t > time]
        preceding_aggs = (sum(preceding), max(preceding)) if preceding else (None, None)
        expected.append(
            (key, time, value, *preceding_aggs, min(following, default=None))
        )
    assert len(groups.crowded) == (shape != "few")
    assert len(groups.cuts) >= len(SKEWED_GROUP_OFFSETS[shape]) // 5
    assert sum(num_salts > 1 for num_salts in groups.lanes) == (shape == "burst")
    assert as_tuples(result) == sorted(expected, key=lambda row: row[:3])


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize("shape", SKEWED_GROUP_OFFSETS)
def test_lags_span_multiple_blocks(spark, shape):
    rows = sorted(make_skewed_rows(SKEWED_GROUP_OFFSETS[shape]))
    df = create_local_df(spark, rows, SCHEMA)
    lag_cols = [f"lag_{offset}" for offset in range(1, 8)]
    result = OrderedGroups.measure(df, ["key"], "time").lags(df, "value", lag_cols)

    expected = []
    for key, time, value in rows:
        lag_values = [v for k, t, v in reversed(rows) if k == key and t < time]
        expected.append((key, time, value, *(lag_values + [None] * 7)[:7]))
    assert as_tuples(result) == expected


@pytest.mark.usefixtures("tiny_blocks")
def test_group_much_smaller_than_hot_key_is_not_split(spark):
    df = spark.range(2_000).select(
        (F.col("id") % 200 == 0).alias("key"), F.timestamp_seconds("id").alias("time")
    )
    groups = OrderedGroups.measure(df, ["key"], "time")
    counts_df = groups.running(df, n=agg_preceding(F.sum, F.lit(1)))
    assert len(groups.crowded) == 1
    assert as_tuples(counts_df.groupBy("key").max("n")) == [(False, 1_989), (True, 9)]


@pytest.mark.parametrize("seconds_apart", [60, 0])
def test_skewed_group_is_spread_across_partitions(spark, seconds_apart):
    df = spark.range(200_000, numPartitions=32).select(
        F.lit("hot").alias("key"),
        F.timestamp_seconds(F.col("id") * seconds_apart).alias("time"),
    )
    groups = OrderedGroups.measure(df, ["key"], "time")
    counts_df = groups.running(df, n=agg_preceding(F.sum, F.lit(1)))
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_stats = (
            counts_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("n"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 70_000

"""Deduplication and analysis of redelivered and late-arriving readings.

All functions take cleaned readings with a `received_at` column. Ties on `received_at` are broken
by the highest value, so results do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from seriesflow.functions import utc
from seriesflow.operators.ordered_groups import (
    OrderedGroups,
    agg_following,
    agg_preceding,
)
from seriesflow.session import broadcast_if_small

READING_KEY = ("sensor_id", "datetime")

# The service publishes a reading up to this long after it was measured.
AVAILABILITY_LAG_HOURS = 24


def group_by_reading(readings: DataFrame) -> GroupedData:
    """Group deliveries by reading key. Deduplication sorts, which is faster with time first."""
    return readings.groupBy("datetime", "sensor_id")


def get_latest_deliveries(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each reading's latest delivery, with optional aggregates over all its deliveries."""
    extra_aggs = [column.alias(name) for name, column in aggregates.items()]
    return (
        group_by_reading(readings)
        .agg(F.max(F.struct("received_at", "pm25")).alias("winner"), *extra_aggs)
        .select(*READING_KEY, "winner.pm25", "winner.received_at", *aggregates)
    )


def get_first_deliveries(readings: DataFrame) -> DataFrame:
    """Return the first delivery of each reading."""
    first_delivery = F.min(F.struct("received_at", (-F.col("pm25")).alias("negated")))
    return (
        group_by_reading(readings)
        .agg(first_delivery.alias("winner"))
        .select(
            *READING_KEY, (-F.col("winner.negated")).alias("pm25"), "winner.received_at"
        )
    )


def filter_new_readings(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows of the cached `incoming_df` whose reading key is not in `existing_df`.

    Existing rows are first semi-joined to the incoming keys, so a small batch shuffles few of them.
    """
    join_keys = list(READING_KEY)
    matched_df = existing_df.join(
        broadcast_if_small(incoming_df.select(*join_keys)), join_keys, "left_semi"
    )
    return incoming_df.join(matched_df, join_keys, "left_anti")


def build_version_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with validity intervals, for readings whose value changed."""
    delivery_key = [*READING_KEY, "received_at"]
    groups = OrderedGroups.measure(
        readings, READING_KEY, "received_at", merged_by=delivery_key
    )
    deduped_df = readings.groupBy(*delivery_key).agg(F.max("pm25").alias("pm25"))
    with_previous_df = groups.running(
        deduped_df, previous=agg_preceding(F.max, F.struct("received_at", "pm25"))
    )
    changes_df = with_previous_df.filter(
        ~F.col("pm25").eqNullSafe(F.col("previous.pm25"))
    ).drop("previous")
    history_df = groups.running(
        changes_df,
        earlier=agg_preceding(F.sum, F.lit(1)),
        known_until=agg_following(F.min, F.col("received_at")),
    )
    return history_df.filter(
        F.col("earlier").isNotNull() | F.col("known_until").isNotNull()
    ).select(
        *READING_KEY,
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("version_no"),
        "pm25",
        F.col("received_at").alias("known_from"),
        "known_until",
    )


def find_missed_by_cursor(readings: DataFrame) -> DataFrame:
    """Find readings that first arrived after their sensor's time cursor had advanced past them.

    A redelivery cannot advance the cursor, so only first deliveries are considered.
    """
    groups = OrderedGroups.measure(
        readings, ["sensor_id"], "received_at", merged_by=READING_KEY
    )
    arrivals_df = groups.running(
        get_first_deliveries(readings),
        latest_known=agg_preceding(F.max, F.col("datetime")),
    )
    return arrivals_df.select(
        *READING_KEY,
        "pm25",
        F.col("received_at").alias("first_received_at"),
        utc.add_micros("latest_known", utc.SECOND).alias("cursor_at"),
    ).filter(F.col("datetime") < F.col("cursor_at"))


def compute_delay_quantiles(
    readings: DataFrame, lag_hours: int = AVAILABILITY_LAG_HOURS
) -> DataFrame:
    """Compute monthly arrival delay quantiles in seconds, and count delays over `lag_hours`."""
    delay_seconds = (
        F.unix_micros("received_at") - F.unix_micros("datetime")
    ) / utc.SECOND
    quantiles = {"delay_p50": 0.5, "delay_p95": 0.95, "delay_p99": 0.99}
    estimates = F.percentile_approx(delay_seconds, list(quantiles.values()))
    return readings.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.count("*").alias("n"),
        F.count_if(delay_seconds > lag_hours * 3600).alias("late_rows"),
        F.max(delay_seconds).alias("delay_max"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )

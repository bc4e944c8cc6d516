"""Combine the measurements feed, API pages and poll responses into one readings table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import readings
from seriesflow.operators import cleaning, deliveries
from seriesflow.operators.polls import REPLY_COLUMNS

# Source feeds in tie-breaking order, highest priority first.
SOURCES = ("api_pages", "measurements", "polls")


def flatten_page_readings(pages: DataFrame) -> DataFrame:
    """Flatten successful pages to one row per reading, with the page columns and `item_no`."""
    page_cols = ["response_id", "run_id", "sensor_id", "page_no", "fetched_at"]
    return (
        pages.filter(readings.is_http_ok(F.col("http_status")))
        .select(*page_cols, F.posexplode("results").alias("item_no", "reading"))
        .select(*page_cols, "item_no", *readings.flatten_reading(F.col("reading")))
    )


def flatten_poll_readings(polls: DataFrame) -> DataFrame:
    """Flatten successful hourly and daily poll responses to one row per reading."""
    poll_cols = ["poll_id", "sensor_id", "polled_at"]
    result_arrays = [
        F.when(
            readings.is_http_ok(F.col(f"{reply}.http_status")),
            F.col(f"{reply}.results"),
        )
        for reply in REPLY_COLUMNS
    ]
    all_results = F.concat(
        *[F.coalesce(results, F.array()) for results in result_arrays]
    )
    return polls.select(*poll_cols, F.explode(all_results).alias("reading")).select(
        *poll_cols, *readings.flatten_reading(F.col("reading"))
    )


def _union_readings(
    measurements: DataFrame, pages: DataFrame, polls: DataFrame
) -> DataFrame:
    feeds = {
        "api_pages": flatten_page_readings(pages).withColumnRenamed(
            "fetched_at", "received_at"
        ),
        "measurements": measurements,
        "polls": flatten_poll_readings(polls).withColumnRenamed(
            "polled_at", "received_at"
        ),
    }
    # Cast explicitly, or the union would coerce string IDs to numbers.
    sensor_id = readings.coalesce_sensor_id(F.col("sensor_id").cast("string"))
    tagged_dfs = [
        df.withColumns({"source": F.lit(source), "sensor_id": sensor_id})
        for source, df in feeds.items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return combined_df.select("source", "run_id", "poll_id", *measurements.columns)


def union_feeds(
    measurements: DataFrame, pages: DataFrame, polls: DataFrame
) -> DataFrame:
    """Union the three feeds, including invalid readings. Only polls are deduplicated, by ID."""
    return _union_readings(measurements, pages, polls.dropDuplicates(["poll_id"]))


def consolidate(
    measurements: DataFrame, pages: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return the latest valid value per sensor and timestamp, with its source and source count."""
    source_names = F.lit(list(SOURCES))
    source_rank = F.array_position(source_names, F.col("source")).cast("int")
    valid_df = cleaning.clean(
        _union_readings(measurements, pages, polls), "received_at", "source"
    )
    return (
        deliveries.group_by_reading(valid_df)
        .agg(
            F.max(
                F.struct("received_at", "pm25", (-source_rank).alias("priority"))
            ).alias("winner"),
            F.bit_or(F.call_function("shiftleft", F.lit(1), source_rank)).alias(
                "seen_in"
            ),
        )
        .select(
            *deliveries.READING_KEY,
            "winner.pm25",
            "winner.received_at",
            F.element_at(source_names, -F.col("winner.priority")).alias("source"),
            F.bit_count("seen_in").cast("bigint").alias("sources"),
        )
    )

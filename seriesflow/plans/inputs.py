"""Input preparation helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from seriesflow.jobs.layout import OutputLayout
from seriesflow.operators import cleaning, lags, rollups
from seriesflow.operators.split import Split, compute_split
from seriesflow.session import small_shuffle_partitions
from seriesflow.sources import feeds
from seriesflow.sources.storage import new_work_path
from seriesflow.sources.tables import write_table


def create_layout(spark: SparkSession, label: str) -> OutputLayout:
    return OutputLayout(new_work_path(spark, label))


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the measurements feed, keeping the `received_at` column."""
    return cleaning.clean(feeds.measurements(spark, data_dir), "received_at")


def build_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.hourly(read_valid_readings(spark, data_dir))


def cached_hourly_means(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[DataFrame]:
    """Cache the hourly means for the duration of a `with` block."""
    return lags.cached_series(build_hourly_rows(spark, data_dir), "pm25")


def create_layout_with_features(
    spark: SparkSession, data_dir: str, label: str
) -> OutputLayout:
    """Create an output layout and write the measurements feed's feature table to it."""
    layout = create_layout(spark, label)
    with small_shuffle_partitions(spark):
        write_table(
            lags.build_row_lags(build_hourly_rows(spark, data_dir)), layout.features
        )
    return layout


@contextmanager
def split_features(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[DataFrame, Split]]:
    """Yield the feature rows built from `cached_hourly_means` and their chronological split."""
    with cached_hourly_means(spark, data_dir) as hourly:
        features = lags.build_row_lags(hourly)
        yield features, compute_split(features)

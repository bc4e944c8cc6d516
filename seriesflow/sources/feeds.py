"""Readers for the five input feeds, stored as `<name>.parquet` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesflow import schemas
from seriesflow.sources.tables import read_table


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened, unvalidated sensor readings."""
    return read_table(spark, f"{data_dir}/measurements.parquet", schemas.MEASUREMENTS)


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of the landing directory, one row per file.

    JSON compresses so well that a few input splits can be expensive to parse, so the archive is
    repartitioned if it has fewer splits than the cluster has cores.
    """
    df = read_table(spark, f"{data_dir}/raw_files.parquet", schemas.RAW_FILES)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, "file_path")
    )


def ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the settings of each batch ingest run."""
    return read_table(spark, f"{data_dir}/ingest_runs.parquet", schemas.INGEST_RUNS)


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the paginated API responses of the batch ingest runs."""
    return read_table(spark, f"{data_dir}/api_pages.parquet", schemas.API_PAGES)


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polling log, one row per poll."""
    return read_table(spark, f"{data_dir}/polls.parquet", schemas.POLLS)

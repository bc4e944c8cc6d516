"""Output writers. Existing data is never overwritten, so a mistyped path cannot destroy a corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seriesflow.errors import TableStateError
from seriesflow.session import job_settings
from seriesflow.sources.storage import Folder
from seriesflow.sources.tables import read_table


def require_empty(spark: SparkSession, path: str) -> None:
    if Folder(spark, path).matching("*"):
        raise TableStateError(f"{path} is not empty; choose a new folder")


def write_new_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet to a new or empty directory and return the table read back from it."""
    spark = df.sparkSession
    require_empty(spark, path)
    with job_settings(spark):
        df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return read_table(spark, path, df.schema)

"""Read and fully overwrite Parquet tables. Each writer returns the table read back from storage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesflow.errors import MissingInputError
from seriesflow.session import job_settings, eager_shuffle_cleanup
from seriesflow.sources.storage import Folder, new_work_path


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the columns declared in `schema` from a Parquet table."""
    if not Folder(spark, path).exists():
        raise MissingInputError(f"there is no table at {path}")
    with job_settings(spark):
        reader = spark.read.schema(schema)
        return reader.parquet(path).select(*as_struct(schema).names)


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `path`, reading at most `max_files` per micro-batch."""
    Folder(spark, path).create()
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(max_files))
        .parquet(path)
    )


def file_stream_options(max_files: int | None) -> dict[str, str]:
    """Build file source options. Spark's default would skip files a week older than the newest."""
    options = {"maxFileAge": "36500d"}
    return {**options, "maxFilesPerTrigger": str(max_files)} if max_files else options


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table with `df`, using its current partitioning and sort order."""
    with job_settings(df.sparkSession), eager_shuffle_cleanup(df.sparkSession):
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def cluster_for_write(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Rebalance and sort `df` so that a write produces a few sorted files per partition.

    Rebalancing lets Spark split a skewed partition across several tasks.
    """
    return df.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *order_by
    )


def write_by_date(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a readings table, partitioned by `date` and sorted by sensor and time."""
    return write_table(
        cluster_for_write(df, ["date"], ["sensor_id", "datetime"]), path, ["date"]
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new table in the shared working directory to truncate its lineage."""
    return write_table(df, new_work_path(df.sparkSession, label))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame with size statistics from a few local rows, such as model terms."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema

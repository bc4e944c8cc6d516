"""Compaction of the small files that appends leave in a date-partitioned table."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from seriesflow.errors import MissingInputError
from seriesflow.operators.deliveries import READING_KEY
from seriesflow.session import job_settings
from seriesflow.sources.journal import FILE_NUMBER, Journal
from seriesflow.sources.storage import Folder
from seriesflow.sources.tables import create_local_df, write_table

ROWS_PER_FILE = 1_000_000


def count_files_per_date(spark: SparkSession, path: str) -> Counter[date]:
    partition_dirs = (
        name.split("/")[0] for name in Folder(spark, path).matching("date=*/*.parquet")
    )
    return Counter(
        date.fromisoformat(name.removeprefix("date=")) for name in partition_dirs
    )


def run(spark: SparkSession, path: str, file_rows: int = ROWS_PER_FILE) -> list[date]:
    """Compact partitions with more than `ceil(row_count / file_rows)` files and return their dates.

    Row contents and other partitions are unchanged. Rows are staged before any file is replaced,
    so the next compaction or append completes an interrupted run.
    """
    if not Folder(spark, path).exists():
        raise MissingInputError(f"there is no table at {path}")
    journal = Journal(spark, path)
    journal.recover()
    file_counts = {
        day: count
        for day, count in count_files_per_date(spark, path).items()
        if count > 1
    }
    if not file_counts:
        return []

    with job_settings(spark):
        df = spark.read.option("basePath", path).parquet(
            *[f"{path}/date={day}" for day in file_counts]
        )
        row_counts = df.groupBy("date").count().collect()
    target_file_counts = {
        day: math.ceil(count / file_rows) for day, count in row_counts
    }
    to_compact = {
        day: count
        for day, count in target_file_counts.items()
        if count < file_counts[day]
    }
    if to_compact:
        targets_df = F.broadcast(
            create_local_df(spark, to_compact.items(), f"date date, {FILE_NUMBER} int")
        )
        rewrite_df = df.filter(F.col("date").isin(list(to_compact))).join(
            targets_df, "date"
        )
        file_number = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.col(FILE_NUMBER)
        )
        with journal.staging() as staging_dir:
            write_table(
                rewrite_df.withColumn(FILE_NUMBER, file_number), staging_dir.path
            )
            sort_columns = [name for name in READING_KEY if name in df.columns]
            journal.commit_copy(
                f"compaction-{uuid.uuid4().hex}", staging_dir, "date", sort_columns
            )
    return sorted(to_compact)

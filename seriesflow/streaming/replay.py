"""Replay an archived feed through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesflow.functions import utc
from seriesflow.session import job_settings
from seriesflow.sources import raw_folder
from seriesflow.sources.storage import Folder, TemporaryFolder
from seriesflow.sources.tables import cluster_for_write, read_table_stream

REPLAY_BATCH_COUNT = 3


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int = REPLAY_BATCH_COUNT
) -> Iterator[DataFrame]:
    """Yield up to `num_batches` similarly sized batches by arrival time, keeping ties together."""
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = F.percentile_approx(F.unix_micros(arrival_col), fractions, 100)
    boundaries = sorted(set(df.agg(quantiles).first()[0] or []))[:-1]
    for start, end in pairwise([None, *boundaries, None]):
        batch_df = df
        if start is not None:
            batch_df = batch_df.filter(
                F.col(arrival_col) > F.timestamp_micros(F.lit(start))
            )
        if end is not None:
            batch_df = batch_df.filter(
                F.col(arrival_col) <= F.timestamp_micros(F.lit(end))
            )
        yield batch_df


def replay_table(
    df: DataFrame,
    arrival_col: str,
    landing_path: str,
    job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = REPLAY_BATCH_COUNT,
) -> None:
    """Append `df` to `landing_path` in arrival order, running `job` after each batch."""
    with job_settings(df.sparkSession):
        for batch_df in split_by_arrival(df, arrival_col, num_batches):
            batch_df.write.mode("append").parquet(landing_path)
            job(
                read_table_stream(df.sparkSession, landing_path, df.schema)
            ).awaitTermination()


def replay_files(
    files: DataFrame,
    raw: str,
    job: Callable[[], StreamingQuery],
    num_batches: int = REPLAY_BATCH_COUNT,
) -> None:
    """Land archived files in `raw` in `modified_at` order, running `job` after each batch."""
    with job_settings(files.sparkSession):
        for batch_df in split_by_arrival(files, "modified_at", num_batches):
            raw_folder.land(batch_df, raw)
            job().awaitTermination()


def write_as_daily_appends(df: DataFrame, arrival_col: str, path: str) -> None:
    """Write a new date-partitioned table in one pass, with the file layout of daily appends."""
    staging_dir = TemporaryFolder(df.sparkSession, f"{path}/_arrivals")
    dated_df = df.withColumn("arrival", utc.to_date(arrival_col))
    with job_settings(df.sparkSession):
        writer = cluster_for_write(dated_df, ["date", "arrival"], []).write.partitionBy(
            "date", "arrival"
        )
        writer.parquet(staging_dir.path)
    table_dir = Folder(df.sparkSession, path)
    for date_partition in staging_dir.matching("date=*"):
        table_dir.create(date_partition)
    for staged_file in staging_dir.matching("date=*/arrival=*/*.parquet"):
        date_partition, arrival_partition, file_name = staged_file.split("/")
        target = (
            f"{date_partition}/{arrival_partition.removeprefix('arrival=')}-{file_name}"
        )
        table_dir.publish(f"_arrivals/{staging_dir.name}/{staged_file}", target)
    staging_dir.remove()

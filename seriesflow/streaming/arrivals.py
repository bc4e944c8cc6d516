"""Distributed discovery and incremental loading of new files in the raw directory.

Spark's file source lists, tracks and plans every file in a single thread, so it does not scale out.
Here, each trigger anti-joins a directory listing with a table of claimed files. A load claims its
files before processing them, so an interrupted load is retried with the same files and load ID.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesflow.session import cached, small_shuffle_partitions
from seriesflow.sources import raw_folder
from seriesflow.sources.incremental import AppendTable
from seriesflow.sources.storage import Folder
from seriesflow.streaming.runner import for_each_load

_CLAIMED_FILES_DIR = "taken"


def supports_file_discovery(spark: SparkSession, raw: str, checkpoint: str) -> bool:
    """Return False for Hadoop-only storage or a checkpoint created by Spark's file source."""
    raw_dir = Folder(spark, raw)
    checkpoint_dir = Folder(spark, checkpoint)
    raw_dir.create()
    if checkpoint_dir.has(_CLAIMED_FILES_DIR):
        return True
    return not checkpoint_dir.exists() and raw_folder.tasks_can_list(raw_dir.uri)


def for_each_arrival(
    spark: SparkSession,
    raw: str,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    every_seconds: int | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Call `process_batch(files, load_id)` for new sensor files, including empty ones.

    If `max_files` is set, files are processed oldest first, in loads of at most that size.
    """

    def on_trigger(trigger_df: DataFrame, trigger_id: str) -> None:
        session = trigger_df.sparkSession
        query_id = trigger_id.rpartition("-")[0]
        claimed_files = _claimed_files_table(session, checkpoint)
        checkpoint_dir = Folder(session, checkpoint)

        def process_load(load_no: int) -> None:
            if not checkpoint_dir.has(f"finished/{load_no}"):
                files = raw_folder.read_listed(claimed_files.read([load_no]), raw)
                process_batch(files, f"{query_id}-{load_no:06d}")
                checkpoint_dir.touch(f"finished/{load_no}")

        claimed_files.claim()
        num_loads = len(claimed_files.partitions())
        if num_loads:
            process_load(num_loads - 1)
        with raw_folder.listing(session, raw) as listed_files:
            for load_no in itertools.count(num_loads) if max_files else [num_loads]:
                if not _claim_new_files(
                    listed_files, claimed_files, load_no, max_files
                ):
                    break
                process_load(load_no)

    _claimed_files_table(spark, checkpoint).claim()
    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return for_each_load(
        trigger_stream, on_trigger, f"{checkpoint}/triggers", every_seconds
    )


def _claimed_files_table(spark: SparkSession, checkpoint: str) -> AppendTable:
    schema = "path string, size bigint, load_no int"
    return AppendTable(
        spark, f"{checkpoint}/{_CLAIMED_FILES_DIR}", schema, "load_no", ["path"]
    )


def _claim_new_files(
    listed_files: DataFrame,
    claimed_files: AppendTable,
    load_no: int,
    max_files: int | None,
) -> bool:
    """Assign unclaimed files to load `load_no` and return whether any were found."""
    new_files = listed_files.join(
        claimed_files.read(range(load_no)), "path", "left_anti"
    )
    if max_files:
        new_files = new_files.orderBy("modified", "path").limit(max_files)
    with small_shuffle_partitions(listed_files.sparkSession), cached(new_files):
        if not new_files.count():
            return False
        claimed_files.append(
            new_files.withColumn("load_no", F.lit(load_no)), str(load_no)
        )
    return True

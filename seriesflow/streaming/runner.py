"""Helpers for starting streaming queries. Every streaming job returns its running query.

With `every_seconds=None`, a job processes all available data and stops; otherwise it triggers at
that interval. In both modes it resumes from its checkpoint on restart.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seriesflow.sources.storage import Folder

POLL_SECONDS = 600


def start(
    writer: DataStreamWriter, checkpoint: str, every_seconds: int | None
) -> StreamingQuery:
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    return writer.option("checkpointLocation", checkpoint).start()


def for_each_load(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    every_seconds: int | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch(batch_df, load_id)` for each micro-batch.

    Load IDs are unique across all batches and streams. A batch that is replayed after a restart
    has the same rows and the same load ID.
    """

    def process_with_load_id(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_batch(batch_df, f"{query_id}-{batch_id:06d}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_with_load_id
    )
    return start(writer, checkpoint, every_seconds)


def read_source_log(spark: SparkSession, checkpoint: str, load_id: str) -> DataFrame:
    """Return the `uri` of every file in a load, even empty ones. Assumes a single file source.

    Reading the source's metadata log from the checkpoint avoids listing the directory again.
    """
    checkpoint_dir = Folder(spark, checkpoint)

    def get_next_log_offset(batch_id: int) -> int:
        if batch_id < 0:
            return 0
        offsets_text = checkpoint_dir.read_bytes(f"offsets/{batch_id}").decode()
        return int(re.search(r'"logOffset":(\d+)', offsets_text)[1]) + 1

    batch_id = int(load_id.rpartition("-")[2])
    log_offsets = range(
        get_next_log_offset(batch_id - 1), get_next_log_offset(batch_id)
    )
    log_names = checkpoint_dir.matching(
        f"sources/0/{{{','.join(f'{n},{n}.compact' for n in log_offsets)}}}"
    )
    log_paths = [f"{checkpoint}/{name}" for name in log_names]
    entries = spark.read.json(log_paths, "path string, batchId long")
    return entries.filter(F.col("batchId").isin(list(log_offsets))).select(
        F.col("path").alias("uri")
    )

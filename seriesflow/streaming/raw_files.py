"""Ingest each raw file exactly once. Invalid files are quarantined without failing the stream."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesflow import schemas
from seriesflow.errors import TableStateError
from seriesflow.jobs.layout import OutputLayout
from seriesflow.jobs.maintained_tables import FeatureTables
from seriesflow.operators import raw_documents
from seriesflow.operators.cleaning import PARAMETER
from seriesflow.session import cached, run_in_parallel
from seriesflow.sources import raw_folder
from seriesflow.sources.incremental import AppendTable, PartitionedTable
from seriesflow.sources.storage import Folder
from seriesflow.streaming import arrivals
from seriesflow.streaming.runner import for_each_load, read_source_log


def clean_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, OutputLayout(output).clean, schemas.TRACED_CLEAN)


def quarantine_table(spark: SparkSession, output: str) -> AppendTable:
    schema = f"{schemas.QUARANTINE}, load_id string"
    path = OutputLayout(output).quarantine
    return AppendTable(
        spark, path, schema, partition_by="reason", order_by=["file_path"]
    )


def append_clean_readings(
    spark: SparkSession,
    raw: str,
    output: str,
    every_seconds: int | None = None,
    max_files: int | None = None,
    parameter: str = PARAMETER,
) -> StreamingQuery:
    """Append the valid readings from each new file to the clean table under `output`."""

    def process_batch(
        validated_files: DataFrame, invalid_files: DataFrame, load_id: str
    ) -> None:
        readings = raw_documents.clean_readings(validated_files, parameter)
        run_in_parallel(
            validated_files.sparkSession,
            _build_append_steps(readings, invalid_files, output, load_id),
        )

    checkpoint = _prepare_checkpoint(spark, output, "clean", [])
    return _start_file_stream(
        spark, raw, process_batch, checkpoint, every_seconds, max_files
    )


def keep_tables_current(
    spark: SparkSession,
    raw: str,
    output: str,
    every_seconds: int | None = None,
    max_files: int | None = None,
    parameter: str = PARAMETER,
    on_new_features: Callable[[SparkSession, str, list[date]], None] | None = None,
) -> StreamingQuery:
    """Incrementally load new files into the clean, hourly and feature tables under `output`.

    Each batch that changes features calls `on_new_features(session, load_id, changed_dates)`.
    """

    def process_batch(
        validated_files: DataFrame, invalid_files: DataFrame, load_id: str
    ) -> None:
        session = validated_files.sparkSession
        readings = raw_documents.clean_readings(validated_files, parameter)
        merge_step = partial(FeatureTables(session, output).merge, readings, load_id)
        changed_dates, *_ = run_in_parallel(
            session,
            [
                merge_step,
                *_build_append_steps(readings, invalid_files, output, load_id),
            ],
        )
        if changed_dates and on_new_features:
            validated_files.unpersist()
            on_new_features(session, load_id, changed_dates)

    checkpoint = _prepare_checkpoint(
        spark, output, "features", FeatureTables(spark, output).tables
    )
    return _start_file_stream(
        spark, raw, process_batch, checkpoint, every_seconds, max_files
    )


def _start_file_stream(
    spark: SparkSession,
    raw: str,
    process_batch: Callable[[DataFrame, DataFrame, str], None],
    checkpoint: str,
    every_seconds: int | None,
    max_files: int | None,
) -> StreamingQuery:
    """Call `process_batch` with each load's validated, cached files, quarantine rows and ID."""
    use_file_discovery = arrivals.supports_file_discovery(spark, raw, checkpoint)

    def validate_and_process(files: DataFrame, load_id: str) -> None:
        with cached(_parse_and_validate(files)) as validated_files:
            invalid_files = raw_documents.faulty_files(validated_files)
            if not use_file_discovery:
                invalid_files = invalid_files.unionByName(
                    _find_empty_files(validated_files, raw, checkpoint, load_id)
                )
            process_batch(validated_files, invalid_files, load_id)

    if use_file_discovery:
        return arrivals.for_each_arrival(
            spark, raw, validate_and_process, checkpoint, every_seconds, max_files
        )
    return for_each_load(
        raw_folder.watch(spark, raw, max_files),
        validate_and_process,
        checkpoint,
        every_seconds,
    )


def _prepare_checkpoint(
    spark: SparkSession,
    output: str,
    stream_name: str,
    derived_tables: list[PartitionedTable],
) -> str:
    """Check that no other job wrote the tables, claim them and return the checkpoint path.

    The checkpoint is inside the clean table, so a batch overwrite of the table also deletes it.
    """
    checkpoint_name = f"_checkpoint_{stream_name}"
    clean = clean_table(spark, output)
    tables = [clean, quarantine_table(spark, output), *derived_tables]
    is_resumed = Folder(spark, clean.path).has(checkpoint_name)
    for table in tables:
        can_claim = table.is_claimed() if is_resumed else not table.has_data()
        if not can_claim:
            raise TableStateError(
                f"another job has written {table.path}, so this stream could count files twice"
            )
    for table in tables:
        table.claim()
    return f"{clean.path}/{checkpoint_name}"


def _parse_and_validate(files: DataFrame) -> DataFrame:
    return raw_documents.with_faults(raw_documents.parse(files))


def _find_empty_files(
    validated_files: DataFrame, raw: str, checkpoint: str, load_id: str
) -> DataFrame:
    """Return quarantine rows for a batch's empty files, which Spark's file source omits."""
    listed_files = read_source_log(validated_files.sparkSession, checkpoint, load_id)
    return raw_folder.empty_files(listed_files, validated_files, raw).withColumn(
        "reason", F.lit("empty")
    )


def _build_append_steps(
    readings: DataFrame, invalid_files: DataFrame, output: str, load_id: str
) -> list[Callable[[], None]]:
    """Return callables that append a batch's clean readings and quarantine its invalid files."""
    spark = readings.sparkSession
    return [
        partial(clean_table(spark, output).append, readings, load_id),
        partial(quarantine_table(spark, output).append, invalid_files, load_id),
    ]

"""Polling ingest: land each poll's reply once, log what happened, and move the cursors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesflow.functions import utc
from seriesflow.operators import polls as poll_operators
from seriesflow.operators.deliveries import AVAILABILITY_LAG_HOURS
from seriesflow.session import cached, run_in_parallel
from seriesflow.sources import raw_folder
from seriesflow.sources.incremental import AppendTable, SensorTable
from seriesflow.streaming.runner import for_each_load

# The pollers' subfolder of the raw folder.
POLL_FOLDER = "hourly"


def poll_log(spark: SparkSession, output: str) -> AppendTable:
    """One row per poll, by the date on which it ran."""
    schema = (
        "poll_id bigint, sensor_id bigint, interval_used string, outcome string, records bigint, "
        "file_name string, next_from timestamp, file_path string, polled_at timestamp, "
        "date date, load_id string"
    )
    return AppendTable(spark, f"{output}/poll_log", schema, order_by=["poll_id"])


def cursor_table(spark: SparkSession, output: str) -> SensorTable:
    """Per sensor, `next_from` of its latest poll without an error."""
    schema = (
        "sensor_id bigint, next_from timestamp, polled_at timestamp, poll_id bigint"
    )
    return SensorTable(spark, f"{output}/poll_cursors", schema)


def land_polls(
    polls: DataFrame,
    raw: str,
    output: str,
    checkpoint: str,
    every_seconds: int | None = None,
    fallback: bool = True,
    save_empty: bool = False,
    lag_hours: int = AVAILABILITY_LAG_HOURS,
) -> StreamingQuery:
    """Land the replies as `<raw>/hourly/<date>/<file_name>`; keep log and cursors in `output`.

    Copies of a poll share its date, so the log of a batch's own dates tells which polls are new.
    """

    def apply(batch: DataFrame, load_id: str) -> None:
        spark = batch.sparkSession
        log = poll_log(spark, output)
        date = utc.to_date("polled_at")
        known = log.read_others(
            load_id, log.partitions_of(batch.withColumn("date", date))
        )
        unseen = batch.dropDuplicates(["poll_id"]).join(known, "poll_id", "left_anti")
        outcomes = poll_operators.compute_outcomes(
            unseen, fallback, save_empty, lag_hours
        )
        with cached(outcomes.withColumn("date", date)) as new:
            placed = _with_file_paths(new, known)
            raw_folder.land(placed.filter(F.col("file_path").isNotNull()), raw)
            records = [
                partial(log.append, placed, load_id),
                partial(_advance_cursors, cursor_table(spark, output), new, load_id),
            ]
            run_in_parallel(spark, records)

    return for_each_load(polls, apply, checkpoint, every_seconds)


def _with_file_paths(new: DataFrame, known: DataFrame) -> DataFrame:
    """Add each reply's `file_path`.

    Two polls of one sensor in one second share a file name. The first keeps the usual place, and
    the others get a folder of their own.
    """
    claims = new.select(
        "file_name", "poll_id", F.lit(True).alias("is_new")
    ).unionByName(known.select("file_name", "poll_id", F.lit(False).alias("is_new")))
    owners = (
        claims.filter(F.col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(F.min_by("poll_id", F.struct("is_new", "poll_id")).alias("poll_id"))
        .select("poll_id", F.lit(True).alias("owns_name"))
    )
    own_folder = F.when(
        F.col("owns_name").isNull(), F.format_string("poll-%s", "poll_id")
    )
    path = F.concat_ws("/", F.lit(POLL_FOLDER), "date", own_folder, "file_name")
    return new.join(owners, "poll_id", "left").withColumn(
        "file_path", F.when(F.col("file_name").isNotNull(), path)
    )


def _advance_cursors(cursors: SensorTable, outcomes: DataFrame, load_id: str) -> None:
    position = ["polled_at", "poll_id", "next_from"]
    answered = outcomes.filter(F.col("outcome") != "error").select(
        "sensor_id", *position, cursors.bucket().alias("bucket")
    )

    def latest(stored: DataFrame) -> DataFrame:
        return (
            stored.unionByName(answered)
            .groupBy("sensor_id", "bucket")
            .agg(F.max(F.struct(*position)).alias("latest"))
            .select("sensor_id", "bucket", "latest.*")
        )

    cursors.merge(load_id, cursors.partitions_of(answered), latest)

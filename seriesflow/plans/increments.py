"""Queries that build the maintained tables from the feeds, then update, correct or compact them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow import schemas
from seriesflow.functions import utc
from seriesflow.jobs import compaction, withdrawal
from seriesflow.jobs.maintained_tables import (
    BACKFILL_LOAD_ID,
    INITIAL_LOAD_ID,
    FeatureTables,
    HourlyTable,
    LatestReadings,
)
from seriesflow.operators import raw_documents
from seriesflow.plans import shared_sql as sql
from seriesflow.plans.inputs import create_layout, read_valid_readings
from seriesflow.plans.landing_folder import QUARANTINE_FILES_SQL
from seriesflow.session import run_in_parallel
from seriesflow.sources import feeds
from seriesflow.sources.tables import create_local_df, materialize, read_table
from seriesflow.streaming import raw_files, replay

# Readings received before this UTC date form the initial load; the rest form the incremental load.
CUTOFF = "2025-01-01"
BACKFILL_FROM = "2024-12-30"
BACKFILL_TO = "2025-01-06"

_INCREMENT = "increment"


def _split_loads(
    spark: SparkSession, data_dir: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    readings = read_valid_readings(spark, data_dir)
    is_before_cutoff = F.col("received_at") < utc.parse_instant(F.lit(cutoff))
    return readings.filter(is_before_cutoff), readings.filter(~is_before_cutoff)


def _is_from_increment() -> Column:
    return F.col("load_id") == _INCREMENT


def upsert_clean_table(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Upsert the increment into the latest-readings table and return it with `merge_action`."""
    initial_load, increment = _split_loads(spark, data_dir, cutoff)
    latest = LatestReadings(spark, create_layout(spark, "upsert").clean)
    latest.rebuild(initial_load)
    latest.merge(increment, _INCREMENT)
    merge_action = (
        F.when(F.col("inserted_by") == _INCREMENT, "inserted")
        .when(_is_from_increment(), "updated")
        .otherwise("kept")
    )
    return latest.table.read().select(
        "sensor_id",
        "datetime",
        "pm25",
        "received_at",
        merge_action.alias("merge_action"),
    )


UPSERT_CLEAN_TABLE_SQL = f"""
WITH {sql.VALID_CTE}
SELECT sensor_id, datetime, pm25, received_at,
       CASE WHEN received_at < '{CUTOFF}' THEN 'kept'
            WHEN min(received_at) OVER (PARTITION BY sensor_id, datetime) < '{CUTOFF}'
            THEN 'updated' ELSE 'inserted' END AS merge_action
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, datetime ORDER BY received_at DESC, pm25 DESC) = 1
"""


def hourly_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Merge the increment into the hourly table and return it with counts of added readings."""
    initial_load, increment = _split_loads(spark, data_dir, cutoff)
    hourly = HourlyTable(spark, create_layout(spark, "hourly-merge").hourly)
    hourly.rebuild(initial_load)
    hourly.merge(increment, _INCREMENT)
    n_added = F.when(_is_from_increment(), F.col("n_added")).otherwise(0)
    return hourly.table.read().select(
        "sensor_id", "datetime", "pm25", "n", n_added.alias("n_added")
    )


HOURLY_INCREMENTAL_MERGE_SQL = f"""
WITH {sql.VALID_CTE}
SELECT sensor_id, date_trunc('hour', datetime) AS datetime, avg(pm25) AS pm25, count(*) AS n,
       count(*) FILTER (received_at >= '{CUTOFF}') AS n_added
FROM valid GROUP BY 1, 2
"""


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    date_from: str = BACKFILL_FROM,
    date_to: str = BACKFILL_TO,
) -> DataFrame:
    """Return the initial load's hourly table after backfilling a date range from the full feed."""
    initial_load, _ = _split_loads(spark, data_dir, cutoff)
    hourly = HourlyTable(spark, create_layout(spark, "backfill").hourly)
    hourly.rebuild(initial_load)
    hourly.backfill(read_valid_readings(spark, data_dir), date_from, date_to)
    is_backfilled = (F.col("load_id") == BACKFILL_LOAD_ID).alias("backfilled")
    return hourly.table.read().select(
        "sensor_id", "datetime", "pm25", "n", is_backfilled
    )


BACKFILL_DATE_RANGE_SQL = f"""
WITH {sql.VALID_CTE},
marked AS (SELECT *, date >= '{BACKFILL_FROM}' AND date < '{BACKFILL_TO}' AS backfilled FROM valid)
SELECT sensor_id, date_trunc('hour', datetime) AS datetime, avg(pm25) AS pm25, count(*) AS n,
       backfilled
FROM marked WHERE backfilled OR received_at < '{CUTOFF}' GROUP BY 1, 2, backfilled
"""


def features_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Merge the increment into the feature table and return it with a `refreshed` flag."""
    initial_load, increment = _split_loads(spark, data_dir, cutoff)
    tables = FeatureTables(spark, create_layout(spark, "features-merge").root)
    tables.rebuild(initial_load)
    tables.merge(increment, _INCREMENT)
    features = tables.features.read()
    return features.withColumn("refreshed", _is_from_increment()).drop(
        "load_id", "date"
    )


FEATURES_INCREMENTAL_MERGE_SQL = f"""
WITH {sql.HOURLY_CTE}
SELECT sensor_id, datetime, pm25, {sql.CALENDAR_EXPRS}, {sql.ROW_LAG_EXPRS},
       max(last_received) OVER (
           PARTITION BY sensor_id ORDER BY datetime ROWS 24 PRECEDING) >= '{CUTOFF}' AS refreshed
FROM hourly WINDOW {sql.SERIES_WINDOW} QUALIFY lag_24 IS NOT NULL
"""


def compact_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a clean table built from daily appends.

    Return its rows with each date partition's file count before and after compaction.
    """
    path = create_layout(spark, "compact").clean
    replay.write_as_daily_appends(
        read_valid_readings(spark, data_dir), "received_at", path
    )
    files_before = compaction.count_files_per_date(spark, path)
    compaction.run(spark, path)
    files_after = compaction.count_files_per_date(spark, path)

    count_rows = [(day, count, files_after[day]) for day, count in files_before.items()]
    file_counts = create_local_df(
        spark, count_rows, "date date, files_before bigint, files_after bigint"
    )
    compacted = read_table(spark, path, f"{schemas.CLEAN}, received_at timestamp")
    return compacted.join(F.broadcast(file_counts), "date").select(
        "sensor_id", "datetime", "pm25", "received_at", *file_counts.columns
    )


def withdraw_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw files, remove the data of quarantined files, and return the feature table."""
    output_dir = create_layout(spark, "withdraw").root
    parsed_files = raw_documents.parse(feeds.raw_files(spark, data_dir))
    checked_files = materialize(raw_documents.with_faults(parsed_files), "parsed-files")
    readings = raw_documents.clean_readings(checked_files)
    tables = FeatureTables(spark, output_dir)
    append_readings = partial(
        raw_files.clean_table(spark, output_dir).append, readings, INITIAL_LOAD_ID
    )
    run_in_parallel(spark, [append_readings, partial(tables.rebuild, readings)])

    withdrawal.run(raw_documents.faulty_files(checked_files), output_dir)
    is_refreshed = F.col("load_id").startswith(withdrawal.LOAD_PREFIX)
    return (
        tables.features.read()
        .withColumn("refreshed", is_refreshed)
        .drop("load_id", "date")
    )


WITHDRAW_FILES_JOB_SQL = f"""
WITH {sql.FILE_READINGS_CTE},
marked AS (
    SELECT *, file_path IN (SELECT file_path FROM ({QUARANTINE_FILES_SQL})) AS is_withdrawn
    FROM file_readings WHERE {sql.IS_VALID}
),
hourly AS (
    SELECT sensor_id, date_trunc('hour', datetime) AS datetime,
           avg(value) FILTER (NOT is_withdrawn) AS pm25, bool_or(is_withdrawn) AS has_lost
    FROM marked GROUP BY 1, 2
),
remaining AS (
    SELECT *, bool_or(has_lost) OVER (
               PARTITION BY sensor_id ORDER BY datetime ROWS 24 PRECEDING) AS refreshed
    FROM hourly QUALIFY pm25 IS NOT NULL
)
SELECT sensor_id, datetime, pm25, {sql.CALENDAR_EXPRS}, {sql.ROW_LAG_EXPRS}, refreshed
FROM remaining WINDOW {sql.SERIES_WINDOW} QUALIFY lag_24 IS NOT NULL
"""

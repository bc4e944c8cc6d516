"""Queries that run the streaming jobs over a replay of the archived feeds.

The full feed is replayed in several batches. The job restarts from its checkpoint for each batch,
and the query returns the job's final output table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesflow import schemas
from seriesflow.jobs import train
from seriesflow.jobs.maintained_tables import FeatureTables, HourlyTable
from seriesflow.models import regressors
from seriesflow.plans import shared_sql as sql
from seriesflow.plans.feature_queries import LAG_FEATURES_SQL
from seriesflow.plans.inputs import create_layout, split_features
from seriesflow.plans.statistics import DAILY_TREND_SQL, HOURLY_SERIES_SQL
from seriesflow.sources import feeds
from seriesflow.sources.storage import new_work_path
from seriesflow.sources.tables import as_struct, read_table
from seriesflow.streaming import polling, raw_files, readings, retraining, serving
from seriesflow.streaming.replay import replay_files, replay_table


def _replay_measurements(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *settings: str,
) -> str:
    """Run `job(stream, *settings, output, checkpoint)` over the measurements; return `output`."""
    work_dir = new_work_path(spark, job.__name__)
    replay_table(
        feeds.measurements(spark, data_dir),
        "received_at",
        f"{work_dir}/inbox",
        lambda stream: job(
            stream, *settings, f"{work_dir}/output", f"{work_dir}/checkpoint"
        ),
    )
    return f"{work_dir}/output"


def _train_and_save_linear_model(spark: SparkSession, data_dir: str) -> str:
    with split_features(spark, data_dir) as (features_df, split):
        model = regressors.fit_linear(split.require_both_sides().train(features_df))
    model_path = new_work_path(spark, "linear-model")
    train.save_model(spark, model, split, model_path)
    return model_path


def ingest_poll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all poll responses and return each poll's outcome, file name and next cursor."""
    layout = create_layout(spark, "poll")
    output_dir = layout.root
    replay_table(
        feeds.polls(spark, data_dir),
        "polled_at",
        f"{output_dir}/inbox",
        lambda polls: polling.land_polls(
            polls, layout.raw, output_dir, f"{output_dir}/checkpoint"
        ),
    )
    return (
        polling.poll_log(spark, output_dir)
        .read()
        .drop("file_path", "polled_at", "date", "load_id")
    )


INGEST_POLL_JOB_SQL = f"""
WITH {sql.POLLS_CTE},
decided AS (
    SELECT *, polled_at - INTERVAL 24 HOURS AS window_end,
           hourly_reply.http_status = 200 AND coalesce(len(hourly_reply.results), 0) = 0
               AND daily_reply IS NOT NULL AS falls_back
    FROM distinct_polls
),
used AS (
    SELECT *, CASE WHEN falls_back THEN 'daily' ELSE 'hourly' END AS interval_used,
           CASE WHEN falls_back THEN daily_reply ELSE hourly_reply END AS reply
    FROM decided
),
judged AS (
    SELECT *, CASE WHEN reply.http_status IS DISTINCT FROM 200 THEN 'error'
                   WHEN len(reply.results) > 0 THEN 'saved' ELSE 'empty' END AS outcome,
           list_max(list_transform(reply.results, lambda r: {sql.READING_TIMESTAMP})) AS latest
    FROM used
)
SELECT poll_id, sensor_id, interval_used, outcome,
       CASE WHEN outcome = 'saved' THEN len(reply.results) ELSE 0 END AS records,
       CASE WHEN outcome = 'saved' THEN 'pm25_sensor_' || sensor_id || '_' || interval_used || '_'
            || strftime(window_end, '%Y%m%d_%H%M%S') || '.json' END AS file_name,
       CASE WHEN outcome <> 'error' THEN coalesce(latest + INTERVAL 1 SECOND, window_end)
       END AS next_from
FROM judged
"""


def stream_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived files into the watched directory and return the clean table."""
    layout = create_layout(spark, "watch")
    replay_files(
        feeds.raw_files(spark, data_dir),
        layout.raw,
        lambda: raw_files.append_clean_readings(spark, layout.raw, layout.root),
    )
    return raw_files.clean_table(spark, layout.root).read().drop("load_id")


STREAM_RAW_FILES_SQL = f"""
WITH {sql.FILE_READINGS_CTE}
SELECT file_path, sensor_id, datetime, value AS pm25, datetime::DATE AS date
FROM file_readings WHERE {sql.IS_VALID}
"""


def stream_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table maintained by streaming upserts."""
    output_dir = _replay_measurements(spark, data_dir, readings.upsert_hours)
    return (
        HourlyTable(spark, output_dir)
        .table.read()
        .select(*as_struct(schemas.HOURLY).names, "n")
    )


STREAM_HOURLY_UPSERT_SQL = HOURLY_SERIES_SQL


def stream_hourly_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized hourly windows. Readings arriving after a window closes are dropped."""
    output_dir = _replay_measurements(spark, data_dir, readings.append_closed_hours)
    return read_table(spark, output_dir, readings.CLOSED_HOURS_SCHEMA)


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first delivery of each reading."""
    output_dir = _replay_measurements(spark, data_dir, readings.append_first_deliveries)
    return (
        readings.first_deliveries_table(spark, output_dir)
        .read()
        .drop("date", "load_id")
    )


STREAM_DEDUPE_SQL = f"""
WITH {sql.VALID_CTE}
SELECT sensor_id, datetime, pm25, received_at FROM valid
QUALIFY row_number() OVER (PARTITION BY sensor_id, datetime ORDER BY received_at, pm25 DESC) = 1
"""


def stream_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table maintained by streaming upserts."""
    output_dir = _replay_measurements(spark, data_dir, readings.upsert_features)
    return FeatureTables(spark, output_dir).features.read().drop("load_id", "date")


STREAM_LAG_FEATURES_SQL = LAG_FEATURES_SQL


def stream_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend table maintained by the streaming job."""
    output_dir = _replay_measurements(spark, data_dir, readings.update_daily_trend)
    return read_table(spark, output_dir, schemas.DAILY_TREND)


STREAM_DAILY_TREND_SQL = DAILY_TREND_SQL


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading, its cursor and whether it has stopped reporting."""
    output_dir = _replay_measurements(spark, data_dir, readings.update_sensor_status)
    return read_table(spark, output_dir, readings.SENSOR_STATUS_SCHEMA)


STREAM_SENSOR_STATUS_SQL = f"""
WITH {sql.VALID_CTE}
SELECT sensor_id, count(*) OVER (PARTITION BY sensor_id) AS readings, datetime AS last_datetime,
       pm25 AS last_pm25, datetime + INTERVAL 1 SECOND AS next_from,
       datetime < (SELECT max(datetime) FROM valid) - INTERVAL 24 HOURS AS is_silent
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY datetime DESC, received_at DESC, pm25 DESC) = 1
"""


def stream_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's next-hour forecast from a pretrained linear model."""
    model_path = _train_and_save_linear_model(spark, data_dir)
    output_dir = _replay_measurements(
        spark, data_dir, serving.update_forecasts, model_path
    )
    return serving.read_forecasts(spark, output_dir)


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily test error of a pretrained linear model."""
    model_path = _train_and_save_linear_model(spark, data_dir)
    output_dir = _replay_measurements(
        spark, data_dir, serving.monitor_errors, model_path
    )
    return serving.read_daily_errors(spark, output_dir)


def stream_retrain_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retraining loop's predictions, each tagged with its `model` and `batch_no`."""
    layout = create_layout(spark, "retrain")
    replay_files(
        feeds.raw_files(spark, data_dir),
        layout.raw,
        lambda: retraining.retrain_and_score(spark, layout.raw, layout.root),
    )
    batch_no = F.substring_index("load_id", "-", -1).cast("bigint")
    predictions_df = retraining.prediction_log(spark, layout.root).read()
    return predictions_df.withColumn("batch_no", batch_no).drop("load_id")

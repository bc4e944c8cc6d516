"""Queries for the lag features of the measurements feed and their train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesflow.jobs import exports
from seriesflow.operators import lags, rollups
from seriesflow.operators.split import describe_split
from seriesflow.plans import shared_sql as sql
from seriesflow.plans.inputs import build_hourly_rows, read_valid_readings
from seriesflow.schemas import LAG_COLUMNS
from seriesflow.sources.storage import new_work_path


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature rows in one lazy plan: validation, hourly rollup and 24 row-based lags."""
    return lags.build_row_lags(build_hourly_rows(spark, data_dir))


LAG_FEATURES_SQL = f"WITH {sql.FEATURES_CTE} SELECT * FROM features"


def lag_features_time_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hourly row with time-based lags: the values exactly 1 to 24 hours earlier."""
    return lags.build_time_based_lags(build_hourly_rows(spark, data_dir))


_CLOCK_LAGS_SQL = ", ".join(
    f"max(pm25) OVER (PARTITION BY sensor_id ORDER BY datetime RANGE BETWEEN "
    f"INTERVAL {hours} HOURS PRECEDING AND INTERVAL {hours} HOURS PRECEDING) AS {name}"
    for hours, name in enumerate(LAG_COLUMNS, 1)
)
LAG_FEATURES_TIME_TRUE_SQL = f"""
WITH {sql.HOURLY_CTE} SELECT sensor_id, datetime, pm25, {sql.CALENDAR_EXPRS}, {_CLOCK_LAGS_SQL} FROM hourly
"""


def lag_features_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's daily means with day of week, month and the previous daily mean."""
    return lags.build_daily_lags(rollups.daily(read_valid_readings(spark, data_dir)))


LAG_FEATURES_DAILY_SQL = f"""
WITH {sql.VALID_CTE},
daily AS (SELECT sensor_id, date, avg(pm25) AS pm25 FROM valid GROUP BY 1, 2)
SELECT *, (dayofweek(date) + 1)::INT AS day_of_week, month(date)::INT AS month,
       lag(pm25) OVER series AS lag_1, (date - lag(date) OVER series)::INT AS days_since
FROM daily WINDOW series AS (PARTITION BY sensor_id ORDER BY date) QUALIFY lag_1 IS NOT NULL
"""


def lag_features_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 24 lags at each sensor's native reporting frequency."""
    return lags.build_reading_lags(read_valid_readings(spark, data_dir))


LAG_FEATURES_READINGS_SQL = f"""
WITH {sql.VALID_CTE},
points AS (SELECT sensor_id, datetime, avg(pm25) AS pm25 FROM valid GROUP BY 1, 2)
SELECT *, {sql.ROW_LAG_EXPRS} FROM points WINDOW {sql.SERIES_WINDOW} QUALIFY lag_24 IS NOT NULL
"""


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of hourly values at lags of 1 to 24 hours."""
    return lags.compute_autocorrelation(build_hourly_rows(spark, data_dir))


LAG_AUTOCORRELATION_SQL = f"""
WITH {sql.HOURLY_CTE},
wanted AS (SELECT *, unnest(range(1, 25)) AS lag_hours FROM hourly),
paired AS (
    SELECT lag_hours, wanted.pm25 AS later, hourly.pm25 AS earlier
    FROM wanted JOIN hourly ON hourly.sensor_id = wanted.sensor_id
     AND hourly.datetime = wanted.datetime - to_hours(lag_hours)
)
SELECT lag_hours::INT AS lag_hours, count(later) AS pairs,
       CASE WHEN min(later) < max(later) AND min(earlier) < max(earlier)
            THEN corr(earlier, later) END AS correlation
FROM range(1, 25) AS every_lag(lag_hours) LEFT JOIN paired USING (lag_hours) GROUP BY 1
"""


def training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the train and test sets: gap-free rows as a label and 27-feature vector."""
    hourly = build_hourly_rows(spark, data_dir)
    return exports.write_training_sets(hourly, new_work_path(spark, "training-sets"))


TRAINING_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT sensor_id, datetime, pm25 AS label,
           [hour, day_of_week, month, {sql.LAG_NAMES}]::DOUBLE[] AS features
    FROM ({LAG_FEATURES_TIME_TRUE_SQL})
),
complete AS (SELECT * FROM vectors WHERE list_count(features) = 27),
{sql.build_split_cte("complete")}
SELECT * EXCLUDE (split_time) FROM sided
"""


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the chronological 80/20 train/test split of the feature rows."""
    return describe_split(lag_features(spark, data_dir))


TIME_SPLIT_SQL = f"""
WITH {sql.FEATURES_CTE}, {sql.build_split_cte("features")}
SELECT side, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM sided) AS share_percent,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime, split_time
FROM sided GROUP BY side, split_time
"""

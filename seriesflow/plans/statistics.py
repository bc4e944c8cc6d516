"""Rollups, trends and distributions of the valid readings in the measurements feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesflow.operators import distributions, rollups, trends
from seriesflow.plans import shared_sql as sql
from seriesflow.plans.inputs import build_hourly_rows, read_valid_readings
from seriesflow.sources.storage import new_work_path
from seriesflow.sources.tables import write_table

_DAYS_SQL = "days AS (SELECT date, avg(pm25) AS pm25_avg, count(*) AS n FROM valid GROUP BY date)"


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and reading count per sensor and hour, with calendar fields."""
    return build_hourly_rows(spark, data_dir)


HOURLY_SERIES_SQL = f"""
WITH {sql.HOURLY_CTE} SELECT sensor_id, datetime, {sql.CALENDAR_EXPRS}, pm25, n FROM hourly
"""


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's mean PM2.5 by hour of day, weekday and month."""
    return rollups.seasonal_profile(read_valid_readings(spark, data_dir))


SEASONAL_PROFILE_SQL = f"""
WITH {sql.VALID_CTE}
SELECT sensor_id, {sql.CALENDAR_EXPRS}, avg(pm25) AS pm25, count(*) AS n FROM valid GROUP BY 1, 2, 3, 4
"""


def fallback_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's hourly means for the latest available 24-hour window.

    Sensors with no readings in that window fall back to daily means for the last 30 days.
    """
    return rollups.build_recent_view(read_valid_readings(spark, data_dir))


FALLBACK_FILL_SQL = f"""
WITH {sql.VALID_CTE},
aged AS (
    SELECT *, (SELECT max(datetime) FROM valid) - INTERVAL 24 HOURS AS window_end FROM valid
),
last_month AS (
    SELECT *, datetime >= window_end - INTERVAL 24 HOURS AS is_recent FROM aged
    WHERE datetime < window_end AND datetime >= window_end - INTERVAL 30 DAYS
)
SELECT sensor_id, date_trunc('hour', datetime) AS datetime, 'hourly' AS interval_used,
       avg(pm25) AS pm25, count(*) AS n
FROM last_month WHERE is_recent GROUP BY 1, 2
UNION ALL
SELECT sensor_id, date::TIMESTAMP, 'daily', avg(pm25), count(*) FROM last_month
WHERE sensor_id NOT IN (SELECT sensor_id FROM last_month WHERE is_recent) GROUP BY 1, 2
"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled daily mean and its moving average over the last seven dates with data."""
    return trends.daily_trend(read_valid_readings(spark, data_dir))


DAILY_TREND_SQL = f"""
WITH {sql.VALID_CTE}, {_DAYS_SQL}
SELECT *, avg(pm25_avg) OVER (ORDER BY date ROWS 6 PRECEDING) AS pm25_avg_7d FROM days
"""


def daily_trend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled daily mean and its moving average over seven calendar days."""
    return trends.calendar_trend(read_valid_readings(spark, data_dir))


DAILY_TREND_CALENDAR_SQL = f"""
WITH {sql.VALID_CTE}, {_DAYS_SQL}
SELECT *, avg(pm25_avg) OVER last_week AS pm25_avg_7d, count(*) OVER last_week AS days_used
FROM days WINDOW last_week AS (ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def daily_trend_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's daily mean and its seven-row moving average."""
    return trends.daily_trend(read_valid_readings(spark, data_dir), "sensor_id")


DAILY_TREND_BY_SENSOR_SQL = f"""
WITH {sql.VALID_CTE}
SELECT sensor_id, date, avg(pm25) AS pm25_avg, count(*) AS n,
       avg(avg(pm25)) OVER (PARTITION BY sensor_id ORDER BY date ROWS 6 PRECEDING) AS pm25_avg_7d
FROM valid GROUP BY sensor_id, date
"""


def daily_mean_of_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily network mean with equal weight per sensor, alongside the pooled mean."""
    return trends.network_means(read_valid_readings(spark, data_dir))


DAILY_MEAN_OF_SENSORS_SQL = f"""
WITH {sql.VALID_CTE},
own AS (
    SELECT date, count(*) AS n, sum(pm25) AS total, avg(pm25) AS mean
    FROM valid GROUP BY date, sensor_id
)
SELECT date, sum(n)::BIGINT AS n, count(*) AS sensors, sum(total) / sum(own.n) AS pooled_avg,
       avg(mean) AS sensor_avg, max(own.n) / sum(own.n) AS top_share
FROM own GROUP BY date
"""


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled mean by calendar year and ISO week."""
    return trends.weekly_trend(trends.daily_means(read_valid_readings(spark, data_dir)))


WEEKLY_TREND_SQL = f"""
WITH {sql.VALID_CTE}
SELECT year(date)::INT AS year, weekofyear(date)::INT AS week_of_year, avg(pm25) AS pm25_avg,
       count(*) AS n
FROM valid GROUP BY 1, 2
"""


def weekly_trend_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled mean by ISO year and ISO week."""
    return trends.iso_weekly_trend(
        trends.daily_means(read_valid_readings(spark, data_dir))
    )


WEEKLY_TREND_ISO_SQL = f"""
WITH {sql.VALID_CTE}
SELECT isoyear(date)::INT AS iso_year, weekofyear(date)::INT AS week_of_year,
       date_trunc('week', date)::DATE AS week_start, avg(pm25) AS pm25_avg, count(*) AS n
FROM valid GROUP BY 1, 2, 3
"""


def weekday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pooled summary statistics per weekday, with an approximate median."""
    return distributions.weekday_stats(read_valid_readings(spark, data_dir))


def weekday_stats_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics per sensor and weekday, with an approximate median."""
    return distributions.weekday_stats(
        read_valid_readings(spark, data_dir), "sensor_id"
    )


def weekday_median_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median of all readings per weekday."""
    return distributions.exact_weekday_medians(read_valid_readings(spark, data_dir))


WEEKDAY_MEDIAN_EXACT_SQL = f"""
WITH {sql.VALID_CTE}
SELECT (dayofweek(date) + 1)::INT AS day_of_week, count(*) AS n, median(pm25) AS pm25_median
FROM valid GROUP BY 1
"""


def weekly_quantiles_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly quantiles from a materialized table of compact daily summaries."""
    summaries_df = distributions.daily_summaries(read_valid_readings(spark, data_dir))
    materialized_df = write_table(summaries_df, new_work_path(spark, "daily-summaries"))
    return distributions.weekly_quantiles(materialized_df)


def moving_average_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's trailing 24-hour mean at every reading timestamp."""
    return trends.trailing_day_mean(read_valid_readings(spark, data_dir))


MOVING_AVERAGE_24H_SQL = f"""
WITH {sql.VALID_CTE}
SELECT DISTINCT ON (sensor_id, datetime) sensor_id, datetime, count(*) OVER last_day AS n,
       avg(pm25) OVER last_day AS pm25_avg_24h
FROM valid
WINDOW last_day AS (PARTITION BY sensor_id ORDER BY epoch_us(datetime) RANGE 86399999999 PRECEDING)
"""

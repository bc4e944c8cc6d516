"""Queries that clean the measurements feed and report invalid, duplicate, late or missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import (
    cleaning,
    coverage,
    deliveries,
    distributions,
    sensor_faults,
)
from seriesflow.plans import shared_sql as sql
from seriesflow.plans.inputs import (
    build_hourly_rows,
    create_layout,
    read_valid_readings,
)
from seriesflow.sources import feeds
from seriesflow.sources.storage import new_work_path
from seriesflow.sources.tables import write_by_date, write_table


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid readings to a clean table partitioned by date, and return it."""
    readings = cleaning.clean(feeds.measurements(spark, data_dir))
    return write_by_date(readings, create_layout(spark, "clean").clean)


CLEAN_READINGS_SQL = (
    f"WITH {sql.VALID_CTE} SELECT sensor_id, datetime, pm25, date FROM valid"
)


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invalid readings and their rejection reasons to a quarantine table, and return it."""
    rejected = cleaning.get_rejected_rows(feeds.measurements(spark, data_dir))
    return write_table(rejected, new_work_path(spark, "rejected"))


REJECTED_READINGS_SQL = f"""
WITH {sql.FEED_CTE}
SELECT *, CASE WHEN parameter IS DISTINCT FROM 'pm25' THEN 'other_parameter'
               WHEN value IS NULL THEN 'null_value' WHEN isnan(value) THEN 'nan_value'
               WHEN value = -999 THEN 'sentinel' WHEN value <= 0 THEN 'not_positive'
               ELSE 'no_datetime' END AS reason
FROM feed WHERE ({sql.IS_VALID}) IS NOT TRUE
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage, from the raw feed to the training and test sets."""
    return coverage.stage_counts(feeds.measurements(spark, data_dir))


STAGE_COUNTS_SQL = f"""
WITH {sql.FEATURES_CTE}, {sql.build_split_cte("features")}
SELECT 'raw' AS stage, count(*) AS n_rows FROM feed
UNION ALL SELECT 'clean', count(*) FROM valid
UNION ALL SELECT 'rejected', count(*) FROM feed WHERE ({sql.IS_VALID}) IS NOT TRUE
UNION ALL SELECT 'hourly', count(*) FROM hourly
UNION ALL SELECT 'features', count(*) FROM features
UNION ALL SELECT 'train', count(*) FROM sided WHERE side = 'train'
UNION ALL SELECT 'test', count(*) FROM sided WHERE side = 'test'
"""


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the latest delivery of each and adding its delivery count."""
    return deliveries.get_latest_deliveries(
        read_valid_readings(spark, data_dir), deliveries=F.count("*")
    )


DEDUPE_READINGS_SQL = f"""
WITH {sql.VALID_CTE}
SELECT sensor_id, datetime, pm25, received_at,
       count(*) OVER (PARTITION BY sensor_id, datetime) AS deliveries
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, datetime ORDER BY received_at DESC, pm25 DESC) = 1
"""


def revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of readings whose value changed between deliveries."""
    return deliveries.build_version_history(read_valid_readings(spark, data_dir))


REVISED_READINGS_SQL = f"""
WITH {sql.VALID_CTE},
received AS (SELECT sensor_id, datetime, received_at, max(pm25) AS pm25 FROM valid GROUP BY ALL),
changes AS (
    SELECT * FROM received
    QUALIFY pm25 IS DISTINCT FROM
        lag(pm25) OVER (PARTITION BY sensor_id, datetime ORDER BY received_at)
)
SELECT sensor_id, datetime, (row_number() OVER history)::INT AS version_no, pm25,
       received_at AS known_from, lead(received_at) OVER history AS known_until
FROM changes WINDOW history AS (PARTITION BY sensor_id, datetime ORDER BY received_at)
QUALIFY count(*) OVER (PARTITION BY sensor_id, datetime) > 1
"""


def cursor_missed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving readings that a timestamp cursor would skip, for a catch-up pull."""
    return deliveries.find_missed_by_cursor(read_valid_readings(spark, data_dir))


CURSOR_MISSED_READINGS_SQL = f"""
WITH {sql.VALID_CTE},
cursors AS (
    SELECT sensor_id, received_at,
           INTERVAL 1 SECOND + max(max(datetime)) OVER (
               PARTITION BY sensor_id ORDER BY received_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_at
    FROM valid GROUP BY 1, 2
),
firsts AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY sensor_id, datetime ORDER BY received_at, pm25 DESC) = 1
)
SELECT sensor_id, datetime, pm25, received_at AS first_received_at, cursor_at
FROM firsts JOIN cursors USING (sensor_id, received_at) WHERE datetime < cursor_at
"""


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly quantiles of the readings' arrival delay."""
    return deliveries.compute_delay_quantiles(read_valid_readings(spark, data_dir))


def ingest_volume_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and estimate distinct sensors and readings per day, per month and overall."""
    return distributions.volume_estimates(read_valid_readings(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each sensor's hourly series."""
    return coverage.find_gaps(build_hourly_rows(spark, data_dir))


SERIES_GAPS_SQL = f"""
WITH {sql.HOURLY_CTE},
steps AS (
    SELECT sensor_id, datetime + INTERVAL 1 HOUR AS gap_start, lead(datetime) OVER series AS gap_end
    FROM hourly WINDOW {sql.SERIES_WINDOW}
)
SELECT *, date_diff('hour', gap_start, gap_end) AS missing_hours
FROM steps WHERE gap_start < gap_end
"""


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's hourly coverage and feature row count."""
    return coverage.sensor_coverage(feeds.measurements(spark, data_dir))


SENSOR_COVERAGE_SQL = f"""
WITH {sql.HOURLY_CTE},
sensors AS (
    SELECT coalesce(sensor_id, 'unknown') AS sensor_id, count(*) AS raw_rows FROM feed GROUP BY 1
),
hours AS (
    SELECT *, count(*) OVER (
               PARTITION BY sensor_id ORDER BY datetime
               RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS in_last_day
    FROM hourly
)
SELECT sensor_id, raw_rows, coalesce(sum(n), 0)::BIGINT AS valid_rows,
       count(datetime) AS hours_present, min(datetime) AS first_hour, max(datetime) AS last_hour,
       count(datetime) / (date_diff('hour', min(datetime), max(datetime)) + 1) AS coverage,
       greatest(count(datetime) - 24, 0) AS feature_rows,
       count(*) FILTER (in_last_day = 25) AS gap_free_rows
FROM sensors LEFT JOIN hours USING (sensor_id) GROUP BY 1, 2
"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive hours in which a sensor reports a constant value."""
    return sensor_faults.find_stuck_runs(read_valid_readings(spark, data_dir))


STUCK_SENSORS_SQL = f"""
WITH {sql.VALID_CTE},
flat AS (
    SELECT sensor_id, date_trunc('hour', datetime) AS datetime, min(pm25) AS pm25, count(*) AS n
    FROM valid GROUP BY 1, 2 HAVING count(DISTINCT pm25) = 1
),
steps AS (
    SELECT *, (lag(pm25) OVER series = pm25
               AND lag(datetime) OVER series = datetime - INTERVAL 1 HOUR) IS NOT TRUE AS begins
    FROM flat WINDOW {sql.SERIES_WINDOW}
),
runs AS (SELECT *, count(*) FILTER (begins) OVER series AS run FROM steps WINDOW {sql.SERIES_WINDOW})
SELECT sensor_id, min(datetime) AS stuck_from, max(datetime) + INTERVAL 1 HOUR AS stuck_until,
       count(*) AS hours, min(pm25) AS pm25, sum(n)::BIGINT AS n
FROM runs GROUP BY sensor_id, run HAVING count(*) >= 6
"""


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly means that are outliers against a rolling median of 12 hours on either side."""
    return sensor_faults.find_spikes(build_hourly_rows(spark, data_dir))


SENSOR_SPIKES_SQL = f"""
WITH {sql.HOURLY_CTE}
SELECT sensor_id, datetime, pm25, median(pm25) OVER nearby AS expected,
       greatest(1.4826 * mad(pm25) OVER nearby, 1) AS spread
FROM hourly
WINDOW nearby AS (PARTITION BY sensor_id ORDER BY datetime
                  RANGE BETWEEN INTERVAL 12 HOURS PRECEDING AND INTERVAL 12 HOURS FOLLOWING)
QUALIFY count(*) OVER nearby > 12 AND abs(pm25 - expected) > 5 * spread
"""

"""Queries over the API pages and polls, separately and combined with the measurements feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesflow.functions import utc
from seriesflow.jobs import exports, ingest
from seriesflow.operators import combining, envelopes, polls, pulls, run_requests
from seriesflow.plans import shared_sql as sql
from seriesflow.plans.data_quality import CURSOR_MISSED_READINGS_SQL, SERIES_GAPS_SQL
from seriesflow.plans.inputs import read_valid_readings
from seriesflow.plans.streams import INGEST_POLL_JOB_SQL
from seriesflow.sources import feeds, raw_folder
from seriesflow.sources.storage import new_work_path
from seriesflow.sources.tables import write_table

CHOSEN_FROM = "2024-01-01"
CHOSEN_TO = "2025-01-01"


def _read_all_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        reader(spark, data_dir)
        for reader in (feeds.measurements, feeds.api_pages, feeds.polls)
    ]


def explode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful API pages into one row per reading, adding an ISO 8601 UTC string."""
    return combining.flatten_page_readings(feeds.api_pages(spark, data_dir)).select(
        "response_id",
        "item_no",
        "run_id",
        "sensor_id",
        "page_no",
        "datetime",
        utc.format_iso("datetime").alias("utc_text"),
        "parameter",
        "period_label",
        "value",
    )


EXPLODE_READINGS_SQL = f"""
WITH items AS (
    SELECT *, (generate_subscripts(results, 1) - 1)::INT AS item_no, unnest(results) AS r
    FROM api_pages WHERE http_status = 200
),
flat AS (SELECT response_id, item_no, run_id, sensor_id, page_no, {sql.FLAT_FIELDS} FROM items)
SELECT response_id, item_no, run_id, sensor_id, page_no, datetime,
       strftime(datetime, '%Y-%m-%dT%H:%M:%SZ') AS utc_text, parameter, period_label, value
FROM flat
"""


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the readings from all three feeds."""
    return combining.union_feeds(*_read_all_feeds(spark, data_dir))


UNION_SOURCES_SQL = f"""
WITH {sql.FEED_CTE}, {sql.POLLS_CTE},
paged AS (SELECT *, unnest(results) AS r FROM api_pages WHERE http_status = 200)
SELECT 'measurements' AS source, NULL::BIGINT AS run_id, NULL::BIGINT AS poll_id,
       * REPLACE (coalesce(sensor_id, 'unknown') AS sensor_id)
FROM feed
UNION ALL
SELECT 'api_pages', run_id, NULL, sensor_id, {sql.FLAT_FIELDS}, {sql.to_utc_sql("fetched_at")}
FROM paged
UNION ALL
SELECT 'polls', NULL, poll_id, sensor_id::VARCHAR, {sql.FLAT_FIELDS}, polled_at FROM polled
"""


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest valid value per sensor and timestamp across all feeds."""
    consolidated = combining.consolidate(*_read_all_feeds(spark, data_dir))
    return write_table(consolidated, new_work_path(spark, "consolidated"))


CONSOLIDATE_SOURCES_SQL = f"""
SELECT sensor_id, datetime, value AS pm25, received_at, source,
       count(DISTINCT source) OVER (PARTITION BY sensor_id, datetime) AS sources
FROM ({UNION_SOURCES_SQL}) WHERE {sql.IS_VALID}
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, datetime ORDER BY received_at DESC, value DESC, source) = 1
"""


def pack_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the measurements feed as one envelope per sensor and day, and summarize the output."""
    measurements = feeds.measurements(spark, data_dir)
    exported = exports.write_envelopes(
        measurements, new_work_path(spark, "envelopes"), bundled=True
    )
    return envelopes.describe(exported)


PACK_ENVELOPES_SQL = f"""
WITH {sql.FEED_CTE}
SELECT coalesce(sensor_id, 'unknown') AS sensor_id, datetime::DATE::VARCHAR AS date_from,
       (datetime::DATE + 1)::VARCHAR AS date_to, count(*) AS declared_count, count(*) AS records,
       count(*) FILTER (value IS NULL OR isnan(value)) AS null_values,
       max(value) FILTER (NOT isnan(value)) AS value_max,
       strftime(min(datetime), '%Y-%m-%dT%H:%M:%SZ') AS first_utc,
       strftime(max(datetime), '%Y-%m-%dT%H:%M:%SZ') AS last_utc
FROM feed WHERE datetime IS NOT NULL GROUP BY 1, 2, 3
"""


def select_requested_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PM2.5 measurements that match any ingest run's sensor list and date range."""
    measurements = feeds.measurements(spark, data_dir)
    return run_requests.requested_readings(
        measurements, feeds.ingest_runs(spark, data_dir)
    )


def _bound_sql(column: str, default_bound: str) -> str:
    return rf"""
        CASE WHEN coalesce({column}, '') = '' THEN TIMESTAMP '{default_bound}'
             WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\dZ?)?')
             THEN try_cast({column} AS TIMESTAMP) END"""


SELECT_REQUESTED_READINGS_SQL = f"""
WITH {sql.FEED_CTE}, {sql.RUN_SENSORS_CTE}
SELECT sensor_id, datetime, period_label, value, received_at FROM feed
WHERE parameter = 'pm25' AND EXISTS (
    SELECT 1 FROM run_sensors AS asked
    WHERE asked.sensor_id = feed.sensor_id
      AND feed.datetime >= {_bound_sql("date_from", "-infinity")}
      AND feed.datetime < {_bound_sql("date_to", "infinity")}
)
"""


def incomplete_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete API pulls and the page to resume each from."""
    return pulls.incomplete_pulls(feeds.api_pages(spark, data_dir))


INCOMPLETE_PULLS_SQL = f"""
WITH RECURSIVE {sql.PAGINATION_CTE}
SELECT run_id, sensor_id,
       CASE WHEN size IS NULL THEN 'missing_page' ELSE 'failed_page' END AS reason,
       page_no AS resume_page, http_status, coalesce(sum(size) OVER earlier, 0)::BIGINT AS records,
       max(found) OVER earlier AS expected_records
FROM walked
WINDOW earlier AS (
    PARTITION BY run_id, sensor_id ORDER BY page_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY page_no = max(page_no) OVER (PARTITION BY run_id, sensor_id)
    AND http_status IS DISTINCT FROM 200
"""


def catch_up_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ingest runs that refetch all gaps, missed readings and incomplete pulls."""
    pages = feeds.api_pages(spark, data_dir)
    runs = feeds.ingest_runs(spark, data_dir)
    path = new_work_path(spark, "catch-up")
    return ingest.plan_catch_up(
        read_valid_readings(spark, data_dir), pages, runs, path
    ).runs


# Covers all columns of `catch_up_runs` except `run_id` and `started_at`, which are arbitrary.
CATCH_UP_RANGES_SQL = rf"""
WITH ranges AS (
    SELECT sensor_id, gap_start AS since, gap_end AS until FROM ({SERIES_GAPS_SQL})
    UNION
    SELECT sensor_id, date_trunc('hour', datetime), date_trunc('hour', datetime) + INTERVAL 1 HOUR
    FROM ({CURSOR_MISSED_READINGS_SQL})
    UNION
    SELECT sensor_id, {_bound_sql("date_from", "-infinity")}, {_bound_sql("date_to", "infinity")}
    FROM ({INCOMPLETE_PULLS_SQL}) JOIN ingest_runs USING (run_id)
),
compared AS (
    SELECT *, coalesce(since > max(until) OVER (
               PARTITION BY sensor_id ORDER BY since, until
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_apart
    FROM ranges
    WHERE since < until AND sensor_id NOT IN ('', 'unknown')
      AND NOT regexp_matches(sensor_id, ',|^\s|\s$')
),
numbered AS (
    SELECT *, sum(is_apart::INT) OVER (PARTITION BY sensor_id ORDER BY since, until) AS island
    FROM compared
)
SELECT sensor_id AS sensor_ids, 5049 AS fallback_sensor_id,
       if(isfinite(min(since)), strftime(min(since), '%Y-%m-%dT%H:%M:%SZ'), '') AS date_from,
       if(isfinite(max(until)), strftime(max(until), '%Y-%m-%dT%H:%M:%SZ'), '') AS date_to
FROM numbered GROUP BY sensor_id, island
"""


def pull_chosen_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the 2024 data of every sensor listed in any run, and summarize each envelope."""
    raw_path = new_work_path(spark, "chosen")
    sensor_lists = feeds.ingest_runs(spark, data_dir).select("sensor_ids")
    report = ingest.pull_chosen(
        feeds.api_pages(spark, data_dir),
        raw_path,
        sensor_lists,
        date_from=CHOSEN_FROM,
        date_to=CHOSEN_TO,
    )
    parsed_envelopes = envelopes.parse(raw_folder.read_filled(spark, raw_path))
    return envelopes.yield_by_sensor(report.sensors, parsed_envelopes)


PULL_CHOSEN_SENSORS_SQL = f"""
WITH {sql.RUN_SENSORS_CTE},
named AS (SELECT DISTINCT unnest(listed) AS sensor_id FROM run_lists),
chosen AS (FROM named UNION ALL SELECT '5049' WHERE NOT EXISTS (FROM named)),
newest AS (
    SELECT items.* FROM ({EXPLODE_READINGS_SQL}) AS items JOIN api_pages USING (response_id)
    WHERE datetime >= '{CHOSEN_FROM}' AND datetime < '{CHOSEN_TO}'
    QUALIFY row_number() OVER (
        PARTITION BY items.sensor_id, datetime, parameter
        ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
)
SELECT sensor_id, count(datetime) AS records,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime,
       count(*) FILTER ({sql.IS_VALID} AND isfinite(value)) AS clean_records,
       avg(value) FILTER ({sql.IS_VALID} AND isfinite(value)) AS pm25_avg
FROM chosen LEFT JOIN newest USING (sensor_id) GROUP BY sensor_id
"""


def poll_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each poll request and count the response records that match it."""
    return polls.reconstruct_requests(feeds.polls(spark, data_dir))


POLL_REQUESTS_SQL = f"""
WITH {sql.POLLS_CTE},
cursors AS (
    SELECT *, polled_at - INTERVAL 24 HOURS AS until,
           coalesce(last_value(next_from IGNORE NULLS) OVER (
                        PARTITION BY sensor_id ORDER BY polled_at, poll_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    min(polled_at) OVER (PARTITION BY sensor_id) - INTERVAL 48 HOURS) AS since
    FROM distinct_polls JOIN ({INGEST_POLL_JOB_SQL}) USING (poll_id, sensor_id)
),
asked AS (
    SELECT poll_id, 'hourly' AS interval_asked, sensor_id, since, until, hourly_reply AS reply
    FROM cursors
    UNION ALL
    SELECT poll_id, 'daily', sensor_id, until - INTERVAL 30 DAYS, until, daily_reply
    FROM cursors WHERE interval_used = 'daily'
),
bounded AS (
    SELECT poll_id, interval_asked, sensor_id, 'pm25' AS parameter,
           date_trunc('second', since) AS datetime_from, date_trunc('second', until) AS datetime_to,
           200 AS page_limit, CASE WHEN reply.http_status = 200 THEN reply.results END AS results
    FROM asked
)
SELECT * EXCLUDE (results), coalesce(len(results), 0) AS records,
       coalesce(len(list_filter(results, lambda r: r.parameter.name = 'pm25'
           AND {sql.READING_TIMESTAMP} >= datetime_from
           AND {sql.READING_TIMESTAMP} < datetime_to)), 0) AS matching_records
FROM bounded
"""


def ingest_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each sensor's polling cursor from the poll log."""
    return polls.rebuild_cursors(feeds.polls(spark, data_dir))


INGEST_CURSOR_SQL = f"""
WITH {sql.POLLS_CTE},
latest AS (SELECT sensor_id, max({sql.READING_TIMESTAMP}) AS latest_reading FROM polled GROUP BY 1),
cursors AS (
    SELECT sensor_id, latest_reading,
           coalesce(latest_reading + INTERVAL 1 SECOND,
                    max(polled_at) FILTER (hourly_reply.http_status = 200) - INTERVAL 24 HOURS,
                    min(polled_at) - INTERVAL 48 HOURS) AS next_from
    FROM distinct_polls LEFT JOIN latest USING (sensor_id) GROUP BY 1, 2
)
SELECT *, strftime(next_from, '%Y-%m-%dT%H:%M:%SZ') AS next_from_text FROM cursors
"""


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count poll failures, fallbacks and new readings per sensor and day."""
    return polls.compute_daily_health(feeds.polls(spark, data_dir))


POLL_HEALTH_SQL = f"""
WITH {sql.POLLS_CTE},
days AS (
    SELECT sensor_id, polled_at::DATE AS date, count(*) AS n_polls,
           count(*) FILTER (hourly_reply.http_status IS DISTINCT FROM 200
               OR (daily_reply IS NOT NULL AND daily_reply.http_status IS DISTINCT FROM 200)
           ) AS failed_polls,
           count(daily_reply) AS fallback_polls
    FROM distinct_polls GROUP BY 1, 2
),
instants AS (
    SELECT sensor_id, polled_at::DATE AS date, {sql.READING_TIMESTAMP} AS instant FROM polled
),
sightings AS (
    SELECT *, date = min(date) OVER (PARTITION BY sensor_id, instant) AS is_new FROM instants
),
delivered AS (
    SELECT sensor_id, date, count(*) AS records, count(DISTINCT instant) FILTER (is_new) AS fresh
    FROM sightings GROUP BY 1, 2
)
SELECT days.*, coalesce(records, 0) AS records, coalesce(fresh, 0) AS new_instants
FROM days LEFT JOIN delivered USING (sensor_id, date)
"""

"""Common table expressions shared by the queries' SQL definitions (DuckDB dialect).

All timestamps are timezone-naive UTC, so no definition depends on the session time zone.
"""

from seriesflow.schemas import LAG_COLUMNS


def to_utc_sql(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO-8601 string as a UTC timestamp, or null if it is invalid."""
    has_offset = rf"regexp_matches({expr}, 'T.*(Z|[+-]\d\d(:?\d\d)?)$')"
    return (
        f"CASE WHEN {has_offset} THEN {to_utc_sql(f'try_cast({expr} AS TIMESTAMPTZ)')} "
        f"ELSE try_cast({expr} AS TIMESTAMP) END"
    )


IS_VALID = (
    "parameter = 'pm25' AND value > 0 AND NOT isnan(value) AND datetime IS NOT NULL"
)
CALENDAR_EXPRS = (
    "hour(datetime)::INT AS hour, (dayofweek(datetime) + 1)::INT AS day_of_week, "
    "month(datetime)::INT AS month"
)
LAG_NAMES = ", ".join(LAG_COLUMNS)
ROW_LAG_EXPRS = ", ".join(
    f"lag(pm25, {offset}) OVER series AS {name}"
    for offset, name in enumerate(LAG_COLUMNS, 1)
)
SERIES_WINDOW = "series AS (PARTITION BY sensor_id ORDER BY datetime)"

FEED_CTE = f"""
feed AS (
    SELECT sensor_id, {to_utc_sql("datetime")} AS datetime, parameter, period_label, value,
           {to_utc_sql("received_at")} AS received_at
    FROM measurements
)"""

VALID_CTE = f"""{FEED_CTE},
valid AS (
    SELECT coalesce(sensor_id, 'unknown') AS sensor_id, datetime, value AS pm25,
           datetime::DATE AS date, received_at
    FROM feed WHERE {IS_VALID}
)"""

HOURLY_CTE = f"""{VALID_CTE},
hourly AS (
    SELECT sensor_id, date_trunc('hour', datetime) AS datetime, avg(pm25) AS pm25, count(*) AS n,
           max(received_at) AS last_received
    FROM valid GROUP BY 1, 2
)"""

FEATURES_CTE = f"""{HOURLY_CTE},
features AS (
    SELECT sensor_id, datetime, pm25, {CALENDAR_EXPRS}, {ROW_LAG_EXPRS}
    FROM hourly WINDOW {SERIES_WINDOW} QUALIFY lag_24 IS NOT NULL
)"""


def build_split_cte(relation: str) -> str:
    """Build the `sided` CTE, which adds `split_time` and a train/test `side` to `relation`."""
    return f"""
cut AS (
    SELECT datetime AS split_time FROM {relation}
    QUALIFY row_number() OVER (ORDER BY datetime) - 1 = (4 * count(*) OVER ()) // 5
),
sided AS (
    SELECT *, (SELECT split_time FROM cut) AS split_time,
           CASE WHEN datetime < (SELECT split_time FROM cut) THEN 'train' ELSE 'test' END AS side
    FROM {relation}
)"""


SENSOR_FILES_CTE = rf"""
named_files AS (
    SELECT file_path, {to_utc_sql("modified_at")} AS modified_at, body,
           string_split(file_path, '/')[-1] AS file_name
    FROM raw_files
),
sensor_files AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc,
           nullif(regexp_extract(file_name, 'sensor_([^_]*)_', 1), '') AS name_sensor
    FROM named_files WHERE regexp_matches(file_name, '^(pm25_)?sensor_.*\.json$', 's')
)"""

FILE_READINGS_CTE = f"""{SENSOR_FILES_CTE},
documents AS (
    SELECT file_path, name_sensor,
           unnest(CASE WHEN json_type(doc) = 'ARRAY' THEN doc::JSON[] ELSE [doc] END) AS doc
    FROM sensor_files WHERE doc IS NOT NULL
),
elements AS (
    SELECT file_path, coalesce(doc->>'$.sensor_id', name_sensor, 'unknown') AS sensor_id,
           unnest(CASE WHEN (doc->>'$.results') IS NULL THEN [doc]
                       ELSE json_extract(doc, '$.results[*]') END) AS r
    FROM documents
),
file_readings AS (
    SELECT file_path, sensor_id, {parse_timestamp_sql("(r->>'$.period.datetimeTo.utc')")} AS datetime,
           r->>'$.parameter.name' AS parameter, r->>'$.period.label' AS period_label,
           CASE WHEN json_type(r, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(r->>'$.value' AS DOUBLE) END AS value
    FROM elements
)"""

RUN_SENSORS_CTE = r"""
run_lists AS (
    SELECT *, list_distinct(list_filter(
               list_transform(string_split(sensor_ids, ','),
                              lambda id: regexp_replace(id, '^\s+|\s+$', '', 'g')),
               lambda id: id <> '')) AS listed
    FROM ingest_runs
),
run_sensors AS (
    SELECT run_id, started_at, date_from, date_to,
           unnest(CASE WHEN len(listed) > 0 THEN listed
                       ELSE [fallback_sensor_id::VARCHAR] END) AS sensor_id
    FROM run_lists
)"""

# Follows the pagination of each ingest run and sensor. Requires WITH RECURSIVE.
PAGINATION_CTE = """
newest_pages AS (
    SELECT run_id, sensor_id, page_no, http_status, meta.found AS found,
           CASE WHEN http_status = 200 THEN coalesce(len(results), 0) ELSE 0 END AS size,
           greatest(coalesce(meta."limit", 100), 1) AS page_size
    FROM api_pages
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, sensor_id, page_no)
),
walk AS (
    SELECT DISTINCT run_id, sensor_id, 1 AS page_no FROM newest_pages
    UNION ALL
    SELECT run_id, sensor_id, page_no + 1
    FROM walk JOIN newest_pages USING (run_id, sensor_id, page_no) WHERE size >= page_size
),
walked AS (SELECT * FROM walk LEFT JOIN newest_pages USING (run_id, sensor_id, page_no))"""

POLLS_CTE = f"""
distinct_polls AS (
    SELECT DISTINCT ON (poll_id) * REPLACE ({to_utc_sql("polled_at")} AS polled_at) FROM polls
),
polled AS (
    SELECT poll_id, sensor_id, polled_at, unnest(hourly_reply.results) AS r
    FROM distinct_polls WHERE hourly_reply.http_status = 200
    UNION ALL
    SELECT poll_id, sensor_id, polled_at, unnest(daily_reply.results) AS r
    FROM distinct_polls WHERE daily_reply.http_status = 200
)"""

READING_TIMESTAMP = parse_timestamp_sql("r.period.datetimeTo.utc")
FLAT_FIELDS = (
    f"{READING_TIMESTAMP} AS datetime, r.parameter.name AS parameter, "
    "r.period.label AS period_label, r.value AS value"
)

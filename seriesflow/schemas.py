"""DDL schema strings for the input feeds, raw documents and stored tables."""

LAG_COUNT = 24
LAG_COLUMNS = tuple(f"lag_{offset}" for offset in range(1, LAG_COUNT + 1))
CALENDAR_COLUMNS = ("hour", "day_of_week", "month")

# Model input columns, in feature vector order.
HOURLY_INPUTS = (*CALENDAR_COLUMNS, *LAG_COLUMNS)
DAILY_INPUTS = ("day_of_week", "month", "lag_1")

# Raw documents.
READING_FIELDS = (
    "value double, parameter struct<name string>, "
    "period struct<label string, datetimeTo struct<utc string>>"
)
RESULTS = f"array<struct<{READING_FIELDS}>>"
REPLY_FIELDS = (
    f"http_status int, meta struct<found bigint, limit bigint>, results {RESULTS}"
)
ENVELOPE = (
    "sensor_id string, interval string, date_from string, date_to string, count bigint, "
    f"results {RESULTS}"
)

# Input feeds.
MEASUREMENTS = (
    "sensor_id string, datetime timestamp, parameter string, period_label string, "
    "value double, received_at timestamp"
)
RAW_FILES = "file_path string, modified_at timestamp, body string"
INGEST_RUNS = (
    "run_id bigint, started_at timestamp, sensor_ids string, fallback_sensor_id bigint, "
    "date_from string, date_to string"
)
API_PAGES = (
    "response_id bigint, run_id bigint, sensor_id string, page_no int, fetched_at timestamp, "
    f"{REPLY_FIELDS}"
)
POLLS = (
    "poll_id bigint, sensor_id bigint, polled_at timestamp, "
    f"hourly_reply struct<{REPLY_FIELDS}>, daily_reply struct<{REPLY_FIELDS}>"
)

# Stored tables.
CLEAN = "sensor_id string, datetime timestamp, pm25 double, date date"
TRACED_CLEAN = f"file_path string, {CLEAN}, load_id string"
QUARANTINE = "file_path string, reason string, body string"
HOURLY = "sensor_id string, datetime timestamp, hour int, day_of_week int, month int, pm25 double"
FEATURES = (
    "sensor_id string, datetime timestamp, pm25 double, hour int, day_of_week int, month int, "
    + ", ".join(f"{name} double" for name in LAG_COLUMNS)
)
DAILY_TREND = "date date, pm25_avg double, n bigint, pm25_avg_7d double"
STATISTICS = {
    "daily_trend": DAILY_TREND,
    "weekday_stats": (
        "day_of_week int, n bigint, "
        "pm25_avg double, pm25_median double, pm25_min double, pm25_max double"
    ),
    "weekly_trend": "year int, week_of_year int, pm25_avg double, n bigint",
}
METRICS = "model string, rmse double, mae double, r2 double"
PREDICTIONS = "sensor_id string, datetime timestamp, date date, actual_pm25 double, predicted_pm25 double"

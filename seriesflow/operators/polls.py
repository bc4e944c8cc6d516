"""Poll log analysis: poll outcomes, cursor positions and polling health metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions import file_names, readings, utc
from seriesflow.operators.cleaning import PARAMETER
from seriesflow.operators.deliveries import AVAILABILITY_LAG_HOURS
from seriesflow.operators.ordered_groups import OrderedGroups, agg_preceding
from seriesflow.operators.rollups import FALLBACK_DAYS, WINDOW_HOURS

REPLY_COLUMNS = ("hourly_reply", "daily_reply")
# Maximum number of readings that a poll requests.
PAGE_LIMIT = 200


def _is_ok(reply: str) -> Column:
    return readings.is_http_ok(F.col(f"{reply}.http_status"))


def _timestamp_strings() -> Column:
    """Return the timestamp strings of all readings in a poll's successful responses."""
    timestamp_arrays = [
        F.when(_is_ok(reply), readings.period_end_text(F.col(f"{reply}.results")))
        for reply in REPLY_COLUMNS
    ]
    return F.concat(
        *[F.coalesce(timestamps, F.array()) for timestamps in timestamp_arrays]
    )


def compute_outcomes(
    polls: DataFrame,
    fallback: bool = True,
    save_empty: bool = False,
    lag_hours: int = AVAILABILITY_LAG_HOURS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select each log row's response and derive its outcome, file name, `body` and next cursor.

    With `fallback`, the daily response replaces an hourly one that succeeded but was empty.
    Columns listed in `keep` are passed through.
    """
    use_fallback = (
        F.lit(fallback)
        & _is_ok("hourly_reply")
        & (readings.record_count(F.col("hourly_reply.results")) == 0)
        & F.col("daily_reply").isNotNull()
    )
    selected_df = polls.select(
        "poll_id",
        "sensor_id",
        "polled_at",
        *keep,
        F.when(use_fallback, "daily").otherwise("hourly").alias("interval_used"),
        F.when(use_fallback, F.col("daily_reply"))
        .otherwise(F.col("hourly_reply"))
        .alias("reply"),
    )
    is_ok = _is_ok("reply")
    results = F.coalesce("reply.results", F.array())
    record_count = F.when(is_ok, readings.record_count(results)).otherwise(0)
    is_saved = is_ok & ((record_count > 0) | F.lit(save_empty))
    window_end = utc.add_micros("polled_at", -lag_hours * utc.HOUR)
    latest_time = F.array_max(
        F.transform(readings.period_end_text(results), utc.parse_instant)
    )
    file_name = file_names.build_file_name(
        file_names.POLL_PREFIX, F.col("sensor_id"), F.col("interval_used"), window_end
    )
    body = readings.serialize_json(F.struct("reply.meta", results.alias("results")))
    return selected_df.select(
        "poll_id",
        "sensor_id",
        "polled_at",
        "interval_used",
        F.when(is_saved, "saved")
        .when(is_ok, "empty")
        .otherwise("error")
        .alias("outcome"),
        record_count.alias("records"),
        F.when(is_saved, file_name).alias("file_name"),
        F.when(
            is_ok, F.coalesce(utc.add_micros(latest_time, utc.SECOND), window_end)
        ).alias("next_from"),
        F.when(is_saved, body).alias("body"),
        *keep,
    )


def reconstruct_requests(
    polls: DataFrame,
    parameter: str = PARAMETER,
    lag_hours: int = AVAILABILITY_LAG_HOURS,
    window_hours: int = WINDOW_HOURS,
    fallback_days: int = FALLBACK_DAYS,
    page_limit: int = PAGE_LIMIT,
    fallback: bool = True,
) -> DataFrame:
    """Reconstruct each poll's requests from these settings and count the matching records.

    The hourly request covers the range from the cursor to `lag_hours` before the poll. A poll that
    fell back also requested `fallback_days` of daily readings with the same end time.
    """

    def summarize_reply(reply: str) -> Column:
        results = F.when(_is_ok(reply), F.col(f"{reply}.results"))
        parameter_readings = F.filter(
            results, lambda reading: reading["parameter"]["name"] == parameter
        )
        timestamps = F.transform(
            readings.period_end_text(parameter_readings), utc.parse_instant
        )
        return F.struct(
            readings.record_count(results).alias("records"),
            timestamps.alias("instants"),
        )

    outcomes_df = compute_outcomes(
        polls, fallback, lag_hours=lag_hours, keep=REPLY_COLUMNS
    ).select(
        *("poll_id", "sensor_id", "polled_at", "interval_used", "next_from"),
        *[summarize_reply(reply).alias(reply) for reply in REPLY_COLUMNS],
    )
    groups = OrderedGroups.measure(
        polls, ["sensor_id"], "polled_at", merged_by=["poll_id"]
    )
    cursors_df = _with_cursor(
        outcomes_df.dropDuplicates(["poll_id"]), groups, lag_hours + window_hours
    )
    end = utc.add_micros("polled_at", -lag_hours * utc.HOUR)

    def build_request(interval: str, start: Column) -> Column:
        reply = F.col(f"{interval}_reply")
        from_ts, to_ts = (
            F.timestamp_micros(utc.floor_micros(ts, utc.SECOND)) for ts in (start, end)
        )
        matches = F.filter(reply["instants"], lambda ts: (ts >= from_ts) & (ts < to_ts))
        return F.struct(
            F.lit(interval).alias("interval_asked"),
            "sensor_id",
            F.lit(parameter).alias("parameter"),
            from_ts.alias("datetime_from"),
            to_ts.alias("datetime_to"),
            F.lit(page_limit).alias("page_limit"),
            reply["records"].alias("records"),
            F.coalesce(F.array_size(matches), F.lit(0))
            .cast("bigint")
            .alias("matching_records"),
        )

    hourly_request = build_request("hourly", F.col("cursor"))
    daily_request = build_request(
        "daily", utc.add_micros(end, -fallback_days * utc.DAY)
    )
    requests = F.when(
        F.col("interval_used") == "daily", F.array(hourly_request, daily_request)
    )
    return cursors_df.select(
        "poll_id", F.inline(requests.otherwise(F.array(hourly_request)))
    )


def _with_cursor(
    polls: DataFrame, groups: OrderedGroups, initial_lookback_hours: int
) -> DataFrame:
    """Add each poll's starting `cursor`: the sensor's previous non-null `next_from`."""
    cursor_update = F.when(
        F.col("next_from").isNotNull(), F.struct("polled_at", "poll_id", "next_from")
    )
    history_df = groups.running(
        polls,
        last_move=agg_preceding(F.max, cursor_update),
        first_polled=agg_preceding(F.min, F.col("polled_at")),
    )
    same_time_window = Window.partitionBy("sensor_id", "polled_at").orderBy("poll_id")
    preceding_window = same_time_window.rowsBetween(Window.unboundedPreceding, -1)
    cursor = F.coalesce(
        F.last("next_from", ignorenulls=True).over(preceding_window),
        "last_move.next_from",
        utc.add_micros(
            F.coalesce("first_polled", "polled_at"), -initial_lookback_hours * utc.HOUR
        ),
    )
    return history_df.withColumn("cursor", cursor)


def rebuild_cursors(
    polls: DataFrame,
    lag_hours: int = AVAILABILITY_LAG_HOURS,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Rebuild the cursor from which each sensor's poller resumes after a restart.

    In order of preference, use one second after the latest reading received, the end of the last
    successfully polled window, or the start of the first window.
    """
    sensor_state_df = (
        polls.select("*", F.explode_outer(_timestamp_strings()).alias("time_text"))
        .groupBy("sensor_id")
        .agg(
            F.max(utc.parse_instant(F.col("time_text"))).alias("latest_reading"),
            F.max(F.when(_is_ok("hourly_reply"), F.col("polled_at"))).alias(
                "last_answered"
            ),
            F.min("polled_at").alias("first_polled"),
        )
    )
    next_from = F.coalesce(
        utc.add_micros("latest_reading", utc.SECOND),
        utc.add_micros("last_answered", -lag_hours * utc.HOUR),
        utc.add_micros("first_polled", -(lag_hours + window_hours) * utc.HOUR),
    )
    return sensor_state_df.select(
        "sensor_id",
        "latest_reading",
        next_from.alias("next_from"),
        utc.format_iso(next_from).alias("next_from_text"),
    )


def compute_daily_health(polls: DataFrame) -> DataFrame:
    """Count polls, failures, fallbacks, records and new reading timestamps per sensor and date."""
    dated_df = polls.withColumn("date", utc.to_date("polled_at"))
    used_fallback = F.col("daily_reply").isNotNull()
    hourly_count, daily_count = (
        F.when(
            _is_ok(reply), readings.record_count(F.col(f"{reply}.results"))
        ).otherwise(0)
        for reply in REPLY_COLUMNS
    )
    distinct_polls_df = dated_df.select(
        "sensor_id",
        "date",
        "poll_id",
        (~_is_ok("hourly_reply") | (used_fallback & ~_is_ok("daily_reply"))).alias(
            "failed"
        ),
        used_fallback.alias("fell_back"),
        (hourly_count + daily_count).alias("records"),
    ).distinct()
    first_seen_df = (
        dated_df.select(
            "sensor_id", "date", F.explode(_timestamp_strings()).alias("time_text")
        )
        .groupBy("sensor_id", utc.parse_instant(F.col("time_text")).alias("instant"))
        .agg(F.min("date").alias("date"))
    )
    return (
        distinct_polls_df.unionByName(first_seen_df, allowMissingColumns=True)
        .groupBy("sensor_id", "date")
        .agg(
            F.count("poll_id").alias("n_polls"),
            F.count_if("failed").alias("failed_polls"),
            F.count_if("fell_back").alias("fallback_polls"),
            F.sum("records").alias("records"),
            F.count("instant").alias("new_instants"),
        )
    )

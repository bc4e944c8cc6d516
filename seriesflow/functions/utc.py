"""UTC calendar arithmetic, parsing and formatting.

Spark's built-in `hour`, `to_date` and `date_trunc` depend on the session time zone. These helpers
use epoch microseconds instead, so results are the same on every cluster.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_COMMON_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
# Groups: year, month, day, hour, minute, second, fraction, offset.
_GENERAL_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def floor_micros(timestamp: Column | str, period_micros: int) -> Column:
    """Return `timestamp` in epoch microseconds, rounded down to a multiple of `period_micros`."""
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(period_micros))


def _epoch_period(timestamp: Column | str, period_micros: int) -> Column:
    return F.call_function(
        "div", floor_micros(timestamp, period_micros), F.lit(period_micros)
    )


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add an exact number of microseconds to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_micros(floor_micros(timestamp, HOUR))


def day_start(timestamp: Column | str) -> Column:
    return F.timestamp_micros(floor_micros(timestamp, DAY))


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return _epoch_period(timestamp, HOUR)


def to_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(_epoch_period(timestamp, DAY).cast("int"))


def month_start(timestamp: Column | str) -> Column:
    """Return the first date of the timestamp's month."""
    return F.trunc(to_date(timestamp), "month")


def calendar_fields(timestamp: Column | str) -> list[Column]:
    """Extract `hour` (0 to 23), `day_of_week` (Sunday is 1) and `month` from a timestamp."""
    date = to_date(timestamp)
    return [
        F.pmod(epoch_hour(timestamp), F.lit(24)).cast("int").alias("hour"),
        F.dayofweek(date).alias("day_of_week"),
        F.month(date).alias("month"),
    ]


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast is both too lenient (it parses `10:00` as today) and too strict (it rejects
    `2024-03-05T10:00Z`), so less common formats are normalized before casting.
    """

    def extract_group(group: int, default: str = "") -> Column:
        extracted = F.regexp_extract(text, _GENERAL_TIMESTAMP_PATTERN, group)
        return F.regexp_replace(extracted, r"\A\z", default) if default else extracted

    normalized = F.format_string(
        "%s-%s-%sT%s:%s:%s.%s%s",
        *[extract_group(group) for group in (1, 2, 3)],
        *[extract_group(group, "00") for group in (4, 5, 6, 7)],
        extract_group(8, "Z"),
    )
    timestamp_str = F.when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text).when(
        text.rlike(_GENERAL_TIMESTAMP_PATTERN), normalized
    )
    return timestamp_str.try_cast("timestamp")


def _format_datetime(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, dropping fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def format_iso(timestamp: Column | str) -> Column:
    """An instant written like `2024-03-05T10:00:00Z`."""
    return F.concat(
        F.replace(_format_datetime(timestamp), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def format_file_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp for use in a file name, e.g. `20240305_100000`."""
    return F.translate(_format_datetime(timestamp), " -:", "_")


def from_micros(micros: int) -> datetime:
    """Convert collected epoch microseconds to a timezone-aware Python datetime."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)

"""Column expressions for building and parsing raw file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesflow.functions import utc

# File name prefixes for pulled envelopes and poll responses.
PULL_PREFIX = "sensor_"
POLL_PREFIX = "pm25_sensor_"

_TIMESTAMP_SUFFIX_PATTERN = r"_(hourly|daily)_(\d{8}_\d{6})\.json\z"


def build_file_name(
    prefix: str, sensor_id: Column, interval: Column, timestamp: Column
) -> Column:
    """Build a file name of the form `<prefix><sensor>_<interval>_<yyyyMMdd_HHmmss>.json`."""
    stem = F.concat_ws(
        "_", sensor_id.cast("string"), interval, utc.format_file_timestamp(timestamp)
    )
    return F.concat(F.lit(prefix), stem, F.lit(".json"))


def escape_path_segment(name: Column | str) -> Column:
    """Percent-encode slashes so a name is a single path segment. Distinct names never collide."""
    return F.replace(
        F.regexp_replace(name, "%(?=2[F5])", "%25"), F.lit("/"), F.lit("%2F")
    )


def _basename(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def _extract_from_name(path: Column | str, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(_basename(path), pattern, group), F.lit(""))


def is_sensor_file(path: Column | str) -> Column:
    """Check whether a path is a sensor input file, using a case-sensitive match on the basename."""
    name = _basename(path)
    return (
        name.startswith(PULL_PREFIX) | name.startswith(POLL_PREFIX)
    ) & name.endswith(".json")


def extract_sensor_id(path: Column | str) -> Column:
    return _extract_from_name(path, r"sensor_([^_]*)_", 1)


def extract_interval(path: Column | str) -> Column:
    return _extract_from_name(path, _TIMESTAMP_SUFFIX_PATTERN, 1)


def extract_timestamp(path: Column | str) -> Column:
    return utc.parse_instant(
        F.translate(_extract_from_name(path, _TIMESTAMP_SUFFIX_PATTERN, 2), "_", "T")
    )

"""Column expressions for the nested readings and responses returned by the sensor API."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesflow.functions import utc

HTTP_OK = 200
UNKNOWN_SENSOR = "unknown"


def coalesce_sensor_id(*candidates: Column | str) -> Column:
    """Return the first non-null sensor id, defaulting to `UNKNOWN_SENSOR`."""
    return F.coalesce(*candidates, F.lit(UNKNOWN_SENSOR))


def is_http_ok(http_status: Column) -> Column:
    """Check whether a request succeeded. A timeout has a null status and counts as a failure."""
    return http_status.eqNullSafe(HTTP_OK)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def record_count(results: Column) -> Column:
    """Return the size of a results array, or 0 if it is null. Reads only one leaf column."""
    return F.coalesce(F.array_size(results["value"]), F.lit(0)).cast("bigint")


def period_end_text(reading: Column) -> Column:
    """Extract the period-end timestamp string from a reading, or from each reading in an array."""
    return reading["period"]["datetimeTo"]["utc"]


def flatten_reading(reading: Column) -> list[Column]:
    """Flatten a nested reading into `datetime`, `parameter`, `period_label` and `value`."""
    return [
        utc.parse_instant(period_end_text(reading)).alias("datetime"),
        reading["parameter"]["name"].alias("parameter"),
        reading["period"]["label"].alias("period_label"),
        reading["value"].alias("value"),
    ]


def build_nested_reading(
    value: Column, parameter: Column, period_label: Column, timestamp_str: Column
) -> Column:
    """Build a nested reading struct from flat columns."""
    period_end = F.struct(timestamp_str.alias("utc"))
    return F.struct(
        value.alias("value"),
        F.struct(parameter.alias("name")).alias("parameter"),
        F.struct(period_label.alias("label"), period_end.alias("datetimeTo")).alias(
            "period"
        ),
    )


def serialize_json(document: Column) -> Column:
    """Serialize to JSON in the sensor API's format, with explicit nulls and unquoted NaN.

    JSON has no infinity literal, so infinity is written as a number that overflows a double.
    """
    json_str = F.to_json(document, {"ignoreNullFields": "false"})
    for non_finite, literal in {
        "NaN": "NaN",
        "Infinity": "1e999",
        "-Infinity": "-1e999",
    }.items():
        json_str = F.replace(
            json_str, F.lit(f'"value":"{non_finite}"'), F.lit(f'"value":{literal}')
        )
    return json_str

"""Validate flattened readings and report rejection reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import utc
from seriesflow.functions.readings import coalesce_sensor_id

# The measured quantity, and the sentinel that sensors report for a missing value.
PARAMETER = "pm25"
SENTINEL = -999.0


def is_valid(parameter: str = PARAMETER) -> Column:
    """Check that a flattened reading is valid. NaN > 0 in Spark, so NaN needs its own check."""
    return (
        (F.col("parameter") == parameter)
        & (F.col("value") > 0)
        & ~F.isnan("value")
        & F.col("datetime").isNotNull()
    )


def clean(
    measurements_df: DataFrame, *extra_cols: str, parameter: str = PARAMETER
) -> DataFrame:
    """Return valid readings with `sensor_id`, `datetime`, `pm25`, `date` and any `extra_cols`."""
    return measurements_df.filter(is_valid(parameter)).select(
        coalesce_sensor_id("sensor_id").alias("sensor_id"),
        "datetime",
        F.col("value").alias("pm25"),
        utc.to_date("datetime").alias("date"),
        *extra_cols,
    )


def get_rejected_rows(
    measurements_df: DataFrame, parameter: str = PARAMETER
) -> DataFrame:
    """Return the original rows that `clean` drops, with the first matching rejection `reason`."""
    value = F.col("value")
    reason = (
        F.when(~F.col("parameter").eqNullSafe(parameter), "other_parameter")
        .when(value.isNull(), "null_value")
        .when(F.isnan(value), "nan_value")
        .when(value == SENTINEL, "sentinel")
        .when(value <= 0, "not_positive")
        .when(F.col("datetime").isNull(), "no_datetime")
    )
    return measurements_df.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )

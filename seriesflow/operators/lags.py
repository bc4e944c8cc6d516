"""Lag features for per-sensor time series.

A rolled-up series has at most one row per hour, so a sensor's window partition holds under 9,000
rows per year. Only `build_reading_lags` has to split long series to handle skew.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesflow.functions import metrics, utc
from seriesflow.operators.deliveries import READING_KEY
from seriesflow.operators.ordered_groups import OrderedGroups
from seriesflow.schemas import LAG_COLUMNS, LAG_COUNT
from seriesflow.session import cached


def series_window(time_col: str = "datetime") -> WindowSpec:
    """Return a window for rolled-up rows, partitioned by sensor and ordered by time."""
    return Window.partitionBy("sensor_id").orderBy(time_col)


def cached_series(
    hourly: DataFrame, *value_cols: str
) -> AbstractContextManager[DataFrame]:
    """Cache hourly `value_cols` for reuse, partitioned by sensor and sorted by time.

    Computing lags then needs no shuffle or sort, and is cheaper than caching 24 lags per column.
    """
    projected_df = hourly.select(*READING_KEY, *value_cols)
    return cached(
        projected_df.repartition("sensor_id").sortWithinPartitions(*READING_KEY)
    )


def hours_since_row(offset: int) -> Column:
    """Return the hours between an hourly row and the same sensor's row `offset` rows earlier."""
    previous_time = F.lag("datetime", offset).over(series_window())
    return F.call_function(
        "div", F.unix_micros("datetime") - F.unix_micros(previous_time), F.lit(utc.HOUR)
    )


def _feature_columns() -> list[Column | str]:
    window = series_window()
    lags = [
        F.lag("pm25", offset).over(window).alias(name)
        for offset, name in enumerate(LAG_COLUMNS, 1)
    ]
    return ["sensor_id", "datetime", "pm25", *utc.calendar_fields("datetime"), *lags]


def build_row_lags(hourly: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build the feature table: hourly rows with their 24 preceding values, ignoring time gaps."""
    lagged_df = hourly.select(*_feature_columns(), *extra_cols)
    return lagged_df.filter(F.col(LAG_COLUMNS[-1]).isNotNull())


def build_gap_free_lags(hourly: DataFrame) -> DataFrame:
    """Return the feature rows whose 24 preceding clock hours are all present."""
    features_df = build_row_lags(hourly, hours_since_row(LAG_COUNT).alias("span"))
    return features_df.filter(F.col("span") == LAG_COUNT).drop("span")


def build_time_based_lags(hourly: DataFrame) -> DataFrame:
    """Return each hourly row with the values exactly 1 to 24 hours earlier, null where missing.

    Each gap is padded with up to 24 null rows, so that row offsets equal hour offsets.
    """
    steps = F.least(F.coalesce(hours_since_row(1), F.lit(1)), F.lit(LAG_COUNT + 1))
    hours_back = F.col("hours_back")
    padded_df = (
        hourly.withColumn("steps", steps.cast("int"))
        .withColumn("hours_back", F.explode(F.sequence(F.col("steps") - 1, F.lit(0))))
        .select(
            "sensor_id",
            utc.add_micros("datetime", hours_back * -utc.HOUR).alias("datetime"),
            F.when(hours_back == 0, F.col("pm25")).alias("pm25"),
        )
    )
    return padded_df.select(*_feature_columns()).filter(F.col("pm25").isNotNull())


def build_daily_lags(daily: DataFrame) -> DataFrame:
    """Build the daily feature table: weekday, month, previous daily value and its age in days."""
    window = series_window("date")
    return daily.select(
        "sensor_id",
        "date",
        "pm25",
        F.dayofweek("date").alias("day_of_week"),
        F.month("date").alias("month"),
        F.lag("pm25").over(window).alias("lag_1"),
        F.datediff("date", F.lag("date").over(window)).alias("days_since"),
    ).filter(F.col("lag_1").isNotNull())


def build_reading_lags(readings: DataFrame) -> DataFrame:
    """Build 24 lags at each sensor's native sampling rate, averaging readings per timestamp."""
    groups = OrderedGroups.measure(
        readings, ["sensor_id"], "datetime", merged_by=READING_KEY
    )
    averaged_df = readings.groupBy(*READING_KEY).agg(F.avg("pm25").alias("pm25"))
    return groups.lags(averaged_df, "pm25", LAG_COLUMNS).filter(
        F.col(LAG_COLUMNS[-1]).isNotNull()
    )


def compute_autocorrelation(hourly: DataFrame) -> DataFrame:
    """Compute the autocorrelation at lags of 1 to 24 hours, pooled across all sensors."""
    lagged, current = F.col("earlier"), F.col("pm25")
    pairs_df = build_time_based_lags(hourly).select(
        current, F.posexplode(F.array(*LAG_COLUMNS)).alias("position", "earlier")
    )
    stddev_product = F.sqrt(F.var_pop(lagged)) * F.sqrt(F.var_pop(current))
    correlation = F.try_divide(F.covar_pop(lagged, current), stddev_product)
    correlations_df = (
        pairs_df.filter(lagged.isNotNull())
        .groupBy((F.col("position") + 1).alias("lag_hours"))
        .agg(
            F.count("*").alias("pairs"),
            F.when(
                metrics.has_variance(lagged) & metrics.has_variance(current),
                correlation,
            ).alias("correlation"),
        )
    )
    all_lags_df = hourly.sparkSession.range(1, LAG_COUNT + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("lag_hours")
    )
    return all_lags_df.join(correlations_df, "lag_hours", "left").fillna({"pairs": 0})

"""A bitmask index of the hours with data for each sensor and day, partitioned by month.

When a series has gaps, an hour's neighboring rows can fall on any date. The index finds those dates
without scanning the hourly table. A day whose hours were all deleted remains with an empty mask.
"""

from __future__ import annotations

import bisect
from collections.abc import Collection, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.functions import utc
from seriesflow.schemas import LAG_COUNT
from seriesflow.session import broadcast_if_small, cached
from seriesflow.sources.incremental import MergeTable
from seriesflow.sources.tables import write_table

SENSOR_DAY_KEYS = ("sensor_id", "date")
_SEARCH_GROWTH_FACTOR = 4


class SensorDayIndex:
    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "sensor_id string, date date, hours int, month_start date"
        self.table = MergeTable(spark, path, schema, "month_start", SENSOR_DAY_KEYS)

    def rebuild(self, hours: DataFrame) -> None:
        self.table.overwrite(build_hour_masks(hours, "hours"))

    def update(
        self,
        masks: DataFrame,
        dates: Collection[date],
        load_id: str,
        stale: DataFrame | None = None,
    ) -> None:
        """Clear the `stale` hours, then set the `changed` bits of `masks`, all within `dates`."""
        changes = masks.withColumn("gone", F.lit(0))
        if stale is not None:
            changes = changes.unionByName(
                build_hour_masks(stale, "gone"), allowMissingColumns=True
            )

        def or_bits(column: str) -> Column:
            return F.zeroifnull(F.bit_or(column))

        def merge_masks(existing: DataFrame) -> DataFrame:
            hours = (
                or_bits("hours")
                .bitwiseAND(F.bitwise_not(or_bits("gone")))
                .bitwiseOR(or_bits("changed"))
            )
            combined = existing.unionByName(changes, allowMissingColumns=True)
            return combined.groupBy(*SENSOR_DAY_KEYS, "month_start").agg(
                hours.alias("hours")
            )

        self.table.merge(load_id, _distinct_months(dates), merge_masks, near=changes)

    @contextmanager
    def around(self, hours: DataFrame, dates: Collection[date]) -> Iterator[DataFrame]:
        """Yield the sensor-days that may contain a row within 24 rows of `hours`.

        `hours` must fall within `dates`. The search scans their months and the adjacent partition
        on each side. It expands only from days that still have fewer than 24 neighboring rows in a
        direction with unscanned months, and scans each month at most once. The `rows` column holds
        each day's stored row count.
        """
        partitions = sorted(map(date.fromisoformat, self.table.partitions()))
        pending = hours.select(*SENSOR_DAY_KEYS, F.lit(True).alias("touched"))
        sensors = hours.select("sensor_id").distinct()
        months, radius, unscanned = _distinct_months(dates), 1, set(partitions)
        results = []
        with ExitStack() as stack:
            while months:
                indices = [bisect.bisect_left(partitions, month) for month in months]
                nearby = {
                    m
                    for i in indices
                    for m in partitions[max(i - radius, 0) : i + radius + 1]
                }
                to_scan, unscanned = unscanned & nearby, unscanned - nearby
                days = self._search(sensors, pending, to_scan, unscanned)
                days = stack.enter_context(
                    self._set_aside(days) if results else cached(days)
                )
                results.append(days.filter("is_near").select(*SENSOR_DAY_KEYS, "rows"))
                frontier, radius = (
                    days.filter("is_short"),
                    radius * _SEARCH_GROWTH_FACTOR,
                )
                months = _distinct_months(
                    row.date for row in frontier.select("date").distinct().collect()
                )
                sensors = frontier.select("sensor_id")
                pending = days.filter("is_pending").select(
                    *SENSOR_DAY_KEYS, "rows", F.col("is_short").alias("touched")
                )
            yield reduce(DataFrame.union, results)

    @contextmanager
    def _set_aside(self, days: DataFrame) -> Iterator[DataFrame]:
        """Stage `days` temporarily. Caching would keep all earlier search rounds in the plan."""
        with self.table.journal.staging() as staging_dir:
            yield write_table(days, staging_dir.path)

    def _search(
        self,
        sensors: DataFrame,
        pending: DataFrame,
        to_scan: set[date],
        unscanned: set[date],
    ) -> DataFrame:
        """Find the days of `sensors` near a `touched` day, in `pending` and the months `to_scan`.

        If a touched day still lacks neighboring rows (`is_short`), all of that sensor's days are
        retained and flagged `is_pending`.
        """
        indexed = self.table.read(to_scan).join(
            broadcast_if_small(sensors), "sensor_id", "left_semi"
        )
        # Count rows only within a run of scanned months with no unscanned month in between.
        boundaries = F.lit(sorted(unscanned)).cast("array<date>")
        run_id = F.size(F.filter(boundaries, lambda month: month < F.col("date")))
        days = (
            indexed.select(*SENSOR_DAY_KEYS, F.bit_count("hours").alias("rows"))
            .unionByName(pending, allowMissingColumns=True)
            .repartition("sensor_id")
            .groupBy(*SENSOR_DAY_KEYS)
            .agg(
                F.zeroifnull(F.max("rows")).alias("rows"),
                F.max("touched").alias("touched"),
            )
            .withColumn("run", run_id)
        )

        run_window = Window.partitionBy("sensor_id", "run")
        asc_window = run_window.orderBy("date")
        desc_window = run_window.orderBy(F.desc("date"))
        # Each day covers the row numbers (`start`, `end`] within its run.
        is_touched, end = F.col("touched"), F.col("end")
        start = end - F.col("rows")
        rows_since_touched = start - F.max(F.when(is_touched, end)).over(asc_window)
        rows_until_touched = F.min(F.when(is_touched, start)).over(desc_window) - end
        needs_lookback = (start < LAG_COUNT) & (F.col("run") > 0)
        following_rows = F.sum("rows").over(desc_window) - F.col("rows")
        needs_lookahead = (following_rows < LAG_COUNT) & (F.col("run") < len(unscanned))
        return (
            days.withColumn("end", F.sum("rows").over(asc_window))
            .select(
                *SENSOR_DAY_KEYS,
                "rows",
                (F.least(rows_since_touched, rows_until_touched) < LAG_COUNT).alias(
                    "is_near"
                ),
                (is_touched & (needs_lookback | needs_lookahead)).alias("is_short"),
            )
            .withColumn(
                "is_pending", F.max("is_short").over(Window.partitionBy("sensor_id"))
            )
            .filter("is_near OR is_pending")
        )


def _distinct_months(dates: Iterable[date]) -> set[date]:
    return {day.replace(day=1) for day in dates}


def build_hour_masks(hours: DataFrame, mask_col: str) -> DataFrame:
    """Aggregate `hours` to one row per sensor-day, setting one bit per hour in `mask_col`."""
    return hours.groupBy(
        *SENSOR_DAY_KEYS, F.trunc("date", "month").alias("month_start")
    ).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), _hour_of_day())).alias(mask_col)
    )


def select_days_with_lookback(days: DataFrame, since: date) -> DataFrame:
    """Filter distinct sensor-days to those on or after `since`, plus a 24-row lookback."""
    desc_window = Window.partitionBy("sensor_id").orderBy(F.desc("date"))
    later_days = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    in_range = F.col("date") >= since
    rows_between = F.zeroifnull(
        F.sum(F.when(~in_range, F.col("rows"))).over(later_days)
    )
    in_lookback = F.max(in_range).over(later_days) & (rows_between < LAG_COUNT)
    return (
        days.withColumn("is_needed", in_range | in_lookback)
        .filter("is_needed")
        .drop("is_needed")
    )


def is_hour_in_mask(mask_col: str) -> Column:
    """Check whether the row's hour is set in `mask_col`. A null mask is treated as empty."""
    return F.getbit(F.zeroifnull(mask_col), _hour_of_day()) == 1


def _hour_of_day() -> Column:
    return F.pmod(utc.epoch_hour("datetime"), F.lit(24)).cast("int")

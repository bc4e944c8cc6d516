"""Incrementally maintained clean, hourly and feature tables.

All tables are partitioned by date, and an incremental load reads and rewrites only the affected
partitions. Each row's `load_id` identifies the load that last modified it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow import schemas
from seriesflow.errors import InvalidSettingError
from seriesflow.functions import utc
from seriesflow.jobs.layout import OutputLayout
from seriesflow.jobs.sensor_days import (
    SENSOR_DAY_KEYS,
    SensorDayIndex,
    build_hour_masks,
    is_hour_in_mask,
    select_days_with_lookback,
)
from seriesflow.operators import deliveries, lags, rollups
from seriesflow.operators.deliveries import READING_KEY
from seriesflow.session import (
    broadcast_if_small,
    cached,
    run_in_parallel,
    joined_by_group,
    small_shuffle_partitions,
)
from seriesflow.sources.incremental import MergeTable
from seriesflow.sources.storage import Folder
from seriesflow.sources.tables import materialize, write_table

INITIAL_LOAD_ID = "first"
BACKFILL_LOAD_ID = "backfill"


class LatestReadings:
    """Deduplicated readings table with the latest valid delivery per sensor and timestamp."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = "received_at timestamp, inserted_by string, load_id string"
        self.table = MergeTable(spark, path, f"{schemas.CLEAN}, {columns}")

    def rebuild(self, readings: DataFrame) -> None:
        self.table.overwrite(
            self._winners(readings, self.table.read([]), INITIAL_LOAD_ID)
        )

    def merge(self, readings: DataFrame, load_id: str) -> None:
        """Upsert clean readings, which must include a `received_at` column."""
        merge_fn = partial(self._winners, readings, load_id=load_id)
        self.table.merge(
            load_id, self.table.partitions_of(readings), merge_fn, near=readings
        )

    @staticmethod
    def _winners(readings: DataFrame, existing: DataFrame, load_id: str) -> DataFrame:
        # Only existing rows have a load id, and there is at most one existing row per key.
        has_new_delivery = F.bool_or(F.col("load_id").isNull())
        return deliveries.get_latest_deliveries(
            existing.unionByName(readings, allowMissingColumns=True),
            inserted_by=F.coalesce(F.max("inserted_by"), F.lit(load_id)),
            load_id=F.when(has_new_delivery, load_id).otherwise(F.max("load_id")),
        ).withColumn("date", utc.to_date("datetime"))


class HourlyTable:
    """Hourly aggregates, stored with sums and counts so late-arriving readings can be merged.

    `n_added` is the number of readings that the row's most recent load contributed to `n`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = "n bigint, pm25_sum double, n_added bigint, load_id string, date date"
        self.table = MergeTable(spark, path, f"{schemas.HOURLY}, {columns}")

    @staticmethod
    def increment(readings: DataFrame, load_id: str) -> DataFrame:
        """Aggregate clean readings into hourly rows with this table's schema."""
        return HourlyTable.from_totals(rollups.compute_hourly_totals(readings), load_id)

    @staticmethod
    def from_totals(totals: DataFrame, load_id: str) -> DataFrame:
        return rollups.compute_hourly_means(totals, "pm25_sum").withColumns(
            {
                "n_added": F.col("n"),
                "load_id": F.lit(load_id),
                "date": utc.to_date("datetime"),
            }
        )

    def rebuild(self, readings: DataFrame) -> None:
        self.table.overwrite(self.increment(readings, INITIAL_LOAD_ID))

    def merge(self, readings: DataFrame, load_id: str) -> None:
        """Merge clean readings into the hourly aggregates, no matter how late they arrive."""
        with cached(self.increment(readings, load_id)) as hours:
            self.add_hours(hours, load_id, self.table.partitions_of(hours))

    def new_dates(self, dates: list[date], load_id: str) -> list[date]:
        """Return the `dates` with no partition yet, or an empty list if the load was applied."""
        if self.table.journal.has_applied(load_id):
            return []
        existing_partitions = set(self.table.partitions())
        return [day for day in dates if str(day) not in existing_partitions]

    def add_hours(self, hours: DataFrame, load_id: str, dates: list[date]) -> None:
        """Merge the output of `increment`, whose rows must all fall within `dates`."""

        def merge_totals(existing: DataFrame) -> DataFrame:
            is_late = self.table.is_stored(dates)
            late = hours.filter(is_late)
            joined = existing.alias("stored").join(
                late.alias("new"), list(READING_KEY), "full"
            )
            sums = [
                (F.zeroifnull(f"stored.{name}") + F.zeroifnull(f"new.{name}")).alias(
                    name
                )
                for name in ("pm25_sum", "n")
            ]
            meta_cols = ("n_added", "load_id", "date")
            latest = [
                F.coalesce(f"new.{name}", f"stored.{name}").alias(name)
                for name in meta_cols
            ]
            totals = joined.select(*READING_KEY, *sums, *latest)
            merged = rollups.compute_hourly_means(totals, "pm25_sum", *meta_cols)
            return merged.unionByName(hours.filter(~is_late))

        self.table.merge(load_id, dates, merge_totals, near=hours)

    def backfill(self, readings: DataFrame, date_from: str, date_to: str) -> None:
        """Recompute the partitions from `date_from` (inclusive) to `date_to` (exclusive)."""
        dates = _date_range(date_from, date_to)
        self.table.replace(
            dates, self.increment(_filter_by_dates(readings, dates), BACKFILL_LOAD_ID)
        )


class FeatureTables:
    """The hourly table, its sensor-day index, and the derived feature table.

    Changing an hour affects its own feature row and the next 24. Recomputing those rows also
    requires the 24 preceding hours. The index identifies the date partitions that contain them.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        layout = OutputLayout(output_dir)
        self.hourly = HourlyTable(spark, layout.hourly)
        self.sensor_days = SensorDayIndex(spark, layout.sensor_days)
        self.features = MergeTable(
            spark, layout.features, f"{schemas.FEATURES}, load_id string, date date"
        )

    @property
    def tables(self) -> list[MergeTable]:
        return [self.hourly.table, self.sensor_days.table, self.features]

    def rebuild(self, readings: DataFrame) -> None:
        aggregated = HourlyTable.increment(readings, INITIAL_LOAD_ID)
        with lags.cached_series(aggregated, "pm25_sum", "n") as totals:
            hours = HourlyTable.from_totals(totals, INITIAL_LOAD_ID)
            # Populate the cache first, or each concurrent write would compute the same data.
            self.sensor_days.rebuild(hours)
            features = lags.build_row_lags(hours, F.col("load_id"), F.col("date"))
            writes = [
                partial(self.hourly.table.overwrite, hours),
                partial(self.features.overwrite, features),
            ]
            run_in_parallel(readings.sparkSession, writes)

    def merge(
        self, readings: DataFrame, load_id: str, since: date | None = None
    ) -> list[date]:
        """Merge clean readings and return the dates on which feature rows were upserted.

        If every load uses the same `since`, the feature table starts on that date. Earlier hours
        are still stored and used to compute lags.
        """
        table = self.hourly.table
        totals = rollups.compute_hourly_totals(readings)
        hours = HourlyTable.from_totals(totals, load_id)
        masks = build_hour_masks(hours, "changed")
        with small_shuffle_partitions(readings.sparkSession), cached(totals), cached(
            masks
        ):
            dates = table.partitions_of(masks)
            if not dates:
                return []
            table.claim()
            is_initial_load = not (table.has_data() or self.features.has_data())
            # With `since`, most of a load may be irrelevant; reading it back prunes it by date.
            new_dates = [] if since else self.hourly.new_dates(dates, load_id)
            updates = [
                partial(self.hourly.add_hours, hours, load_id, dates),
                partial(self.sensor_days.update, masks, dates, load_id),
            ]
            run_in_parallel(readings.sparkSession, updates)
            if is_initial_load and not since:
                return self._first_features(hours, dates, load_id)
            if since and max(table.partitions()) < str(since):
                return []
            with self._affected_hours(
                hours, dates, masks, new_dates, since=since
            ) as context:
                rows = _compute_affected_features(context, load_id)
                stale = context.filter("is_affected").filter(
                    F.col("number") > schemas.LAG_COUNT
                )
                in_range = F.col("date") >= since if since else F.lit(True)
                return self._upsert_features(
                    rows.filter(in_range), stale.filter(in_range), load_id
                )

    def correct(self, stale: DataFrame, readings: DataFrame, load_id: str) -> None:
        """Recompute the `stale` hours from `readings` alone, deleting hours with no readings.

        `stale` is a materialized table of `sensor_id`, `datetime` and `date` that covers every hour
        in `readings`. Rerunning with a new load id gives the same values, even after a failed run.
        """
        dates = self.hourly.table.partitions_of(stale)
        if not dates:
            return
        with cached(HourlyTable.increment(readings, load_id)) as hours:
            masks = build_hour_masks(hours, "changed")
            updates = [
                partial(
                    self.hourly.table.upsert, hours, READING_KEY, load_id, dates, stale
                ),
                partial(self.sensor_days.update, masks, dates, load_id, stale),
            ]
            run_in_parallel(readings.sparkSession, updates)
        with self._affected_hours(stale, dates, may_be_gone=True) as context:
            rows = _compute_affected_features(context, load_id)
            affected = context.filter("is_affected")
            self._upsert_features(rows, affected, load_id)

    def backfill(self, readings: DataFrame, date_from: str, date_to: str) -> None:
        """Recompute the hours in [`date_from`, `date_to`) and the features that depend on them."""
        dates = _date_range(date_from, date_to)
        self.sensor_days.table.claim()
        readings_in_range = _filter_by_dates(readings, dates)
        existing = self.sensor_days.table.read({day.replace(day=1) for day in dates})
        days = existing.filter(F.col("date").between(dates[0], dates[-1])).select(
            *SENSOR_DAY_KEYS
        )
        midnight = F.unix_date("date").cast("bigint") * utc.DAY
        hours = F.transform(
            F.lit(list(range(24))), lambda hour: midnight + hour * utc.HOUR
        )
        stale = (
            days.union(readings_in_range.select(*SENSOR_DAY_KEYS))
            .distinct()
            .select("*", F.explode(hours).alias("datetime"))
            .withColumn("datetime", F.timestamp_micros("datetime"))
        )
        load_id = f"{BACKFILL_LOAD_ID}-{uuid.uuid4().hex}"
        self.correct(materialize(stale, "backfilled-hours"), readings_in_range, load_id)

    def _first_features(
        self, hours: DataFrame, dates: list[date], load_id: str
    ) -> list[date]:
        """Write features for an initial load containing the full history; return their dates."""
        rows = lags.build_row_lags(hours, F.col("load_id"), F.col("date"))
        self.features.merge(load_id, dates, lambda existing: rows)
        return list(map(date.fromisoformat, self.features.partitions()))

    def _upsert_features(
        self, rows: DataFrame, stale: DataFrame, load_id: str
    ) -> list[date]:
        """Replace the feature rows of the `stale` hours with `rows` and return their dates.

        Encoding the stale hours as daily bitmasks usually makes them small enough to broadcast,
        which avoids shuffling the wide feature rows for the join.
        """
        table = self.features
        with cached(build_hour_masks(stale, "outdated").drop("month_start")) as days:
            dates = table.partitions_of(days)

            def replace_stale_rows(existing: DataFrame) -> DataFrame:
                masks = broadcast_if_small(days.filter(table.is_stored(dates)))
                unchanged = existing.join(masks, list(SENSOR_DAY_KEYS), "left").filter(
                    ~is_hour_in_mask("outdated")
                )
                return unchanged.drop("outdated").unionByName(rows)

            table.merge(load_id, dates, replace_stale_rows, near=days)
        return dates

    @contextmanager
    def _days_to_read(
        self,
        masks: DataFrame,
        dates: list[date],
        new_dates: Collection[date],
        since: date | None,
    ) -> Iterator[DataFrame]:
        """Yield the sensor-days in and around `masks`, with their `changed` bitmasks.

        Days in `new_dates` are excluded. The result is written to staging to truncate its lineage;
        caching would keep the entire search in every downstream query plan.
        """
        with self.sensor_days.table.journal.staging() as staging_dir:
            with self.sensor_days.around(masks, dates) as days:
                day_masks = (
                    days.unionByName(masks, allowMissingColumns=True)
                    .filter(~F.col("date").isin(*new_dates))
                    .groupBy(*SENSOR_DAY_KEYS)
                    .agg(*[F.max(name).alias(name) for name in ("changed", "rows")])
                )
                day_masks = (
                    select_days_with_lookback(day_masks, since) if since else day_masks
                )
                day_masks = write_table(day_masks.drop("rows"), staging_dir.path)
            yield day_masks

    @contextmanager
    def _affected_hours(
        self,
        changed: DataFrame,
        dates: list[date],
        masks: DataFrame | None = None,
        new_dates: Collection[date] = (),
        may_be_gone: bool = False,
        since: date | None = None,
    ) -> Iterator[DataFrame]:
        """Yield the hours around `changed`, setting `is_affected` on each change and the next 24.

        `number` is the row number per sensor. Pass `masks` if those of `changed` are already cached.
        Partitions in `new_dates` contain only changed hours, so they are not read.
        With `may_be_gone`, deleted hours are included as rows with a null `pm25`.
        With `since`, only the hours needed for features on or after that date are included.
        """
        table = self.hourly.table
        with ExitStack() as stack:
            if masks is None:
                masks = stack.enter_context(
                    cached(build_hour_masks(changed, "changed"))
                )
            day_masks = stack.enter_context(
                self._days_to_read(masks, dates, new_dates, since)
            )
            existing = table.read(table.partitions_of(day_masks), near=day_masks)
            hours = stack.enter_context(
                joined_by_group(existing, day_masks, SENSOR_DAY_KEYS)
            ).select(
                *READING_KEY,
                "date",
                "pm25",
                is_hour_in_mask("changed").alias("is_changed"),
            )
            if new_dates:
                new = changed.filter(F.col("date").isin(*new_dates))
                hours = hours.unionByName(
                    new.withColumn("is_changed", F.lit(True))[hours.columns]
                )
            if may_be_gone:
                changed_keys = changed.select(
                    *READING_KEY, "date", F.lit(True).alias("is_changed")
                )
                hours = (
                    hours.unionByName(changed_keys, allowMissingColumns=True)
                    .repartition("sensor_id")
                    .groupBy(*READING_KEY, "date")
                    .agg(
                        F.max("pm25").alias("pm25"),
                        F.max("is_changed").alias("is_changed"),
                    )
                )
            # A running max costs one step per row, versus 25 for a sliding window.
            window = lags.series_window()
            row_number = F.col("number")
            running_window = window.rowsBetween(Window.unboundedPreceding, 0)
            last_changed_row = F.max(F.when(F.col("is_changed"), row_number)).over(
                running_window
            )
            hours = (
                hours.withColumn("number", F.row_number().over(window))
                .withColumn(
                    "is_affected", row_number - last_changed_row <= schemas.LAG_COUNT
                )
                .drop("is_changed")
            )
            # Cache only the narrow hourly rows; the wide feature rows are written directly.
            with cached(hours):
                yield hours


def open_hourly_table(spark: SparkSession, path: str) -> HourlyTable | FeatureTables:
    """Open the hourly table at `path`, along with its sibling feature tables if they exist."""
    resolved_path = Folder(spark, path).path
    tables = FeatureTables(spark, posixpath.dirname(resolved_path))
    has_features = (
        tables.hourly.table.path == resolved_path
        and tables.sensor_days.table.is_claimed()
    )
    return tables if has_features else HourlyTable(spark, path)


def _compute_affected_features(context: DataFrame, load_id: str) -> DataFrame:
    hours = context.filter(F.col("pm25").isNotNull())
    rows = lags.build_row_lags(hours, F.col("date"), F.col("is_affected")).filter(
        "is_affected"
    )
    return rows.drop("is_affected").withColumn("load_id", F.lit(load_id))


def _date_range(date_from: str, date_to: str) -> list[date]:
    start = _parse_date(date_from)
    end = _parse_date(date_to)
    if start >= end:
        raise InvalidSettingError(
            f"the range must end after it starts, not {start} to {end}"
        )
    return [start + timedelta(days) for days in range((end - start).days)]


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise InvalidSettingError(
            f"{text!r} is not a date of the form yyyy-MM-dd"
        ) from None


def _filter_by_dates(readings: DataFrame, dates: list[date]) -> DataFrame:
    start, end = dates[0], dates[-1] + timedelta(1)
    start_ts, end_ts = (
        F.lit(f"{day}T00:00:00Z").cast("timestamp") for day in (start, end)
    )
    # The date filter prunes clean table partitions; the timestamp filter prunes feed row groups.
    return readings.filter((F.col("date") >= start) & (F.col("date") < end)).filter(
        (F.col("datetime") >= start_ts) & (F.col("datetime") < end_ts)
    )

"""Incrementally loaded, partitioned Parquet tables.

A load is one increment or micro-batch, identified by a load id. Loads are idempotent: retrying
one, even after a partial failure, has the same effect as applying it once. The tables remain plain
partitioned Parquet that any reader can open. Concurrent writers are not supported.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from seriesflow.errors import TableStateError
from seriesflow.session import job_settings, eager_shuffle_cleanup
from seriesflow.sources.journal import JOURNAL_DIR, Journal
from seriesflow.sources.storage import Folder
from seriesflow.sources.tables import as_struct, cluster_for_write

# Number of sensor bucket directories per partition in a new merge table.
SENSOR_BUCKETS_SETTING = "spark.seriesflow.sensorBuckets"
# Bucket count multiplier for tables with one row per sensor, which have no other partitioning.
SENSOR_TABLE_BUCKETS = 8

_BUCKET = "sensor_bucket"
_LAYOUT_FILE = f"{JOURNAL_DIR}/layout.json"


class PartitionedTable:
    """A table that can read and replace individual partitions without a full file listing."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str = "date",
        order_by: Sequence[str] = ("sensor_id", "datetime"),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = as_struct(schema)
        self.partition_by = partition_by
        self.order_by = tuple(order_by)
        self.journal = Journal(spark, path)
        self._folder = Folder(spark, path)

    def is_claimed(self) -> bool:
        """Return whether the path holds an incremental table that no batch job has overwritten."""
        return self._folder.has(_LAYOUT_FILE)

    def has_data(self) -> bool:
        return bool(self._folder.matching("[^_.]*"))

    def claim(self) -> None:
        """Prepare to write: recover any interrupted commit, or initialize an unused directory."""
        if self.is_claimed():
            self.journal.recover()
        elif self.has_data():
            raise TableStateError(
                f"{self.path} holds a table that was not written load by load; use another folder"
            )
        else:
            self._record_layout()

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings parsed from the directory names."""
        return [
            name.partition("=")[2]
            for name in self._folder.matching(f"{self.partition_by}=*")
        ]

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Collect the distinct partition values of `df`, a small list of dates or buckets."""
        return sorted(
            row[0] for row in df.select(self.partition_by).distinct().collect()
        )

    def is_stored(self, partitions: Collection[Any]) -> Column:
        """Return a predicate for rows whose partition is in `partitions` and already exists."""
        existing = set(self.partitions())
        return F.col(self.partition_by).isin(
            [value for value in partitions if str(value) in existing]
        )

    def read(
        self, partitions: Collection[Any] | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the whole table, or only `partitions`, optionally pruned to buckets in `near`."""
        if partitions is None:
            return self._read_paths([self.path] if self._folder.exists() else [])
        return self._read_paths(
            [f"{self.path}/{name}" for name in self._folders(partitions, near)]
        )

    @cached_property
    def _buckets(self) -> int:
        """The bucket count, fixed at table creation regardless of later config changes."""
        layout = self._folder.read_note(_LAYOUT_FILE)
        return layout["buckets"] if layout else self._buckets_if_new()

    def _buckets_if_new(self) -> int:
        return 1

    def _record_layout(self) -> None:
        self._folder.write_note(_LAYOUT_FILE, {"buckets": self._buckets})

    def _subfolders(self) -> dict[str, Column]:
        """Return the subpartition expressions, keyed by column name."""
        return {_BUCKET: _sensor_bucket(self._buckets)} if self._buckets > 1 else {}

    def _folders(
        self, partitions: Collection[Any], near: DataFrame | None
    ) -> list[str]:
        """List the leaf directories of `partitions`, optionally pruned to buckets in `near`."""
        existing = sorted(set(self.partitions()).intersection(map(str, partitions)))
        partition_dirs = [f"{self.partition_by}={value}" for value in existing]
        if not partition_dirs or not self._subfolders():
            return partition_dirs
        bucket_dirs = self._folder.matching(
            f"{{{','.join(partition_dirs)}}}/{_BUCKET}=*"
        )
        if near is None:
            return bucket_dirs
        bucket_keys = (
            near.select(self.partition_by, *self._subfolders().values())
            .distinct()
            .collect()
        )
        target_dirs = {
            f"{self.partition_by}={value}/{_BUCKET}={bucket}"
            for value, bucket in bucket_keys
        }
        return sorted(target_dirs.intersection(bucket_dirs))

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*columns).limit(0)
        with job_settings(self.spark):
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            return reader.parquet(*paths).select(*self.schema.names)

    def _write(self, df: DataFrame, path: str) -> None:
        subpartition_exprs = self._subfolders()
        partition_cols = [self.partition_by, *subpartition_exprs]
        output_df = df[self.schema.names].withColumns(subpartition_exprs)
        clustered_df = cluster_for_write(output_df, partition_cols, self.order_by)
        with job_settings(df.sparkSession), eager_shuffle_cleanup(df.sparkSession):
            writer = clustered_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(*partition_cols).parquet(path)

    def _commit(
        self, df: DataFrame, load_id: str, replaced_dirs: Collection[str] = ()
    ) -> None:
        empty_parquet = io.BytesIO()
        pq.write_table(
            to_arrow_schema(self.schema).empty_table().drop(self.partition_by),
            empty_parquet,
        )
        with self.journal.staging() as staging_dir:
            self._write(df, staging_dir.path)
            self.journal.commit_files(
                load_id, staging_dir, replaced_dirs, empty_parquet.getvalue()
            )


class AppendTable(PartitionedTable):
    """An append-only table where each load adds new files. Rows carry a `load_id` column."""

    def append(self, df: DataFrame, load_id: str) -> None:
        self.claim()
        if not self.journal.has_applied(load_id):
            self._commit(df.withColumn("load_id", F.lit(load_id)), load_id)

    def read_others(
        self, load_id: str, partitions: Collection[Any] | None = None
    ) -> DataFrame:
        """Read the table, excluding rows written by an earlier attempt at this load."""
        self.claim()
        return self.read(partitions).where(F.col("load_id") != load_id)


class MergeTable(PartitionedTable):
    """A copy-on-write table where each load rewrites the affected directories once."""

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table and clear its load history."""
        self._buckets = self._buckets_if_new()
        self._write(df, self.path)
        self._record_layout()

    def merge(
        self,
        load_id: str,
        partitions: Collection[Any],
        merge_fn: Callable[[DataFrame], DataFrame],
        near: DataFrame | None = None,
    ) -> None:
        """Rewrite the rows of `read(partitions, near)` by applying `merge_fn`, once per load id."""
        if not partitions:
            return
        self.claim()
        if not self.journal.has_applied(load_id):
            affected_dirs = self._folders(partitions, near)
            existing_df = self._read_paths(
                [f"{self.path}/{name}" for name in affected_dirs]
            )
            self._commit(merge_fn(existing_df), load_id, affected_dirs)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        load_id: str,
        partitions: Collection[Any],
        delete_keys_df: DataFrame | None = None,
    ) -> None:
        """Delete existing rows that match `delete_keys_df` on `keys`, then insert `df`.

        `delete_keys_df` defaults to `df`; pass a superset of its keys to delete additional rows.
        """
        delete_keys_df = df if delete_keys_df is None else delete_keys_df

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                delete_keys_df, list(keys), "left_anti"
            ).unionByName(df[existing_df.columns])

        self.merge(load_id, partitions, apply_upsert, near=delete_keys_df)

    def replace(self, partitions: Collection[Any], df: DataFrame) -> None:
        """Overwrite `partitions` with `df`. Idempotent, as it does not depend on existing rows."""
        self.merge(
            f"replacement-{uuid.uuid4().hex}", partitions, lambda existing_df: df
        )

    def _buckets_if_new(self) -> int:
        has_sensor_id = "sensor_id" in self.schema.names
        return (
            int(self.spark.conf.get(SENSOR_BUCKETS_SETTING, "1"))
            if has_sensor_id
            else 1
        )


class SensorTable(MergeTable):
    """A table with one row per sensor, partitioned by the sensor's hash `bucket`."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, f"{schema}, bucket int", "bucket", ["sensor_id"])

    def bucket(self) -> Column:
        return _sensor_bucket(SENSOR_TABLE_BUCKETS * self._buckets)

    def _subfolders(self) -> dict[str, Column]:
        return {}


def _sensor_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("sensor_id"), F.lit(num_buckets)).cast("int")

"""SparkSession helpers. Library results do not depend on the session's time zone or master."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

BROADCAST_ROWS_SETTING = "spark.seriesflow.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
MAX_PARALLEL_STEPS = 4


def session_builder() -> SparkSession.Builder:
    """Return a builder with the static configs that must be set at session startup."""
    return (
        SparkSession.builder.appName("seriesflow").config("spark.ui.enabled", "false")
        # A single micro-batch generates more classes than the default cache size of 100.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Capturing each expression's Python call site triples the time to build a wide plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings without overriding any that are already set."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def job_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply defaults tuned for many small raw files and heavily partitioned tables."""
    parallelism = spark.sparkContext.defaultParallelism
    return default_settings(
        spark,
        {
            # Unlike INT96, this type has statistics, so time filters skip row groups.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # List paths in one wave of tasks instead of one task per path.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism
            ),
            # Let a task read up to 512 small files instead of 32.
            "spark.sql.files.openCostInBytes": "256k",
            # A small shuffle can expand into wide rows or many files, so keep such stages parallel.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
            # Let AQE size the partitions of cached plans too.
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
            # An Arrow batch of long strings is held in several copies, off-heap and in Python.
            "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
        },
    )


def small_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Target 8 MB shuffle partitions instead of 64 MB, for rows that expand after being read.

    Many short tasks keep all cores busy until the end of a stage and sort without spilling.
    """
    return default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action. Use only in blocks that do not repeat an action.

    By default, shuffle files stay on executor disks until garbage collection triggers cleanup.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return default_settings(spark, {config_key: "true"})


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    with job_settings(rows.sparkSession):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows, such as keys or time ranges, to broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Hint a broadcast join if `keys` is within the broadcast limit, otherwise a sort-merge join.

    `keys` should be narrow and already materialized or cached, as this triggers a count.
    """
    is_small = keys.count() <= get_broadcast_limit(keys.sparkSession)
    return keys.hint("broadcast" if is_small else "merge")


@contextmanager
def joined_by_group(
    rows: DataFrame, short: DataFrame, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the inner join of `rows` and `short`, for use in a window partitioned by the first key.

    `short` should be narrow and cached. Whether or not it can be broadcast, `rows` is shuffled
    only once across the join and the window.
    """
    if short.count() <= get_broadcast_limit(rows.sparkSession):
        yield rows.join(short.hint("broadcast"), list(keys))
        return
    copartition_settings = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    with default_settings(rows.sparkSession, copartition_settings):
        short = short.repartition(keys[0]).hint("shuffle_hash")
        yield rows.repartition(keys[0]).join(short, list(keys))


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps as concurrent Spark jobs to reduce executor idle time."""
    with job_settings(spark), ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

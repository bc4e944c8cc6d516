"""Range partitioning and prefix sums over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesflow.llm.columns import unique_column_name
from seriesflow.sources.tables import materialize


def range_partition(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition into ascending ranges of `keys`, splitting skewed keys across partitions.

    Ties are broken by the input partition id. Unlike a row number, it is stable when a retried
    task reads its rows in a different order.
    """
    return df.repartitionByRange(*keys, F.spark_partition_id())


def with_exclusive_prefix_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry of `values`, summing it over the preceding rows of the group.

    Equivalent to one window per group, without moving a whole group into one task. Rows are
    range-partitioned and summed locally. Only a partition's first group can continue from an
    earlier partition, so the broadcast carry-over sums have at most one row per partition.

    `df` is read twice, first to sample the range bounds. Ties in `order_by` have no defined order.
    """
    partition_col = unique_column_name(df, "block")
    carry_col = unique_column_name(df, "carry")
    partitioned = range_partition(df, *within, *order_by).withColumn(
        partition_col, F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")

    partition_sums = partitioned.groupBy(partition_col, *within).agg(
        F.struct(*[F.sum(value).alias(name) for name, value in values.items()]).alias(
            carry_col
        )
    )
    # Even without grouping keys, this window has at most one row per range partition.
    carry_window = _preceding_rows(Window.partitionBy(*within).orderBy(partition_col))
    carry_sums = partition_sums.select(
        F.col(partition_col).alias("block"),
        F.struct(partition_col, *within).alias("group"),
        F.count("*").over(carry_window).alias("earlier_blocks"),
        F.struct(
            *[
                F.sum(F.col(carry_col)[name]).over(carry_window).alias(name)
                for name in values
            ]
        ).alias("sums"),
    ).filter("earlier_blocks > 0")

    joined = partitioned.join(
        F.broadcast(carry_sums.select(F.struct("group", "sums").alias(carry_col))),
        F.struct(partition_col, *within) == F.col(carry_col)["group"],
        "left",
    )
    local_window = _preceding_rows(
        Window.partitionBy(partition_col, *within).orderBy(*order_by)
    )
    prefix_sums = {
        name: F.coalesce(F.sum(value).over(local_window), F.lit(0))
        + F.coalesce(F.col(carry_col)["sums"][name], F.lit(0))
        for name, value in values.items()
    }
    return joined.withColumns(prefix_sums).drop(partition_col, carry_col)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)

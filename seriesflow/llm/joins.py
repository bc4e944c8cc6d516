"""Skew-tolerant joins between rows and their per-group aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.columns import unique_column_name


def join_groups(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of `aggregates` to `df` using a null-safe join on `keys`.

    Adaptive query execution splits a skewed key across tasks only if both sides are shuffled for
    the join itself. A plain join would reuse the aggregate's partitioning and prevent that. Joining
    on a struct of the keys costs an extra shuffle of the small side but keeps skew handling enabled.
    """
    join_key_name = unique_column_name(df, "group_keys")
    value_columns = [name for name in aggregates.columns if name not in keys]
    keyed_aggregates = aggregates.select(
        F.struct(*keys).alias(join_key_name), *value_columns
    )
    return df.join(keyed_aggregates, F.struct(*keys) == F.col(join_key_name), how).drop(
        join_key_name
    )

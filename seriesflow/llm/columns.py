"""Shared column expressions for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SORT_PREFIX_CHARS = 32


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def text_sort_keys(text: Column) -> list[Column]:
    """Return compact sort keys for text of any length: its prefix, then its hash."""
    return [F.left(text, F.lit(_SORT_PREFIX_CHARS)), F.xxhash64(text)]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten `struct` into top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    nested_df = df.withColumn(temp_col, struct)
    names = nested_df.schema[temp_col].dataType.names
    return nested_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def unit_hash(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark re-evaluates it per element in array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with `combine`, using stride doubling in O(n log n)."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        strides = F.transform(
            F.sequence(F.lit(0), max_exponent), lambda k: F.pow(2, k).cast("int")
        )
        return F.aggregate(strides, array, apply_stride)

    return let(values, scan)

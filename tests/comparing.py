"""Helpers for comparing Spark results with expected tables, ignoring row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

FEEDS = ("measurements", "raw_files", "ingest_runs", "api_pages", "polls")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the feeds in `data_dir`."""
    with duckdb.connect() as connection:
        for feed in FEEDS:
            connection.execute(
                f"CREATE VIEW {feed} AS SELECT * FROM '{data_dir}/{feed}.parquet'"
            )
        return pa.table(connection.sql(sql))


def as_arrow(data: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    """Convert `data` to an Arrow table with timezone-naive UTC timestamps."""
    if isinstance(data, DataFrame):
        data = data.toArrow()
    elif isinstance(data, pd.DataFrame):
        data = pa.Table.from_pandas(data, preserve_index=False)
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in data.columns
    ]
    return pa.table(columns, names=data.column_names)


def as_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return as_arrow(data).to_pandas()


def as_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    table = as_arrow(df.select(*columns) if columns else df)
    return [tuple(row.values()) for row in _sort_table(table).to_pylist()]


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats within `tolerance`."""
    actual = _sort_table(as_arrow(actual))
    expected = _sort_table(as_arrow(expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left = actual[name]
        right = expected[name].cast(actual[name].type)
        assert left.is_null().equals(right.is_null()), f"nulls of {name} differ"
        if pa.types.is_list(left.type):
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert left.equals(right), f"values of {name} differ"

"""Compare each query with its SQL definition, run in DuckDB on the same input feeds."""

import inspect

import pytest

from seriesflow.plans.catalog import all_queries
from tests import builders, odd_rows
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()
SQL_DEFINITIONS = {
    name: definition
    for name, query in QUERIES.items()
    if (definition := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
SKEW_AWARE_QUERIES = (
    "cursor_missed_readings",
    "lag_features_readings",
    "moving_average_24h",
    "revised_readings",
    "select_requested_readings",
)


def assert_matches_definition(spark, name, input_dir):
    assert_same_rows(
        QUERIES[name](spark, input_dir), run_sql(SQL_DEFINITIONS[name], input_dir)
    )


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, data_dir, name):
    assert_matches_definition(spark, name, data_dir)


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_splitting_skewed_groups_preserves_results(spark, tmp_path, name):
    assert_matches_definition(
        spark, name, builders.write_feeds(tmp_path, **odd_rows.FEEDS)
    )

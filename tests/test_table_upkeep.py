"""Test compaction of append tables and removal of source file data from maintained tables."""

import shutil

import pytest

from seriesflow.errors import TableStateError
from seriesflow.jobs import compaction, withdrawal
from seriesflow.jobs.maintained_tables import FeatureTables
from seriesflow.plans import increments
from seriesflow.sources.tables import create_local_df
from seriesflow.streaming import raw_files, readings
from tests import brute_force, builders, odd_rows
from tests.builders import at, clean, measurement_series
from tests.comparing import as_pandas, as_tuples, assert_same_rows
from tests.stopping import SimulatedCrash, crash_after_write


@pytest.fixture
def appended(spark, tmp_path):
    """Return a table with three files of the same 12 readings on day 1 and one file on day 2."""
    table = readings.first_deliveries_table(spark, str(tmp_path))
    for load_id, hours in enumerate([[*range(12), 30], range(12), range(12)]):
        table.append(clean(spark, measurement_series("a", hours)), str(load_id))
    return table


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, appended, tmp_path
):
    rows = as_tuples(appended.read())
    unaffected_files = list(tmp_path.glob("date=2024-03-09/*"))
    assert compaction.run(spark, appended.path, file_rows=20) == [at(0).date()]
    assert compaction.count_files_per_date(spark, appended.path)[at(0).date()] in (1, 2)
    assert compaction.run(spark, appended.path, file_rows=20) == []
    assert as_tuples(appended.read()) == rows
    assert list(tmp_path.glob("date=2024-03-09/*")) == unaffected_files
    assert not list((tmp_path / "_journal").rglob("*.parquet"))


def test_append_recovers_missing_partition_after_interrupted_compaction(
    spark, appended, tmp_path
):
    rows = as_tuples(appended.read())
    with pytest.raises(SimulatedCrash), crash_after_write(appended.path):
        compaction.run(spark, appended.path)
    shutil.rmtree(tmp_path / "date=2024-03-08")
    for load_id in ("2", "3"):
        appended.append(clean(spark, measurement_series("b", [1])), load_id)
    *existing_rows, new_row = as_tuples(appended.read())
    assert existing_rows == rows and (new_row[0], new_row[-1]) == ("b", "3")


def test_daily_appends_are_compacted_to_one_file_per_partition(spark, tmp_path):
    input_dir = builders.write_feeds(tmp_path, **odd_rows.FEEDS)
    result = as_pandas(increments.compact_clean_table(spark, input_dir))
    valid = brute_force.valid_measurements(input_dir)
    columns = ["sensor_id", "datetime", "pm25", "received_at"]
    assert_same_rows(result[columns], valid[columns], tolerance=0)
    arrival_days = result.received_at.dt.date.groupby(result.date).transform("nunique")
    assert (result.files_before >= arrival_days).all() and result.files_before.max() > 1
    assert set(result.files_after) == {1}


@pytest.mark.parametrize("stopped_at", ["pm25_hourly", "features"])
def test_resumed_withdrawal_matches_rebuild_without_file(spark, tmp_path, stopped_at):
    output_dir = str(tmp_path)
    retained_rows = measurement_series("a", [*range(3, 40), *range(2400, 2440)])
    withdrawn_rows = measurement_series("a", [0, 1, 2, 39, 1200]) + measurement_series(
        "only here", range(30)
    )
    source_dfs = [
        clean(spark, rows).selectExpr("*", f"'{index}' AS file_path")
        for index, rows in enumerate([retained_rows, withdrawn_rows])
    ]
    tables = FeatureTables(spark, output_dir)
    clean_table = raw_files.clean_table(spark, output_dir)
    clean_table.append(source_dfs[0].union(source_dfs[1]), "first")
    tables.rebuild(clean_table.read())

    files_df = create_local_df(spark, [("1",)], "file_path string")
    with pytest.raises(SimulatedCrash), crash_after_write(stopped_at):
        withdrawal.run(files_df, output_dir)
    assert [withdrawal.run(files_df, output_dir) for _ in range(2)] == [
        len(withdrawn_rows),
        0,
    ]
    assert (
        clean_table.read().count()
        == tables.hourly.table.read().count()
        == len(retained_rows)
    )
    features_df = tables.features.read().drop("load_id", "date")
    assert_same_rows(
        features_df, brute_force.features(brute_force.valid_measurements(retained_rows))
    )


def test_withdrawal_rejects_tables_without_file_lineage(spark, tmp_path):
    with pytest.raises(TableStateError):
        withdrawal.run(create_local_df(spark, [], "file_path string"), str(tmp_path))

from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from seriesflow.errors import TableStateError
from seriesflow.session import default_settings
from seriesflow.sources.incremental import (
    SENSOR_BUCKETS_SETTING,
    AppendTable,
    MergeTable,
)
from seriesflow.sources.storage import Folder
from seriesflow.sources.tables import create_local_df, write_table
from tests.comparing import as_tuples
from tests.stopping import SimulatedCrash, crash_after_write, crash_at_rename

SCHEMA = "key string, n bigint, date date"
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
EXPECTED_MERGED_ROWS = [
    ("a", 1, MONDAY),
    ("a", 12, TUESDAY),
    ("b", 3, TUESDAY),
    ("c", 5, WEDNESDAY),
]


@pytest.fixture
def table(spark, tmp_path):
    merge_table = MergeTable(spark, str(tmp_path), SCHEMA, order_by=["key"])
    rows = [("a", 1, MONDAY), ("a", 2, TUESDAY), ("b", 3, TUESDAY)]
    merge_table.overwrite(create_local_df(spark, rows, SCHEMA))
    return merge_table


def merge_increment(table, load_id="load/1"):
    increment_df = create_local_df(
        table.spark, [("a", 10, TUESDAY), ("c", 5, WEDNESDAY)], SCHEMA
    )

    def sum_counts(existing_df):
        return (
            existing_df.unionByName(increment_df)
            .groupBy("key", "date")
            .agg(F.sum("n").alias("n"))
        )

    table.merge(load_id, table.partitions_of(increment_df), sum_counts)


def test_merge_is_idempotent_and_skips_unaffected_partitions(spark, table, tmp_path):
    unaffected_files = list((tmp_path / f"date={MONDAY}").iterdir())
    merge_increment(table)
    merge_increment(table)
    assert as_tuples(spark.read.parquet(str(tmp_path))) == EXPECTED_MERGED_ROWS
    assert list((tmp_path / f"date={MONDAY}").iterdir()) == unaffected_files
    assert not list((tmp_path / "_journal").rglob("*.parquet"))


@pytest.mark.parametrize("renames", [0, 1, 2, "all"])
def test_retry_completes_merge_after_crash_at_any_step(table, renames):
    crash = (
        crash_after_write(table.path) if renames == "all" else crash_at_rename(renames)
    )
    with pytest.raises(SimulatedCrash), crash:
        merge_increment(table)
    assert {key for key, _, day in as_tuples(table.read()) if day == TUESDAY} == {
        "a",
        "b",
    }
    merge_increment(table)
    assert as_tuples(table.read()) == EXPECTED_MERGED_ROWS


def test_replace_recovers_pending_merge_first(table):
    with pytest.raises(SimulatedCrash), crash_at_rename(2):
        merge_increment(table)
    table.replace([MONDAY], table.read([]))
    assert as_tuples(table.read()) == EXPECTED_MERGED_ROWS[1:]


def test_retry_commits_staged_rows_and_ignores_new_input(table):
    with pytest.raises(SimulatedCrash), crash_at_rename(1):
        merge_increment(table)
    retry_df = create_local_df(table.spark, [("z", 9, MONDAY)], SCHEMA)
    table.upsert(retry_df, ["key"], "load/1", [MONDAY])
    assert as_tuples(table.read()) == EXPECTED_MERGED_ROWS


def test_merge_writes_parquet_once(table):
    parquet = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=parquet
    ) as write_spy:
        merge_increment(table)
    assert write_spy.call_count == 1


def test_merge_succeeds_when_rename_does_not_overwrite(table):
    table.journal._table._local_files = None
    merge_increment(table)
    assert as_tuples(table.read()) == EXPECTED_MERGED_ROWS


def test_bucketed_merge_rewrites_only_affected_buckets(spark, tmp_path):
    schema = "sensor_id string, n bigint, date date"

    def open_table():
        return MergeTable(spark, str(tmp_path), schema, order_by=["sensor_id"])

    def snapshot_files():
        return {(path, path.read_bytes()) for path in tmp_path.rglob("*.parquet")}

    rows = [(f"{sensor:02d}", 1, MONDAY) for sensor in range(20)] + [("00", 1, TUESDAY)]
    with default_settings(spark, {SENSOR_BUCKETS_SETTING: "4"}):
        open_table().overwrite(create_local_df(spark, rows, schema))
    before = snapshot_files()
    changes = [("07", 2, MONDAY), *[(s, 2, TUESDAY) for s, _, _ in rows[1:20]]]
    increment_df = create_local_df(spark, changes, schema)
    open_table().upsert(increment_df, ["sensor_id", "date"], "1", [MONDAY, TUESDAY])

    assert len(before) == 5 and len(before & snapshot_files()) == 3
    assert as_tuples(open_table().read()) == sorted(
        {*rows, *changes} - {("07", 1, MONDAY)}
    )
    open_table().replace([MONDAY, TUESDAY], create_local_df(spark, rows[:1], schema))
    assert as_tuples(open_table().read()) == rows[:1]


def test_crash_during_metadata_write_preserves_previous_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("note.json", {"version": 1})
    with pytest.raises(SimulatedCrash), crash_at_rename(0):
        folder.write_note("note.json", {"version": 2})
    assert folder.read_note("note.json") == {"version": 1}


def test_replace_clears_partitions_without_new_rows(spark, table):
    table.replace(
        [TUESDAY, WEDNESDAY], create_local_df(spark, [("z", 9, WEDNESDAY)], SCHEMA)
    )
    assert as_tuples(table.read()) == [("a", 1, MONDAY), ("z", 9, WEDNESDAY)]


def test_merge_rejects_table_written_by_batch_job(spark, table):
    write_table(create_local_df(spark, EXPECTED_MERGED_ROWS, SCHEMA), table.path)
    with pytest.raises(TableStateError):
        merge_increment(table)
    assert as_tuples(table.read()) == EXPECTED_MERGED_ROWS


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    log_table = AppendTable(
        spark, str(tmp_path), f"{SCHEMA}, load_id string", order_by=["key"]
    )
    df = create_local_df(spark, EXPECTED_MERGED_ROWS[:1], SCHEMA)
    for load_id in ("01", "02", "02"):
        log_table.append(df, load_id)
    assert as_tuples(log_table.read(), "load_id") == [("01",), ("02",)]
    assert as_tuples(log_table.read_others("02", [MONDAY, TUESDAY]), "load_id") == [
        ("01",)
    ]

from unittest import mock

import pytest

from seriesflow.errors import InvalidSettingError
from seriesflow.session import (
    BROADCAST_ROWS_SETTING,
    broadcast_if_small,
    default_settings,
    run_in_parallel,
)
from seriesflow.sources.storage import new_work_path
from seriesflow.sources.tables import write_table
from tests.costs import list_shuffle_files, count_remaining_shuffles


def test_default_settings_respect_user_config_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {user_key: "3", unset_key: "7"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None


def test_run_in_parallel_raises_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


@pytest.mark.parametrize(
    ("rows", "join"), [(3, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_threshold(spark, capsys, rows, join):
    with default_settings(spark, {BROADCAST_ROWS_SETTING: "3"}):
        spark.range(9).join(broadcast_if_small(spark.range(rows)), "id").explain()
    assert join in capsys.readouterr().out


def test_work_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_path(spark, "label")
    second = new_work_path(spark, "label")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_work_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(InvalidSettingError, match="spark.checkpoint.dir"):
        new_work_path(mock_spark, "label")


def test_write_table_cleans_up_shuffle_files(spark, tmp_path):
    files_before = list_shuffle_files()
    counts_df = spark.range(1_000).selectExpr("id % 50 AS key").groupBy("key").count()
    stored_df = write_table(counts_df.repartition(3, "count"), str(tmp_path))
    assert count_remaining_shuffles(files_before) == 0
    assert sorted(stored_df.collect()) == [(key, 20) for key in range(50)]

from unittest import mock

import pytest

from seriesflow.operators import sensor_faults
from tests.builders import at, clean, measurement
from tests.comparing import as_tuples


def test_partition_count_scales_with_input_size(spark, capsys):
    readings_df = spark.range(100_000).selectExpr(
        "'a' AS sensor_id",
        "timestamp_seconds(id * 600) AS datetime",
        "double(id) AS pm25",
    )
    with mock.patch.object(sensor_faults, "_TASK_READINGS", 100):
        sensor_faults.find_stuck_runs(readings_df).explain()
    assert ", 1000), REPARTITION_BY_NUM" in capsys.readouterr().out


@pytest.mark.parametrize("length", [1, 2, 6])
def test_detects_stuck_runs_at_any_offset_in_week(spark, length):
    hours = range(360)
    rows = [
        measurement(str(offset), at(hour + offset), 1.0 + hour // length)
        for offset in range(length)
        for hour in hours
    ]
    stuck_runs_df = sensor_faults.find_stuck_runs(clean(spark, rows), min_hours=length)
    assert sorted(as_tuples(stuck_runs_df, "sensor_id", "stuck_from", "hours")) == [
        (str(offset), at(hour + offset), length)
        for offset in range(length)
        for hour in hours[::length]
    ]

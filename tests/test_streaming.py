"""Test streaming jobs with late data, restarts and mid-batch failures."""

import json
import math
import os
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from seriesflow.jobs.maintained_tables import HourlyTable
from seriesflow.operators import lags, rollups
from seriesflow.plans import streams
from seriesflow.sources.incremental import PartitionedTable
from seriesflow.sources.tables import read_table_stream
from seriesflow.streaming import polling, raw_files, readings, replay, retraining
from tests import brute_force, builders
from tests.builders import (
    at,
    envelope,
    measurement,
    poll,
    reply,
    measurement_series,
    write_file,
)
from tests.comparing import as_pandas, as_tuples, assert_same_rows
from tests.stopping import crash_after_write


class StreamHarness:
    """Run a streaming job with its own source, output and checkpoint directories."""

    def __init__(self, spark, base_dir, feed):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.feed = feed
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")

    def stream(self):
        return read_table_stream(
            self.spark, str(self.folder), builders.FEED_SCHEMAS[self.feed]
        )

    def run(self, job, rows=None):
        if rows is not None:
            builders.deliver_file(self.folder, self.feed, rows)
        query = job(self.stream(), self.output, self.checkpoint)
        query.awaitTermination()
        return query

    def run_until_stopped(self, job, rows, table="output"):
        with pytest.raises(
            StreamingQueryException, match="stopped after"
        ), crash_after_write(table):
            self.run(job, rows)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "measurements")


def test_hourly_upsert_is_idempotent_on_batch_replay(spark, inbox):
    first = measurement_series("a", [900])
    late = measurement_series("a", [1, 900.5])
    last = measurement_series("a", [1.5])
    inbox.run(readings.upsert_hours, first)
    inbox.run_until_stopped(readings.upsert_hours, late)
    inbox.run(readings.upsert_hours, last)
    expected = rollups.hourly(builders.clean(spark, first + late + last))
    assert_same_rows(
        HourlyTable(spark, inbox.output).table.read()[expected.columns], expected
    )


def test_stream_with_trigger_interval_keeps_running(spark, inbox):
    query = readings.update_daily_trend(
        inbox.stream(), inbox.output, inbox.checkpoint, 1
    )
    try:
        for count in (1, 2):
            builders.deliver_file(
                inbox.folder, "measurements", measurement_series("a", [count])
            )
            query.processAllAvailable()
            assert as_tuples(spark.read.parquet(inbox.output), "n") == [(count,)]
    finally:
        query.stop()


def test_deduplication_keeps_first_valid_delivery_regardless_of_lateness(spark, inbox):
    job = readings.append_first_deliveries
    inbox.run(job, [measurement("a", at(1), 1.0), measurement("a", at(2), -999.0)])
    late_rows = [measurement("a", at(hour), 9.0, at(days=365)) for hour in (1, 2)]
    inbox.run_until_stopped(job, late_rows)
    inbox.run(job, late_rows)
    stored_df = readings.first_deliveries_table(spark, inbox.output).read()
    assert as_tuples(stored_df, "datetime", "pm25") == [(at(1), 1.0), (at(2), 9.0)]


def test_hourly_window_is_finalized_by_24_hour_watermark(spark, inbox):
    def run_batch(*rows):
        query = inbox.run(readings.append_closed_hours, rows)
        stored_df = spark.read.schema(readings.CLOSED_HOURS_SCHEMA).parquet(
            inbox.output
        )
        return as_tuples(stored_df), query.lastProgress.stateOperators[0].numRowsTotal

    before_cutoff = measurement("b", at(25, seconds=-1), 1.0)
    invalid = measurement("b", at(99), 0.0)
    assert run_batch(measurement("a", at(0.5), 2.0), before_cutoff, invalid) == ([], 2)
    first_hour = [("a", at(0), 3.0, 2)]
    at_cutoff = measurement("b", at(25), 1.0)
    assert run_batch(measurement("a", at(0), 4.0), at_cutoff) == (first_hour, 2)
    assert run_batch(measurement("a", at(0), 50.0)) == (first_hour, 2)


def test_finalized_windows_include_all_on_time_readings(spark, data_dir):
    valid = brute_force.valid_measurements(data_dir)
    max_event_time = valid.groupby("received_at").datetime.max().cummax()
    valid = valid.assign(hour=valid.datetime.dt.floor("h"))
    closes_at = valid.hour + (at(25) - at(0))
    valid = valid.assign(timely=valid.received_at.map(max_event_time) < closes_at)
    finalized = valid[closes_at <= max_event_time.max()]
    hourly_stats = finalized.groupby(["sensor_id", "hour"]).agg(
        total=("pm25", "size"), timely=("timely", "sum"), mean=("pm25", "mean")
    )
    result = as_pandas(streams.stream_hourly_closed(spark, data_dir))
    result = result.rename(columns={"datetime": "hour"}).set_index(
        ["sensor_id", "hour"]
    )

    assert result.index.is_unique and result.index.isin(hourly_stats.index).all()
    joined = hourly_stats.join(result).fillna({"n": 0})
    assert joined.n.between(joined.timely, joined.total).all()
    complete = joined[joined.n == joined.total]
    assert list(complete.pm25) == pytest.approx(list(complete["mean"]))


def test_inactive_sensor_is_flagged_without_new_readings(spark, inbox):
    def run_batch(*rows):
        inbox.run(readings.update_sensor_status, rows)
        status_df = spark.read.parquet(inbox.output)
        return as_tuples(status_df, "sensor_id", "last_datetime", "is_silent")

    assert run_batch(*measurement_series("a", [5]), *measurement_series("b", [29]))[
        0
    ] == ("a", at(5), False)
    assert run_batch(*measurement_series("b", [30]))[0] == ("a", at(5), True)
    assert run_batch(*measurement_series("a", [2]))[0] == ("a", at(5), True)


def test_split_by_arrival_preserves_rows_and_keeps_ties_in_one_batch(spark):
    arrival_hours = [0, 1, 2, 2, 2, 2, 3, 4, 5]
    rows = [measurement("a", at(0), 1.0, at(hour)) for hour in arrival_hours]
    df = builders.create_feed_df(spark, "measurements", rows)
    batches = [
        as_tuples(batch_df, "received_at")
        for batch_df in replay.split_by_arrival(df, "received_at")
    ]
    assert len(batches) > 1
    assert [row for batch in batches for row in batch] == [
        (at(hour),) for hour in arrival_hours
    ]
    assert sum((at(2),) in batch for batch in batches) == 1


POLLS = [
    poll(1, 7, at(30), reply(builders.readings("7", [1, 2]))),
    poll(2, 7, at(31), reply([]), reply(builders.readings("7", [0]))),
    poll(3, 7, at(32), reply(None, 500)),
    poll(4, 8, at(33), reply(None)),
]


def read_landed_files(raw_dir):
    files = (path for path in raw_dir.rglob("*") if path.is_file())
    return {
        str(path.relative_to(raw_dir)): json.loads(path.read_text()) for path in files
    }


@pytest.mark.parametrize("stopped_at", ["poll_log", "poll_cursors"])
def test_responses_land_exactly_once_regardless_of_poll_order(
    spark, tmp_path, stopped_at
):
    raw_dir = tmp_path / "raw"
    harness = StreamHarness(spark, tmp_path, "polls")

    def start_query(stream_df, output_dir, checkpoint_dir):
        return polling.land_polls(stream_df, str(raw_dir), output_dir, checkpoint_dir)

    same_second_poll = poll(0, 7, at(30, microseconds=1), reply([None]))
    harness.run(start_query, [POLLS[1], POLLS[0], POLLS[1]])
    harness.run_until_stopped(start_query, [*POLLS, same_second_poll], stopped_at)
    harness.run(start_query)

    def get_payload(response):
        return {"meta": response["meta"], "results": response["results"]}

    date_dir = "hourly/2024-03-09"
    filename = "pm25_sensor_7_hourly_20240308_060000.json"
    assert read_landed_files(raw_dir) == {
        f"{date_dir}/{filename}": get_payload(POLLS[0]["hourly_reply"]),
        f"{date_dir}/poll-0/{filename}": get_payload(same_second_poll["hourly_reply"]),
        f"{date_dir}/pm25_sensor_7_daily_20240308_070000.json": get_payload(
            POLLS[1]["daily_reply"]
        ),
    }
    outcomes = as_tuples(
        polling.poll_log(spark, harness.output).read(), "poll_id", "outcome"
    )
    assert outcomes == list(enumerate(["saved", "saved", "saved", "error", "empty"]))
    cursors_df = polling.cursor_table(spark, harness.output).read()
    assert as_tuples(cursors_df, "sensor_id", "next_from") == [
        (7, at(seconds=1)),
        (8, at(9)),
    ]


def test_polling_saves_empty_responses_with_fallback_disabled(spark, tmp_path):
    raw_dir = tmp_path / "raw"

    def start_query(stream_df, *dirs):
        return polling.land_polls(
            stream_df, str(raw_dir), *dirs, fallback=False, save_empty=True
        )

    StreamHarness(spark, tmp_path, "polls").run(start_query, POLLS)
    result_counts = {
        os.path.basename(path): len(payload["results"])
        for path, payload in read_landed_files(raw_dir).items()
    }
    assert result_counts == {
        "pm25_sensor_7_hourly_20240308_060000.json": 2,
        "pm25_sensor_7_hourly_20240308_070000.json": 0,
        "pm25_sensor_8_hourly_20240308_090000.json": 0,
    }


def write_hourly_file(raw_dir, relative_path, hours):
    write_file(raw_dir / relative_path, envelope("a", builders.readings("a", hours)))


def test_old_and_malformed_files_are_processed_exactly_once(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "output")

    def run_ingestion():
        raw_files.append_clean_readings(
            spark, str(raw_dir), output_dir
        ).awaitTermination()
        return as_tuples(
            raw_files.clean_table(spark, output_dir).read(), "file_path", "datetime"
        )

    write_file(raw_dir / "sensor_empty.json", "")
    write_file(raw_dir / "sensor_cut.json", '{"results": [')
    assert run_ingestion() == []
    write_hourly_file(raw_dir, "hourly/pm25_sensor_a_1.json", [1, 1])
    os.utime(raw_dir / "hourly/pm25_sensor_a_1.json", (1e9, 1e9))
    with pytest.raises(StreamingQueryException), crash_after_write("pm25_clean"):
        run_ingestion()
    assert run_ingestion() == [("hourly/pm25_sensor_a_1.json", at(1))] * 2
    assert as_tuples(
        raw_files.quarantine_table(spark, output_dir).read(), "file_path", "reason"
    ) == [
        ("sensor_cut.json", "malformed"),
        ("sensor_empty.json", "empty"),
    ]


def test_retraining_tolerates_infinite_values_and_rescores_only_changed_dates(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "output")
    write_hourly_file(raw_dir, "sensor_a_1.json", [*range(26), *range(960, 963)])
    for index, value in enumerate(["Infinity", "+INF", math.inf]):
        payload = envelope("a", [builders.reading(at(3), value)])
        write_file(raw_dir / f"sensor_a_odd{index}.json", payload)
    retraining.retrain_and_score(spark, str(raw_dir), output_dir).awaitTermination()

    write_hourly_file(raw_dir, "sensor_a_2.json", [963])
    read = PartitionedTable.read
    with mock.patch.object(
        PartitionedTable, "read", autospec=True, side_effect=read
    ) as read_spy:
        retraining.retrain_and_score(spark, str(raw_dir), output_dir).awaitTermination()

    partitions_read = {
        os.path.basename(call.args[0].path): call.args[1]
        for call in read_spy.call_args_list
    }
    assert (
        partitions_read["features"]
        == partitions_read["prediction_log"]
        == [str(at(963).date())]
    )
    scored = as_tuples(retraining.prediction_log(spark, output_dir).read(), "datetime")
    assert scored == [(at(hour),) for hour in (24, 25, 960, 961, 962, 963)]


def test_retraining_waits_for_enough_data_and_meets_r2_threshold(spark, tmp_path):
    hour_ranges = [range(25), range(25, 90), range(90, 110)]
    files = [
        builders.raw_file(
            f"sensor_a_{day}.json", envelope("a", builders.readings("a", hours)), day
        )
        for day, hours in enumerate(hour_ranges)
    ]
    input_dir = builders.write_feeds(tmp_path, raw_files=files)
    scored = as_pandas(streams.stream_retrain_and_score(spark, input_dir))
    assert scored.groupby("batch_no").size().to_dict() == {1: 66, 2: 20}
    holdout = scored[scored.side == "test"]
    assert (
        brute_force.compute_metrics(holdout.actual_pm25, holdout.predicted_pm25)["r2"]
        > 0.8
    )

"""Tests for discovering and reading new raw files on executors. All file contents are synthetic."""

import os
import threading

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import StreamingQueryException
from seriesflow.streaming import arrivals, raw_files
from tests.builders import at, readings, write_file
from tests.comparing import as_tuples
from tests.stopping import SimulatedCrash


def test_raw_files_bypass_spark_file_index(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "output")
    for i in range(300):
        write_file(raw_dir / f"part{i % 3}/sensor_{i}_hourly.json", "{")
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    files_discovered = metrics.METRIC_FILES_DISCOVERED()
    count_before = files_discovered.getCount()
    raw_files.keep_tables_current(spark, str(raw_dir), output_dir).awaitTermination()
    assert files_discovered.getCount() - count_before < 20
    assert raw_files.quarantine_table(spark, output_dir).read().count() == 300


def test_failed_load_is_retried_with_same_files_and_id(spark, tmp_path):
    raw_dir, loads = tmp_path / "raw", []

    def write_raw_file(sensor, mtime):
        write_file(raw_dir / f"sensor_{sensor}.json", sensor)
        os.utime(raw_dir / f"sensor_{sensor}.json", (mtime, mtime))

    def process_batch(files_df, load_id):
        loads.append((load_id, "".join(body for _, body in as_tuples(files_df))))
        if len(loads) == 2:
            raise SimulatedCrash

    def run_stream():
        checkpoint = str(tmp_path / "progress")
        arrivals.for_each_arrival(
            spark, str(raw_dir), process_batch, checkpoint, max_files=2
        ).awaitTermination()

    for mtime, sensor in enumerate("cba", 10):
        write_raw_file(sensor, mtime)
    with pytest.raises(StreamingQueryException):
        run_stream()
    write_raw_file("d", 1)
    run_stream()
    run_stream()
    load_ids, bodies = zip(*loads)
    assert bodies == ("bc", "a", "a", "d")
    assert load_ids[0] < load_ids[1] == load_ids[2] < load_ids[3]


def test_running_stream_discovers_new_files(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    batches = []
    batch_done = threading.Semaphore(0)

    def process_batch(files_df, _):
        batches.append(as_tuples(files_df, "file_path"))
        batch_done.release()

    raw_dir.mkdir()
    query = arrivals.for_each_arrival(
        spark, str(raw_dir), process_batch, str(tmp_path / "progress"), 1
    )
    try:
        for name in ("sensor_1.json", "later/sensor_2.json"):
            write_file(raw_dir / name, "")
            assert batch_done.acquire(timeout=120)
    finally:
        query.stop()
    assert batches == [[("sensor_1.json",)], [("later/sensor_2.json",)]]

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from seriesflow.operators.ordered_groups import SKEW_THRESHOLD_SETTING
from seriesflow.session import BROADCAST_ROWS_SETTING, default_settings, session_builder
from tests import builders, odd_rows

pytest.register_assert_rewrite("tests.comparing")

# Without its native library, Hadoop spawns a process for every local file it creates.
JVM_OPTIONS = "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST and a half-hour offset, to catch time zone bugs."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.local.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def data_dir(
    spark: SparkSession, samples: Path, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory with the smallest sample feeds plus handwritten edge-case rows."""
    feeds_dir = tmp_path_factory.mktemp("feeds")
    for feed, rows in odd_rows.FEEDS.items():
        edge_cases = builders.feed_table(feed, rows)
        sample = pq.read_table(samples / f"{feed}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), feeds_dir / f"{feed}.parquet"
        )
    return str(feeds_dir)


@pytest.fixture
def tiny_blocks(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so that groups of more than a few rows count as skewed."""
    with default_settings(spark, {SKEW_THRESHOLD_SETTING: "5"}):
        yield


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    thresholds = {
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, thresholds):
        yield

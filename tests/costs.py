"""Helpers for measuring the disk usage and row reads of Spark jobs."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import Accumulator, SparkFiles
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def new_work_files(spark: SparkSession) -> Iterator[dict[Path, int]]:
    """Yield a dict, populated on exit, with the sizes of new files in the checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    baseline_paths = set(checkpoint_dir.rglob("*"))
    sizes = {}
    yield sizes
    new_paths = set(checkpoint_dir.rglob("*")) - baseline_paths
    sizes.update({path: path.stat().st_size for path in new_paths if path.is_file()})


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def list_shuffle_files() -> set[Path]:
    """Return the shuffle data files in this session's scratch directory."""
    scratch_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    return set(scratch_dir.glob("blockmgr-*/*/shuffle_*.data"))


def count_remaining_shuffles(baseline: set[Path], expected: int = 0) -> int:
    """Count shuffles with files not in `baseline`, polling as Spark cleans up asynchronously."""
    deadline = time.monotonic() + 2
    while True:
        remaining = len(
            {path.name.split("_")[1] for path in list_shuffle_files() - baseline}
        )
        if remaining <= expected or time.monotonic() > deadline:
            return remaining
        time.sleep(0.05)

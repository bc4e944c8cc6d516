"""Delete readings that came from untrusted raw files from the maintained tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from seriesflow import schemas
from seriesflow.errors import TableStateError
from seriesflow.functions import utc
from seriesflow.jobs.layout import OutputLayout
from seriesflow.jobs.maintained_tables import FeatureTables
from seriesflow.operators.deliveries import READING_KEY
from seriesflow.session import broadcast_if_small
from seriesflow.sources.incremental import MergeTable
from seriesflow.sources.tables import materialize

LOAD_PREFIX = "withdrawal-"


def run(files: DataFrame, output: str) -> int:
    """Delete the readings of each `file_path` from the tables in `output` and return their count.

    Only the affected hours and their dependent feature rows are recomputed, from the clean table.
    The clean table is updated last to keep the job idempotent: a retry after an interruption finds
    the same readings and produces the same rows, and a rerun after success is a no-op.
    """
    spark = files.sparkSession
    clean = MergeTable(spark, OutputLayout(output).clean, schemas.TRACED_CLEAN)
    derived = FeatureTables(spark, output)
    for table in [clean, *derived.tables]:
        if not table.is_claimed():
            raise TableStateError(
                f"{table.path} was not built by `refresh` or `watch features`"
            )
        table.claim()

    paths = broadcast_if_small(files.select("file_path"))
    hour = utc.hour_start("datetime")
    withdrawn = (
        clean.read().join(paths, "file_path", "left_semi").withColumn("datetime", hour)
    )
    affected_hours = materialize(
        withdrawn.groupBy(*READING_KEY, "date").count(), "withdrawn-hours"
    )
    counts_by_date = dict(affected_hours.groupBy("date").sum("count").collect())

    def exclude_withdrawn(existing: DataFrame) -> DataFrame:
        return existing.join(paths, "file_path", "left_anti")

    load_id = f"{LOAD_PREFIX}{uuid.uuid4().hex}"
    affected_keys = affected_hours.drop("count")
    remaining = exclude_withdrawn(clean.read(counts_by_date)).withColumn(
        "datetime", hour
    )
    remaining = remaining.join(
        broadcast_if_small(affected_keys), list(READING_KEY), "left_semi"
    )
    derived.correct(affected_keys, remaining, load_id)
    clean.merge(load_id, counts_by_date, exclude_withdrawn)
    return sum(counts_by_date.values())

"""Refresh all outputs after new raw files arrive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from seriesflow.errors import TableStateError
from seriesflow.jobs import etl, features, predict, train
from seriesflow.jobs.layout import OutputLayout
from seriesflow.operators.cleaning import PARAMETER
from seriesflow.session import job_settings
from seriesflow.streaming import raw_files

log = logging.getLogger(__name__)


def run(
    spark: SparkSession, raw_dir: str, output: str, parameter: str = PARAMETER
) -> DataFrame:
    """Update the tables, retrain both models, and return the linear model's new predictions.

    The first refresh of an output directory is a full build. Later refreshes parse only new files
    and recompute only the affected hourly and feature rows. Tables written by the batch jobs don't
    track their source files, so they fall back to a full batch rebuild.
    """
    layout = OutputLayout(output)
    try:
        with job_settings(spark):
            query = raw_files.keep_tables_current(
                spark, raw_dir, output, parameter=parameter
            )
            query.awaitTermination()
    except TableStateError as error:
        log.warning("rebuilding from all files: %s", error)
        etl.run(spark, raw_dir, output, parameter)
        features.run(spark, layout.hourly, layout.features)
    train.run(spark, layout.features, layout.models, layout.metrics)
    return predict.run(spark, layout.features, layout.models, output)

"""Expose the output tables as SQL views for ad hoc queries."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

from seriesflow import schemas
from seriesflow.errors import MissingInputError
from seriesflow.jobs.layout import OutputLayout, predictions_path
from seriesflow.models.regressors import FOREST, LINEAR
from seriesflow.sources.storage import Folder
from seriesflow.sources.tables import read_table


def register_views(spark: SparkSession, output: str) -> list[str]:
    """Register a temp view per table in `output`, named after its directory; return the names."""
    layout = OutputLayout(output)
    table_schemas = {
        layout.clean: schemas.CLEAN,
        layout.quarantine: schemas.QUARANTINE,
        layout.hourly: schemas.HOURLY,
        layout.features: schemas.FEATURES,
        layout.metrics: schemas.METRICS,
        **{
            f"{layout.statistics}/{name}": schema
            for name, schema in schemas.STATISTICS.items()
        },
        **{
            predictions_path(output, model): schemas.PREDICTIONS
            for model in (LINEAR, FOREST)
        },
    }
    view_paths = {
        posixpath.basename(path): path
        for path in table_schemas
        if Folder(spark, path).exists()
    }
    if not view_paths:
        raise MissingInputError(f"there are no tables below {output}")
    for name, path in view_paths.items():
        read_table(spark, path, table_schemas[path]).createOrReplaceTempView(name)
    return list(view_paths)

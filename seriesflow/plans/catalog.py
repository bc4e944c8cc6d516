"""Registry of the predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seriesflow.plans import (
    batch_jobs,
    data_quality,
    feature_queries,
    feed_queries,
    increments,
    landing_folder,
    model_queries,
    statistics,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    batch_jobs,
    landing_folder,
    feed_queries,
    data_quality,
    increments,
    statistics,
    feature_queries,
    model_queries,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

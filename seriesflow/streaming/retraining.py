"""The unattended loop: new files, new features, new models, and predictions for the new hours."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesflow import schemas
from seriesflow.errors import EmptySplitError
from seriesflow.jobs import predict, train
from seriesflow.jobs.layout import OutputLayout, model_path
from seriesflow.jobs.maintained_tables import FeatureTables
from seriesflow.models import regressors
from seriesflow.operators.cleaning import PARAMETER
from seriesflow.operators.deliveries import READING_KEY
from seriesflow.sources.incremental import AppendTable, MergeTable
from seriesflow.sources.storage import Folder
from seriesflow.streaming import raw_files

log = logging.getLogger(__name__)

CURRENT_MODEL_FILE = "current_model.json"
FORECAST_COLUMN = "forecast_pm25"
# The dates whose features have changed since the last model was trained.
_UNSCORED_DATES_FILE = "_unscored_dates.json"


def prediction_log(spark: SparkSession, output: str) -> AppendTable:
    """One prediction per sensor and hour, never revised.

    `load_id` is the version of the `model` that made it, and `side` says whether that model was
    trained on the hour or only tested on it. `forecast_pm25` comes from the model that was in use
    when the hour arrived, and so measures forecasts on either side. It is null until there is one.
    """
    schema = f"{schemas.PREDICTIONS}, {FORECAST_COLUMN} double, model string, side string, load_id string"
    return AppendTable(spark, f"{output}/prediction_log", schema)


def retrain_and_score(
    spark: SparkSession,
    raw: str,
    output: str,
    every_seconds: int | None = None,
    max_files: int | None = None,
    parameter: str = PARAMETER,
) -> StreamingQuery:
    """After each arrival that changes the features, retrain and score the hours not yet scored.

    Each version is saved in `<output>/versions/<load_id>`. `current_model.json` is switched to
    its better model only when the version is complete, so the one in use is never half written.
    """
    return raw_files.keep_tables_current(
        spark,
        raw,
        output,
        every_seconds,
        max_files,
        parameter,
        partial(_retrain, output),
    )


def _retrain(
    output: str, spark: SparkSession, load_id: str, changed: list[date]
) -> None:
    folder = Folder(spark, output)
    dates = sorted(
        {*(folder.read_note(_UNSCORED_DATES_FILE) or []), *map(str, changed)}
    )
    folder.write_note(_UNSCORED_DATES_FILE, dates)

    features = FeatureTables(spark, output).features
    version = _version_layout(output, load_id)
    try:
        report = train.run(spark, features.path, version.models, version.metrics)
    except EmptySplitError as error:
        log.warning("waiting for more data: %s", error)
        return
    best = train.best_model(spark, version.metrics)
    previous = _promote_model(folder, load_id, best)

    table = prediction_log(spark, output)
    forecast = _with_forecast(
        _get_unscored_features(features, table, load_id, dates), output, previous
    )
    scored = predict.predictions(report.models[best], forecast, FORECAST_COLUMN)
    table.append(
        scored.withColumns({"model": F.lit(best), "side": report.split.side()}), load_id
    )
    folder.write_note(_UNSCORED_DATES_FILE, [])


def _get_unscored_features(
    features: MergeTable, table: AppendTable, load_id: str, dates: list[str]
) -> DataFrame:
    """The feature rows of `dates` that no other load has logged. New dates need no join."""
    logged = table.read_others(load_id, dates)
    rows = features.read(dates)
    is_begun = table.is_stored(list(map(date.fromisoformat, dates)))
    late = rows.filter(is_begun).join(logged, list(READING_KEY), "left_anti")
    return rows.filter(~is_begun).unionByName(late)


def _version_layout(output: str, load_id: str) -> OutputLayout:
    return OutputLayout(f"{output}/versions/{load_id}")


def _promote_model(folder: Folder, load_id: str, model: str) -> dict | None:
    """Put a version into use and return the one before it, the same if the batch is repeated."""
    previous = folder.read_note(CURRENT_MODEL_FILE)
    if previous:
        before_that = previous.pop("previous", None)
        previous = before_that if previous["version"] == load_id else previous
    current = {"version": load_id, "model": model, "previous": previous}
    folder.write_note(CURRENT_MODEL_FILE, current)
    return previous


def _with_forecast(
    features: DataFrame, output: str, previous: dict | None
) -> DataFrame:
    if previous is None:
        return features.withColumn(FORECAST_COLUMN, F.lit(None).cast("double"))
    path = model_path(
        _version_layout(output, previous["version"]).models, previous["model"]
    )
    model = regressors.load(features.sparkSession, path)
    scorable = regressors.filter_finite_rows(
        features, regressors.get_input_columns(model)
    )
    return regressors.score(model, scorable, FORECAST_COLUMN)

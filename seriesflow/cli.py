"""Run a PM2.5 pipeline job. The master and all other Spark settings come from the Spark config."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seriesflow import schemas
from seriesflow.errors import InvalidSettingError, SeriesflowError
from seriesflow.jobs import (
    chain,
    compaction,
    daily_model,
    eda,
    etl,
    exports,
    features,
    ingest,
    predict,
    refresh,
    train,
    views,
    withdrawal,
)
from seriesflow.jobs.maintained_tables import (
    FeatureTables,
    HourlyTable,
    LatestReadings,
    open_hourly_table,
)
from seriesflow.models.regressors import FOREST, LINEAR
from seriesflow.operators import cleaning, polls, rollups, run_requests
from seriesflow.operators.deliveries import AVAILABILITY_LAG_HOURS
from seriesflow.plans.catalog import all_queries
from seriesflow.session import job_settings, session_builder
from seriesflow.sources.storage import Folder
from seriesflow.sources.tables import (
    create_local_df,
    read_table,
    read_table_stream,
    write_table,
)
from seriesflow.streaming import polling, raw_files, readings, retraining, serving
from seriesflow.streaming.runner import POLL_SECONDS

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], None]

MERGED_TABLES = {
    "latest": LatestReadings,
    "hourly": HourlyTable,
    "features": FeatureTables,
}
FOLDER_STREAMS = {
    "clean": raw_files.append_clean_readings,
    "features": raw_files.keep_tables_current,
    "retrain": retraining.retrain_and_score,
}
FEED_STREAMS = {
    "hourly": readings.upsert_hours,
    "closed-hours": readings.append_closed_hours,
    "dedupe": readings.append_first_deliveries,
    "features": readings.upsert_features,
    "daily-trend": readings.update_daily_trend,
    "sensor-status": readings.update_sensor_status,
}
MODEL_STREAMS = {"forecast": serving.update_forecasts, "errors": serving.monitor_errors}


def _run_pull(spark: SparkSession, args: Arguments) -> None:
    """Write one JSON envelope per run and sensor from the fetched pages."""
    runs = read_table(spark, args.runs, schemas.INGEST_RUNS)
    report = ingest.run(
        runs, read_table(spark, args.pages, schemas.API_PAGES), args.raw
    )
    print(f"files: {report.files}")
    _show_or_write(report.runs.orderBy("run_id"), args.summary)


def _run_pull_sensors(spark: SparkSession, args: Arguments) -> None:
    """Write one JSON envelope per selected sensor, with all its records from the fetched pages."""
    report = ingest.pull_chosen(
        read_table(spark, args.pages, schemas.API_PAGES),
        args.raw,
        create_local_df(spark, [(args.sensors,)], "sensor_ids string"),
        args.fallback_sensor,
        args.date_from,
        args.date_to,
    )
    print(
        f"sensors: {report.sensors.count()}, records: {report.records}, files: {report.files}"
    )


def _run_catch_up(spark: SparkSession, args: Arguments) -> None:
    """Write new ingest runs that refetch gaps, missed readings and failed pulls."""
    if Folder(spark, args.output).path == Folder(spark, args.runs).path:
        raise InvalidSettingError("the new runs need a table of their own")
    report = ingest.plan_catch_up(
        _load_valid_readings(spark, args),
        read_table(spark, args.pages, schemas.API_PAGES),
        read_table(spark, args.runs, schemas.INGEST_RUNS),
        args.output,
    )
    print(
        f"runs: {report.runs.count()}, sensors left out: {report.sensors_left_out.count()}"
    )
    _show_or_write(report.sensors_left_out, args.left_out)


def _run_poll_requests(spark: SparkSession, args: Arguments) -> None:
    """Derive each poll's requests from the settings, and count the matching readings."""
    requests = polls.reconstruct_requests(
        read_table(spark, args.polls, schemas.POLLS),
        args.parameter,
        args.lag_hours,
        args.window_hours,
        args.fallback_days,
        args.page_limit,
        args.fallback,
    )
    _show_or_write(requests, args.output)


def _run_cursors(spark: SparkSession, args: Arguments) -> None:
    """Rebuild every sensor's polling cursor from the log."""
    poll_log = read_table(spark, args.polls, schemas.POLLS)
    _show_or_write(
        polls.rebuild_cursors(poll_log, args.lag_hours, args.window_hours), args.output
    )


def _run_recent(spark: SparkSession, args: Arguments) -> None:
    """Show each sensor's latest available hourly data, falling back to daily data."""
    window_args = args.lag_hours, args.window_hours, args.fallback_days
    _show_or_write(
        rollups.build_recent_view(_load_valid_readings(spark, args), *window_args),
        args.output,
    )


def _run_poll(spark: SparkSession, args: Arguments) -> None:
    """Write incoming poll responses to the raw folder and advance the sensor cursors."""
    polling.land_polls(
        read_table_stream(spark, args.inbox, schemas.POLLS, args.max_files),
        args.raw,
        args.output,
        args.checkpoint,
        args.every,
        fallback=args.fallback,
        save_empty=args.save_empty,
        lag_hours=args.lag_hours,
    ).awaitTermination()


def _run_etl(spark: SparkSession, args: Arguments) -> None:
    """Read the raw folder and write the clean and hourly tables."""
    print(etl.run(spark, args.raw, args.output, args.parameter))


def _run_eda(spark: SparkSession, args: Arguments) -> None:
    """Write the daily, weekday and weekly statistics of the clean table."""
    for name, table in eda.run(spark, args.clean, args.output).items():
        print(f"{name}: {table.count()} rows")


def _run_features(spark: SparkSession, args: Arguments) -> None:
    """Write the feature table from the hourly table."""
    print(features.run(spark, args.hourly, args.features))


def _run_train(spark: SparkSession, args: Arguments) -> None:
    """Train, compare and save the models."""
    report = train.run(
        spark, args.features, args.models, args.metrics, args.model_types
    )
    print(report.split)
    report.metrics.show(truncate=False)
    if report.top_inputs is not None:
        report.top_inputs.show(truncate=False)


def _run_predict(spark: SparkSession, args: Arguments) -> None:
    """Score the feature table with a saved model."""
    predictions = predict.run(
        spark, args.features, args.models, args.output, args.model_type
    )
    predict.preview(predictions).show(truncate=False)


def _run_predict_best(spark: SparkSession, args: Arguments) -> None:
    """Score the test period with the best saved model."""
    predictions = predict.run_best(
        spark, args.features, args.models, args.metrics, args.output
    )
    predict.preview(predictions).show(truncate=False)


def _run_daily_model(spark: SparkSession, args: Arguments) -> None:
    """Train a linear model on the clean table's daily means, and score every day."""
    predictions = daily_model.run(
        read_table(spark, args.clean, schemas.CLEAN), args.output
    )
    print(f"predictions: {predictions.count()} rows")


def _run_export_envelopes(spark: SparkSession, args: Arguments) -> None:
    """Export flat readings to a raw folder with one JSON envelope per sensor and day."""
    exports.write_envelopes(
        read_table(spark, args.measurements, schemas.MEASUREMENTS), args.output
    )


def _run_export_vectors(spark: SparkSession, args: Arguments) -> None:
    """Write model-ready training and test sets from the hourly table."""
    exports.write_training_sets(
        read_table(spark, args.hourly, schemas.HOURLY), args.output
    )


def _run_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Run the full batch pipeline, or resume an interrupted run."""
    stage_counts = chain.run(
        spark, args.data, args.output, args.stage, args.restart, args.parameter
    )
    for stage, counts in stage_counts.items():
        print(f"{stage}: {counts}")


def _run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Ingest new raw files, retrain, and overwrite the predictions."""
    print(
        f"predictions: {refresh.run(spark, args.raw, args.output, args.parameter).count()} rows"
    )


def _run_merge(spark: SparkSession, args: Arguments) -> None:
    """Merge an incremental load of measurements into a maintained table, once per load id."""
    target = MERGED_TABLES[args.kind](spark, args.target)
    target.merge(_load_valid_readings(spark, args), args.load_id)


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute a date range of a maintained hourly table and any associated features."""
    target = open_hourly_table(spark, args.hourly)
    target.backfill(_load_valid_readings(spark, args), args.date_from, args.date_to)


def _run_withdraw(spark: SparkSession, args: Arguments) -> None:
    """Remove the readings of the given raw files from the clean, hourly and feature tables."""
    files = read_table(spark, args.files, "file_path string")
    print(f"withdrawn readings: {withdrawal.run(files, args.tables)}")


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files that appends leave in each date partition of a table."""
    print(f"compacted dates: {len(compaction.run(spark, args.table))}")


def _run_watch(spark: SparkSession, args: Arguments) -> None:
    """Process files as they arrive in the raw folder."""
    job = FOLDER_STREAMS[args.kind]
    job(
        spark, args.raw, args.output, args.every, args.max_files, args.parameter
    ).awaitTermination()


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table from the measurement stream."""
    stream = read_table_stream(spark, args.inbox, schemas.MEASUREMENTS, args.max_files)
    job = partial(FEED_STREAMS[args.kind], parameter=args.parameter)
    job(stream, args.output, args.checkpoint, args.every).awaitTermination()


def _run_serve(spark: SparkSession, args: Arguments) -> None:
    """Apply a saved linear model to the measurement stream."""
    stream = read_table_stream(spark, args.inbox, schemas.MEASUREMENTS, args.max_files)
    job = partial(MODEL_STREAMS[args.kind], parameter=args.parameter)
    job(stream, args.model, args.output, args.checkpoint, args.every).awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a folder of feeds."""
    _show_or_write(all_queries()[args.name](spark, args.data), args.output)


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL query over the tables of an output folder, such as pm25_clean."""
    views.register_views(spark, args.tables)
    _show_or_write(spark.sql(args.statement), args.output)


def _load_valid_readings(spark: SparkSession, args: Arguments) -> DataFrame:
    measurements = read_table(spark, args.measurements, schemas.MEASUREMENTS)
    return cleaning.clean(measurements, "received_at", parameter=args.parameter)


def _show_or_write(df: DataFrame, path: str | None) -> None:
    if path:
        write_table(df, path)
    else:
        df.show(truncate=False)


_REQUIRED_OPTIONS = {
    "checkpoint": "folder in which the stream keeps its progress",
    "clean": "the clean table",
    "data": "folder that holds the feeds",
    "date-from": "first date of the range, yyyy-MM-dd",
    "date-to": "first date after the range, yyyy-MM-dd",
    "features": "the feature table",
    "files": "table with a file_path column, such as the quarantine",
    "hourly": "the hourly table",
    "inbox": "folder in which the Parquet files arrive",
    "load-id": "name of this increment; a name that was merged before is skipped",
    "measurements": "table of flat readings",
    "metrics": "the metrics table",
    "model": "folder of one saved model",
    "models": "folder of the saved models",
    "output": "where the results go",
    "pages": "table of fetched pages",
    "polls": "table of logged polls",
    "raw": "the raw JSON folder",
    "runs": "table of the runs' settings",
    "table": "a table with one folder per date",
    "tables": "the output folder of earlier jobs",
    "target": "the maintained table; for features, the folder of its tables",
}
# Maps each option name to its (default value, help text).
_OPTIONAL_SETTINGS = {
    "fallback-days": (
        rollups.FALLBACK_DAYS,
        "days of daily readings in place of hourly ones",
    ),
    "fallback-sensor": (
        run_requests.FALLBACK_SENSOR_ID,
        "the sensor if the list names none",
    ),
    "lag-hours": (AVAILABILITY_LAG_HOURS, "the availability lag"),
    "page-limit": (polls.PAGE_LIMIT, "the most readings that a request asks for"),
    "parameter": (
        cleaning.PARAMETER,
        "the measured quantity; its column is always named pm25",
    ),
    "window-hours": (
        rollups.WINDOW_HOURS,
        "the length of the first or the most recent window",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seriesflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Handler, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            _add_option(subparser, option)
        return subparser

    pull = add_command("pull", _run_pull, "runs", "pages", "raw")
    pull.add_argument(
        "--summary", help="write the summary per run here instead of showing it"
    )
    pull_sensors = add_command(
        "pull-sensors", _run_pull_sensors, "pages", "raw", "fallback-sensor"
    )
    pull_sensors.add_argument("--sensors", default="", help="comma list of sensor ids")
    pull_sensors.add_argument(
        "--date-from", default="", help="first date or UTC time; open if left out"
    )
    pull_sensors.add_argument(
        "--date-to", default="", help="first date or UTC time after the range"
    )
    feed_options = ("measurements", "pages", "runs")
    catch_up = add_command(
        "catch-up", _run_catch_up, *feed_options, "output", "parameter"
    )
    catch_up.add_argument(
        "--left-out", help="write the sensors that no run can ask for here"
    )
    poll = add_command(
        "poll", _run_poll, "inbox", "raw", "output", "checkpoint", "lag-hours"
    )
    poll.add_argument(
        "--save-empty", action="store_true", help="also land empty replies"
    )
    window_options = ("parameter", "lag-hours", "window-hours", "fallback-days")
    poll_requests = add_command(
        "poll-requests", _run_poll_requests, "polls", *window_options, "page-limit"
    )
    for polling_command in (poll, poll_requests):
        polling_command.add_argument(
            "--no-fallback",
            dest="fallback",
            action="store_false",
            help="ignore the daily replies",
        )
    cursors = add_command("cursors", _run_cursors, "polls", "lag-hours", "window-hours")
    recent = add_command("recent", _run_recent, "measurements", *window_options)
    add_command("etl", _run_etl, "raw", "output", "parameter")
    add_command("eda", _run_eda, "clean", "output")
    add_command("features", _run_features, "hourly", "features")
    add_command("train", _run_train, "features", "models", "metrics").add_argument(
        "--model-types", nargs="+", default=[LINEAR, FOREST], help="default: both"
    )
    add_command("predict", _run_predict, "features", "models", "output").add_argument(
        "--model-type", default="lr", help="lr (the default) or rf"
    )
    add_command(
        "predict-best", _run_predict_best, "features", "models", "metrics", "output"
    )
    add_command("daily-model", _run_daily_model, "clean", "output")
    add_command("export-envelopes", _run_export_envelopes, "measurements", "output")
    add_command("export-vectors", _run_export_vectors, "hourly", "output")
    run = add_command("run", _run_pipeline, "data", "output", "parameter")
    run.add_argument("--stage", choices=chain.STAGES, help="run only this stage")
    run.add_argument(
        "--restart", action="store_true", help="start over instead of resuming"
    )
    add_command("refresh", _run_refresh, "raw", "output", "parameter")
    merge = add_command(
        "merge", _run_merge, "measurements", "target", "load-id", "parameter"
    )
    merge.add_argument("kind", choices=MERGED_TABLES)
    add_command(
        "backfill",
        _run_backfill,
        "measurements",
        "hourly",
        "date-from",
        "date-to",
        "parameter",
    )
    add_command("withdraw", _run_withdraw, "files", "tables")
    add_command("compact", _run_compact, "table")
    watch = add_command("watch", _run_watch, "raw", "output", "parameter")
    watch.add_argument("kind", choices=FOLDER_STREAMS)
    stream = add_command(
        "stream", _run_stream, "inbox", "output", "checkpoint", "parameter"
    )
    stream.add_argument("kind", choices=FEED_STREAMS)
    serve = add_command(
        "serve", _run_serve, "inbox", "model", "output", "checkpoint", "parameter"
    )
    serve.add_argument("kind", choices=MODEL_STREAMS)
    for streaming_command in (poll, watch, stream, serve):
        _add_trigger_options(streaming_command)
    query = add_command("query", _run_query, "data")
    _add_query_options(query)
    sql = add_command("sql", _run_sql, "tables")
    sql.add_argument("statement")
    for query_command in (poll_requests, cursors, recent, query, sql):
        query_command.add_argument(
            "--output", help="write the result here instead of showing its start"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, option: str) -> None:
    if option in _OPTIONAL_SETTINGS:
        default, description = _OPTIONAL_SETTINGS[option]
        help_text = f"{description} (default: {default})"
        parser.add_argument(
            f"--{option}", type=type(default), default=default, help=help_text
        )
    else:
        parser.add_argument(
            f"--{option}", required=True, help=_REQUIRED_OPTIONS[option]
        )


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=int,
        nargs="?",
        const=POLL_SECONDS,
        metavar="SECONDS",
        help=f"keep running at this interval ({POLL_SECONDS} if none is given) instead of once",
    )
    parser.add_argument(
        "--max-files", type=int, help="take at most so many files per batch"
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    queries = all_queries()
    parser.add_argument("name", choices=queries, metavar="name")
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:28} {query.__doc__}" for name, query in queries.items()
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 on a user-correctable error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("seriesflow").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    try:
        with job_settings(spark):
            args.handler(spark, args)
    except SeriesflowError as error:
        print(f"seriesflow: {error}", file=sys.stderr)
        return 1
    return 0

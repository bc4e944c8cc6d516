import json
import shlex

import pytest

from seriesflow import cli
from seriesflow.plans.catalog import all_queries
from tests import builders
from tests.builders import at, envelope, readings, measurement_series
from tests.comparing import as_tuples


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to `tmp_path` and returns stdout and stderr."""

    def run_command(command, status=0):
        argv = [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)]
        assert cli.main(argv) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_batch_commands_end_to_end(spark, tmp_path, run):
    response = builders.reply(readings("a", range(40)), limit=100)
    builders.write_feeds(
        tmp_path,
        ingest_runs=[builders.ingest_run(1, "a")],
        api_pages=[builders.page(1, 1, "a", 1, response)],
    )
    source_args = "--runs @ingest_runs.parquet --pages @api_pages.parquet"
    model_args = "--features @features --models @models"

    assert "files: 1" in run(f"pull {source_args} --raw @raw")
    assert "clean_rows=40" in run("etl --raw @raw --output @")
    assert "daily_trend: 2 rows" in run("eda --clean @pm25_clean --output @eda")
    assert "feature_rows=16" in run(
        "features --hourly @pm25_hourly --features @features"
    )
    assert "no saved model" in run(f"predict {model_args} --output @", status=1)
    report = run(f"train {model_args} --metrics @metrics")
    assert all(
        text in report for text in ("12 training rows", "random_forest", "importance")
    )
    assert run(f"predict {model_args} --output @ --model-type RF").count("|a ") == 10
    assert (
        run(f"predict-best {model_args} --metrics @metrics --output @").count("|a ")
        == 4
    )

    builders.deliver_file(
        tmp_path / "new", "measurements", measurement_series("b", range(24))
    )
    run(
        "serve forecast --inbox @new --model @models/pm25_lr_model --output @next --checkpoint @c"
    )
    assert spark.read.parquet(str(tmp_path / "next")).first().predicted_pm25 > 0


def test_incremental_and_streaming_commands(spark, tmp_path, run):
    rows = measurement_series("a", range(3)) + measurement_series(
        "a", range(5), parameter="o3"
    )
    builders.deliver_file(tmp_path / "feed", "measurements", rows)
    response = builders.reply(readings("7", [1, 2]))
    builders.deliver_file(
        tmp_path / "polls", "polls", [builders.poll(1, 7, at(30), response)]
    )

    run("merge hourly --measurements @feed --target @merged --load-id one")
    backfill_cmd = "backfill --measurements @feed --hourly @merged --date-from 2024-03-08 --date-to"
    run(f"{backfill_cmd} 2024-03-09")
    assert "must end after" in run(f"{backfill_cmd} 2024-03-01", status=1)
    run("stream hourly --inbox @feed --output @streamed --checkpoint @c1")
    run("stream dedupe --inbox @feed --output @ozone --checkpoint @c3 --parameter o3")
    run("poll --inbox @polls --raw @raw --output @polled --checkpoint @c2")
    run("watch clean --raw @raw --output @watched")

    counts = {"merged": 3, "streamed": 3, "ozone": 5, "watched/pm25_clean": 2}
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count() for name in counts
    } == counts


def test_commands_on_stored_tables(spark, tmp_path, run):
    hours = range(0, 240, 2)
    builders.write_file(
        tmp_path / "raw/sensor_a_1.json", envelope("a", readings("a", hours))
    )
    builders.write_file(
        tmp_path / "raw/sensor_b_1.json", envelope("b", readings("b", range(34)))
    )
    assert "no tables" in run("sql --tables @ 'SELECT 1'", status=1)
    run("etl --raw @raw --output @")
    run("eda --clean @pm25_clean --output @eda")

    assert "predictions: 10 rows" in run("daily-model --clean @pm25_clean --output @")
    run("export-vectors --hourly @pm25_hourly --output @vectors")
    assert spark.read.parquet(str(tmp_path / "vectors/side=train")).count() == 8
    statement = (
        "SELECT count(*) FROM pm25_clean JOIN daily_trend USING (date) WHERE n > 12"
    )
    assert "|58 " in run(f"sql --tables @ '{statement}'")


def test_exports_envelopes(tmp_path, run):
    builders.deliver_file(
        tmp_path / "feed", "measurements", measurement_series("a", range(30))
    )
    run("export-envelopes --measurements @feed --output @export")
    paths = sorted((tmp_path / "export").rglob("*.json"))
    assert [json.loads(path.read_text())["count"] for path in paths] == [24, 6]


def test_sensor_date_and_parameter_filters(tmp_path, run):
    response = builders.reply(
        [builders.reading(at(hour), 5.0, "o3") for hour in range(30)]
    )
    pages = [
        builders.page(n, 1, sensor, 1, response)
        for n, sensor in enumerate(["a", "b", "9"])
    ]
    builders.write_feeds(tmp_path, api_pages=pages)
    pull_cmd = "pull-sensors --pages @api_pages.parquet --raw @raw"

    date_args = "--date-from 2024-03-08T20:00:00 --date-to 2024-03-09"
    assert "sensors: 2, records: 4, files: 1" in run(
        f"{pull_cmd} --sensors 'a, x' {date_args}"
    )
    assert "sensors: 1, records: 30, files: 1" in run(f"{pull_cmd} --fallback-sensor 9")
    assert "a bound must be" in run(f"{pull_cmd} --date-to tomorrow", status=1)
    assert "clean_rows=34" in run("etl --raw @raw --output @ --parameter o3")


def test_polling_options(spark, tmp_path, run):
    daily_response = builders.reply([builders.reading(at(60), 1.0, "o3")])
    builders.write_feeds(
        tmp_path,
        polls=[
            builders.poll(1, 7, at(100), builders.reply([]), daily_response),
            builders.poll(2, 8, at(100), builders.reply(None, 500)),
        ],
        measurements=[
            *measurement_series("a", [96, 97, 100], parameter="o3"),
            *measurement_series("b", [1, 60], parameter="o3"),
        ],
    )

    def run_and_collect(command, *columns):
        run(f"{command} --lag-hours 1 --window-hours 2 --output @result")
        return as_tuples(spark.read.parquet(str(tmp_path / "result")), *columns)

    ozone_args = "--parameter o3 --fallback-days 3"
    assert run_and_collect(
        f"poll-requests --polls @polls.parquet {ozone_args} --page-limit 9"
    )[:2] == [
        (1, "daily", 7, "o3", at(27), at(99), 9, 1, 1),
        (1, "hourly", 7, "o3", at(97), at(99), 9, 0, 0),
    ]
    assert run_and_collect(
        "poll-requests --polls @polls.parquet --no-fallback", "poll_id"
    ) == [(1,), (2,)]
    assert run_and_collect("cursors --polls @polls.parquet", "next_from")[1] == (
        at(97),
    )
    recent_cmd = f"recent --measurements @measurements.parquet {ozone_args}"
    assert run_and_collect(recent_cmd, "sensor_id", "datetime") == [
        ("a", at(97)),
        ("b", at(48)),
    ]


def test_maintenance_commands(tmp_path, run):
    builders.write_feeds(
        tmp_path,
        measurements=measurement_series("a", [1, 5]) + measurement_series(None, [1, 5]),
    )
    source_args = "--measurements @measurements.parquet --pages @api_pages.parquet"
    catch_up_cmd = f"catch-up {source_args} --runs @ingest_runs.parquet --output"
    assert "runs: 1, sensors left out: 1" in run(f"{catch_up_cmd} @new")
    assert "of their own" in run(f"{catch_up_cmd} @ingest_runs.parquet", status=1)

    for hour, count in enumerate([1, 9]):
        body = envelope("a", [builders.reading(at(hour), 1.0, "o3")], count=count)
        builders.write_file(tmp_path / f"raw/sensor_a_{hour}.json", body)
    run("watch features --raw @raw --output @out --max-files 1 --parameter o3")
    assert "withdrawn readings: 1" in run(
        "withdraw --files @out/quarantine --tables @out"
    )
    assert "compacted dates: 1" in run("compact --table @out/pm25_clean")


def test_query_prints_or_writes_results(spark, tmp_path, run):
    builders.write_feeds(tmp_path, measurements=measurement_series("a", range(3)))
    assert "2024-03-08" in run("query daily_trend --data @")
    run("query hourly_series --data @ --output @hours")
    assert spark.read.parquet(str(tmp_path / "hours")).count() == 3


def test_trigger_interval_is_optional_and_defaults_to_600_seconds():
    argv = "watch clean --raw r --output o".split()
    assert cli.build_parser().parse_args(argv).every is None
    assert cli.build_parser().parse_args([*argv, "--every"]).every == 600


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(query.__doc__ in help_text for query in all_queries().values())

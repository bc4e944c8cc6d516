from seriesflow.jobs.maintained_tables import FeatureTables
from seriesflow.sources.incremental import AppendTable
from seriesflow.streaming import retraining
from tests.builders import at, clean, measurement_series
from tests.comparing import as_tuples


def test_skips_join_for_dates_without_logged_predictions(spark, tmp_path, capsys):
    tables = FeatureTables(spark, str(tmp_path))
    tables.rebuild(clean(spark, measurement_series("a", range(72))))
    schema = "sensor_id string, datetime timestamp, date date, load_id string"
    log_table = AppendTable(spark, f"{tmp_path}/log", schema)
    features_df = tables.features.read()
    log_table.append(features_df.filter(features_df.datetime < at(30)), "earlier")
    log_table.append(features_df.filter(features_df.datetime == at(40)), "repeated")

    dates = [str(at(hour).date()) for hour in (24, 48)]
    unscored_df = retraining._get_unscored_features(
        tables.features, log_table, "repeated", dates
    )

    assert as_tuples(unscored_df, "datetime") == [(at(hour),) for hour in range(30, 72)]
    unscored_df.explain()
    new_dates_plan = capsys.readouterr().out.split("FileScan")[0]
    assert "Join" not in new_dates_plan and "Exchange" not in new_dates_plan

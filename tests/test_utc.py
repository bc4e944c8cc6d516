from datetime import date, datetime

from pyspark.sql import functions as F

from seriesflow.functions import utc
from seriesflow.sources.tables import create_local_df
from tests.comparing import as_tuples

TEN_AM = datetime(2024, 3, 5, 10)
PARSE_CASES = {
    "2024-03-05T10:00:00Z": TEN_AM,
    "2024-03-05T10:00:00": TEN_AM,
    "2024-03-05 10:00:00": TEN_AM,
    "2024-03-05T10:00Z": TEN_AM,
    "2024-03-05T15:30:00+05:30": TEN_AM,
    "2024-03-05T15:30+0530": TEN_AM,
    "2024-03-05T06:00:00-04": TEN_AM,
    "20240305T100000Z": TEN_AM,
    "2024-03-05T10:00:00,5Z": TEN_AM.replace(microsecond=500_000),
    "2024-03-05T10:00:00.123456789Z": TEN_AM.replace(microsecond=123_456),
    "2024-03-05": datetime(2024, 3, 5),
    # This time falls in a DST gap in the session time zone.
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    **dict.fromkeys([None, "", "n/a", "10:00:00", "2024", "2024-3-5"]),
    **dict.fromkeys(
        ["2024-02-30T10:00:00Z", "2024-03-05T25:00", "0000-01-01T00:00:00Z"]
    ),
}


def test_parse_instant_accepts_only_iso_8601(spark):
    input_df = create_local_df(spark, [(text,) for text in PARSE_CASES], "text string")
    parsed_df = input_df.withColumn("instant", utc.parse_instant(F.col("text")))
    assert dict(as_tuples(parsed_df)) == PARSE_CASES


def test_calendar_fields_and_formatting_use_utc(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30, 1, 5),
    ]
    df = create_local_df(spark, [(ts,) for ts in timestamps], "t timestamp").select(
        utc.hour_start("t").alias("start"),
        utc.to_date("t").alias("date"),
        *utc.calendar_fields("t"),
        utc.format_iso("t").alias("text"),
        utc.format_file_timestamp("t").alias("stamp"),
    )
    assert as_tuples(df, "start", "date", "hour", "day_of_week", "month") == [
        (datetime(1969, 12, 31, 23), date(1969, 12, 31), 23, 4, 12),
        (datetime(2024, 3, 10, 2), date(2024, 3, 10), 2, 1, 3),
    ]
    assert as_tuples(df, "text", "stamp") == [
        ("1969-12-31T23:59:59Z", "19691231_235959"),
        ("2024-03-10T02:30:01Z", "20240310_023001"),
    ]

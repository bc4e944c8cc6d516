"""Builders for small test feeds. All sensors, readings and documents are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from seriesflow import schemas
from seriesflow.operators import cleaning
from seriesflow.sources.tables import as_struct

Record = dict[str, Any]

START = datetime(2024, 3, 8)
FEED_SCHEMAS = {
    "measurements": schemas.MEASUREMENTS,
    "raw_files": schemas.RAW_FILES,
    "ingest_runs": schemas.INGEST_RUNS,
    "api_pages": schemas.API_PAGES,
    "polls": schemas.POLLS,
}


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a UTC time offset from `START`, two days before the session zone's DST transition."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def measurement(
    sensor_id: str | None,
    event_time: datetime | None,
    value: float | None,
    received_at: datetime | None = None,
    parameter: str | None = "pm25",
) -> Record:
    return {
        "sensor_id": sensor_id,
        "datetime": event_time,
        "parameter": parameter,
        "period_label": "1 hour",
        "value": value,
        "received_at": received_at or (event_time or START) + timedelta(minutes=5),
    }


def synthetic_pm25(sensor_id: str | None, hour: float) -> float:
    """Return a deterministic PM2.5 value from a daily cycle plus seeded noise."""
    noise = random.Random(f"{sensor_id}/{hour}").uniform(-2, 2)
    return 20 + 10 * math.sin(hour * math.tau / 24) + noise


def measurement_series(
    sensor_id: str | None, hours: Iterable[float], **fields: Any
) -> list[Record]:
    return [
        measurement(sensor_id, at(hour), synthetic_pm25(sensor_id, hour), **fields)
        for hour in hours
    ]


def reading(
    event_time: datetime | str | None, value: Any = 10.0, parameter: Any = "pm25"
) -> Record:
    timestamp = (
        f"{event_time.isoformat()}Z" if isinstance(event_time, datetime) else event_time
    )
    return {
        "value": value,
        "parameter": {"name": parameter},
        "period": {"label": "1 hour", "datetimeTo": {"utc": timestamp}},
    }


def readings(sensor_id: str, hours: Iterable[float]) -> list[Record]:
    return [reading(at(hour), synthetic_pm25(sensor_id, hour)) for hour in hours]


def envelope(sensor_id: Any, results: Sequence[Any], **header: Any) -> str:
    document = {
        "sensor_id": sensor_id,
        "count": len(results),
        "results": results,
        **header,
    }
    return json.dumps(document, indent=2, ensure_ascii=False)


def raw_file(path: str, body: Any, day: int = 0) -> Record:
    text = body if isinstance(body, str) else json.dumps(body)
    return {"file_path": path, "modified_at": at(days=day), "body": text}


def ingest_run(
    run_id: int,
    sensor_ids: str | None,
    date_from: str | None = "",
    date_to: str | None = "",
) -> Record:
    return {
        "run_id": run_id,
        "started_at": at(12),
        "sensor_ids": sensor_ids,
        "fallback_sensor_id": 77,
        "date_from": date_from,
        "date_to": date_to,
    }


def reply(
    results: Sequence[Any] | None, status: int | None = 200, limit: int | None = 2
) -> Record:
    meta = {"found": len(results or []), "limit": limit}
    return {"http_status": status, "meta": meta, "results": results}


def page(
    response_id: int, run_id: int, sensor_id: str, page_no: int, response: Record
) -> Record:
    ids = {"response_id": response_id, "run_id": run_id, "sensor_id": sensor_id}
    return {**ids, "page_no": page_no, "fetched_at": at(12), **response}


def poll(
    poll_id: int,
    sensor_id: int,
    polled_at: datetime,
    hourly: Record,
    daily: Record | None = None,
) -> Record:
    ids = {"poll_id": poll_id, "sensor_id": sensor_id}
    return {**ids, "polled_at": polled_at, "hourly_reply": hourly, "daily_reply": daily}


def feed_table(feed: str, rows: Sequence[Record]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(as_struct(FEED_SCHEMAS[feed]))
    )


def create_feed_df(spark: SparkSession, feed: str, rows: Sequence[Record]) -> DataFrame:
    return spark.createDataFrame(feed_table(feed, rows), FEED_SCHEMAS[feed])


def clean(spark: SparkSession, measurements: Sequence[Record]) -> DataFrame:
    return cleaning.clean(
        create_feed_df(spark, "measurements", measurements), "received_at"
    )


def write_feeds(data_dir: Path, **feeds: Sequence[Record]) -> str:
    """Write each feed to `data_dir` as Parquet and return the path. Omitted feeds are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for feed in FEED_SCHEMAS:
        pq.write_table(
            feed_table(feed, feeds.get(feed, [])), data_dir / f"{feed}.parquet"
        )
    return str(data_dir)


def deliver_file(input_dir: Path, feed: str, rows: Sequence[Record]) -> None:
    """Write a new Parquet part file to a streaming input directory."""
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        feed_table(feed, rows),
        input_dir / f"part-{len(list(input_dir.iterdir()))}.parquet",
    )


def write_file(path: Path, body: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body, encoding="utf-8")

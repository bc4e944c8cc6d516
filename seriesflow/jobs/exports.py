"""Exports for downstream systems: JSON envelopes and model-ready training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow import schemas
from seriesflow.errors import TableStateError
from seriesflow.operators import envelopes, lags
from seriesflow.operators.split import compute_split
from seriesflow.sources import raw_folder
from seriesflow.sources.storage import Folder
from seriesflow.sources.tables import write_table


def write_envelopes(
    measurements: DataFrame, output_dir: str, bundled: bool = False
) -> DataFrame:
    """Write one envelope per sensor and day to `<output_dir>/<date>`; return all stored envelopes.

    The output is a raw folder that the ETL can read. Re-exporting a sensor-day overwrites it.
    With many sensors, one file per envelope is slow to write, list and read, so `bundled` packs
    envelopes into files of a few megabytes. Bundled envelopes cannot be overwritten individually,
    so they require an empty output directory.
    """
    if not bundled:
        raw_folder.land_in_parts(
            envelopes.daily_parts(measurements), output_dir, envelopes.SEPARATOR
        )
    elif Folder(measurements.sparkSession, output_dir).matching("[^_.]*"):
        raise TableStateError(
            f"{output_dir} is not empty, so bundles could repeat its envelopes"
        )
    else:
        raw_folder.land_in_parts(envelopes.daily_bundles(measurements), output_dir)
    return envelopes.parse(
        raw_folder.read_filled(measurements.sparkSession, output_dir)
    )


def write_training_sets(hourly: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with labels and gap-free feature vectors, partitioned by train/test split."""
    with lags.cached_series(hourly, "pm25") as series:
        features = lags.build_gap_free_lags(series)
        vectors = features.select(
            "sensor_id",
            "datetime",
            F.col("pm25").alias("label"),
            F.array(*schemas.HOURLY_INPUTS).alias("features"),
            compute_split(features).side().alias("side"),
        )
        return write_table(vectors, path, ["side"])

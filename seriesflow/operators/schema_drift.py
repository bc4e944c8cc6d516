"""Profile the JSON paths and types in raw documents to detect schema drift."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import file_names
from seriesflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def compute_path_statistics(files: DataFrame) -> DataFrame:
    """Compute occurrence counts, file counts and first/last seen times per JSON path and type.

    Column expressions cannot traverse arbitrarily nested JSON, so each document is reduced to path
    counts in Python, and only those counts are aggregated. A document that exceeds the parser's
    recursion limit (a few thousand levels) fails the job with an error that names the file.
    """
    path_counts_df = (
        files.filter(file_names.is_sensor_file("file_path"))
        .select("modified_at", "file_path", "body")
        .mapInArrow(
            _extract_path_rows,
            "modified_at timestamp, json_path string, json_type string, n bigint",
        )
    )
    return path_counts_df.groupBy("json_path", "json_type").agg(
        F.sum("n").alias("occurrences"),
        F.count("*").alias("files"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )


def _parse_nan_constant(word: str) -> float:
    if word != "NaN":
        raise ValueError(f"{word} is not JSON")
    return math.nan


def _count_paths(file_path: str, body: str) -> Counter[tuple[str, str]]:
    counts: Counter[tuple[str, str]] = Counter()
    try:
        stack = [
            ("$", json.loads(body, parse_int=float, parse_constant=_parse_nan_constant))
        ]
    except ValueError:
        return counts
    except RecursionError:
        raise RecursionError(
            f"{file_path} is nested too deeply to list its paths"
        ) from None
    while stack:
        path, value = stack.pop()
        counts[path, _JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return counts


def _extract_path_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        path_rows = [
            (row_index, path, json_type, count)
            for row_index, (file_path, body) in enumerate(
                zip(batch["file_path"], batch["body"])
            )
            for (path, json_type), count in _count_paths(
                file_path.as_py(), body.as_py()
            ).items()
        ]
        if path_rows:
            row_indices, paths, json_types, counts = map(list, zip(*path_rows))
            yield pa.record_batch(
                {
                    "modified_at": batch["modified_at"].take(row_indices),
                    "json_path": paths,
                    "json_type": json_types,
                    "n": counts,
                }
            )

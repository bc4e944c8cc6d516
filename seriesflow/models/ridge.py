"""Fit many ridge regressions in a single pass over the data.

Spark ML fits one model per pass, but a ridge model needs only mergeable sufficient statistics: the
count, means and co-moments. Tasks aggregate their rows into these moments per group, Spark shuffles
only the moments, and each model is then a small linear solve. The objective matches
`regressors.fit_linear`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.metrics import CONSTANT_TOLERANCE
from seriesflow.models.regressors import LABEL, RIDGE_PENALTY
from seriesflow.schemas import HOURLY_INPUTS
from seriesflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

MODEL_SCHEMA = "train_rows bigint, intercept double, coefficients array<double>"

# A task flushes its buffered moments (7 KB per group) once it holds this many groups.
_GROUPS_PER_FLUSH = 2_000


@dataclass(frozen=True)
class Moments:
    """Count, means and centred co-moments of rows whose last column is the label."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        mean = rows.mean(axis=0)
        centred = rows - mean
        return cls(len(rows), mean, centred.T @ centred)

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Moments:
        values = np.frombuffer(serialized)
        num_cols = int(len(values) ** 0.5)
        mean = values[1 : num_cols + 1]
        scatter = values[num_cols + 1 :]
        return cls(int(values[0]), mean, scatter.reshape(num_cols, num_cols))

    def to_bytes(self) -> bytes:
        return np.concatenate([[self.count], self.mean, self.scatter.ravel()]).tobytes()

    def merge(self, other: Moments) -> Moments:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        mean = self.mean + delta * (other.count / count)
        return Moments(count, mean, self.scatter + other.scatter + between_scatter)

    def solve(self, penalty: float) -> tuple[int, float, list[float]]:
        """Solve the ridge regression and return the fields of `MODEL_SCHEMA`.

        Constant features get a coefficient of 0, as do all features if the label is constant.
        """
        stddev = np.sqrt(np.diag(self.scatter) / self.count)
        has_variance = stddev > CONSTANT_TOLERANCE * np.abs(self.mean)
        coefficients = np.zeros(len(self.mean) - 1)
        if has_variance[-1]:
            active_cols = np.flatnonzero(has_variance)
            scale = stddev[active_cols]
            correlation = (
                self.scatter[np.ix_(active_cols, active_cols)]
                / self.count
                / np.outer(scale, scale)
            )
            penalised = (
                correlation[:-1, :-1]
                + np.eye(len(active_cols) - 1) * penalty / scale[-1]
            )
            standardised = np.linalg.solve(penalised, correlation[:-1, -1])
            coefficients[active_cols[:-1]] = standardised * scale[-1] / scale[:-1]
        intercept = self.mean[-1] - coefficients @ self.mean[:-1]
        return self.count, float(intercept), coefficients.tolist()


def compute_moments_by_key(
    df: DataFrame, key: str, input_cols: Sequence[str] = HOURLY_INPUTS
) -> DataFrame:
    """Return one row of serialized `moments` per value of `key`, which must not be null."""
    schema = f"{key} {df.schema[key].dataType.simpleString()}, moments binary"
    value_cols = [
        F.col(name).cast("double").alias(f"_{name}") for name in (*input_cols, LABEL)
    ]
    partials_df = df.select(key, *value_cols).mapInArrow(
        _compute_partial_moments, schema
    )
    return (
        partials_df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(_merged_moments, schema)
    )


def fit_by_key(
    df: DataFrame,
    key: str,
    input_cols: Sequence[str] = HOURLY_INPUTS,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit one model per value of `key` on the executors."""
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {MODEL_SCHEMA}"
    return compute_moments_by_key(df, key, input_cols).mapInArrow(
        partial(_solve_models, penalty), schema
    )


def collect_moments(df: DataFrame, key: str) -> dict[object, Moments]:
    """Collect moments to the driver in key order. Use a low-cardinality key, such as month."""
    rows = sorted(compute_moments_by_key(df, key).collect())
    return {group: Moments.from_bytes(serialized) for group, serialized in rows}


def _serialize_moments(
    key_field: pa.Field, groups: dict[object, Moments]
) -> pa.RecordBatch:
    serialized = [moments.to_bytes() for moments in groups.values()]
    return pa.record_batch(
        {key_field.name: pa.array(list(groups), key_field.type), "moments": serialized}
    )


def _merge_moments(
    groups: dict[object, Moments], key: object, moments: Moments
) -> None:
    groups[key] = groups[key].merge(moments) if key in groups else moments


def _compute_partial_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    groups: dict[object, Moments] = {}
    for batch in batches:
        keys = batch.column(0).dictionary_encode()
        codes = keys.indices.to_numpy()
        values = np.column_stack([column.to_numpy() for column in batch.columns[1:]])
        rows_by_key = np.split(
            values[np.argsort(codes, kind="stable")], np.bincount(codes).cumsum()
        )
        for key, rows in zip(keys.dictionary.to_pylist(), rows_by_key):
            _merge_moments(groups, key, Moments.of(rows))
        if len(groups) >= _GROUPS_PER_FLUSH:
            yield _serialize_moments(batch.field(0), groups)
            groups = {}
    if groups:
        yield _serialize_moments(batch.field(0), groups)


def _merged_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial moments sorted by key, keeping one running aggregate per key."""
    groups: dict[object, Moments] = {}
    for batch in batches:
        for key, serialized in zip(*(column.to_pylist() for column in batch.columns)):
            if key not in groups and len(groups) >= _GROUPS_PER_FLUSH:
                yield _serialize_moments(batch.field(0), groups)
                groups = {}
            _merge_moments(groups, key, Moments.from_bytes(serialized))
    if groups:
        yield _serialize_moments(batch.field(0), groups)


def _solve_models(
    penalty: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        models = [
            Moments.from_bytes(serialized.as_py()).solve(penalty)
            for serialized in batch["moments"]
        ]
        yield pa.record_batch(
            [batch.column(0), *map(pa.array, zip(*models))],
            names=[batch.field(0).name, "train_rows", "intercept", "coefficients"],
        )

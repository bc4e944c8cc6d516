"""Spark ML pipelines for the global linear regression and random forest models.

Each pipeline includes its feature assembler, so a saved model always scores the columns it was
trained on, in the same order.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.errors import InvalidSettingError, MissingInputError
from seriesflow.functions import metrics
from seriesflow.functions.readings import is_finite
from seriesflow.models.forest import train_forest
from seriesflow.models.forest_export import as_model, as_trees
from seriesflow.models.forest_scoring import Tree, forest_estimate, read_trees
from seriesflow.operators.deliveries import READING_KEY
from seriesflow.schemas import HOURLY_INPUTS
from seriesflow.session import run_in_parallel
from seriesflow.sources.storage import Folder
from seriesflow.sources.tables import create_local_df

LINEAR = "linear_regression"
FOREST = "random_forest"
MODEL_ALIASES = {
    LINEAR: ("lr", "linear", "linear_regression"),
    FOREST: ("rf", "random_forest", "randomforest"),
}

# Default hyperparameters for the two models.
RIDGE_PENALTY = 0.1
NUM_TREES = 100
MAX_DEPTH = 10
SEED = 42

LABEL = "pm25"
PREDICTION = "predicted_pm25"
NUM_TOP_FEATURES = 10

_VECTOR_COLUMN = "input_vector"
_COLUMN_PARAMS = {
    "featuresCol": _VECTOR_COLUMN,
    "labelCol": LABEL,
    "predictionCol": PREDICTION,
}

_CONSTANT_CHECK_ROWS = 500


class ForestPipeline(PipelineModel):
    """A random forest pipeline that also holds its trees in a format for batch scoring."""

    def __init__(self, stages: list[Transformer], trees: list[Tree]) -> None:
        super().__init__(stages)
        self.trees = trees


def resolve_model_name(alias: str) -> str:
    """Return the canonical model name for an alias such as `LR` or `rf`."""
    for name, aliases in MODEL_ALIASES.items():
        if alias.lower() in aliases:
            return name
    known = ", ".join(known for aliases in MODEL_ALIASES.values() for known in aliases)
    raise InvalidSettingError(f"unknown model type {alias!r}; choose one of {known}")


def filter_complete_rows(
    features_df: DataFrame, input_cols: Sequence[str] = HOURLY_INPUTS
) -> DataFrame:
    """Keep rows whose features and label are all finite."""
    return filter_finite_rows(features_df, [*input_cols, LABEL])


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(reduce(operator.and_, map(is_finite, columns)))


def _find_constant_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the constant double columns. Checking a sample first usually avoids a full scan."""
    candidates = [
        name for name, dtype in df.dtypes if name in columns and dtype == "double"
    ]
    sample = df.select(*candidates).take(_CONSTANT_CHECK_ROWS)
    candidates = [
        name
        for name, values in zip(candidates, zip(*sample))
        if np.allclose(values, values[0])
    ]
    if not candidates:
        return []
    variance_flags = df.agg(
        *[metrics.has_variance(F.col(name)) for name in candidates]
    ).first()
    return [
        name
        for name, has_variance in zip(candidates, variance_flags)
        if not has_variance
    ]


def _to_labeled_vectors(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Convert complete rows to label and vector. `array_to_vector` is faster than an assembler."""
    # Without the vector size in the metadata, fitting would run the plan again to infer it.
    metadata = {"ml_attr": {"num_attrs": len(input_cols)}}
    return df.select(
        LABEL,
        array_to_vector(F.array(*input_cols)).alias(_VECTOR_COLUMN, metadata=metadata),
    )


def _build_pipeline_model(model: Model, input_cols: Sequence[str]) -> PipelineModel:
    return PipelineModel(
        [VectorAssembler(inputCols=list(input_cols), outputCol=_VECTOR_COLUMN), model]
    )


def fit_linear(
    train_df: DataFrame,
    input_cols: Sequence[str] = HOURLY_INPUTS,
    penalty: float = RIDGE_PENALTY,
) -> PipelineModel:
    """Fit an exact, single-pass ridge regression on the standardised features of complete rows.

    `LinearRegression` gives the same model, but rescans the data for a training summary.
    Constant features get a coefficient of exactly 0, as do all features if the label is constant.
    """
    constant_cols = _find_constant_columns(train_df, [*input_cols, LABEL])
    # Rounding error would give these columns a tiny variance, which standardisation amplifies.
    train_df = train_df.withColumns(
        dict.fromkeys(
            input_cols if LABEL in constant_cols else constant_cols, F.lit(0.0)
        )
    )
    regression = GeneralizedLinearRegression(
        family="gaussian", regParam=penalty, **_COLUMN_PARAMS
    )
    return _build_pipeline_model(
        regression.fit(_to_labeled_vectors(train_df, input_cols)), input_cols
    )


def fit_forest(
    train_df: DataFrame,
    trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> PipelineModel:
    """Fit a random forest on complete hourly feature rows."""
    return fit_forests(train_df, [(trees, max_depth)], seed)[0]


def fit_forests(
    train_df: DataFrame, sizes: Sequence[tuple[int, int]], seed: int = SEED
) -> list[PipelineModel]:
    """Fit one forest per (tree count, depth) pair, training shared trees only once."""
    max_trees, max_depth = map(max, zip(*sizes))
    forest = train_forest(
        train_df, READING_KEY, HOURLY_INPUTS, LABEL, max_trees, max_depth, seed
    )
    spark = train_df.sparkSession
    export_tasks = [
        partial(as_model, spark, forest, *size, **_COLUMN_PARAMS) for size in sizes
    ]
    return [
        ForestPipeline(
            _build_pipeline_model(model, HOURLY_INPUTS).stages, as_trees(forest, *size)
        )
        for model, size in zip(run_in_parallel(spark, export_tasks), sizes)
    ]


def fit(name: str, train_df: DataFrame) -> PipelineModel:
    """Fit the named model with its default hyperparameters."""
    return fit_linear(train_df) if name == LINEAR else fit_forest(train_df)


def linear_prediction(
    intercept: Column | float,
    coefficients: Column | Sequence[float],
    input_cols: Sequence[str] = HOURLY_INPUTS,
) -> Column:
    """Build a linear prediction expression from terms given as columns or numbers."""
    products = (F.col(name) * coefficients[i] for i, name in enumerate(input_cols))
    return sum(products, F.lit(intercept))


def score(
    model: PipelineModel, df: DataFrame, output_col: str = PREDICTION
) -> DataFrame:
    """Add a prediction column to `df`. Linear models use native, code-generated expressions."""
    if is_linear(model):
        intercept, *coefficients = get_linear_terms(model).values()
        return df.withColumn(
            output_col,
            linear_prediction(intercept, coefficients, get_input_columns(model)),
        )
    if isinstance(model, ForestPipeline):
        return df.withColumn(
            output_col, forest_estimate(model.trees, get_input_columns(model))
        )
    return (
        model.transform(df)
        .drop(_VECTOR_COLUMN)
        .withColumnRenamed(PREDICTION, output_col)
    )


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(spark: SparkSession, path: str) -> PipelineModel:
    if not Folder(spark, path).has("metadata"):
        raise MissingInputError(f"there is no saved model at {path}; train one first")
    model = PipelineModel.load(path)
    *earlier_stages, last_stage = model.stages
    if not isinstance(last_stage, RandomForestRegressionModel):
        return model
    nodes_df = spark.read.parquet(
        f"{path}/stages/{len(earlier_stages)}_{last_stage.uid}/data"
    )
    return ForestPipeline(model.stages, read_trees(nodes_df))


def get_input_columns(model: PipelineModel) -> list[str]:
    return model.stages[0].getInputCols()


def is_linear(model: PipelineModel) -> bool:
    return isinstance(model.stages[-1], GeneralizedLinearRegressionModel)


def get_linear_terms(model: PipelineModel) -> dict[str, float]:
    """Return the `intercept` and each feature's coefficient on the original feature scale."""
    regression = model.stages[-1]
    coefficients = zip(
        get_input_columns(model),
        regression.coefficients.toArray().tolist(),
        strict=True,
    )
    return {"intercept": regression.intercept, **dict(coefficients)}


def get_top_feature_importances(
    forest: PipelineModel, top_n: int = NUM_TOP_FEATURES
) -> list[tuple[str, float]]:
    """Return the top (feature, importance) pairs, ranked by share of variance reduction."""
    importances = zip(
        get_input_columns(forest),
        forest.stages[-1].featureImportances.toArray().tolist(),
    )
    return sorted(importances, key=lambda entry: -entry[1])[:top_n]


def top_inputs(
    spark: SparkSession, forest: PipelineModel, top_n: int = NUM_TOP_FEATURES
) -> DataFrame:
    """Return the result of `get_top_feature_importances` as a ranked DataFrame."""
    rows = [
        (rank, *entry)
        for rank, entry in enumerate(get_top_feature_importances(forest, top_n), 1)
    ]
    return create_local_df(
        spark, rows, "rank_no int, feature string, importance double"
    )

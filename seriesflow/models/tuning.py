"""Hyperparameter tuning on a validation period.

Both grid searches split the training set again by time to avoid leakage from the test period.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import utc
from seriesflow.models import evaluation, regressors, ridge
from seriesflow.operators.split import Split, compute_split

PENALTIES = (0.01, 0.1, 1.0, 10.0)
TREE_COUNTS = (20, 100)
DEPTHS = (5, 10)


def _format_validation_scores(
    scores_df: DataFrame, split: Split, *param_cols: str
) -> DataFrame:
    return scores_df.select(
        *param_cols,
        F.lit(split.train_rows).cast("bigint").alias("fit_rows"),
        F.col("test_rows").alias("validation_rows"),
        "rmse",
        "mae",
    )


def evaluate_linear_penalties(
    train_df: DataFrame, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Compute validation error per penalty from one training pass. Ties favour the larger one."""
    split = compute_split(train_df).require_both_sides()
    fit_df = split.train(train_df).withColumn(
        "month_start", utc.month_start("datetime")
    )
    moments = reduce(
        ridge.Moments.merge, ridge.collect_moments(fit_df, "month_start").values()
    )
    predictions = {
        float(penalty): regressors.linear_prediction(*moments.solve(penalty)[1:])
        for penalty in penalties
    }
    scores_df = evaluation.compare(split.test(train_df), predictions, "penalty")
    return evaluation.mark_best(
        _format_validation_scores(scores_df, split, "penalty"), F.desc("penalty")
    )


def evaluate_forest_sizes(
    train_df: DataFrame,
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
) -> DataFrame:
    """Compute validation error per tree count and depth. Ties favour the smaller forest."""
    split = compute_split(train_df).require_both_sides()
    sizes = list(product(tree_counts, depths))
    models = regressors.fit_forests(split.train(train_df), sizes)
    forests = {
        f"{num_trees}x{depth}": model
        for (num_trees, depth), model in zip(sizes, models)
    }
    size = F.split("model", "x").cast("array<int>")
    scores_df = evaluation.evaluate(forests, split.test(train_df)).withColumns(
        {"trees": size[0], "max_depth": size[1]}
    )
    return evaluation.mark_best(
        _format_validation_scores(scores_df, split, "trees", "max_depth"),
        "trees",
        "max_depth",
    )

"""Regression metrics as aggregate expressions, for evaluating any number of groups in one pass."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Means of equal values differ by rounding error; treat a relative stddev below this as constant.
CONSTANT_TOLERANCE = 1e-12


def has_variance(values: Column) -> Column:
    """Check whether a group's values vary beyond the floating-point tolerance."""
    return F.sqrt(F.var_pop(values)) > CONSTANT_TOLERANCE * F.abs(F.avg(values))


def _mse(actual: Column, predicted: Column) -> Column:
    error = predicted - actual
    return F.avg(error * error)


def rmse(actual: Column, predicted: Column) -> Column:
    return F.sqrt(_mse(actual, predicted))


def mae(actual: Column, predicted: Column) -> Column:
    return F.avg(F.abs(predicted - actual))


def r2(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null if the actual values have no variance."""
    return F.when(
        has_variance(actual),
        1 - F.try_divide(_mse(actual, predicted), F.var_pop(actual)),
    )


def regression_metrics(
    actual_col: str = "pm25", predicted_col: str = "predicted_pm25"
) -> list[Column]:
    """Return the `rmse`, `mae` and `r2` aggregate expressions."""
    columns = F.col(actual_col), F.col(predicted_col)
    return [
        rmse(*columns).alias("rmse"),
        mae(*columns).alias("mae"),
        r2(*columns).alias("r2"),
    ]

"""Forecast error metrics as aggregate expressions. Undefined metrics are null; percentages are scaled by 100."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

# Denominators used by safe_mape and shifted_mape when the actual value is 0.
SAFE_MAPE_FLOOR = 1e-6
SHIFTED_MAPE_EPSILON = 1e-10


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(actual - predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(_mse(actual, predicted))


def mape(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute percentage error (MAPE) over non-zero actuals, to exclude days a shop was closed."""
    return _mean_absolute_percentage(actual - predicted, actual)


def safe_mape(actual: Column, predicted: Column) -> Column:
    """Compute MAPE over all rows, using a denominator of at least ``SAFE_MAPE_FLOOR``."""
    return _mean_absolute_percentage(
        actual - predicted, greatest(F.abs(actual), lit(SAFE_MAPE_FLOOR))
    )


def shifted_mape(actual: Column, predicted: Column) -> Column:
    """Compute MAPE over all rows, adding ``SHIFTED_MAPE_EPSILON`` to the denominator."""
    return _mean_absolute_percentage(actual - predicted, actual + SHIFTED_MAPE_EPSILON)


def r2(actual: Column, predicted: Column) -> Column:
    """Compute the coefficient of determination (R-squared), using the mean of the actuals as the baseline."""
    unexplained_fraction = try_divide(_mse(actual, predicted), var_pop(actual))
    return when(F.min(actual) < F.max(actual), 1 - unexplained_fraction)


def adjusted_r2(actual: Column, predicted: Column, num_predictors: int) -> Column:
    """Compute :func:`r2` adjusted for the number of predictors in the model."""
    n = count(actual)
    return when(
        n > num_predictors + 1,
        1 - (1 - r2(actual, predicted)) * (n - 1) / (n - num_predictors - 1),
    )


METRICS = {
    metric.__name__: metric for metric in (mae, rmse, mape, safe_mape, shifted_mape, r2)
}


def metric_columns(
    actual: str, predicted: str, *metric_names: str, prefix: str = ""
) -> list[Column]:
    """Build ``agg`` expressions for the named ``METRICS``, each aliased as ``<prefix><name>``."""
    return [
        METRICS[name](col(actual), col(predicted)).alias(prefix + name)
        for name in metric_names
    ]


def _mse(actual: Column, predicted: Column) -> Column:
    error = actual - predicted
    return avg(error * error)


def _mean_absolute_percentage(error: Column, denominator: Column) -> Column:
    return 100 * avg(F.abs(try_divide(error, denominator)))

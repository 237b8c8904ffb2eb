"""Shared numeric helpers that keep calculations consistent across jobs."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    isnull,
    least,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

# Compare values at this precision so that floating-point summation order cannot break ties.
COMPARISON_DECIMALS = 6

# Rank averages at a higher precision, since they are far less noisy than the individual values.
RANKING_DECIMALS = 9

# Relative tolerance for treating a column as constant, since mean imputation can introduce rounding error.
FLOAT_TOLERANCE = 1e-13

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def round_to_cents(amount: Column) -> Column:
    """Round a monetary amount to two decimal places."""
    return F.round(amount, 2)


def round_for_comparison(value: Column | str) -> Column:
    """Round a computed value so that floating-point noise does not affect comparisons."""
    return F.round(value, COMPARISON_DECIMALS)


def floor_at_zero(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of any number of columns."""
    return reduce(operator.add, columns, lit(0.0))


def null_counts(columns: Iterable[str]) -> list[Column]:
    """Build a null-count aggregate for each column, aliased to the column name."""
    return [count_if(isnull(name)).alias(name) for name in columns]


def equal_width_bin(
    value: Column, low: Column, high: Column, num_bins: Column
) -> Column:
    """Return the zero-based bin index. The last bin includes ``high``, and a zero-width range maps to bin 0."""
    bin_index = floor((value - low) * num_bins / (high - low))
    return when(high > low, least(bin_index, num_bins - 1)).otherwise(0).cast("int")


def bin_lower_edge(
    bin_index: Column, low: Column, high: Column, num_bins: Column
) -> Column:
    """Return the lower edge of a bin assigned by :func:`equal_width_bin`."""
    return low + bin_index * (high - low) / num_bins


def tukey_fences(
    q1: Column, q3: Column, iqr_multiplier: float = 1.5
) -> dict[str, Column]:
    """Compute Tukey's ``lower_fence`` and ``upper_fence``, ``iqr_multiplier`` IQRs outside the quartiles."""
    margin = (q3 - q1) * iqr_multiplier
    return {
        "lower_fence": round_for_comparison(q1 - margin),
        "upper_fence": round_for_comparison(q3 + margin),
    }


def outlier_side(value: Column) -> Column:
    """Return ``low`` or ``high`` for a value strictly outside its row's :func:`tukey_fences`, otherwise null."""
    return when(value < col("lower_fence"), "low").when(
        value > col("upper_fence"), "high"
    )


def recode(
    code: Column, labels: Mapping[object, str], keep_unmapped: bool = False
) -> Column:
    """Map codes to labels. Unmapped codes become null, or are cast to string if ``keep_unmapped`` is set."""
    label = try_element_at(
        map_from_arrays(lit(list(labels)), lit(list(labels.values()))), code
    )
    return coalesce(label, code.cast("string")) if keep_unmapped else label

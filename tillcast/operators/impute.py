"""Null imputation. Non-null values never change, and a null with no data to impute from stays null.

The ``fit_`` functions compute one fill value per column from a table of any size, for ``DataFrame.fillna`` to apply
to that table or another. The others impute a daily table from its own rows; their ``weight`` column lets one row
represent all bookings of its day, and ``fit_on`` selects the rows to fit on, such as the training years. They
repartition by key into ``num_partitions`` partitions, which defaults to the session's shuffle partition count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    dayofyear,
    desc,
    desc_nulls_last,
    first,
    isnull,
    lit,
    month,
    percentile,
    when,
)

from tillcast.functions.calendar import month_day_number
from tillcast.operators.ordering import top_k
from tillcast.operators.packed import PackedSeries
from tillcast.operators.quantiles import column_quantiles, melt, merge_equal_values


def fit_medians(
    df: DataFrame | PackedSeries,
    columns: Sequence[str],
    weight: str | None = None,
    default: float | None = 0.0,
) -> dict[str, float]:
    """Return each column's exact interpolated median. All-null columns get ``default``, or are omitted if it is None."""
    return _with_default(column_quantiles(df, columns, 0.5, weight), columns, default)


def fit_modes(
    df: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    default: float | None = 0.0,
) -> dict[str, float]:
    """Return the mode of each numeric column, breaking ties by the smallest value."""
    counts = merge_equal_values(melt(df, columns, weight), ["column_no"])
    modes = top_k(counts, [desc("weight"), "value"], 1, by=["column_no"]).collect()
    return _with_default(
        {columns[mode.column_no]: mode.value for mode in modes}, columns, default
    )


def fill_group_mean(
    daily_df: DataFrame,
    by: Sequence[Column | str],
    columns: Sequence[str],
    weight: str | None = None,
    fit_on: Column | bool = True,
) -> DataFrame:
    """Fill nulls with the mean of their group."""
    window = Window.partitionBy(*by)
    row_weight = when(lit(fit_on), col(weight) if weight else 1)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * row_weight).over(window) / F.sum(
            when(value.isNotNull(), row_weight)
        ).over(window)

    return daily_df.withColumns(
        {name: coalesce(name, weighted_mean(col(name))) for name in columns}
    )


def weighted_median(column: Column | str, weight: str) -> Column:
    """Return an aggregate expression for the exact weighted median of a daily table's column."""
    return percentile(column, 0.5, col(weight))


def add_group_mode(
    daily_df: DataFrame, by: Sequence[str], column: str, weight: str, output_col: str
) -> DataFrame:
    """Add the most frequent non-null value of each group, breaking ties by the smallest value."""
    frequency = when(
        col(column).isNotNull(), F.sum(weight).over(Window.partitionBy(*by, column))
    )
    frequency_window = Window.partitionBy(*by).orderBy(
        desc_nulls_last(output_col), column
    )
    return daily_df.withColumn(output_col, frequency).withColumn(
        output_col, first(column).over(frequency_window)
    )


def fill_seasonal(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    columns: Sequence[str],
    fallback: Literal["month", "overall"] | None = "month",
    weight: str | None = None,
    fit_on: Column | bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Fill nulls with the mean of the same month and day across all years.

    Remaining nulls fall back to the calendar-month mean or the overall mean, which include the values just imputed.
    """
    filled_df = fill_group_mean(
        _repartition_by_keys(daily_df, keys, num_partitions),
        [*keys, month_day_number(date_col)],
        columns,
        weight,
        fit_on,
    )
    if fallback is None:
        return filled_df
    fallback_keys = {"month": [*keys, month(date_col)], "overall": keys}[fallback]
    return fill_group_mean(filled_df, fallback_keys, columns, weight, fit_on)


def add_anomaly(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    column: str,
    fit_on: Column | bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a column's day-of-year mean (``normal``), its deviation from that mean (``anomaly``) and ``was_filled``.

    Nulls are filled with the normal, falling back to the overall mean after that fill. An unknown anomaly is set to 0.
    """
    normal = avg(when(lit(fit_on), col(column))).over(
        Window.partitionBy(*keys, dayofyear(date_col))
    )
    with_normal = (
        _repartition_by_keys(daily_df, keys, num_partitions)
        .withColumns({"normal": normal, "was_filled": isnull(column)})
        .withColumn(column, coalesce(column, "normal"))
    )
    return fill_group_mean(with_normal, keys, [column], fit_on=fit_on).withColumns(
        {
            "anomaly": coalesce(col(column) - col("normal"), lit(0.0)),
            "was_filled": col("was_filled") & col(column).isNotNull(),
        }
    )


def _repartition_by_keys(
    daily_df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``keys``. Spark skips the shuffle if the input is already partitioned this way."""
    return (
        daily_df.repartition(num_partitions, *keys)
        if num_partitions
        else daily_df.repartition(*keys)
    )


def _with_default(
    fill_values: dict[str, float], columns: Sequence[str], default: float | None
) -> dict[str, float]:
    return (
        fill_values
        if default is None
        else dict.fromkeys(columns, default) | fill_values
    )

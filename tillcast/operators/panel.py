"""Aggregation of bookings into daily tables with one row per series and date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillcast.functions.numeric import round_to_cents


@dataclass(frozen=True)
class SeriesSpec:
    """The key, date and target columns of a time series table."""

    keys: tuple[str, ...]
    date: str = "sale_date"
    target: str = "revenue"

    @property
    def grain(self) -> list[str]:
        """The columns that uniquely identify a row of the daily table."""
        return [*self.keys, self.date]

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by the series keys and ordered by date."""
        return Window.partitionBy(*self.keys).orderBy(self.date)


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, recording each table's name in ``source_col``. Missing columns are null."""
    return union_all(
        [table.withColumn(source_col, lit(name)) for name, table in tables.items()]
    )


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name. Missing columns are null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def to_panel(bookings: DataFrame, series: SeriesSpec, *extra_aggs: Column) -> DataFrame:
    """Sum the target per series and date, along with any extra aggregates. The sum is null if all values are null."""
    return bookings.groupBy(series.grain).agg(
        F.sum(series.target).alias(series.target), *extra_aggs
    )


def daily_totals(
    bookings: DataFrame,
    series: SeriesSpec,
    *extra_aggs: Column,
    empty_sum: float | None = None,
) -> DataFrame:
    """Return the ``total`` per series and date, rounded to cents, or ``empty_sum`` if all its bookings are null."""
    total = coalesce(round_to_cents(F.sum(series.target)), lit(empty_sum))
    return bookings.groupBy(series.grain).agg(total.alias("total"), *extra_aggs)


def is_closed(total: Column) -> Column:
    """Return whether a day's total is 0. A null total does not mean that the shop was closed."""
    return total.eqNullSafe(0.0)

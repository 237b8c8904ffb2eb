"""Train/test splits and time series cross-validation folds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillcast.operators.ordering import add_row_number
from tillcast.sources.scratch import materialize
from tillcast.operators.panel import SeriesSpec
from tillcast.periods import Period

RANDOM_BUCKETS = 1_024


def split_by_dates(periods: Mapping[str, Period], column: str = "sale_date") -> Column:
    """Return the name of the period containing each row's date, or ``outside`` if none does."""
    labels = (when(period.contains(column), name) for name, period in periods.items())
    return coalesce(*labels, lit("outside"))


def split_at(cutoff: date, column: str = "sale_date") -> Column:
    """Label rows before the cutoff ``train`` and all others ``test``."""
    return when(col(column) < cutoff, "train").otherwise("test")


def split_fraction(
    df: DataFrame,
    order_by: Sequence[str],
    train_percent: int = 80,
    numbered: bool = True,
) -> DataFrame:
    """Add a ``split`` column that assigns exactly the first ``train_percent`` percent of rows to train, rounded down.

    If ``numbered`` is true, also add a ``position`` column, which requires a global sort. Otherwise the table is not
    sorted, and ``order_by`` must start with a date column and uniquely identify each row.
    """
    if numbered:
        materialized_df = add_row_number(df, order_by)
        is_train = col("position") <= materialized_df.count() * train_percent // 100
    else:
        materialized_df = materialize(df)
        is_train = _is_in_first_percent(materialized_df, order_by, train_percent)
    return materialized_df.withColumn(
        "split", when(is_train, "train").otherwise("test")
    )


def split_random(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a reproducible random train/test ``split`` column. Rows with the same key get the same split.

    Keys are hashed into buckets, which are greedily assigned to the test set if they fit within its target size.
    The test fraction therefore holds even if a single key accounts for a large share of the rows.
    """
    bucket = pmod(xxhash64(lit(seed), key), lit(RANDOM_BUCKETS))
    bucket_sizes = sorted(df.groupBy(bucket).count().collect())
    remaining_rows = test_fraction * sum(size for _, size in bucket_sizes)
    test_buckets = []
    for bucket_id, size in bucket_sizes:
        if size <= remaining_rows:
            test_buckets.append(bucket_id)
            remaining_rows -= size
    return df.withColumn(
        "split", when(bucket.isin(test_buckets), "test").otherwise("train")
    )


def distinct_dates(df: DataFrame, column: str = "sale_date") -> list[date]:
    """Return the sorted distinct dates. Collecting is safe because there is at most one per calendar day."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


@dataclass(frozen=True)
class ExpandingFolds:
    """Expanding-window folds over a whole table: each validates on a block of dates and trains on all earlier dates."""

    starts: list[date]
    column: str = "sale_date"

    @classmethod
    def fit(
        cls, df: DataFrame, num_folds: int = 5, column: str = "sale_date"
    ) -> ExpandingFolds:
        """Split the latest dates into ``num_folds`` blocks of ``n // (num_folds + 1)``. Too few dates give no folds."""
        dates = distinct_dates(df, column)
        fold_size = len(dates) // (num_folds + 1)
        return cls(
            (
                [dates[(fold - num_folds) * fold_size] for fold in range(num_folds)]
                if fold_size
                else []
            ),
            column,
        )

    def __len__(self) -> int:
        return len(self.starts)

    def number(self) -> Column:
        """Return each row's validation fold index, or -1. A fold trains on all rows with a lower index."""
        return sum(
            ((col(self.column) >= start).cast("int") for start in self.starts), lit(-1)
        )


def folds_per_series(
    df: DataFrame, series: SeriesSpec, num_folds: int = 5
) -> DataFrame:
    """Return fold date boundaries and row counts, splitting each series separately as in :class:`ExpandingFolds`."""
    full_window = series.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_dates = count("*").over(full_window)
    blocks_from_end = try_divide(
        num_dates - row_number().over(series.window), floor(num_dates / (num_folds + 1))
    )
    daily_counts_df = df.groupBy(series.grain).count()
    folds_df = daily_counts_df.withColumns(
        {
            "fold": (num_folds - 1 - floor(blocks_from_end)).cast("int"),
            "previous_date": lag(series.date).over(series.window),
            "rows_before": F.sum("count").over(series.window) - col("count"),
        }
    )
    return (
        folds_df.where(col("fold") >= 0)
        .groupBy(*series.keys, "fold")
        .agg(
            F.min("previous_date").alias("train_end"),
            F.min(series.date).alias("val_start"),
            F.max(series.date).alias("val_end"),
            F.min("rows_before").alias("n_train"),
            F.sum("count").alias("n_val"),
        )
    )


def _is_in_first_percent(
    df: DataFrame, order_by: Sequence[str], percent: int
) -> Column:
    """Return a predicate for the first ``percent`` percent of rows, sorting only the keys on the boundary date."""
    daily_counts = df.groupBy(order_by[0]).count().orderBy(order_by[0]).collect()
    remaining_rows = (
        sum(row_count for _, row_count in daily_counts) * min(percent, 100) // 100
    )
    for day, row_count in daily_counts:
        if 0 < remaining_rows <= row_count:
            keys_df = df.where(col(order_by[0]).eqNullSafe(day)).select(*order_by)
            last_row = (
                add_row_number(keys_df, order_by)
                .where(col("position") == remaining_rows)
                .first()
            )
            return struct(*order_by) <= struct(
                *(
                    lit(last_row[key]).cast(dtype).alias(key)
                    for key, dtype in keys_df.dtypes
                )
            )
        remaining_rows -= row_count
    return lit(False)

"""Single-pass means and centred cross products of many columns, for correlations and linear models.

Fifty columns have over a thousand pairs. That is too many aggregates for Spark's code generation, but only one matrix
product per Arrow batch, so tasks compute partial sums with NumPy and Spark merges them per column pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillcast.functions.numeric import FLOAT_TOLERANCE
from tillcast.session import ship_with_tasks

PARTIAL_SCHEMA = (
    "group bigint, i bigint, j bigint, n bigint, mean_i double, mean_j double, scatter_ij double, "
    "scatter_i double, scatter_j double, squares_i double, squares_j double"
)
MAX_OPEN_GROUPS = 2_000

# A scatter below this fraction of its underlying sum of squares is treated as round-off error in a constant column.
ROUNDOFF_TOLERANCE = 1e-12


def pair_moments(
    df: DataFrame,
    columns: Sequence[str],
    group: Column | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return one row of moments per ``group`` (a non-null integer) and co-occurring pair of column indices ``i <= j``.

    Over the ``n`` rows where both columns are non-null, ``mean_i`` and ``mean_j`` are their means, ``scatter_i`` and
    ``scatter_j`` their sums of squared deviations and ``scatter_ij`` the sum of products of their deviations. The
    scatter of a column that is constant on these rows is exactly 0. ``weight`` holds integer frequency weights.
    """
    group_key = (lit(0) if group is None else group).cast("long").alias("_group")
    row_weight = (col(weight) if weight else lit(1)).cast("double").alias("_weight")
    numeric_df = df.select(
        group_key, row_weight, *(col(name).cast("double") for name in columns)
    )
    pair_window = Window.partitionBy("group", "i", "j")
    partials = numeric_df.mapInArrow(_summarize_partition, PARTIAL_SCHEMA).withColumns(
        {
            f"offset_{side}": col(f"mean_{side}")
            - F.min(f"mean_{side}").over(pair_window)
            for side in "ij"
        }
    )

    # Partial means are expressed as offsets from their minimum, so that a constant column contributes exact zeros.
    def sum_offsets(side: str) -> Column:
        return F.sum(col("n") * col(f"offset_{side}"))

    def merge_scatter(name: str, left: str, right: str) -> Column:
        scatter_about_min = F.sum(
            col(name) + col("n") * col(f"offset_{left}") * col(f"offset_{right}")
        )
        return scatter_about_min - sum_offsets(left) * sum_offsets(right) / F.sum("n")

    def merge_column_scatter(side: str) -> Column:
        merged = merge_scatter(f"scatter_{side}", side, side)
        summation_error = F.sum(f"squares_{side}") * ROUNDOFF_TOLERANCE
        representation_error = (
            F.sum("n") * (F.min(f"mean_{side}") * FLOAT_TOLERANCE) ** 2
        )
        return when(merged > summation_error + representation_error, merged).otherwise(
            0.0
        )

    return partials.groupBy("group", "i", "j").agg(
        F.sum("n").alias("n"),
        *(
            (F.min(f"mean_{side}") + sum_offsets(side) / F.sum("n")).alias(
                f"mean_{side}"
            )
            for side in "ij"
        ),
        *(merge_column_scatter(side).alias(f"scatter_{side}") for side in "ij"),
        merge_scatter("scatter_ij", "i", "j").alias("scatter_ij"),
    )


class _MomentAccumulator:
    """Running sums for one group, with each column shifted by its first non-null value.

    Entry (i, j) covers the rows where both columns are non-null.
    """

    def __init__(self, width: int) -> None:
        self.origin = np.full(width, np.nan)
        self.count, self.total, self.squares, self.products = np.zeros(
            (4, width, width)
        )

    def add(self, weights: np.ndarray, rows: np.ndarray) -> None:
        is_valid = ~np.isnan(rows)
        first_values = rows[is_valid.argmax(axis=0), np.arange(rows.shape[1])]
        self.origin = np.where(np.isnan(self.origin), first_values, self.origin)
        shifted = rows - self.origin
        if is_valid.all():
            # Without nulls every column has the same mask, so NumPy can broadcast a single column of ones.
            mask = np.ones((len(rows), 1))
        else:
            mask = is_valid.astype(float)
            shifted = np.where(is_valid, shifted, 0.0)
        weighted_mask = mask * weights
        self.count += mask.T @ weighted_mask
        self.total += shifted.T @ weighted_mask
        self.squares += (shifted * shifted).T @ weighted_mask
        self.products += shifted.T @ (shifted * weights)

    def centred(self, group: int) -> list[np.ndarray]:
        """Return the centred moments as one array per column of ``PARTIAL_SCHEMA``."""
        i, j = np.nonzero(np.triu(self.count))
        n = self.count[i, j]
        sum_i = self.total[i, j]
        sum_j = self.total[j, i]
        squares_i = self.squares[i, j]
        squares_j = self.squares[j, i]
        keys = [np.full(len(i), group), i, j, n.astype(np.int64)]
        means = [self.origin[i] + sum_i / n, self.origin[j] + sum_j / n]
        scatters = [
            self.products[i, j] - sum_i * sum_j / n,
            squares_i - sum_i**2 / n,
            squares_j - sum_j**2 / n,
        ]
        return [*keys, *means, *scatters, squares_i, squares_j]


@ship_with_tasks
def _summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    accumulators: dict[int, _MomentAccumulator] = {}
    for batch in batches:
        keys, *columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        for key, rows in _split_by_key(keys, np.array(columns).T):
            if key not in accumulators:
                accumulators[key] = _MomentAccumulator(len(columns) - 1)
            accumulators[key].add(rows[:, :1], rows[:, 1:])
        if len(accumulators) > MAX_OPEN_GROUPS:
            yield _flush(accumulators)
    if accumulators:
        yield _flush(accumulators)


def _split_by_key(
    keys: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    for key, row_indices in zip(unique_keys.tolist(), np.split(order, starts[1:])):
        yield key, rows if len(unique_keys) == 1 else rows[row_indices]


def _flush(accumulators: dict[int, _MomentAccumulator]) -> pa.RecordBatch:
    partials = [accumulator.centred(key) for key, accumulator in accumulators.items()]
    accumulators.clear()
    names = [column.split()[0] for column in PARTIAL_SCHEMA.split(",")]
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*partials)], names=names
    )

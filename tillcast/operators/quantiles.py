"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task, and ``percentile_approx`` is not exact.
The functions here operate on *value tables*: any grouping columns, a double ``value``, and a frequency ``weight``
giving the number of rows that the value represents.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tillcast.errors import DataCheckError
from tillcast.operators.enrich import join_summary
from tillcast.operators.packed import PackedSeries
from tillcast.sources.scratch import cached, materialize_summary

CELLS_PER_PASS = 65_536

# Finite values converge in far fewer passes; only infinite values reach this limit.
MAX_PASSES = 64

CELL_SCHEMA = "column_no bigint, cell bigint, size bigint, low double, high double"
VALUE_SCHEMA = "column_no bigint, value double, weight bigint"

# Number of low-order bits (out of 64) in which values in the same cell of a block's histogram may differ.
BITS_WITHIN_CELL = 45


def melt(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """Unpivot numeric columns into a value table, dropping nulls.

    The result can be grouped by ``column_name`` or, several times faster, by ``column_no``, the index in ``columns``.
    """
    row_weight = (col(weight) if weight else lit(1)).cast("long").alias("weight")
    exploded = posexplode(array(*(col(name).cast("double") for name in columns))).alias(
        "column_no", "value"
    )
    long_df = df.select(row_weight, exploded).where(col("value").isNotNull())
    return long_df.withColumn("column_name", get(lit(list(columns)), "column_no"))


def merge_equal_values(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the weights of duplicate values within each group of a value table, which makes later passes cheap."""
    return values_df.groupBy(*by, "value").agg(F.sum("weight").alias("weight"))


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each non-null value of a column per group, returning a value table."""
    non_null_df = df.where(col(column).isNotNull())
    return non_null_df.groupBy(*by, col(column).alias("value")).agg(
        count("*").alias("weight")
    )


def exact_quantiles(
    values_df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    num_cells: int = CELLS_PER_PASS,
) -> DataFrame:
    """Return one row per group, with a column per probability p: the value interpolated at position ``p * (n - 1)``.

    The first pass builds a histogram whose cells (bins) hold values of similar magnitude. Each later pass splits only
    the cells that contain a target rank into ``num_cells`` finer ones, until each holds a single value. Two passes
    resolve millions of distinct values and three resolve billions; only cell counts are shuffled. The grouping
    columns must not be null, and ``values_df`` should be cheap to rescan.

    Each cell is a row with its value range ``low`` to ``high``, its total weight ``size``, the cumulative weight
    ``below`` it and the total weight ``n`` of its group.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    values_df = values_df.select(*by, "value", "weight")
    coarse_cells = _count_cells(values_df, by, _round_to_leading_bits(value))
    contains_quantile = _contains_any_quantile(probabilities.values())
    target_cells = materialize_summary(
        _add_cumulative_weights(coarse_cells, by).where(contains_quantile)
    )

    subcell_key = when(col("size") <= num_cells, value).otherwise(
        floor((value - low) / (high - low) * num_cells)
    )
    for _ in range(MAX_PASSES):
        unresolved_cells = target_cells.where(low < high)
        if unresolved_cells.isEmpty():
            return target_cells.groupBy(*by).agg(
                *(_interpolate(p).alias(name) for name, p in probabilities.items())
            )
        candidates_df = join_summary(
            values_df, unresolved_cells, by, provided=value.between(low, high)
        ).where(low.isNotNull())
        refined_cells = _refine_cumulative_weights(
            _count_cells(candidates_df, [*by, "n", "below"], subcell_key), by
        ).where(contains_quantile)
        target_cells = materialize_summary(
            refined_cells.unionByName(target_cells.where(low == high))
        )
    raise DataCheckError("Quantiles need finite values")


def column_quantiles(
    df: DataFrame | PackedSeries,
    columns: Sequence[str],
    probability: float,
    weight: str | None = None,
) -> dict[str, float]:
    """Return the exact quantile of each column, omitting columns with no non-null values."""

    def collect_quantiles(values_df: DataFrame) -> dict[str, float]:
        quantiles_df = exact_quantiles(
            values_df, ["column_no"], {"quantile": probability}
        )
        return {
            columns[column_no]: quantile
            for column_no, quantile in quantiles_df.collect()
        }

    if not isinstance(df, PackedSeries):
        return collect_quantiles(melt(df, columns, weight))
    if weight:
        return collect_quantiles(melt(df.rows(), columns, weight))
    with cached(_compress_for_quantile(df, list(columns), probability)) as values_df:
        return collect_quantiles(values_df)


def _compress_for_quantile(
    packed: PackedSeries, columns: list[str], probability: float
) -> DataFrame:
    """Build a much smaller value table with exactly the same quantile in each column.

    The first pass finds the cells that contain the quantile. The second clips all values to the bounds of those
    cells, which preserves ranks and lets each task merge the clipped values.
    """
    grouped_cells = packed.map_blocks(
        partial(_block_histogram, columns), CELL_SCHEMA
    ).groupBy("column_no", "cell")
    histogram = grouped_cells.agg(
        F.sum("size").alias("size"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    target_cells = _add_cumulative_weights(histogram, ["column_no"]).where(
        _contains_any_quantile([probability])
    )
    bound_rows = (
        target_cells.groupBy("column_no").agg(F.min("low"), F.max("high")).collect()
    )
    bounds = dict.fromkeys(columns, (0.0, 0.0)) | {
        columns[column_no]: (low, high) for column_no, low, high in bound_rows
    }
    return packed.map_blocks(
        partial(_count_clipped_values, [(name, *bounds[name]) for name in columns]),
        VALUE_SCHEMA,
    )


def _block_histogram(columns: list[str], block: pa.RecordBatch) -> pa.RecordBatch:
    histograms = []
    for name in columns:
        values = np.sort(_non_null_values(block[name]))
        cell_ids = values.view(np.int64) >> BITS_WITHIN_CELL
        starts = np.flatnonzero(np.diff(cell_ids, prepend=cell_ids[:1] - 1))
        sizes = np.diff(starts, append=len(values))
        histograms.append(
            (cell_ids[starts], sizes, values[starts], values[starts + sizes - 1])
        )
    return _numbered_batch(histograms, CELL_SCHEMA)


def _count_clipped_values(
    bounds: list[tuple[str, float, float]], block: pa.RecordBatch
) -> pa.RecordBatch:
    # NaN sorts above all numbers, as it does in Spark.
    clipped = (
        np.fmin(np.maximum(_non_null_values(block[name]), low), high)
        for name, low, high in bounds
    )
    return _numbered_batch(
        [np.unique(values, return_counts=True) for values in clipped], VALUE_SCHEMA
    )


def _non_null_values(column: pa.Array) -> np.ndarray:
    """Return the non-null values as doubles, normalizing -0.0 to 0.0."""
    return np.add(column.drop_null().to_numpy(), 0.0, dtype=float)


def _numbered_batch(parts: list[tuple[np.ndarray, ...]], schema: str) -> pa.RecordBatch:
    column_indices = np.repeat(np.arange(len(parts)), [len(part[0]) for part in parts])
    names = [column.split()[0] for column in schema.split(",")]
    return pa.record_batch(
        [column_indices, *map(np.concatenate, zip(*parts))], names=names
    )


def _round_to_leading_bits(value: Column) -> Column:
    """Round to nine significant bits with Veltkamp splitting, which preserves order and needs no logarithm."""
    clamped = greatest(least(value, lit(1e290)), lit(-1e290))
    scaled = clamped * float(2**44 + 1)
    return scaled - (scaled - clamped)


def _count_cells(
    values_df: DataFrame, keys: Sequence[str], cell_key: Column
) -> DataFrame:
    return values_df.groupBy(*keys, cell_key.alias("cell")).agg(
        F.sum("weight").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _add_cumulative_weights(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``n`` and ``below`` to cells that together cover all values of their groups."""
    totals = {
        "n": F.sum("size").over(Window.partitionBy(*by)),
        "below": lit(0).cast("long"),
    }
    return _refine_cumulative_weights(cells.withColumns(totals), by)


def _refine_cumulative_weights(subcells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Update ``below`` from the cumulative weight below the parent cell to that below each subcell."""
    running_total = F.sum("size").over(Window.partitionBy(*by, "below").orderBy("low"))
    return subcells.select(
        *by,
        "n",
        (col("below") + running_total - col("size")).alias("below"),
        "size",
        "low",
        "high",
    )


def _contains_any_quantile(probabilities: Iterable[float]) -> Column:
    positions = [_quantile_position(probability) for probability in probabilities]
    return greatest(
        *(
            _contains_rank(round_func(position))
            for position in positions
            for round_func in (floor, ceil)
        )
    )


def _quantile_position(probability: float) -> Column:
    return (col("n") - 1) * float(probability)


def _contains_rank(rank: Column) -> Column:
    return (col("below") <= rank) & (rank < col("below") + col("size"))


def _interpolate(probability: float) -> Column:
    position = _quantile_position(probability)
    lower = F.max(when(_contains_rank(floor(position)), col("low")))
    upper = F.max(when(_contains_rank(ceil(position)), col("low")))
    return lower + (upper - lower) * F.max(position - floor(position))

"""Lag, rolling and EWMA features. They require a daily table and are computed independently for each series.

Offsets are in rows, not days, unless the name says otherwise. The default ``shift=1`` excludes the current
row to prevent target leakage; use ``shift=0`` for smoothing.

Functions that accept :class:`PackedSeries` compute the same values from its blocks instead of using window functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    expr,
    floor,
    isnull,
    lag,
    last,
    least,
    lit,
    log1p,
    row_number,
    stddev_samp,
    when,
)

from tillcast.operators import packed_history
from tillcast.operators.packed import Feature, PackedSeries
from tillcast.operators.panel import SeriesSpec

Panel = TypeVar("Panel", DataFrame, PackedSeries)

STATISTICS = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}

# Block size for the cumulative log decay in ``add_ewma``: exp(size) fits in a double, and exp(-size) is negligible.
CLOCK_BLOCK = 200.0


def lag_features(
    series: SeriesSpec | PackedSeries, offsets: Iterable[int]
) -> dict[str, Column | Feature]:
    """Build ``lag_<k>``, the target k rows earlier, for each offset k."""
    if isinstance(series, PackedSeries):
        return {
            f"lag_{offset}": partial(packed_history.lag, series.target, offset)
            for offset in offsets
        }
    return {
        f"lag_{offset}": lag(series.target, offset).over(series.window)
        for offset in offsets
    }


def lag_by_days(series: SeriesSpec, days: int) -> Column:
    """Return the target exactly ``days`` calendar days earlier, or null if the series has no row on that date."""
    # Only SQL supports a range frame on a date column, which lets this share its sort with the other features.
    keys = ", ".join(f"`{key}`" for key in series.keys)
    frame = f"RANGE BETWEEN {days:d} PRECEDING AND {days:d} PRECEDING"
    return expr(
        f"max(`{series.target}`) OVER (PARTITION BY {keys} ORDER BY `{series.date}` {frame})"
    )


def rolling(
    series: SeriesSpec | PackedSeries,
    statistic: str,
    window_size: int,
    min_values: int = 1,
    shift: int = 1,
) -> Column | Feature:
    """Compute one of the ``STATISTICS`` over ``window_size`` rows; null if fewer than ``min_values`` are non-null."""
    if isinstance(series, PackedSeries):
        return partial(
            packed_history.rolling,
            series.target,
            statistic,
            window_size,
            min_values,
            shift,
        )
    return _rolling_window_stat(series, statistic, window_size, min_values, shift)


def _rolling_window_stat(
    series: SeriesSpec, statistic: str, window_size: int, min_values: int, shift: int
) -> Column:
    """Build the window expression for :func:`rolling`. Serialised with :class:`Lookback`, so it must not use storage."""
    frame = series.window.rowsBetween(1 - window_size - shift, -shift)
    value = STATISTICS[statistic](series.target).over(frame)
    return (
        value
        if min_values <= 1
        else when(count(series.target).over(frame) >= min_values, value)
    )


def rolling_summaries(
    series: SeriesSpec | PackedSeries, window_sizes: Iterable[int], shift: int = 1
) -> dict[str, Column | Feature]:
    """Build ``mean_<n>``, ``std_<n>``, ``min_<n>`` and ``max_<n>`` for each window size n."""
    return {
        f"{statistic}_{size}": rolling(series, statistic, size, shift=shift)
        for size in window_sizes
        for statistic in STATISTICS
    }


@dataclass(frozen=True)
class Lookback:
    """A rolling mean over ``size`` rows ending ``shift`` rows back, which a recursive forecast can recompute."""

    size: int = 1
    shift: int = 1
    min_values: int = 1

    @property
    def reach(self) -> int:
        """The largest lag in the window, in rows."""
        return self.shift + self.size - 1

    def column(self, series: SeriesSpec) -> Column:
        """Return the feature as a window expression over a daily table."""
        if self.size == 1:
            return lag(series.target, self.shift).over(series.window)
        return _rolling_window_stat(
            series, "mean", self.size, self.min_values, self.shift
        )


def add_ewma(
    panel: Panel,
    series: SeriesSpec,
    spans: Sequence[int],
    shift: int = 1,
    fade_over_nulls: bool = True,
) -> Panel:
    """Add ``ewma_<span>``, an exponentially weighted moving average initialised with the first value.

    With ``a = 2 / (span + 1)``, each value has the gain ``a / (a + (1 - a) ** k)``, where k is the number of rows since
    the last non-null value, or 1 if ``fade_over_nulls`` is false. Null rows carry the previous mean forward.

    The recurrence is unrolled into running sums, so it runs in linear time without a Python UDF. Each value adds
    ``-log(1 - gain)`` to a cumulative log decay ``d``, and the mean at row t is the sum of
    ``gain[i] * value[i] * exp(d[i] - d[t])`` over rows i up to t. To prevent ``exp`` from overflowing, ``d`` is split
    into blocks, and each block carries over the sum of the previous one.
    """
    if isinstance(panel, PackedSeries):
        ewma_fn = partial(packed_history.ewma, series.target)
        return panel.with_features(
            {
                f"ewma_{span}": partial(ewma_fn, span, shift, fade_over_nulls)
                for span in spans
            }
        )
    running_window = _cumulative_window(series.window)
    prior_window = series.window.rowsBetween(Window.unboundedPreceding, -1)
    non_null_row_number = when(col("_value").isNotNull(), col("_row"))
    result_df = panel.withColumns(
        {
            "_value": lag(series.target, shift).over(series.window),
            "_row": row_number().over(series.window),
        }
    ).withColumn(
        "_gap", non_null_row_number - F.max(non_null_row_number).over(prior_window)
    )

    decay_exprs = {}
    block_exprs = {}
    sum_exprs = {}
    carry_exprs = {}
    ewma_exprs = {}
    for span in spans:
        decay_col, block_col, sum_col, carry_col = (
            f"_{name}_{span}" for name in ("clock", "block", "sum", "handover")
        )
        gain = _ewma_gain(2 / (span + 1), fade_over_nulls)
        decay_increment = least(-log1p(-gain), lit(CLOCK_BLOCK / 2))
        scale = exp(col(decay_col) - col(block_col) * CLOCK_BLOCK)
        block_window = _cumulative_window(
            Window.partitionBy(*series.keys, block_col).orderBy(series.date)
        )
        is_block_start = col(block_col) != lag(block_col).over(series.window)
        carried_sum = last(carry_col, ignorenulls=True).over(running_window) * math.exp(
            -CLOCK_BLOCK
        )

        decay_exprs[decay_col] = F.sum(decay_increment).over(running_window)
        block_exprs[block_col] = floor(col(decay_col) / CLOCK_BLOCK)
        sum_exprs[sum_col] = F.sum(gain * col("_value") * scale).over(block_window)
        carry_exprs[carry_col] = when(is_block_start, lag(sum_col).over(series.window))
        ewma_exprs[f"ewma_{span}"] = (
            col(sum_col) + coalesce(carried_sum, lit(0.0))
        ) / scale

    for exprs in (decay_exprs, block_exprs, sum_exprs, carry_exprs, ewma_exprs):
        result_df = result_df.withColumns(exprs)
    return result_df.select(*panel.columns, *ewma_exprs)


def fill_nearest(
    panel: Panel, keys: Sequence[str], date_col: str, columns: Sequence[str]
) -> Panel:
    """Backward-fill nulls within each key, then forward-fill any that remain.

    Packed series are filled independently, so ``keys`` must include their series keys.
    """
    if isinstance(panel, PackedSeries):
        extra_keys = [key for key in keys if key not in panel.keys]
        return panel.then(
            partial(packed_history.fill_nearest, extra_keys, list(columns))
        )
    for order in (desc(date_col), asc(date_col)):
        running_window = _cumulative_window(Window.partitionBy(*keys).orderBy(order))
        panel = panel.withColumns(
            {
                name: last(name, ignorenulls=True).over(running_window)
                for name in columns
            }
        )
    return panel


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _ewma_gain(alpha: float, fade_over_nulls: bool) -> Column:
    """Return the weight of a row's value in the updated mean: 0 for a null and 1 for the first non-null value."""
    update_gain = (
        alpha / (F.pow(lit(1 - alpha), "_gap") + alpha)
        if fade_over_nulls
        else lit(alpha)
    )
    return when(isnull("_value"), 0.0).when(isnull("_gap"), 1.0).otherwise(update_gain)

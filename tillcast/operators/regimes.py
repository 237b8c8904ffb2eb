"""Classification of daily demand into stable days, spikes and drops."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, signum, when

from tillcast.functions.numeric import round_for_comparison
from tillcast.operators.history import rolling
from tillcast.operators.panel import SeriesSpec


def demand_regime(
    series: SeriesSpec, tolerance_pct: float = 25.0, lookback: int = 7
) -> Column:
    """Classify each day's target against two baselines: its lag and its rolling mean, both over ``lookback`` rows.

    The target deviates from a baseline if they differ by more than ``tolerance_pct`` of the baseline's absolute value.
    A ``spike`` deviates upwards from both and a ``drop`` downwards, so weekly seasonality alone triggers neither. A
    ``stable`` day deviates from neither baseline, any other day is ``mixed``, and the first ``lookback`` rows are
    ``no_history``. The target must not be null.
    """
    baselines = lag(series.target, lookback).over(series.window), rolling(
        series, "mean", lookback
    )
    lag_sign, mean_sign = (
        _deviation_sign(col(series.target), baseline, tolerance_pct / 100)
        for baseline in baselines
    )
    return (
        when(baselines[0].isNull(), "no_history")
        .when(lag_sign != mean_sign, "mixed")
        .otherwise(
            when(lag_sign > 0, "spike").when(lag_sign < 0, "drop").otherwise("stable")
        )
    )


def _deviation_sign(value: Column, baseline: Column, tolerance: float) -> Column:
    """Return 1 if the value is above the baseline by more than the relative ``tolerance``, -1 if below, else 0."""
    difference = round_for_comparison(value - baseline)
    return when(
        F.abs(difference) > round_for_comparison(tolerance * F.abs(baseline)),
        signum(difference),
    ).otherwise(0.0)

"""Recursive multi-step forecasting, where each forecast is fed back as history for the next step."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    posexplode,
    sort_array,
    struct,
)

from tillcast.models.linear import LinearModel
from tillcast.operators.history import Lookback
from tillcast.operators.ordering import top_k
from tillcast.operators.panel import SeriesSpec
from tillcast.session import ship_with_tasks


def forecast_recursively(
    history_df: DataFrame,
    future_df: DataFrame,
    series: SeriesSpec,
    model: LinearModel,
    lookbacks: Mapping[str, Lookback],
) -> DataFrame:
    """Return the ``step`` and ``forecast``, floored at 0, for each row of the daily table ``future_df``.

    Model features are either ``lookbacks``, which default to 0 while the history is too short, or exogenous columns
    of ``future_df``. Each series is collected into one row holding its recent history and horizon, and tasks vectorise
    each step across thousands of series, so the whole horizon takes one Spark job rather than one per day.
    """
    max_lag = max(lookback.reach for lookback in lookbacks.values())
    autoregressive_terms = [
        (lookback, model.coefficients[name]) for name, lookback in lookbacks.items()
    ]
    exogenous_coefficients = {
        name: slope
        for name, slope in model.coefficients.items()
        if name not in lookbacks
    }
    base_prediction = (
        LinearModel(model.intercept, exogenous_coefficients)
        .prediction()
        .alias("known_part")
    )

    @arrow_udf("array<double>")
    @ship_with_tasks
    def forecast_batch(histories: pa.Array, base_predictions: pa.Array) -> pa.Array:
        return _forecast_steps(
            _left_pad(histories, max_lag), base_predictions, autoregressive_terms
        )

    recent_df = top_k(
        history_df.select(*series.grain, series.target),
        [desc(series.date)],
        max_lag,
        by=series.keys,
    )
    history_arrays_df = recent_df.groupBy(*series.keys).agg(
        sort_array(collect_list(struct(series.date, series.target))).alias("past")
    )
    horizon_arrays_df = future_df.groupBy(*series.keys).agg(
        sort_array(collect_list(struct(series.date, base_prediction))).alias("horizon")
    )
    forecasts = forecast_batch(
        coalesce(col("past")[series.target], array()), col("horizon.known_part")
    )
    return (
        horizon_arrays_df.join(history_arrays_df, list(series.keys), "left")
        .select(
            *series.keys,
            col("horizon")[series.date].alias(series.date),
            forecasts.alias("forecast"),
        )
        .select(
            *series.keys,
            posexplode(arrays_zip(series.date, "forecast")).alias("index", "day"),
        )
        .select(
            *series.keys,
            f"day.{series.date}",
            (col("index") + 1).alias("step"),
            "day.forecast",
        )
    )


def _left_pad(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert the lists to a matrix with one row per list, left-padded with NaN."""
    matrix = np.full((len(lists), width), np.nan)
    value_mask = np.arange(width) >= width - lists.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _forecast_steps(
    history: np.ndarray,
    base_predictions: pa.ListArray,
    autoregressive_terms: list[tuple[Lookback, float]],
) -> pa.Array:
    horizons = base_predictions.value_lengths().to_numpy()
    offsets = np.append(0, horizons.cumsum())
    forecasts = base_predictions.flatten().to_numpy().copy()
    for step in range(horizons.max(initial=0)):
        active = np.flatnonzero(horizons > step)
        newest_first = history[active, ::-1]
        forecast = forecasts[offsets[active] + step]
        for lookback, slope in autoregressive_terms:
            window = newest_first[:, lookback.shift - 1 : lookback.reach]
            count = np.count_nonzero(~np.isnan(window), axis=1)
            forecast += (
                slope
                * (count >= lookback.min_values)
                * np.nansum(window, axis=1)
                / np.maximum(count, 1)
            )
        forecasts[offsets[active] + step] = forecast = np.maximum(forecast, 0.0)
        history[active] = np.column_stack([history[active, 1:], forecast])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), forecasts)

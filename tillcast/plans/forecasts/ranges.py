"""Prediction intervals for the one-step-ahead forecasts, so production can be planned for both low and high demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.operators.conformal import coverage_by, add_prediction_intervals
from tillcast.periods import STUDY_CUTOFF
from tillcast.plans.forecasts.history_models import saved_model_scoring
from tillcast.plans.inputs import SHOP_SERIES
from tillcast.sources.outputs import OutputStore


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = STUDY_CUTOFF,
    level: float = 95.0,
) -> DataFrame:
    """Add a conformal prediction interval to each one-step-ahead forecast and flag whether it covers the actual value.

    Intervals are calibrated per series on the ridge model's errors between its training years and ``cutoff``, and
    target ``level`` percent coverage on later days. Writes ``forecast_intervals`` and reports ``interval_coverage``
    by product group.
    """
    outputs = OutputStore(spark, output_dir)
    predictions = saved_model_scoring(spark, data_dir, outputs.folder)
    intervals = add_prediction_intervals(
        predictions, SHOP_SERIES, col("sale_date") < cutoff, level
    )
    stored = outputs.store("forecast_intervals", intervals)
    outputs.report(
        "interval_coverage",
        coverage_by(stored, ["product_group"]).orderBy("product_group"),
    )
    return stored

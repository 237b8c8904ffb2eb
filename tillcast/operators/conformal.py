"""Model-agnostic split conformal prediction intervals.

Follows Lei et al., "Distribution-Free Predictive Inference for Regression" (JASA 2018).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, row_number, when

from tillcast.errors import DataCheckError
from tillcast.functions.numeric import round_for_comparison, floor_at_zero
from tillcast.operators.panel import SeriesSpec


def add_prediction_intervals(
    daily_df: DataFrame, series: SeriesSpec, is_calibration: Column, level: float = 95.0
) -> DataFrame:
    """Return the non-calibration rows with a ``level`` percent prediction interval around ``predicted``.

    ``half_width`` is the series' k-th smallest absolute calibration error, where k is
    ``ceil((n_calibration + 1) * level / 100)``. ``lower`` is floored at 0, and ``is_covered`` flags whether the target
    is within the interval, bounds included. These columns and ``upper`` are null if a series has too few errors for the
    level. The input must be a daily table, which bounds the size of each series; it is shuffled and sorted once.
    """
    if not 0 < level < 100:
        raise DataCheckError(
            f"The level is a percentage between 0 and 100, not {level}"
        )
    coverage = Fraction(str(level)) / 100
    target = col(series.target)
    predicted = col("predicted")
    half_width = col("half_width")
    error_window = Window.partitionBy(*series.keys).orderBy(asc_nulls_last("_error"))
    full_window = error_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reaches_quantile = (
        col("_rank").cast("long") * coverage.denominator
        >= (col("n_calibration") + 1) * coverage.numerator
    )
    return (
        daily_df.withColumn("_error", when(is_calibration, F.abs(target - predicted)))
        .withColumns(
            {
                "_rank": row_number().over(error_window),
                "n_calibration": count("_error").over(full_window),
            }
        )
        .withColumn(
            "half_width", F.min(when(reaches_quantile, col("_error"))).over(full_window)
        )
        .where(~is_calibration)
        .withColumns(
            {
                "lower": floor_at_zero(predicted - half_width),
                "upper": predicted + half_width,
            }
        )
        .withColumn(
            "is_covered",
            round_for_comparison(target).between(
                round_for_comparison("lower"), round_for_comparison("upper")
            ),
        )
        .drop("_error", "_rank")
    )


def coverage_by(intervals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, interval count, empirical coverage percentage and mean interval width per group."""
    return intervals_df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        count("is_covered").alias("n_ranged"),
        (100 * avg(col("is_covered").cast("int"))).alias("covered_pct"),
        avg(col("upper") - col("lower")).alias("mean_width"),
    )

"""Profiling reports for the joined data: row counts, missing values and column distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, weekday, when

from tillcast.operators.correlation import as_square, correlations
from tillcast.operators.distribution import histogram, kernel_density
from tillcast.operators.profile import (
    describe,
    describe_approximately,
    for_all_columns,
    null_patterns,
    profile,
)
from tillcast.operators.quantiles import melt, merge_equal_values
from tillcast.plans.inputs import (
    TOWN_DAY_KEYS,
    WEATHER,
    WEATHER_MEASURES,
    Inputs,
    rows_per_day,
)
from tillcast.session import run_concurrently
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize, materialize_summary

REVENUE_BINS = 50
PROFILE_KEYS = ["column_name"]


def first_look_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the numeric booking, weather and festival columns.

    Also reports ``histograms`` of revenue and weather, and the ``correlations`` between the columns.
    """
    inputs = Inputs(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    booking_cols = ["revenue", "product_group"]
    daily_cols = [*WEATHER, "is_festival", "day_of_week"]

    def describe_columns() -> DataFrame:
        value_counts = _count_column_values(inputs, booking_cols, daily_cols)
        summary = materialize_summary(describe(value_counts, PROFILE_KEYS))
        histogram_stats = summary.where(
            col("column_name").isin("revenue", *WEATHER_MEASURES)
        )
        outputs.report("histograms", _build_histograms(value_counts, histogram_stats))
        return for_all_columns(summary, [*booking_cols, *daily_cols], counts=["n"])

    def correlate_columns() -> None:
        pairs = correlations(
            _add_daily_features(inputs, inputs.bookings()), [*booking_cols, *daily_cols]
        )
        outputs.report("correlations", as_square(pairs, [*booking_cols, *daily_cols]))

    return run_concurrently(spark, [describe_columns, correlate_columns])[0]


def dataset_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile bookings joined with weather and festivals: null count, exact distinct count and range per column.

    Also reports the ``column_types``.
    """
    inputs = Inputs(spark, data_dir)
    bookings = inputs.bookings()
    daily_df = inputs.with_conditions(rows_per_day(bookings), daily=True)
    column_types = dict(bookings.dtypes + daily_df.drop("n_rows").dtypes)
    OutputStore(spark, output_dir).report_rows(
        "column_types", column_types.items(), "column_name string, type string"
    )
    return profile(bookings.drop(*TOWN_DAY_KEYS)).union(
        profile(daily_df, weight="n_rows")
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings by their combination of nulls across the revenue and weather columns."""
    inputs = Inputs(spark, data_dir)
    revenue_marker = when(col("revenue").isNotNull(), True).alias("revenue")
    daily_df = inputs.with_weather(
        rows_per_day(inputs.bookings(), revenue_marker), daily=True
    )
    return null_patterns(daily_df, ["revenue", *WEATHER], weight="n_rows")


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms over bookings, with 50 bins for revenue and automatic binning for the weather measures."""
    value_counts = _count_column_values(
        Inputs(spark, data_dir), ["revenue"], WEATHER_MEASURES
    )
    return _build_histograms(value_counts, describe(value_counts, PROFILE_KEYS))


def revenue_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Compute a kernel density estimate of revenue."""
    return kernel_density(Inputs(spark, data_dir).takings(), "revenue", points)


def approx_town_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each town's revenue in a single pass, with approximate quartiles and distinct counts."""
    distinct_cols = {
        "n_shops": "shop_id",
        "n_dates": "sale_date",
        "n_amounts": "revenue",
    }
    return describe_approximately(
        Inputs(spark, data_dir).takings(), ["town_id"], "revenue", distinct_cols
    )


def _add_daily_features(
    inputs: Inputs, rows: DataFrame, daily: bool = False
) -> DataFrame:
    return inputs.with_conditions(rows, daily).withColumn(
        "day_of_week", weekday("sale_date")
    )


def _count_column_values(
    inputs: Inputs, booking_cols: Sequence[str], daily: Sequence[str]
) -> DataFrame:
    """Count bookings per distinct value of each column in ``booking_cols`` and each town-day column in ``daily``."""
    bookings = inputs.bookings()
    daily_df = _add_daily_features(inputs, rows_per_day(bookings), daily=True)
    return materialize(
        merge_equal_values(
            melt(bookings, booking_cols).unionByName(melt(daily_df, daily, "n_rows")),
            PROFILE_KEYS,
        )
    )


def _build_histograms(value_counts: DataFrame, summary: DataFrame) -> DataFrame:
    return histogram(
        value_counts,
        summary,
        PROFILE_KEYS,
        when(col("column_name") == "revenue", REVENUE_BINS),
    )

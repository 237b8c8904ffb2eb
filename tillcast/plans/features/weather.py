"""Imputed weather features from the primary stations, and an imputation report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, first, inline, isnull, lit, struct, when

from tillcast.operators.gaps import complete_days
from tillcast.operators.impute import (
    add_anomaly,
    add_group_mode,
    fill_seasonal,
    weighted_median,
)
from tillcast.operators.panel import SeriesSpec
from tillcast.periods import STUDY_CUTOFF, WORKING
from tillcast.plans.inputs import TOWN_DAY_KEYS, WEATHER_MEASURES, Inputs, rows_per_day


def seasonal_weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's weather for every date in ``WORKING``, imputing nulls from the same day in other years.

    Remaining nulls fall back to the town's overall mean. ``n_filled`` is the number of imputed values in each row.
    """
    measures = ["temperature", "wind_speed", "cloud_cover"]
    observed_df = (
        Inputs(spark, data_dir)
        .weather()
        .where(WORKING.contains())
        .select(*TOWN_DAY_KEYS, *measures)
    )
    daily_df = complete_days(
        observed_df, SeriesSpec(("town_id",)), lit(WORKING.first), lit(WORKING.last)
    )
    non_null_count = sum(col(name).isNotNull().cast("int") for name in measures)
    imputed_df = fill_seasonal(
        daily_df.withColumn("n_reported", non_null_count),
        ["town_id"],
        "sale_date",
        measures,
        "overall",
    )
    n_filled = non_null_count - col("n_reported")
    return imputed_df.select(
        "town_id",
        col("sale_date").alias("obs_date"),
        *measures,
        n_filled.alias("n_filled"),
    )


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's daily deviation from its mean temperature for that day of the year."""
    weather_df = (
        Inputs(spark, data_dir).weather().withColumnRenamed("sale_date", "obs_date")
    )
    anomaly_df = add_anomaly(weather_df, ["town_id"], "obs_date", "temperature")
    return anomaly_df.select(
        "town_id", "obs_date", "temperature", "normal", "anomaly", "was_filled"
    )


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the imputation method, fill value and null counts for each town and weather feature.

    Fill values are computed only from bookings before ``STUDY_CUTOFF`` to avoid leaking test data.
    """
    inputs = Inputs(spark, data_dir)
    is_train = col("sale_date") < STUDY_CUTOFF
    daily_df = inputs.with_weather(rows_per_day(inputs.bookings()), daily=True)
    daily_df = daily_df.withColumn(
        "training_code", when(is_train, col("weather_code"))
    ).repartition("town_id")
    daily_df = add_group_mode(
        daily_df, ["town_id"], "training_code", "n_rows", "commonest_code"
    )

    def summarize_feature(feature: str, method: str, fill_value: Column) -> Column:
        null_count = isnull(feature).cast("int") * col("n_rows")
        return struct(
            lit(feature).alias("feature"),
            lit(method).alias("method"),
            fill_value.cast("double").alias("fill_value"),
            F.sum(when(is_train, null_count).otherwise(0)).alias("n_missing_train"),
            F.sum(when(is_train, 0).otherwise(null_count)).alias("n_missing_test"),
        )

    summaries = [
        *(
            summarize_feature(
                name, "median", weighted_median(when(is_train, col(name)), "n_rows")
            )
            for name in WEATHER_MEASURES
        ),
        summarize_feature("weather_code", "mode", first("commonest_code")),
    ]
    return (
        daily_df.groupBy("town_id")
        .agg(array(*summaries).alias("lines"))
        .select("town_id", inline("lines"))
    )

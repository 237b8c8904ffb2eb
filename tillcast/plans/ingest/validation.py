"""Data quality checks for the raw tables. Violations are counted and reported, not corrected."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from tillcast.operators.checks import repeated_keys, shared_ids
from tillcast.operators.panel import union_all
from tillcast.operators.placement import repartition_by_keys
from tillcast.plans.inputs import SHOP_SERIES, TOWN_DAY_KEYS, Inputs, rows_per_day
from tillcast.session import run_concurrently
from tillcast.sources.outputs import OutputStore
from tillcast.sources.tables import check_table_schema

# Columns expected to uniquely identify a row in each table.
NATURAL_KEYS = {
    "turnover": SHOP_SERIES.grain,
    "forecast_requests": SHOP_SERIES.grain,
    "weather_main": ["town_id", "obs_date"],
    "weather_second": ["town_id", "obs_date"],
    "festival_days": ["town_id", "event_date"],
}


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations in the raw tables before they are joined. Only a schema mismatch fails the job."""
    run_concurrently(
        spark,
        (
            partial(check_table_schema, spark, data_dir, name)
            for name in [*NATURAL_KEYS, "holidays"]
        ),
    )
    inputs = Inputs(spark, data_dir)
    bookings = inputs.bookings()
    holidays = inputs.listed_holidays()
    days_without_weather = rows_per_day(bookings).join(
        inputs.weather(), TOWN_DAY_KEYS, "left_anti"
    )
    duplicates_by_table = {
        name: repeated_keys(inputs.table(name), key)
        for name, key in NATURAL_KEYS.items()
    }
    duplicates_by_table["holidays"] = repeated_keys(holidays, ["holiday_date"]).dropna()
    violation_counts = [
        _count_violations(
            "turnover", "null_revenue", bookings.where(isnull("revenue"))
        ),
        _count_violations(
            "turnover", "no_weather", days_without_weather, col("n_rows")
        ),
        _count_violations(
            "holidays", "invalid_date", holidays.where(isnull("holiday_date"))
        ),
        *(
            _count_violations(name, "repeated_key", duplicates_df)
            for name, duplicates_df in duplicates_by_table.items()
        ),
    ]
    return union_all(violation_counts).withColumn("passed", col("violations") == 0)


def train_test_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the ID and date overlap between bookings and forecast requests for each shop.

    Also reports the ``shared_columns`` of the two tables.
    """
    inputs = Inputs(spark, data_dir)
    turnover = inputs.table("turnover")
    requests = inputs.requests()
    shared_columns = [
        name
        for name in turnover.columns
        if name in requests.columns and name != "row_id"
    ]
    OutputStore(spark, output_dir).report_rows(
        "shared_columns", zip(shared_columns), "column_name string"
    )

    daily_counts = (
        repartition_by_keys(inputs.bookings_and_requests(), ["shop_id"])
        .groupBy("shop_id", "sale_date")
        .agg(
            *(
                count_if(col("source") == source).alias(f"n_{source}")
                for source in ("train", "test")
            )
        )
    )
    in_train = col("n_train") > 0
    in_test = col("n_test") > 0
    shop_stats = daily_counts.groupBy("shop_id").agg(
        F.sum("n_train").alias("n_train"),
        F.sum("n_test").alias("n_test"),
        F.max(when(in_train, col("sale_date"))).alias("last_train_date"),
        F.min(when(in_test, col("sale_date"))).alias("first_test_date"),
        count_if(in_train & in_test).alias("shared_dates"),
    )
    shared_id_counts = shared_ids(turnover, requests, "row_id", by=["shop_id"])
    return shop_stats.join(shared_id_counts, "shop_id", "left").select(
        *shop_stats.drop("shared_dates").columns,
        coalesce("count", lit(0)).alias("shared_ids"),
        "shared_dates",
    )


def _count_violations(
    table: str, check: str, violations_df: DataFrame, weight: Column | int = 1
) -> DataFrame:
    total = coalesce(F.sum(lit(weight)), lit(0))
    return violations_df.agg(
        lit(table).alias("table_name"),
        lit(check).alias("check_name"),
        total.alias("violations"),
    )

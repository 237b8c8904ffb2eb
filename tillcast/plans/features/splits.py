"""Jobs that split the bookings chronologically and audit the splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from tillcast.operators.checks import check_split_order
from tillcast.operators.ordering import sort_rows, head_and_tail
from tillcast.operators.panel import to_panel
from tillcast.operators.split import folds_per_series, split_by_dates, split_fraction
from tillcast.periods import SPLITS, Splits
from tillcast.plans.inputs import BOOKING_ORDER, SHOP_SERIES, SHOPS, Inputs
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize

TIME_ORDER = ["sale_date", "shop_id", "product_group"]


def split_audit(
    spark: SparkSession, data_dir: str, splits: Splits = SPLITS
) -> DataFrame:
    """Return the row count, date range and revenue null rate per shop and split. Raises if the splits overlap."""
    daily_counts_df = (
        Inputs(spark, data_dir)
        .bookings_and_requests()
        .groupBy(SHOPS.grain)
        .agg(count("*").alias("n_rows"), count_if(isnull("revenue")).alias("n_missing"))
    )
    audit_df = materialize(
        daily_counts_df.groupBy(
            "shop_id", split_by_dates(splits.named).alias("split")
        ).agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_dates"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            (100 * F.sum("n_missing") / F.sum("n_rows")).alias("missing_pct"),
        )
    )
    check_split_order(audit_df, list(splits.named))
    return audit_df


def fraction_split(
    spark: SparkSession, data_dir: str, train_percent: int = 80
) -> DataFrame:
    """Split the daily panel chronologically, using exactly the first ``train_percent`` percent of rows for training."""
    return split_fraction(
        to_panel(Inputs(spark, data_dir).takings(), SHOP_SERIES),
        TIME_ORDER,
        train_percent,
    )


def expanding_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Split each shop's history into expanding-window folds for backtesting. Shops with too few dates are omitted."""
    return folds_per_series(Inputs(spark, data_dir).takings(), SHOPS, folds)


def sorted_table_ends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rows: int = 10
) -> DataFrame:
    """Write all bookings to ``sorted_turnover`` in date order and return the first and last ``rows`` rows."""
    turnover_df = Inputs(spark, data_dir).table("turnover")
    sorted_df = OutputStore(spark, output_dir).store(
        "sorted_turnover", sort_rows(turnover_df, BOOKING_ORDER, turnover_df.count())
    )
    output_cols = ["row_id", "shop_id", "sale_date", "product_group", "revenue"]
    return head_and_tail(sorted_df.select(output_cols), BOOKING_ORDER, rows).select(
        "side", "position", *output_cols
    )

"""Booking-level calendar features and product group encodings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, month

from tillcast.functions.calendar import (
    calendar_columns,
    day_name,
    month_day,
    month_label,
    format_forecast_id,
)
from tillcast.operators.encode import (
    decode_one_hot,
    fit_levels,
    one_hot_encode,
    interaction_terms,
)
from tillcast.periods import TRAINING
from tillcast.plans.inputs import EVENT_FLAGS, Inputs


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, cyclical encodings, flags, labels and the forecast ID for each booking."""
    label_cols = {
        "day_name": day_name("sale_date"),
        "month_name": month_label(month("sale_date")),
        "month_day": month_day("sale_date"),
        "text_id": format_forecast_id("sale_date", "product_group"),
    }
    feature_cols = calendar_columns("sale_date") | label_cols
    return (
        Inputs(spark, data_dir)
        .bookings()
        .withColumns(feature_cols)
        .select("row_id", "sale_date", *feature_cols)
    )


def event_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each booking's product group, add holiday and festival interaction terms, and decode the group.

    Levels are fitted on the training period. The smallest is the reference level, which unseen groups also map to.
    """
    inputs = Inputs(spark, data_dir)
    levels = fit_levels(inputs.bookings(TRAINING), ["product_group"])["product_group"]
    indicators = one_hot_encode("product_group", levels[1:])
    terms = (
        _as_array(interaction_terms([flag], indicators)).alias(f"{event}_terms")
        for event, flag in EVENT_FLAGS.items()
    )
    return (
        inputs.with_events(inputs.bookings())
        .select(
            "row_id",
            *EVENT_FLAGS.values(),
            _as_array(indicators).alias("indicators"),
            *terms,
        )
        .withColumn("decoded_group", decode_one_hot(col("indicators"), levels))
    )


def _as_array(columns: dict[str, Column]) -> Column:
    return array(*columns.values()).cast("array<int>")

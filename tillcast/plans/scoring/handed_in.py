"""Evaluate, blend and export the submitted forecasts in ``past_forecasts``. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    url_decode,
    url_encode,
    when,
)

from tillcast.functions.numeric import round_for_comparison, floor_at_zero
from tillcast.operators import evaluate
from tillcast.operators.distribution import grid_counts
from tillcast.operators.ordering import add_row_number, rank_within
from tillcast.operators.placement import estimate_partitions
from tillcast.operators.profile import describe
from tillcast.plans.forecasts.submission import AMOUNT
from tillcast.plans.inputs import SHOP_SERIES, Inputs
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize, materialize_summary
from tillcast.sources.tables import read_csv

BASELINE, RIVAL = "linear", "network"

# The submitted models use 13 features and 5 group indicators.
NUM_PREDICTORS = 18


def repartition_by_row_id(inputs: Inputs, rows: DataFrame) -> DataFrame:
    """Co-partition bookings and predictions by ``row_id`` so deduplication and the join share one shuffle."""
    return rows.repartition(
        estimate_partitions(inputs.table("turnover"), inputs.table("past_forecasts")),
        "row_id",
    )


def predictions(inputs: Inputs) -> DataFrame:
    """Return non-null predictions, deduplicated by booking and model."""
    non_null_df = inputs.table("past_forecasts").where(col("predicted").isNotNull())
    return repartition_by_row_id(inputs, non_null_df).dropDuplicates(
        ["row_id", "model"]
    )


def get_clipped_predictions(inputs: Inputs) -> DataFrame:
    """Return :func:`predictions` with negative values clipped to 0."""
    return predictions(inputs).withColumn("predicted", floor_at_zero(col("predicted")))


def get_paired_predictions(inputs: Inputs) -> DataFrame:
    """Pivot the baseline and challenger predictions into columns, keeping each ``row_id`` that has both."""
    forecasts = inputs.table("past_forecasts").where(col("model").isin(BASELINE, RIVAL))
    model_cols = (
        F.max(when(col("model") == name, col("predicted"))).alias(name)
        for name in (BASELINE, RIVAL)
    )
    return forecasts.groupBy("row_id").agg(*model_cols).dropna()


def get_actuals(bookings: DataFrame) -> DataFrame:
    """Return deduplicated bookings with non-null revenue, renaming ``revenue`` to ``actual``."""
    labelled_df = bookings.where(col("revenue").isNotNull())
    return labelled_df.dropDuplicates(["row_id"]).withColumnRenamed("revenue", "actual")


def model_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all error metrics for each submitted model, rank the models and write the ``model_scores`` report."""
    scores = materialize_summary(
        evaluate.scorecard(_scored(Inputs(spark, data_dir)), NUM_PREDICTORS)
    )
    OutputStore(spark, output_dir).report(
        "model_scores", evaluate.as_metric_rows(scores, ["model"]).coalesce(1)
    )
    return scores


def series_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's errors per shop and product group, and flag the best model for each series."""
    errors = evaluate.errors_by(
        _scored(Inputs(spark, data_dir)), [*SHOP_SERIES.keys, "model"]
    )
    rank = rank_within(
        SHOP_SERIES.keys,
        round_for_comparison("mae"),
        round_for_comparison("rmse"),
        "model",
    )
    return errors.withColumn("is_best", rank == 1)


def group_model_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's gain over the linear model per product group, flagging each town's best and worst."""
    return evaluate.group_gains(
        _join_paired_predictions_with_actuals(Inputs(spark, data_dir)),
        ["town_id"],
        "product_group",
        BASELINE,
        RIVAL,
    )


def best_worst_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each town's bookings with the network's largest gain, smallest gain and largest absolute error."""
    return evaluate.extreme_cases(
        _join_paired_predictions_with_actuals(Inputs(spark, data_dir)),
        ["town_id"],
        ["row_id"],
        BASELINE,
        RIVAL,
    )


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals with the linear and network predictions and residuals, numbered chronologically per series."""
    paired_df = _join_paired_predictions_with_actuals(Inputs(spark, data_dir)).drop(
        "town_id"
    )
    numbered_df = add_row_number(
        paired_df, ["sale_date", "row_id"], by=SHOP_SERIES.keys
    )
    series_df = numbered_df.select(
        "row_id",
        *SHOP_SERIES.grain,
        col("position").cast("int"),
        "actual",
        BASELINE,
        RIVAL,
    )
    return series_df.withColumns(evaluate.residual_columns(BASELINE, RIVAL))


def prediction_grid(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Build a 2D histogram of predicted versus actual revenue for each model, to show where it is biased."""
    points = (
        _scored(Inputs(spark, data_dir))
        .select("model", "actual", "predicted")
        .toDF("model", "x", "y")
    )
    grid = grid_counts(materialize(points), "model", bins)
    return grid.toDF(
        "model", "actual_bin", "predicted_bin", "actual_from", "predicted_from", "n"
    )


def blend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the submitted forecasts, clipped at 0, using a simple mean and an inverse-error weighted mean."""
    inputs = Inputs(spark, data_dir)
    clipped_df = get_clipped_predictions(inputs)
    weights = evaluate.inverse_error_weights(
        clipped_df.join(
            get_actuals(repartition_by_row_id(inputs, inputs.bookings())), "row_id"
        )
    )
    return evaluate.blend(clipped_df, weights, ["row_id"])


def export_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's forecast in the submission format, then read the files back and summarise them.

    Files are written to ``submissions/model=<name>``, sorted by id. Model names are URL-encoded so that they are
    valid on any file system.
    """
    inputs = Inputs(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    submissions_df = get_clipped_predictions(inputs).select(
        url_encode("model").alias("model"),
        col("row_id").alias("id"),
        col("predicted").alias(AMOUNT),
    )
    outputs.write_csv(
        "submissions", submissions_df.orderBy("model", "id"), partition_by="model"
    )

    exported_df = read_csv(
        spark, outputs.path("submissions"), f"id bigint, {AMOUNT} double, model string"
    )
    booking_ids = repartition_by_row_id(
        inputs, inputs.bookings().select("row_id")
    ).distinct()
    # Spark reads an empty partition value back as null.
    model = url_decode(coalesce("model", lit("")))
    value_counts = materialize(
        exported_df.join(booking_ids, col("id") == col("row_id"), "left")
        .groupBy(model.alias("model"), col(AMOUNT).alias("value"))
        .agg(count("*").alias("weight"), count_if(isnull("row_id")).alias("n_unknown"))
    )
    model_counts = value_counts.groupBy("model").agg(
        F.sum(when(col("value") == 0, col("weight")).otherwise(0)).alias("n_zero"),
        F.sum("n_unknown").alias("n_unknown"),
    )
    summary = describe(value_counts, ["model"]).join(model_counts, "model")
    return summary.select(
        "model",
        "n",
        "n_zero",
        "n_unknown",
        "mean",
        "std",
        "min_value",
        "median",
        "max_value",
    )


def _scored(inputs: Inputs) -> DataFrame:
    """Join predictions with actuals. Both sides are deduplicated first to avoid join fan-out."""
    return predictions(inputs).join(
        get_actuals(repartition_by_row_id(inputs, inputs.bookings())), "row_id"
    )


def _join_paired_predictions_with_actuals(inputs: Inputs) -> DataFrame:
    """Return actuals for the bookings predicted by both the baseline and the challenger, with one column per model."""
    paired_df = get_actuals(inputs.bookings()).join(
        get_paired_predictions(inputs), "row_id"
    )
    return paired_df.select(
        "town_id", "row_id", *SHOP_SERIES.grain, "actual", BASELINE, RIVAL
    )

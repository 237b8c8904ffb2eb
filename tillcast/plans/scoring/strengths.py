"""Champion model selection and error analysis by demand regime for the submitted forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, trunc

from tillcast.functions.calendar import utc_date
from tillcast.functions.metrics import metric_columns
from tillcast.functions.numeric import round_for_comparison
from tillcast.operators.champions import select_champions, add_past_errors
from tillcast.operators.panel import SeriesSpec, to_panel
from tillcast.operators.regimes import demand_regime
from tillcast.plans.forecasts.submission import AMOUNT, write_request_forecast
from tillcast.plans.inputs import SHOP_SERIES, Inputs
from tillcast.plans.scoring.handed_in import (
    BASELINE,
    RIVAL,
    get_actuals,
    repartition_by_row_id,
    get_clipped_predictions,
    get_paired_predictions,
)
from tillcast.session import run_concurrently
from tillcast.sources.outputs import HIGH_COMPRESSION_CODEC, OutputStore
from tillcast.sources.scratch import materialize

DAILY_ACTUALS = SeriesSpec(SHOP_SERIES.keys, target="actual")


def champion_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    amount: str = AMOUNT,
) -> DataFrame:
    """Forecast each shop, product group and month using the submitted model with the lowest historical MAE.

    Selection is point-in-time: it uses only revenue that was both dated and received before the month began. Writes
    ``forecasts/champion``. The reports under ``champion`` show, per product group, how often each model was selected
    and how its errors compare with the champion forecast's on the same bookings.
    """
    outputs = OutputStore(spark, output_dir)
    candidates = materialize(
        _build_candidate_predictions(Inputs(spark, data_dir)), HIGH_COMPRESSION_CODEC
    )
    champions = select_champions(
        add_past_errors(candidates, SHOP_SERIES.keys), ["row_id"], favourite=BASELINE
    )
    columns = ["row_id", *SHOP_SERIES.grain, "actual", "model", "n_past", "past_mae"]
    forecast = outputs.store(
        "champion_forecast",
        champions.select(*columns, col("predicted").alias("forecast")),
    )

    champion_predictions = forecast.select("row_id", col("forecast").alias("champion"))
    write_actions = [
        lambda: write_request_forecast(
            outputs, "champion", champion_predictions, amount
        ),
        lambda: outputs.report(
            "champion/choices", _summarize_model_selection(forecast)
        ),
        lambda: outputs.report(
            "champion/errors",
            _compare_errors_to_champion(
                candidates.join(champion_predictions, "row_id")
            ),
        ),
    ]
    run_concurrently(spark, write_actions)
    return forecast


def errors_by_demand_regime(
    spark: SparkSession, data_dir: str, tolerance_pct: float = 25.0
) -> DataFrame:
    """Compare network and linear model errors by product group and demand regime, such as stable, spike or drop.

    A day's regime is derived from all its bookings, including those without predictions. Errors are aggregated per
    day along with revenue, which avoids joining the regimes back to the bookings.
    """
    inputs = Inputs(spark, data_dir)
    errors = {model: col(model) - col("actual") for model in (BASELINE, RIVAL)}
    metric_exprs = {f"{model}_bias": error for model, error in errors.items()}
    metric_exprs |= {f"{model}_mae": F.abs(error) for model, error in errors.items()}
    is_challenger_better = round_for_comparison(
        F.abs(errors[RIVAL])
    ) < round_for_comparison(F.abs(errors[BASELINE]))
    daily_df = to_panel(
        get_actuals(inputs.bookings()).join(
            get_paired_predictions(inputs), "row_id", "left"
        ),
        DAILY_ACTUALS,
        count(RIVAL).alias("n"),
        count_if(is_challenger_better).alias("wins"),
        *(F.sum(expr).alias(name) for name, expr in metric_exprs.items()),
    )
    mean_cols = ((F.sum(name) / F.sum("n")).alias(name) for name in metric_exprs)
    return (
        daily_df.withColumn("regime", demand_regime(DAILY_ACTUALS, tolerance_pct))
        .where(col("n") > 0)
        .groupBy("product_group", "regime")
        .agg(F.sum("n").alias("n"), *mean_cols, F.sum("wins").alias("wins"))
        .withColumns(
            {
                "gain": col(f"{BASELINE}_mae") - col(f"{RIVAL}_mae"),
                f"n_{RIVAL}_better": col("wins"),
            }
        )
        .drop("wins")
    )


def _build_candidate_predictions(inputs: Inputs) -> DataFrame:
    """Join predictions with bookings, adding the sale month and the month in which the revenue became available."""
    bookings = inputs.table("turnover").select(
        "row_id",
        *SHOP_SERIES.grain,
        col("revenue").alias("actual"),
        trunc(greatest("sale_date", utc_date("received_at")), "month").alias(
            "known_in"
        ),
    )
    deduplicated_df = repartition_by_row_id(inputs, bookings).dropDuplicates(["row_id"])
    return (
        get_clipped_predictions(inputs)
        .join(deduplicated_df, "row_id")
        .withColumn("period", trunc("sale_date", "month"))
    )


def _summarize_model_selection(forecast: DataFrame) -> DataFrame:
    counts = forecast.groupBy("product_group", "model").agg(
        count("*").alias("n_chosen")
    )
    group_total = F.sum("n_chosen").over(Window.partitionBy("product_group"))
    return counts.withColumn("chosen_pct", 100 * col("n_chosen") / group_total).orderBy(
        "product_group", "model"
    )


def _compare_errors_to_champion(candidates: DataFrame) -> DataFrame:
    error_cols = [
        column
        for prediction_col, prefix in (
            ("predicted", "model_"),
            ("champion", "champion_"),
        )
        for column in metric_columns(
            "actual", prediction_col, "mae", "rmse", prefix=prefix
        )
    ]
    return (
        candidates.where(col("actual").isNotNull())
        .groupBy("product_group", "model")
        .agg(count("*").alias("n"), *error_cols)
        .withColumn("mae_gain", col("model_mae") - col("champion_mae"))
        .orderBy("product_group", "model")
    )

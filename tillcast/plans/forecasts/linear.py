"""Linear forecast: select the best of three specifications on the validation year, refit, and score the test year."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lit, struct, when

from tillcast.functions.calendar import format_forecast_id
from tillcast.functions.metrics import metric_columns
from tillcast.functions.numeric import RANKING_DECIMALS, floor_at_zero
from tillcast.models.inference import RegressionSummary
from tillcast.models.linear import LinearModel, compute_moments_by_group, merge_moments
from tillcast.operators.encode import fit_levels, one_hot_encode, interaction_terms
from tillcast.operators.panel import daily_totals, union_all
from tillcast.operators.placement import (
    SLOT_COL,
    SlotPartitioner,
    estimate_partitions,
    repartition_by_keys,
)
from tillcast.periods import REPLAY, SPLITS, Splits
from tillcast.plans.features.regression import (
    HISTORY,
    audit_splits,
    reusable_regression_features,
    take_stock,
)
from tillcast.plans.forecasts.submission import AMOUNT, write_shop_forecast
from tillcast.plans.ingest.master import Cleaned
from tillcast.plans.inputs import EVENT_FLAGS, SHOPS, TOWN_SERIES, Inputs
from tillcast.session import run_concurrently
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize, create_literal_df

FORECAST_TABLE = "linear_forecast"

COMMON_TERMS = ["day_of_week", "month", *EVENT_FLAGS.values(), *HISTORY]
SPECS = {
    "no_temp": COMMON_TERMS,
    "raw_temp": [*COMMON_TERMS, "temperature"],
    "temp_anomaly": [*COMMON_TERMS, "temp_anomaly"],
}
BASE_TERMS = list(dict.fromkeys(term for terms in SPECS.values() for term in terms))
SPEC_METRICS = ("mae", "rmse", "safe_mape", "mape")


@dataclass(frozen=True)
class SpecSearch:
    """The training fits of ``SPECS``, their validation scores, and the best model refitted on both splits."""

    design: DataFrame
    fits: dict[str, RegressionSummary]
    n_val: int
    scores: dict[str, Row]
    best: str
    refitted: LinearModel

    def comparison(self) -> DataFrame:
        """Return one row of metrics per specification."""
        rows = (
            (
                spec,
                fit.moments.n,
                self.n_val,
                *self.scores[spec],
                fit.aic,
                fit.bic,
                spec == self.best,
            )
            for spec, fit in self.fits.items()
        )
        metric_fields = ", ".join(
            f"{name} double" for name in (*SPEC_METRICS, "aic", "bic")
        )
        return self._table(
            rows,
            f"spec string, n_train bigint, n_val bigint, {metric_fields}, is_best boolean",
        )

    def summary(self) -> DataFrame:
        """Return the regression summary of the best specification."""
        fit = self.fits[self.best]
        rows = ((name, self.best, *stats, fit.r2) for name, *stats in fit.terms())
        stat_fields = ", ".join(
            f"{name} double"
            for name in ("coefficient", "std_error", "t_value", "p_value", "r2")
        )
        return self._table(rows, f"term string, spec string, {stat_fields}").withColumn(
            "p_value", F.round("p_value", 3)
        )

    def forecast(self) -> DataFrame:
        """Forecast the test rows with the refitted model. Forecasts are not fed back, so lag features fade over time."""
        return self.design.where(col("split") == "test").select(
            "town_id",
            "shop_id",
            format_forecast_id("sale_date", "product_group").alias("id"),
            floor_at_zero(self.refitted.prediction()).alias("forecast"),
        )

    def _table(self, rows: Iterable[tuple], schema: str) -> DataFrame:
        return create_literal_df(self.design.sparkSession, rows, schema).coalesce(1)


def search_specs(
    features: DataFrame, split_stats: DataFrame | None = None
) -> SpecSearch:
    """Fit, score and refit on a materialized feature table. All four fits share one pass; null features count as 0."""
    is_validation = col("split") == "validation"
    group = col("product_group")
    is_train_val = col("split").isin("train", "validation")
    is_fit_row = is_train_val & col("revenue").isNotNull()
    labelled = (take_stock(features) if split_stats is None else split_stats).where(
        is_train_val & (col("n_labelled") > 0)
    )
    groups = labelled.coalesce(1).select(
        when(~is_validation, group).alias("train"), group.alias("refit")
    )
    train_terms, refit_terms = (
        _group_terms(levels) for levels in fit_levels(groups, groups.columns).values()
    )

    all_terms = [*BASE_TERMS, *refit_terms]
    design = features.fillna(0, BASE_TERMS).withColumns(refit_terms)
    split_moments = compute_moments_by_group(
        design.where(is_fit_row), all_terms, "revenue", is_validation
    )
    train_moments = merge_moments(
        all_terms, (moments for is_val, moments in split_moments.items() if not is_val)
    )
    fits = {
        spec: RegressionSummary.fit(train_moments.select([*terms, *train_terms]))
        for spec, terms in SPECS.items()
    }

    predictions = {f"by_{spec}": fit.model.prediction() for spec, fit in fits.items()}
    metrics = (
        struct(*metric_columns("revenue", predicted, *SPEC_METRICS))
        for predicted in predictions
    )
    validation = design.where(is_fit_row & is_validation).withColumns(predictions)
    n_val, *metric_values = validation.agg(count("*"), *metrics).first()
    scores = dict(zip(SPECS, metric_values))

    best = min(
        SPECS,
        key=lambda spec: (
            _round_for_ranking(scores[spec].mae),
            _round_for_ranking(scores[spec].rmse),
            spec,
        ),
    )
    refitted = RegressionSummary.fit(
        merge_moments(all_terms, split_moments.values()).select(
            [*SPECS[best], *refit_terms]
        )
    ).model
    return SpecSearch(design, fits, n_val, scores, best, refitted)


def search_specs_with_audit(
    features: DataFrame, outputs: OutputStore, split_stats: DataFrame | None = None
) -> SpecSearch:
    """Run :func:`search_specs` on a materialized feature table while validating and reporting its splits."""
    split_stats = take_stock(features) if split_stats is None else split_stats
    return run_concurrently(
        outputs.spark,
        [
            lambda: audit_splits(split_stats, outputs),
            lambda: search_specs(features, split_stats),
        ],
    )[1]


def write_forecast(
    search: SpecSearch, outputs: OutputStore, amount: str = AMOUNT
) -> DataFrame:
    """Write the best specification's forecast as a table and in the submission format, and report the model selection."""

    def write_submission() -> DataFrame:
        forecast = outputs.store(FORECAST_TABLE, search.forecast())
        write_shop_forecast(outputs, "linear", forecast, amount)
        return forecast

    steps = [
        write_submission,
        lambda: outputs.report("spec_comparison", search.comparison()),
        lambda: outputs.report("best_spec_summary", search.summary()),
    ]
    return run_concurrently(outputs.spark, steps)[0]


def linear_spec_search(
    spark: SparkSession, data_dir: str, splits: Splits = SPLITS
) -> DataFrame:
    """Compare three linear specifications on the validation year to test whether temperature or its anomaly helps.

    Lag features in the validation rows use actual revenue, so the metrics measure one-step-ahead error.
    """
    return search_specs(*_build_features(Inputs(spark, data_dir, splits))).comparison()


def linear_model_summary(
    spark: SparkSession, data_dir: str, splits: Splits = SPLITS
) -> DataFrame:
    """Return the coefficients, standard errors and significance of the best linear specification."""
    return search_specs(*_build_features(Inputs(spark, data_dir, splits))).summary()


def linear_forecast_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = SPLITS,
    amount: str = AMOUNT,
) -> DataFrame:
    """Go from the raw tables to the linear forecast of the test period, written as ``forecasts/linear``."""
    (features, split_stats), outputs = _build_features(
        Inputs(spark, data_dir, splits)
    ), OutputStore(spark, output_dir)
    return write_forecast(
        search_specs_with_audit(features, outputs, split_stats), outputs, amount
    )


def forecast_horizon_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = REPLAY,
    amount: str = "Umsatz",
) -> DataFrame:
    """Backtest the linear forecast on a past period and return its error by forecast horizon in weeks.

    Days with bookings in the test period serve as the forecast requests, and their revenue is used only for
    evaluation. The forecast itself is written to ``forecasts/linear``.
    """
    inputs = Inputs(spark, data_dir, splits)
    outputs = OutputStore(spark, output_dir)
    actuals = materialize(
        daily_totals(
            repartition_by_keys(inputs.bookings(splits.test), SHOPS.keys), TOWN_SERIES
        )
    )
    backtest_rows = union_all(
        [
            inputs.bookings().where(col("sale_date") < splits.test.first),
            actuals.drop("total"),
        ]
    )
    features, split_stats = _build_features(inputs, backtest_rows)
    search = search_specs_with_audit(features, outputs, split_stats)
    forecast = write_forecast(search, outputs, amount)

    week_ahead = (datediff("sale_date", lit(splits.test.first)) / 7).cast("int") + 1
    mean_error = avg(col("forecast") - col("total")).alias("mean_error")
    partitioner = SlotPartitioner.by_hash(
        SHOPS.keys, estimate_partitions(actuals, forecast)
    )
    return (
        partitioner.deal(actuals.dropna(subset="total"))
        .withColumn("id", format_forecast_id("sale_date", "product_group"))
        .join(partitioner.deal(forecast), ["shop_id", "town_id", "id", SLOT_COL])
        .groupBy(
            "product_group",
            week_ahead.alias("week_ahead"),
            lit(search.best).alias("spec"),
        )
        .agg(
            count("*").alias("n"),
            mean_error,
            *metric_columns("total", "forecast", "mae", "rmse", "mape"),
        )
    )


def _build_features(
    inputs: Inputs, rows: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the feature table and its split statistics. Fitting, validation and forecasting read it without a shuffle."""
    with Cleaned.held(inputs, rows) as cleaned:
        return reusable_regression_features(cleaned, inputs.splits)


def _group_terms(levels: list[int]) -> dict[str, Column]:
    """Return dummy variables for all product groups except the lowest, and their interactions with the event flags."""
    dummies = one_hot_encode("product_group", levels[1:], "group")
    return dummies | interaction_terms(EVENT_FLAGS.values(), dummies)


def _round_for_ranking(error: float | None) -> float:
    return math.inf if error is None else round(error, RANKING_DECIMALS)

"""Forecasts for independent shops, using one linear model per shop trained only on that shop's exports."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    inline,
    max_by,
    month,
    posexplode,
    struct,
    weekday,
    year,
)

from tillcast.functions.calendar import format_forecast_id
from tillcast.operators.enrich import flag_events, join_dimension
from tillcast.operators.holidays import GOOD_FRIDAY
from tillcast.operators.impute import add_anomaly, fill_seasonal
from tillcast.operators.panel import to_panel, union_all
from tillcast.operators.split import split_by_dates
from tillcast.periods import SPLITS, Splits
from tillcast.plans.features.regression import history_columns
from tillcast.plans.forecasts.linear import BASE_TERMS, SPECS
from tillcast.plans.forecasts.submission import AMOUNT, write_shop_forecast
from tillcast.plans.ingest.exports import import_tables
from tillcast.plans.inputs import EVENT_FLAGS, TOWN_SERIES
from tillcast.session import run_concurrently, ship_with_tasks
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_table

LOCATION_KEYS = ["shop_id", "town_id"]
LOCATION_DAY_KEYS = [*LOCATION_KEYS, "sale_date"]

FIT_SCHEMA = (
    "shop_id bigint, ranking array<struct<spec: string, mae: double, rmse: double>>, "
    "forecasts array<struct<town_id: bigint, id: string, forecast: double>>"
)
_SCORE_TYPE = pa.struct(
    {"spec": pa.string(), "mae": pa.float64(), "rmse": pa.float64()}
)

# Singular values below this fraction of the largest are rounding noise from collinear columns and count as zero.
SINGULAR_TOLERANCE = 1e-11

# Errors that are equal to this many decimals count as a tie, e.g. for a shop with no weather data.
TIE_DECIMALS = 6


def forecast_from_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = SPLITS,
    amount: str = AMOUNT,
) -> DataFrame:
    """Go from the independent shops' CSV exports to ``forecasts/own_models``, with a model chosen for each shop.

    A shop without revenue in its training or its validation period gets no model and null forecasts, and is listed in
    the report ``shops_without_model``. The report ``spec_comparison`` shows how the others' models were chosen.
    A task sees one shop's daily sums at a time, which the calendar and the product groups bound.
    """
    outputs = OutputStore(spark, output_dir)
    features = _build_features(import_tables(outputs, data_dir), splits)
    fits = materialize(
        features.groupBy("shop_id").applyInArrow(ship_with_tasks(_fit_shop), FIT_SCHEMA)
    )

    best = get("ranking", 0)
    forecasts = fits.select(
        "shop_id",
        best["spec"].alias("spec"),
        best["mae"].alias("val_mae"),
        inline("forecasts"),
    )
    scores = fits.select("shop_id", posexplode("ranking").alias("place", "score"))
    shops = read_table(spark, data_dir, "csv_exports").select("shop_id").distinct()
    steps = [
        lambda: write_shop_forecast(
            outputs, "own_models", forecasts.dropna(subset="forecast"), amount
        ),
        lambda: outputs.report(
            "spec_comparison",
            scores.selectExpr("shop_id", "score.*", "place = 0 AS is_best"),
        ),
        lambda: outputs.report(
            "shops_without_model", shops.join(scores, "shop_id", "left_anti")
        ),
    ]
    run_concurrently(spark, steps)
    return forecasts.select("town_id", "shop_id", "id", "spec", "val_mae", "forecast")


def _build_features(imported: dict[str, DataFrame], splits: Splits) -> DataFrame:
    """Build the feature table for the linear forecast, with all joins and imputation scoped to each shop."""
    tables = {
        name: table.withColumnRenamed("row_date", "sale_date")
        for name, table in imported.items()
    }
    rows = union_all([tables["turnover"], tables["forecast_requests"]])
    rows = rows.where(splits.window.contains() & col("product_group").isNotNull())

    last_reading = max_by("temperature", struct("file_id", "line_no")).alias(
        "temperature"
    )
    weather = tables["weather_main"].groupBy(LOCATION_DAY_KEYS).agg(last_reading)
    days = join_dimension(
        rows.groupBy(LOCATION_DAY_KEYS).count(), weather, LOCATION_DAY_KEYS
    )
    days = _flag_holidays(
        flag_events(days, tables["festival_days"], LOCATION_DAY_KEYS, "is_festival"),
        tables["holidays"],
    )
    days = fill_seasonal(
        days, LOCATION_KEYS, "sale_date", ["temperature"], weight="count"
    )
    days = add_anomaly(
        days, LOCATION_KEYS, "sale_date", "temperature"
    ).withColumnRenamed("anomaly", "temp_anomaly")

    panel = to_panel(rows, TOWN_SERIES).withColumns(history_columns(TOWN_SERIES))
    calendar_cols = {
        "id": format_forecast_id("sale_date", "product_group"),
        "split": split_by_dates(splits.named),
        "day_of_week": weekday("sale_date"),
        "month": month("sale_date"),
    }
    features = join_dimension(panel, days, LOCATION_DAY_KEYS).withColumns(calendar_cols)
    return features.select(
        *LOCATION_KEYS, "id", "split", "product_group", "revenue", *BASE_TERMS
    ).fillna(0, BASE_TERMS)


def _flag_holidays(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` for the shop's named holidays, computing Good Friday if the shop does not list it."""
    flagged = flag_events(
        days, holidays.dropna(subset="name_en"), ["shop_id", "sale_date"], "is_listed"
    )
    flagged = flag_events(
        flagged, holidays.where(GOOD_FRIDAY.is_named()), ["shop_id"], "lists_feast"
    )
    is_inferred = (col("lists_feast") == 0) & (
        col("sale_date") == GOOD_FRIDAY.date_in(year("sale_date"))
    )
    return flagged.withColumn(
        "is_holiday", greatest("is_listed", is_inferred.cast("int"))
    )


def _fit_shop(shop: pa.Table) -> pa.Table:
    """Return one ``FIT_SCHEMA`` row: the specifications ranked best first, and the refitted best model's forecasts."""
    columns = {name: shop[name].to_numpy() for name in shop.column_names}
    revenue = columns["revenue"]
    group = columns["product_group"]
    train_mask, val_mask = (
        ~np.isnan(revenue) & (columns["split"] == name)
        for name in ("train", "validation")
    )

    def fit_predict(spec: str, fit_mask: np.ndarray) -> np.ndarray:
        dummies = [group == level for level in np.unique(group[fit_mask])[1:]]
        interactions = [
            columns[flag] * dummy for flag in EVENT_FLAGS.values() for dummy in dummies
        ]
        design = np.column_stack(
            [
                np.ones(len(shop)),
                *(columns[term] for term in SPECS[spec]),
                *dummies,
                *interactions,
            ]
        )
        return (
            design
            @ np.linalg.lstsq(design[fit_mask], revenue[fit_mask], SINGULAR_TOLERANCE)[
                0
            ]
        )

    def score(spec: str) -> tuple[str, float, float]:
        errors = (fit_predict(spec, train_mask) - revenue)[val_mask]
        return spec, np.abs(errors).mean(), np.sqrt((errors**2).mean())

    ranking = []
    forecast = pa.nulls(len(shop), pa.float64())
    if train_mask.any() and val_mask.any():
        ranking = sorted(
            map(score, SPECS),
            key=lambda entry: (*np.round(entry[1:], TIE_DECIMALS), entry[0]),
        )
        forecast = pa.array(
            np.maximum(fit_predict(ranking[0][0], train_mask | val_mask), 0)
        )
    test_rows = (
        shop.select(["town_id", "id"])
        .append_column("forecast", forecast)
        .filter(columns["split"] == "test")
    )
    records = pa.StructArray.from_arrays(
        [values.combine_chunks() for values in test_rows.columns],
        test_rows.column_names,
    )
    return pa.table(
        {
            "shop_id": shop["shop_id"][:1],
            "ranking": pa.array([ranking], pa.list_(_SCORE_TYPE)),
            "forecasts": pa.ListArray.from_arrays([0, len(records)], records),
        }
    )

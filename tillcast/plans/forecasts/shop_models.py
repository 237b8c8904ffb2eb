"""Per-shop ridge models in a versioned store, retrained incrementally as late and corrected bookings arrive."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    map_concat,
    map_from_arrays,
)

from tillcast.functions.fingerprint import fingerprint
from tillcast.models.keyed_store import KEYS_PER_BATCH, KeyedModelStore
from tillcast.models.linear import fit_ridge_per_key
from tillcast.operators.panel import to_panel
from tillcast.periods import FIRST_REFRESH, LABELLED, Period
from tillcast.plans.forecasts.history_models import (
    FEATURES,
    RIDGE_PENALTY,
    known_in_advance,
    with_lookbacks,
)
from tillcast.plans.inputs import SHOP_SERIES, Inputs
from tillcast.sources.outputs import OutputStore


def shop_model_store(outputs: OutputStore) -> KeyedModelStore:
    """Return the ``shop_models`` store in the output directory."""
    return KeyedModelStore(outputs.spark, outputs.path("shop_models"), "shop_id")


def refresh_shop_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    penalty: float = RIDGE_PENALTY,
    period: Period = LABELLED,
    received_before: date | None = None,
    shops_per_batch: int = KEYS_PER_BATCH,
) -> DataFrame:
    """Retrain the models in ``shop_models`` whose bookings or settings have changed, and return the run history.

    A shop's training data is its bookings with non-null revenue in ``period``, optionally limited to those received
    before a UTC date. If nothing has changed, a run scans these once and shuffles only one row per shop. The
    ``shop_model_runs`` report counts the shops that each run trained and skipped.
    """
    bookings = (
        Inputs(spark, data_dir)
        .table("turnover")
        .where(col("revenue").isNotNull() & period.contains())
    )
    if received_before:
        bookings = bookings.where(
            col("received_at") < datetime.combine(received_before, time(), UTC)
        )

    def train(shops: DataFrame) -> DataFrame:
        panel = to_panel(bookings, SHOP_SERIES).join(shops, "shop_id", "left_semi")
        features = with_lookbacks(panel).withColumns(known_in_advance())
        models = fit_ridge_per_key(features, "shop_id", FEATURES, "revenue", penalty)
        return models.withColumn(
            "coefficients", map_from_arrays(lit(FEATURES), "slopes")
        )

    outputs = OutputStore(spark, output_dir)
    store = shop_model_store(outputs)
    settings = {"model": "ridge", "penalty": float(penalty), "features": FEATURES}
    fingerprints = bookings.groupBy("shop_id").agg(
        fingerprint(*bookings.columns).alias("fingerprint")
    )
    store.refresh(fingerprints, settings, train, shops_per_batch)
    runs = store.runs().coalesce(1).sortWithinPartitions("run")
    outputs.report("shop_model_runs", runs)
    return runs


def model_store_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FIRST_REFRESH,
) -> DataFrame:
    """Populate the shop model store as of a past date, refresh it, and return the coefficients of every version.

    The first run uses the bookings received before ``cutoff``, and the second retrains the shops with later bookings.
    The third run has nothing to retrain.
    """
    outputs = OutputStore(spark, output_dir)
    for received_before in (cutoff, None, None):
        refresh_shop_models(
            spark, data_dir, outputs.folder, received_before=received_before
        )
    terms = explode(
        map_concat(create_map(lit("intercept"), "intercept"), "coefficients")
    )
    columns = [
        "shop_id",
        "version",
        terms.alias("term", "coefficient"),
        "n_train",
        "trained_in_run",
        "is_current",
    ]
    return shop_model_store(outputs).models().select(columns)

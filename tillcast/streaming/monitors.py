"""Streaming jobs that incrementally maintain booking metrics. Results are independent of arrival order and batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    inline,
    max_by,
    sort_array,
    struct,
    trunc,
)

from tillcast.functions.calendar import utc_date
from tillcast.functions.numeric import outlier_side, round_to_cents
from tillcast.operators.evaluate import errors_by
from tillcast.operators.ordering import top_k
from tillcast.operators.outliers import fit_fences, open_total
from tillcast.operators.panel import daily_totals, is_closed, to_panel
from tillcast.operators.placement import estimate_partitions, repartition_by_keys
from tillcast.periods import TRAINING
from tillcast.plans.features.regression import HISTORY, history_columns
from tillcast.plans.inputs import SHOP_SERIES, SHOPS, Inputs
from tillcast.plans.scoring.handed_in import get_actuals, predictions
from tillcast.sources.merge_table import (
    DEFAULT_BUCKETS,
    MergeTable,
    by_hash,
    partition_by_month,
    partition_by_range,
)
from tillcast.sources.outputs import OutputStore
from tillcast.sources.tables import SCHEMAS, stream_table
from tillcast.streaming.sinks import process_micro_batches

DAILY_TOTALS_SCHEMA = "shop_id bigint, sale_date date, revenue double, n_rows bigint, n_late bigint, total double, is_closed boolean"
FENCE_SCHEMA = "shop_id bigint, lower_fence double, upper_fence double"
ALERT_SCHEMA = "shop_id bigint, sale_date date, total double, lower_fence double, upper_fence double, direction string"
STATE_SCHEMA = (
    "shop_id bigint, product_group int, last_date date, lag_1 double, lag_7 double, lag_14 double, roll_mean_7 double, "
    "roll_mean_28 double, roll_std_28 double, entries array<struct<sale_date: date, revenue: double>>"
)
PREDICTION_ACTUAL_SCHEMA = "row_id bigint, model string, product_group int, month_start date, actual double, predicted double"
SCORE_SCHEMA = "model string, product_group int, month_start date, n bigint, mae double, rmse double, mape double"

# A booking is on time if it is received by the day after its sale date.
ALLOWED_LATENESS_DAYS = 1

# Longest lookback of any history feature. Older entries can never re-enter the window, so they are safe to evict.
MAX_HISTORY_ENTRIES = 28


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each shop's daily total and closed-day flag into ``daily_totals``. Late rows update their sale date's total."""
    outputs = OutputStore(spark, output_dir)
    totals_table = MergeTable(
        spark,
        outputs.path("daily_totals"),
        DAILY_TOTALS_SCHEMA,
        partition_by_month("sale_date"),
    )
    bookings_stream = stream_table(spark, data_dir, "turnover", files_per_batch)
    process_micro_batches(
        outputs,
        "daily_totals",
        bookings_stream,
        lambda load_id, batch_df: totals_table.merge(
            load_id, _aggregate_daily_totals(batch_df), _merge_daily_totals
        ),
    )
    return totals_table.read().drop("revenue")


def stream_series_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Maintain the lag and rolling features for each series' next forecast in ``series_state``.

    The ``buckets`` count is fixed by the first run. Each batch recomputes only the series it contains and rewrites
    only their buckets.
    """
    outputs = OutputStore(spark, output_dir)
    series_partitioning = by_hash(
        SHOP_SERIES.keys, outputs.settle("series_state/buckets", lambda: buckets)
    )
    state_table = MergeTable(
        spark, outputs.path("series_state"), STATE_SCHEMA, series_partitioning
    )

    def merge_batch(load_id: str, batch_df: DataFrame) -> None:
        state_table.merge(
            load_id, to_panel(batch_df, SHOP_SERIES), _update_series_state
        )

    process_micro_batches(
        outputs,
        "series_state",
        stream_table(spark, data_dir, "turnover", files_per_batch),
        merge_batch,
    )
    return state_table.read().drop("entries")


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Insert, update and retract ``alerts`` for open days whose running total is outside the shop's outlier fences.

    The first run fits the fences on the training period and stores them as ``alert_fences``.
    """
    outputs = OutputStore(spark, output_dir)
    if not outputs.has("alert_fences"):
        training_totals_df = daily_totals(
            Inputs(spark, data_dir).bookings(TRAINING), SHOPS
        )
        outputs.store(
            "alert_fences", fit_fences(training_totals_df, SHOPS.keys, open_total())
        )
    fences_df = outputs.load("alert_fences", FENCE_SCHEMA)
    totals_table = MergeTable(
        spark,
        outputs.path("watched_days"),
        DAILY_TOTALS_SCHEMA,
        partition_by_month("sale_date"),
    )
    alerts_table = MergeTable(
        spark, outputs.path("alerts"), ALERT_SCHEMA, partition_by_month("sale_date")
    )

    def find_alerts(totals_df: DataFrame) -> DataFrame:
        flagged_df = totals_df.join(fences_df, "shop_id").withColumn(
            "direction", outlier_side(open_total())
        )
        return flagged_df.dropna(subset="direction")

    def merge_batch(load_id: str, batch_df: DataFrame) -> None:
        totals_table.merge(
            load_id, _aggregate_daily_totals(batch_df), _merge_daily_totals
        )
        alerts_table.follow(totals_table, find_alerts)

    bookings_stream = stream_table(spark, data_dir, "turnover", files_per_batch)
    process_micro_batches(
        outputs,
        "alerts",
        bookings_stream.where(col("sale_date") > TRAINING.last),
        merge_batch,
    )
    return alerts_table.read()


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    id_ranges: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update each submitted model's error metrics per month and product group in ``monthly_errors`` as actuals arrive.

    The first run stores the deduplicated forecasts as ``forecasts_by_id``, split by booking ID into ``id_ranges``
    range partitions, so each batch reads only the partitions it needs. Matched bookings are kept in
    ``scored_bookings``, so a resent booking is counted only once, however late it arrives.
    """
    outputs = OutputStore(spark, output_dir)
    forecasts_table = _build_forecast_lookup(
        Inputs(spark, data_dir), outputs, id_ranges
    )
    pairs_table = MergeTable(
        spark,
        outputs.path("scored_bookings"),
        PREDICTION_ACTUAL_SCHEMA,
        partition_by_month("month_start"),
    )
    scores_table = MergeTable(
        spark,
        outputs.path("monthly_errors"),
        SCORE_SCHEMA,
        partition_by_month("month_start"),
    )

    def merge_batch(load_id: str, batch_df: DataFrame) -> None:
        month_start = trunc("sale_date", "month").alias("month_start")
        bookings_df = batch_df.select(
            "row_id", "product_group", month_start, "revenue"
        ).dropna(subset="revenue")
        predictions_df = forecasts_table.read(
            forecasts_table.partitions_of(bookings_df)
        )
        num_partitions = estimate_partitions(bookings_df, predictions_df)
        matched_df = predictions_df.repartition(num_partitions, "row_id").join(
            get_actuals(bookings_df.repartition(num_partitions, "row_id")), "row_id"
        )
        pairs_table.merge(
            load_id, matched_df.select(pairs_table.columns), _insert_new_pairs
        )
        scores_table.follow(
            pairs_table,
            lambda pairs_df: errors_by(
                pairs_df, ["model", "product_group", "month_start"]
            ),
        )

    process_micro_batches(
        outputs,
        "monthly_errors",
        stream_table(spark, data_dir, "turnover", files_per_batch),
        merge_batch,
    )
    return scores_table.read()


def _build_forecast_lookup(
    inputs: Inputs, outputs: OutputStore, ranges: int
) -> MergeTable:
    def compute_range_spec() -> list[int]:
        id_bounds = (
            inputs.table("past_forecasts").agg(F.min("row_id"), F.max("row_id")).first()
        )
        return [*(bound or 0 for bound in id_bounds), ranges]

    id_partitioning = partition_by_range(
        "row_id", *outputs.settle("forecasts_by_id/ranges", compute_range_spec)
    )
    table = MergeTable(
        inputs.spark,
        outputs.path("forecasts_by_id"),
        SCHEMAS["past_forecasts"],
        id_partitioning,
    )
    if not table.version():
        table.replace("handed in", (), predictions(inputs))
    return table


def _aggregate_daily_totals(bookings_df: DataFrame) -> DataFrame:
    is_late = datediff(utc_date("received_at"), "sale_date") > ALLOWED_LATENESS_DAYS
    partitioned_df = repartition_by_keys(
        bookings_df.select(*SHOPS.grain, "revenue", is_late.alias("is_late")),
        SHOPS.keys,
    )
    return to_panel(
        partitioned_df,
        SHOPS,
        count("*").alias("n_rows"),
        count_if("is_late").alias("n_late"),
    )


def _merge_daily_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge a batch into the stored totals, keeping unrounded ``revenue`` so that rounding errors do not accumulate."""
    count_aggs = (F.sum(name).alias(name) for name in ("n_rows", "n_late"))
    totals_df = to_panel(
        stored.select(arrived.columns).union(arrived), SHOPS, *count_aggs
    )
    return totals_df.withColumn("total", round_to_cents(col("revenue"))).withColumn(
        "is_closed", is_closed(col("total"))
    )


def _update_series_state(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    keys = list(SHOP_SERIES.keys)
    affected_keys_df = arrived.select(keys).distinct()
    history_df = stored.join(affected_keys_df, keys, "left_semi").select(
        *keys, inline("entries")
    )
    latest_df = top_k(
        to_panel(history_df.unionByName(arrived), SHOP_SERIES),
        [desc("sale_date")],
        MAX_HISTORY_ENTRIES,
        by=keys,
    )
    updated_df = (
        latest_df.withColumns(history_columns(SHOP_SERIES, shift=0))
        .groupBy(keys)
        .agg(
            F.max("sale_date").alias("last_date"),
            *(max_by(name, "sale_date").alias(name) for name in HISTORY),
            sort_array(collect_list(struct("sale_date", "revenue"))).alias("entries"),
        )
    )
    return stored.join(affected_keys_df, keys, "left_anti").unionByName(updated_df)


def _insert_new_pairs(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return stored.unionByName(arrived.join(stored, ["row_id", "model"], "left_anti"))

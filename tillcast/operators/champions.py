"""Champion/challenger model selection based on point-in-time forecast errors.

Inputs are in long format: one row per prediction, with ``model``, ``predicted`` and ``actual``. ``period`` is the
period being predicted, such as a month, and ``known_in`` is the period in which the actual became available.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from tillcast.functions.numeric import round_for_comparison
from tillcast.operators.enrich import join_copartitioned
from tillcast.operators.placement import SLOT_COL, SlotPartitioner, estimate_partitions
from tillcast.operators.skew import SALT_COL, Salting
from tillcast.session import get_shuffle_partitions


def add_past_errors(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``n_past`` and ``past_mae`` per group and model, using only actuals known in earlier periods.

    Errors are pre-aggregated by period, so the running totals process one row per period regardless of group size.
    The input is scanned three times. Competing predictions stay in the same partition, where
    :func:`select_champions` keeps only the best.
    """
    model_keys = [*group_cols, "model"]
    abs_error = F.abs(col("actual") - col("predicted"))
    period_placeholder = struct("period", lit(None).cast("double").alias("error"))
    observed_error = struct(col("known_in").alias("period"), abs_error.alias("error"))
    prior_window = (
        Window.partitionBy(*model_keys)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_past = zeroifnull(F.sum("n").over(prior_window))
    past_error_sum = F.sum("errors").over(prior_window)
    past_errors_df = (
        predictions_df.select(
            *model_keys, inline(array(period_placeholder, observed_error))
        )
        .groupBy(*model_keys, "period")
        .agg(count("error").alias("n"), F.sum("error").alias("errors"))
        .select(
            *model_keys,
            "period",
            n_past.alias("n_past"),
            try_divide(past_error_sum, n_past).alias("past_mae"),
        )
    )
    partition_keys = [*group_cols, "period"]
    n_partitions = estimate_partitions(predictions_df)
    if salting := Salting.fit(predictions_df, partition_keys):
        predictions_df = salting.divide(predictions_df)
        past_errors_df = salting.repeat(past_errors_df)
        partition_keys = [*partition_keys, SALT_COL]
        n_partitions = max(
            n_partitions, get_shuffle_partitions(predictions_df.sparkSession)
        )
    partitioner = SlotPartitioner.by_hash(partition_keys, n_partitions)
    return join_copartitioned(
        partitioner.deal(predictions_df),
        partitioner.deal(past_errors_df),
        [*partition_keys, "model"],
    ).drop(SLOT_COL, SALT_COL)


def select_champions(
    candidates_df: DataFrame, key_cols: Sequence[str], favourite: str
) -> DataFrame:
    """Return the row of the model with the lowest ``past_mae`` for each key.

    Models with no error history rank last. Ties are broken in favour of the ``favourite`` model, then by model name.
    """
    sort_keys = {
        "_is_unproven": isnull("past_mae"),
        "_error": round_for_comparison("past_mae"),
        "_is_outsider": col("model") != favourite,
    }
    value_cols = ["model", *candidates_df.drop(*key_cols, "model").columns]
    best_row = F.min(
        struct(
            *(sort_key.alias(name) for name, sort_key in sort_keys.items()), *value_cols
        )
    )
    return (
        candidates_df.groupBy(*key_cols)
        .agg(best_row.alias("best"))
        .select(*key_cols, "best.*")
        .select(candidates_df.columns)
    )

"""Enrichment joins against lookup tables. No function here adds or drops rows.

With ``skewed``, join key frequencies are counted first and hot keys are salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_date,
)

from tillcast.operators.placement import SLOT_COL
from tillcast.operators.skew import SALT_COL, Salting
from tillcast.sources.scratch import materialize_summary

UNLIMITED_PARTITIONS = 1_000_000
DAYS_PER_BLOCK = 16


def join_dimension(
    df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    salting: Salting | None = None,
    provided: Column | bool = True,
) -> DataFrame:
    """Left join a dimension in which at most one row matches each row's keys and the condition ``provided``.

    Spark broadcasts the dimension if it is small enough. Otherwise it splits skewed partitions, but only if
    both sides come directly from a shuffle. Coalescing to more partitions than exist moves no data, but prevents
    the join from reusing the partitioning of the aggregation that deduplicated the keys.
    """
    if salting:
        df = salting.divide(df)
        dimension_df = salting.repeat(dimension_df)
        join_keys = [*join_keys, SALT_COL]
    return _left_join(
        df, dimension_df.coalesce(UNLIMITED_PARTITIONS), join_keys, provided
    ).drop(SALT_COL)


def join_copartitioned(
    df: DataFrame, dimension_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Like :func:`join_dimension`, for two DataFrames co-partitioned by slot. Requires no shuffle."""
    return _left_join(df, dimension_df, [*join_keys, SLOT_COL], provided=True)


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    provided: Column | bool = True,
) -> DataFrame:
    """Like :func:`join_dimension`, for aggregates over groups that are usually few and very large.

    The summary is materialised first. It is broadcast if small enough to be a local relation; otherwise the join is
    salted.
    """
    materialized_df = materialize_summary(summary_df)
    if materialized_df.isLocal():
        return _left_join(df, broadcast(materialized_df), join_keys, provided)
    return join_dimension(
        df, materialized_df, join_keys, Salting.fit(df, join_keys), provided
    )


def flag_events(
    df: DataFrame,
    events_df: DataFrame,
    join_keys: Sequence[str],
    output_col: str,
    skewed: bool = False,
) -> DataFrame:
    """Add the flag ``output_col``: 1 if the row's keys appear at least once in ``events_df``, otherwise 0."""
    event_keys_df = (
        events_df.select(*join_keys).distinct().withColumn(output_col, lit(1))
    )
    return join_dimension(
        df, event_keys_df, join_keys, Salting.fit(df, join_keys) if skewed else None
    ).fillna({output_col: 0})


def add_event_distance(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    output_col: str,
    max_days: int = 365,
    skewed: bool = False,
) -> DataFrame:
    """Add the number of days to the nearest past or future event with the same keys, or ``max_days`` if none is closer.

    Each event covers the date range up to the midpoints with its neighbours. These ranges do not overlap, so binning
    them into blocks turns the range join into an equi-join with at most one match per row.
    """
    day = unix_date(date_col)
    event_day = col("_event")
    join_keys = [*keys, "_block"]
    event_window = Window.partitionBy(*keys).orderBy("_event")
    range_start = greatest(
        event_day - max_days,
        floor((lag(event_day).over(event_window) + event_day) / 2) + 1,
    )
    range_end = least(
        event_day + max_days,
        floor((event_day + lead(event_day).over(event_window)) / 2),
    )
    blocks = sequence(
        floor(col("_first") / DAYS_PER_BLOCK), floor(col("_last") / DAYS_PER_BLOCK)
    )
    ranges_df = (
        events_df.select(*keys, day.alias("_event"))
        .distinct()
        .withColumns({"_first": range_start, "_last": range_end})
        .withColumn("_block", explode(blocks))
    )
    binned_df = df.withColumn("_block", floor(day / DAYS_PER_BLOCK))
    salting = Salting.fit(binned_df, join_keys) if skewed else None
    joined_df = join_dimension(
        binned_df,
        ranges_df,
        join_keys,
        salting,
        provided=day.between(col("_first"), col("_last")),
    )
    return joined_df.select(
        *df.columns, coalesce(F.abs(day - event_day), lit(max_days)).alias(output_col)
    )


def _left_join(
    df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    provided: Column | bool,
) -> DataFrame:
    key_aliases = {key: f"_its_{key}" for key in join_keys}
    join_conditions = [
        *(col(key) == col(alias) for key, alias in key_aliases.items()),
        lit(provided),
    ]
    return df.join(
        dimension_df.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())

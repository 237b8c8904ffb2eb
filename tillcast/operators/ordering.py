"""Sorting, row numbering and ranking without moving a whole table or a large group into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from tillcast.operators.enrich import join_summary
from tillcast.operators.panel import SeriesSpec, union_with_source
from tillcast.session import compute_task_count
from tillcast.sources.scratch import materialize

ROWS_PER_BLOCK = 2_000


def sort_rows(df: DataFrame, order_by: Sequence[str], expected_rows: int) -> DataFrame:
    """Sort a table globally into evenly sized partitions, even if it has many duplicate rows.

    The source partition ID breaks ties. The number of partitions is fixed, because duplicate rows compress so well
    that adaptive query execution would coalesce the partitions again.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    sort_keys = [*order_by, "_origin"]
    partitioned_df = tagged_df.repartitionByRange(
        compute_task_count(df.sparkSession, expected_rows), *sort_keys
    )
    return partitioned_df.sortWithinPartitions(sort_keys).drop("_origin")


def add_row_number(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number within each group or across the whole table.

    The table is range-partitioned and each partition numbers its own rows. Only the per-partition row counts are
    combined to compute offsets, so groups can be of any size.
    """
    sorted_df = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(*by, "_slice").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    last_position = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_slice"))
    offsets = partition_stats.select(
        *by, "_slice", (last_position - col("_last")).alias("_offset")
    )
    position = col("_serial") + col("_offset")
    return join_summary(sorted_df, offsets, [*by, "_slice"]).select(
        *df.columns, position.alias("position")
    )


def add_global_history_features(
    numbered_df: DataFrame,
    target: str,
    lookback: int,
    build_features: Callable[[SeriesSpec], Mapping[str, Column]],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add history features that treat a whole table, numbered by :func:`add_row_number`, as one series.

    Features may look back up to ``lookback`` rows. Each block of rows is processed independently, with an overlap of
    that many preceding rows.
    """
    row_block = floor(col("position") / rows_per_block)
    last_block = floor((col("position") + lookback) / rows_per_block)
    return (
        numbered_df.withColumn("_block", explode(sequence(row_block, last_block)))
        .withColumns(dict(build_features(SeriesSpec(("_block",), "position", target))))
        .where(col("_block") == row_block)
        .drop("_block")
    )


def rank_within(by: Sequence[str], *order_by: Column | str) -> Column:
    """Return the 1-based row number within each group. For groups of unbounded size, use :func:`add_row_number`."""
    return row_number().over(Window.partitionBy(*by).orderBy(*order_by))


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first k rows of each group, or of the whole table, with their ``position``.

    Each task keeps only its local top k before the shuffle.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    return candidates.withColumn("position", rank_within(by, *order_by)).where(
        col("position") <= k
    )


def head_and_tail(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the first and last k rows, labelled ``head`` or ``tail`` in ``side``. Positions count from each end."""
    return union_with_source(
        {
            "head": top_k(df, order_by, k),
            "tail": top_k(df, [desc(name) for name in order_by], k),
        },
        "side",
    )

"""Skew-resistant joins that avoid shuffling document text where possible."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size

from tillcast.llm.documents import DOC_KEY, content_hash, unique_column_name
from tillcast.operators.skew import SALT_COL, Salting
from tillcast.sources.scratch import materialize_with_metrics

# Maximum number of groups to broadcast.
MAX_HEAVY_KEYS = 20_000

# Broadcast limit in rows plus array elements. Each holds a few fixed-width values, so this is some tens of megabytes.
MAX_BROADCAST_CELLS = 500_000


@dataclass(frozen=True)
class GroupTable:
    """A materialized ``table`` of ``count`` rows, one per value of ``key``, whose ``group_size`` sums to ``members``."""

    table: DataFrame
    key: str
    count: int
    members: int

    @classmethod
    def store(cls, groups: DataFrame, key: str) -> GroupTable:
        """Materialize a DataFrame that already has one row per key."""
        table, (count, members) = materialize_with_metrics(
            groups, F.count("*"), F.sum("group_size")
        )
        return cls(table, key, count, members or 0)

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, *aggregates: Column, having: str = "true"
    ) -> GroupTable:
        """Group ``rows`` by ``key``, computing group sizes and any extra ``aggregates`` with map-side aggregation."""
        return cls.store(
            rows.groupBy(key)
            .agg(F.count("*").alias("group_size"), *aggregates)
            .where(having),
            key,
        )

    @classmethod
    def repeated(cls, rows: DataFrame, key: str, *aggregates: Column) -> GroupTable:
        """Like :meth:`of`, but keep only the keys that occur more than once."""
        return cls.of(rows, key, *aggregates, having="group_size > 1")

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add each group's columns to its rows, using an ``inner`` or ``left`` join.

        A small table is broadcast in full. Otherwise only the heavy groups are broadcast: those with more than
        ``1 / MAX_HEAVY_KEYS`` of all members. Their rows are never shuffled, so no task receives a large group. The
        remaining rows use a shuffle join, which reads ``rows`` a second time.
        """
        rows = rows.drop(*self.table.drop(self.key).columns)
        if self.count <= MAX_HEAVY_KEYS:
            return rows.join(broadcast(self.table), self.key, how)
        heavy_groups = broadcast(
            self.table.where(col("group_size") > self.members / MAX_HEAVY_KEYS)
        )
        light_rows = rows.join(heavy_groups, self.key, "left_anti")
        return rows.join(heavy_groups, self.key).unionByName(
            light_rows.join(self.table, self.key, how)
        )


def join_salted(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, salting hot keys to spread their rows across tasks. ``rows`` is read twice."""
    salting = Salting.fit(rows, [key])
    if salting is None:
        return rows.join(other, key)
    return (
        salting.divide(rows).join(salting.repeat(other), [key, SALT_COL]).drop(SALT_COL)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of fixed-width values, or arrays of them, and add a broadcast hint if it is small."""
    array_sizes = [size(name) for name, dtype in df.dtypes if dtype.startswith("array")]
    materialized, (cell_count,) = materialize_with_metrics(
        df, F.sum(sum(array_sizes, lit(1)))
    )
    return (
        broadcast(materialized)
        if (cell_count or 0) <= MAX_BROADCAST_CELLS
        else materialized
    )


def join_to_documents(
    docs: DataFrame,
    annotations_df: DataFrame,
    how: str = "left",
    hashed: Sequence[str] = (),
) -> DataFrame:
    """Join ``annotations_df``, which must have at most one row per ``DOC_KEY``, onto the documents.

    If :func:`broadcast_if_small` broadcasts it, no text is shuffled; otherwise both sides are shuffled by the join
    key. ``hashed`` lists additional columns included in the content hash.
    """
    right_id, right_hash = (
        unique_column_name(docs, f"_its_{name}") for name in DOC_KEY
    )
    right = broadcast_if_small(
        annotations_df.withColumnsRenamed(dict(zip(DOC_KEY, (right_id, right_hash))))
    )
    join_condition = col("doc_id").eqNullSafe(col(right_id)) & (
        content_hash(*hashed) == col(right_hash)
    )
    return (
        docs.drop(*right.columns)
        .join(right, join_condition, how)
        .drop(right_id, right_hash)
    )


def join_on_doc_key(
    left: DataFrame,
    right: DataFrame,
    extra_keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join two intermediate DataFrames on ``DOC_KEY`` and ``extra_keys``, using null-safe equality."""
    right_names = {name: f"_its_{name}" for name in (*DOC_KEY, *extra_keys)}
    join_conditions = [
        col(name).eqNullSafe(col(right_name))
        for name, right_name in right_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_names), join_conditions, how).drop(
        *right_names.values()
    )

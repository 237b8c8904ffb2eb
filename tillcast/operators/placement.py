"""Partition rows once, while they are still narrow, so that later aggregations, windows and joins need no shuffle.

By default, Spark shuffles for each of these steps, into a fixed number of partitions. It also runs a map-side partial
aggregation that holds all keys of an input split in memory, which gains nothing when keys are nearly unique. Here the
partition count scales with the table, so each partition stays small enough to aggregate and sort in memory.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    get,
    lit,
    pmod,
    split,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

SLOT_COL = "_slot"
ROWS_PER_PARTITION = 500_000


def estimate_partitions(*tables: DataFrame) -> int:
    """Estimate the partition count for the tables combined. They must not have many more rows than their source files."""
    return _partitions_for_row_count(
        tables[0].sparkSession, sum(map(_count_source_rows, tables))
    )


def estimate_partitions_for_keys(df: DataFrame, keys: Sequence[str]) -> int:
    """Estimate the partition count for a table with one row per distinct key of ``df``, without shuffling the keys."""
    return _partitions_for_row_count(
        df.sparkSession, df.agg(approx_count_distinct(xxhash64(*keys))).first()[0]
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys``. Aggregations and windows on these keys, or a superset, need no further shuffle."""
    return df.repartition(estimate_partitions(df), *keys)


@dataclass(frozen=True)
class SlotPartitioner:
    """Assigns each row to one of ``count`` partitions (slots), using the partition ID expression ``number``.

    Co-partitioned tables can be aggregated, windowed and joined without a shuffle if ``SLOT_COL`` is among the keys.
    """

    number: Column
    count: int

    @classmethod
    def by_hash(
        cls, keys: Sequence[Column | str], num_partitions: int
    ) -> SlotPartitioner:
        """Create a hash partitioner that assigns equal keys to the same slot."""
        return cls(
            pmod(xxhash64(*keys), lit(num_partitions)).cast("int"), num_partitions
        )

    @classmethod
    def in_date_order(cls, df: DataFrame, date_col: str) -> SlotPartitioner | None:
        """Create a range partitioner over whole dates, with similar row counts per slot and the earliest in slot 0.

        Returns None if the table is empty, has null dates or has a date with too many rows for one slot.
        """
        counts_by_day = dict(df.groupBy(unix_date(date_col)).count().collect())
        total_rows = sum(counts_by_day.values())
        num_partitions = _partitions_for_row_count(df.sparkSession, total_rows)
        if (
            not counts_by_day
            or None in counts_by_day
            or max(counts_by_day.values()) > 2 * total_rows / num_partitions
        ):
            return None
        first_day = min(counts_by_day)
        row_offsets = accumulate(
            (counts_by_day.get(day, 0) for day in range(first_day, max(counts_by_day))),
            initial=0,
        )
        slot_by_day = split(
            lit(
                ",".join(
                    str(offset * num_partitions // total_rows) for offset in row_offsets
                )
            ),
            ",",
        ).cast("array<int>")
        return cls(
            coalesce(get(slot_by_day, unix_date(date_col) - first_day), lit(0)),
            num_partitions,
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``SLOT_COL`` and repartition by it."""
        return df.withColumn(SLOT_COL, self.number).repartitionById(
            self.count, SLOT_COL
        )

    def deal_copies(
        self, daily_df: DataFrame, df: DataFrame, key: str, date_col: str
    ) -> DataFrame:
        """Replicate rows of ``daily_df`` to each slot where ``df`` has the same ``key`` and a date range covering them."""
        date_ranges = df.groupBy(key, self.number.alias(SLOT_COL)).agg(
            F.min(date_col).alias("_first"), F.max(date_col).alias("_last")
        )
        replicated_df = daily_df.join(date_ranges, key).where(
            col(date_col).between(col("_first"), col("_last"))
        )
        return replicated_df.drop("_first", "_last").repartitionById(
            self.count, SLOT_COL
        )


def _partitions_for_row_count(spark: SparkSession, row_count: int) -> int:
    cores = max(2, spark.sparkContext.defaultParallelism)
    return cores * max(1, math.ceil(row_count / ROWS_PER_PARTITION / cores))


def _count_source_rows(table: DataFrame) -> int:
    """Count source rows from Parquet metadata without scanning the data. Other tables fall back to a full count."""
    # inputFiles() returns URIs but the reader expects glob patterns, so decode them and escape glob characters.
    paths = [
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri)) for uri in table.inputFiles()
    ]
    if paths and all(path.endswith(".parquet") for path in paths):
        return table.sparkSession.read.schema(StructType()).parquet(*paths).count()
    return table.count()

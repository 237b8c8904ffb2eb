"""Key salting for skewed joins.

Adaptive query execution splits partitions by compressed size, so it misses skew from millions of near-identical rows.
Salting uses row counts instead: the rows of a hot key are distributed across several salt values, and only that key's
rows on the other side of the join are replicated for each salt.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    split,
    xxhash64,
)

from tillcast.session import get_shuffle_partitions

SALT_COL = "_salt"

# Keys are salted until no salt has more rows than an average shuffle partition, assuming at least this many partitions.
MIN_SPREAD = 256

# Hash buckets per partition. Replication grows the other side of the join by less than 1 / BUCKETS_PER_PARTITION.
BUCKETS_PER_PARTITION = 16


@dataclass(frozen=True)
class Salting:
    """The number of salts for each hash bucket of the join keys; 1 unless the bucket is skewed."""

    keys: tuple[str, ...]
    salts: tuple[int, ...]

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str]) -> Salting | None:
        """Compute salt counts in one pass over the key columns. Return ``None`` if no bucket is skewed."""
        num_partitions = max(MIN_SPREAD, get_shuffle_partitions(df.sparkSession))
        num_buckets = num_partitions * BUCKETS_PER_PARTITION
        counts = dict(df.groupBy(_hash_bucket(keys, num_buckets)).count().collect())
        rows_per_partition = sum(counts.values()) / num_partitions
        if all(count <= rows_per_partition for count in counts.values()):
            return None
        salts = (
            max(1, math.ceil(counts.get(bucket, 0) / rows_per_partition))
            for bucket in range(num_buckets)
        )
        return cls(tuple(keys), tuple(salts))

    def divide(self, df: DataFrame) -> DataFrame:
        """Assign each row a salt in ``SALT_COL``.

        The salt is a hash of the first non-key column, usually the row ID, and the partition ID, which spreads out
        duplicate rows. Unlike a random salt, it is stable when a retried task reads its rows in a different order.
        """
        row_hash = xxhash64(*df.drop(*self.keys).columns[:1], spark_partition_id())
        return df.withColumn(SALT_COL, pmod(row_hash, self._count()).cast("int"))

    def repeat(self, other_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its join key, adding ``SALT_COL``."""
        return other_df.withColumn(
            SALT_COL, explode(sequence(lit(0), self._count() - 1))
        )

    def _count(self) -> Column:
        # Spark constant-folds the string into an array; a list literal would cost one JVM call per element.
        salt_counts = split(lit(",".join(map(str, self.salts))), ",").cast("array<int>")
        return salt_counts[_hash_bucket(self.keys, len(self.salts))]


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")

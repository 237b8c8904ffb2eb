"""Find all candidate heavy hitters among hashes, using one Misra-Gries summary per hash partition.

Summaries are merged as in Agarwal et al., "Mergeable Summaries" (PODS 2012). A summary of capacity k over a mass
(total count) of m undercounts any key by at most m / (k + 1). A capacity above mass / threshold therefore retains
every key that reaches the threshold, while holding only a small fraction of the distinct keys in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.documents import map_partition_slices
from tillcast.llm.words import HASH_BASE, to_string_buffers, from_string_buffers
from tillcast.session import get_shuffle_partitions

# Doubling the required capacity keeps the undercount below half the threshold, so there are few false positives.
HEADROOM = 2

# Target USUAL_MASS occurrences per partition. Beyond MANY_PARTITIONS the per-partition chunks would become tiny, so
# partitions grow instead, up to MAX_MASS.
USUAL_MASS = 30_000_000
MANY_PARTITIONS = 1 << 16
MAX_MASS = 500_000_000
PARTITIONS_PER_TASK = 4

HIGH_BITS = np.uint64(0xFFFF_FFFF << 32)
LOW_BITS = np.uint64(0xFFFF_FFFF)


@dataclass(frozen=True)
class FrequencySummary:
    """A Misra-Gries summary. The count of any key, tracked or not, is underestimated by at most ``undercount``."""

    keys: np.ndarray
    counts: np.ndarray
    undercount: int = 0

    @classmethod
    def merged(
        cls, summaries: Sequence[FrequencySummary], capacity: int
    ) -> FrequencySummary:
        """Sum the counters by key, then decrement them all by the largest count that does not fit in ``capacity``."""
        keys = np.concatenate([summary.keys for summary in summaries])
        order = np.argsort(keys)
        keys, starts = _runs(keys[order])
        counts = np.add.reduceat(
            np.concatenate([summary.counts for summary in summaries])[order],
            starts,
            dtype=np.int64,
        )
        cutoff = (
            int(np.partition(counts, -capacity - 1)[-capacity - 1])
            if len(keys) > capacity
            else 0
        )
        keep_mask = counts > cutoff
        return cls(
            keys[keep_mask],
            counts[keep_mask] - cutoff,
            sum(summary.undercount for summary in summaries) + cutoff,
        )

    @classmethod
    def of_stream(
        cls, summaries: Iterable[FrequencySummary], capacity: int
    ) -> FrequencySummary:
        """Incrementally merge one or more summaries, buffering only a few times ``capacity`` entries."""
        buffer, buffered_count = [], 0
        for summary in summaries:
            buffer.append(summary)
            buffered_count += len(summary.keys)
            if buffered_count > 2 * capacity:
                buffer = [cls.merged(buffer, capacity)]
                buffered_count = 0
        return cls.merged(buffer, capacity)

    def may_reach(self, threshold: int) -> np.ndarray:
        """Return the tracked keys whose true count may be at least ``threshold``."""
        return self.keys[self.counts + self.undercount >= threshold]


@dataclass(frozen=True)
class KeySpace:
    """Maps a 64-bit hash to a partition id and a 32-bit key within it. Collisions can only inflate counts."""

    partitions: int

    @classmethod
    def for_mass(cls, spark: SparkSession, mass: int) -> KeySpace:
        """Create a key space with enough partitions for ``mass`` total occurrences."""
        target_partitions = min(math.ceil(mass / USUAL_MASS), MANY_PARTITIONS)
        return cls(
            max(
                PARTITIONS_PER_TASK * get_shuffle_partitions(spark),
                target_partitions,
                math.ceil(mass / MAX_MASS),
            )
        )

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to the keys that :meth:`survivors` reports for them."""
        return self._shortened(hashes) * HASH_BASE

    def survivors(
        self,
        rows: DataFrame,
        hash_func: Callable[[pa.RecordBatch], np.ndarray],
        threshold: int,
    ) -> DataFrame:
        """Return the ``key`` of every hash that occurs at least ``threshold`` times, plus a few false positives.

        Each slice of ``rows`` is hashed and pre-aggregated, so a hot key takes one entry per slice like any other.
        A slice's entries are shuffled as one binary chunk per partition, at five bytes each for a threshold below 256.
        """
        count_dtype = np.min_scalar_type(threshold)

        def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for hashes in filter(len, map(hash_func, batches)):
                keys, starts = _runs(np.sort(self._shortened(hashes)))
                # Cap each slice's counts at the threshold, since any excess would only inflate the mass.
                counts = np.minimum(np.diff(starts, append=len(hashes)), threshold)
                partitions, partition_starts = _runs(keys >> 32)
                packed = (
                    _pack_binary_chunks(values, partition_starts)
                    for values in (keys.astype(np.uint32), counts.astype(count_dtype))
                )
                yield [partitions, np.add.reduceat(counts, partition_starts), *packed]

        def unpack_summaries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[tuple[int, int], FrequencySummary]]:
            for batch in batches:
                partitions, partition_starts = _runs(batch["partition"].to_numpy())
                for partition, start, end in zip(
                    partitions.tolist(),
                    partition_starts,
                    [*partition_starts[1:], len(batch)],
                ):
                    keys, counts = (
                        to_string_buffers(batch[name][start:end])[0]
                        for name in ("keys", "counts")
                    )
                    summary = FrequencySummary(
                        keys.view(np.uint32), counts.view(count_dtype)
                    )
                    yield (partition, batch["mass"][start].as_py()), summary

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[list[np.ndarray]]:
            for (partition, mass), group in groupby(
                unpack_summaries(batches), itemgetter(0)
            ):
                summary = FrequencySummary.of_stream(
                    map(itemgetter(1), group), capacity=HEADROOM * mass // threshold + 1
                )
                short_keys = summary.may_reach(threshold).astype(np.uint64) | np.uint64(
                    partition << 32
                )
                yield [(short_keys * HASH_BASE).view(np.int64)]

        chunks = map_partition_slices(
            rows, pack_counts, "partition long, mass long, keys binary, counts binary"
        )
        with_total_mass = chunks.withColumn(
            "mass", F.sum("mass").over(Window.partitionBy("partition"))
        )
        return map_partition_slices(
            with_total_mass.sortWithinPartitions("partition"),
            find_candidates,
            "key long",
            by="keys",
        )

    def _shortened(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.partitions) & HIGH_BITS) | (
            hashes & LOW_BITS
        )


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the index at which each first occurs."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return sorted_values[starts], starts


def _pack_binary_chunks(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return from_string_buffers(
        values, np.append(starts, len(values)) * values.itemsize, pa.binary()
    )

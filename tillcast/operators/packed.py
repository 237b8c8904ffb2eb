"""Daily tables stored as one row per series, with history features computed lazily on read.

The features are many times larger than their source values, and slower to write and read than to recompute.
Spark collects and sorts each series, whose length is bounded by the date range. Tasks then process *blocks*: Arrow
batches with the daily rows of a few complete series, identified by a 0-based index in ``SERIES_COL``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, sort_array, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from tillcast.operators.panel import SeriesSpec
from tillcast.operators.placement import SLOT_COL
from tillcast.session import ship_with_tasks
from tillcast.sources.outputs import HIGH_COMPRESSION_CODEC
from tillcast.sources.scratch import materialize

SERIES_COL = "_series"
DAYS_COL = "_days"

# Small enough for the columns that a feature uses to fit in the CPU cache.
ROWS_PER_BLOCK = 24_000

Step = Callable[[pa.RecordBatch], pa.RecordBatch]
Feature = Callable[[pa.RecordBatch], pa.Array]


@dataclass(frozen=True)
class PackedSeries:
    """Materialized series (``stored``) and the ``steps`` that transform their blocks into daily rows of ``schema``."""

    stored: DataFrame
    keys: tuple[str, ...]
    target: str
    schema: StructType
    steps: tuple[Step, ...] = ()

    @classmethod
    def of(cls, panel: DataFrame, series: SeriesSpec) -> PackedSeries:
        """Pack a daily table into one row per series and materialize it."""
        day_struct = struct(series.date, *panel.drop(*series.grain).columns)
        packed_df = panel.groupBy(*series.keys).agg(
            sort_array(collect_list(day_struct)).alias(DAYS_COL)
        )
        stored_df = materialize(packed_df.drop(SLOT_COL), HIGH_COMPRESSION_CODEC)
        return cls(
            stored_df, series.keys, series.target, _explode_days(stored_df).schema
        )

    def then(self, step: Step) -> PackedSeries:
        """Append a step, which must preserve a block's columns and row order."""
        return replace(self, steps=(*self.steps, step))

    def with_features(self, features: Mapping[str, Feature]) -> PackedSeries:
        """Add a double column for each feature."""
        schema = StructType(
            [*self.schema, *(StructField(name, DoubleType()) for name in features)]
        )
        return replace(self.then(partial(_add_features, dict(features))), schema=schema)

    def where(self, flag_col: str) -> PackedSeries:
        """Filter the daily rows by a boolean column."""
        return self.then(lambda block: block.filter(block[flag_col]))

    def rows(self) -> DataFrame:
        """Return the daily table with all steps applied."""
        return self.map_blocks(
            lambda block: block.drop_columns(SERIES_COL), self.schema
        )

    def stored_rows(self) -> DataFrame:
        """Return the daily table with no steps applied, which needs no Python workers."""
        return _explode_days(self.stored)

    def map_blocks(self, func: Step, schema: StructType | str) -> DataFrame:
        """Apply the steps and then ``func`` to each block. Only the output of ``func`` leaves the task."""
        return self.stored.mapInArrow(partial(_run_steps, (*self.steps, func)), schema)


def _explode_days(stored_df: DataFrame) -> DataFrame:
    return stored_df.select("*", inline(DAYS_COL)).drop(DAYS_COL)


def _add_features(
    features: Mapping[str, Feature], block: pa.RecordBatch
) -> pa.RecordBatch:
    feature_arrays = [feature(block) for feature in features.values()]
    return pa.record_batch(
        [*block.columns, *feature_arrays], names=[*block.schema.names, *features]
    )


@ship_with_tasks
def _run_steps(
    steps: Sequence[Step], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch[DAYS_COL].value_lengths().to_numpy()
        _, starts = np.unique(np.cumsum(lengths) // ROWS_PER_BLOCK, return_index=True)
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            block = _unpack(batch[start:end])
            for step in steps:
                block = step(block)
            yield block


def _unpack(packed: pa.RecordBatch) -> pa.RecordBatch:
    series_ids = np.repeat(
        np.arange(len(packed)), packed[DAYS_COL].value_lengths().to_numpy()
    )
    keys = packed.drop_columns(DAYS_COL).take(series_ids)
    days = pa.RecordBatch.from_struct_array(packed[DAYS_COL].flatten())
    names = [*keys.schema.names, *days.schema.names, SERIES_COL]
    return pa.record_batch([*keys.columns, *days.columns, series_ids], names=names)

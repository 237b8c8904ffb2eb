"""Helpers for reading a corpus, building document keys, and running batched Python code over texts."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.session import ship_with_tasks
from tillcast.sources import files

T = TypeVar("T")

# Composite key that identifies a document even when ids are null or duplicated.
DOC_KEY = ("doc_id", "content_hash")

# Python code processes about this much text at a time, which bounds its memory regardless of the Arrow batch size.
SLICE_BYTES = 4 << 20

# The JVM keeps several off-heap copies of each Arrow batch, and by default a batch can reach 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``: ``documents``, ``labels``, ``benchmark`` or ``conversations``.

    Also sets an Arrow batch byte limit suited to text, unless the session already configures one.
    """
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, str(BATCH_BYTES)))
    path = f"{data_dir}/{name}.parquet"
    files.require_path(spark, path, f"the input table {name}")
    return spark.read.parquet(path)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def content_hash(*extra_cols: str) -> Column:
    """Hash the text and any ``extra_cols`` that distinguish documents, forming the second part of ``DOC_KEY``."""
    return xxhash64(text_or_empty(), *extra_cols).alias("content_hash")


def doc_id_sort_key(*tie_breakers: Column | str) -> Column:
    """Return a struct of ``doc_id`` and ``tie_breakers`` that sorts by those fields in order, with null ids last."""
    return struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", *tie_breakers)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row, which Spark does not guarantee inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


class BroadcastModel(Generic[T]):
    """A broadcast model of bounded size. Each Python worker deserializes it once, so its caches outlive a task."""

    def __init__(self, spark: SparkSession, model: T) -> None:
        self._parcel = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(ship_with_tasks(model))}
        )

    @property
    def value(self) -> T:
        """This worker's copy of the model, deserialized on first access."""
        payload = self._parcel.value
        if "model" not in payload:
            # Free the previous stage's model and its caches before this one starts allocating.
            gc.collect()
            release_memory()
            payload["model"] = pickle.loads(payload.pop("packed"))
        return payload["model"]


def release_memory() -> None:
    """Return unused memory to the OS. Arrow and NumPy use separate allocators, so each would otherwise keep its peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_byte_slices(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string or binary array into slices of about ``target_bytes``. Individual values are never split."""
    sizes = pc.binary_length(values).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def add_arrow_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    source: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``source``, which defaults to the text column.

    Only that one column is sent to the Python workers.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_byte_slices(batch, slice_bytes):
                yield to_record_batch(
                    func(batch[row_slice]), arrow_schema
                ).to_struct_array()
        release_memory()

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    batch_udf = arrow_udf(
        ship_with_tasks(process_batches), output_schema
    ).asNondeterministic()
    struct_col = unique_column_name(df, "_added")
    with_struct = df.withColumn(
        struct_col, batch_udf(text_or_empty() if source is None else source)
    )
    return with_struct.withColumns(
        {name: col(struct_col)[name] for name in output_schema.names}
    ).drop(struct_col)


def map_partition_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Map each partition to any number of rows, passing ``func`` slices bounded by the byte size of column ``by``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_byte_slices(batch[by])
        ):
            yield to_record_batch(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(ship_with_tasks(process_batches), schema)


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert lists, NumPy arrays or Arrow arrays to a record batch with the given schema."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)

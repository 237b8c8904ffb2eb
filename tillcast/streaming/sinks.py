"""Streaming sinks. Checkpoints are stored in the job's output directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillcast.sources import files
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import scratch_scope, create_literal_df


def process_micro_batches(
    outputs: OutputStore,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[str, DataFrame], None],
) -> None:
    """Call ``handler(load_id, batch_df)`` for each available micro-batch, then delete the batch's scratch tables.

    A batch that is replayed after a restart keeps the same load ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(f"batch-{batch_id}", batch_df)

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    query = writer.option(
        "checkpointLocation", outputs.path(f"checkpoints/{name}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_batch_partition(
    outputs: OutputStore, name: str, load_id: str, df: DataFrame
) -> None:
    """Write a batch to its own ``load`` partition, overwriting any earlier attempt so that replays are idempotent."""
    outputs.store(f"{name}/load={load_id}", df)


def read_batch_partitions(outputs: OutputStore, name: str, schema: str) -> DataFrame:
    """Read all rows written to a table by :func:`write_batch_partition`."""
    if not files.exists(outputs.spark, outputs.path(name)):
        return create_literal_df(outputs.spark, [], schema)
    return outputs.spark.read.schema(schema).parquet(outputs.path(name)).drop("load")

"""Fault-tolerant materialization of reused intermediate results, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.errors import TillcastError
from tillcast.sources import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_COLLECTED_ROWS = 20_000

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if context.master.partition("[")[0] != "local":
        raise TillcastError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(
        files.create_temp_dir(spark, tempfile.gettempdir(), "tillcast")
    )
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage, scoped to the active :func:`scratch_scope` or the application."""
    if (scope := _scope.get()) is not None:
        return scope.enter_context(
            files.temporary_folder(spark, get_shared_dir(spark), "tillcast")
        )
    return files.create_temp_dir(spark, get_shared_dir(spark), "tillcast")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block, so that they do not accumulate."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and return a scan of it.

    This truncates the lineage like a reliable checkpoint, but later reads benefit from column pruning and
    the optimizer gets accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/table"
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also compute aggregate metrics during the write to avoid a second pass."""
    observation = Observation()
    named_metrics = {f"figure_{index}": metric for index, metric in enumerate(metrics)}
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in named_metrics.items())
        )
    )
    return materialized_df, [observation.get[name] for name in named_metrics]


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike :func:`materialize`, this preserves its exact partitioning and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            files.create_temp_dir(spark, get_shared_dir(spark), "tillcast")
        )
    return df.checkpoint()


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary as a literal DataFrame, or to shared storage if it exceeds ``MAX_COLLECTED_ROWS``."""
    with cached(summary_df):
        rows = summary_df.limit(MAX_COLLECTED_ROWS + 1).collect()
        if len(rows) > MAX_COLLECTED_ROWS:
            return materialize(summary_df)
    return create_literal_df(summary_df.sparkSession, rows, summary_df.schema)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, that can be read without Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        dict(zip(struct.names, map(_to_timezone_aware, row), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _to_timezone_aware(value: object) -> object:
    """Make datetimes timezone-aware: Spark collects them in system local time, which Arrow would interpret as UTC."""
    return value.astimezone() if isinstance(value, datetime) else value

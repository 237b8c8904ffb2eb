"""Spark session setup and parallelism helpers."""

from __future__ import annotations

import gc
import math
import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MIN_ROWS_PER_TASK = 40_000
MAX_ROWS_PER_TASK = 4_000_000

# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the call site of each column expression takes longer than running a wide plan on a small table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share cores between concurrent training jobs so that short jobs do not queue behind long ones.
    "spark.scheduler.mode": "FAIR",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# These settings affect performance only, never results.
RECOMMENDED_SETTINGS = {
    # Always optimise skewed joins, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables take about 10x their Parquet size in memory, so scale the size estimates used for broadcast joins.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Spread small inputs and shuffles over all cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which ``settings`` or ``spark-submit`` can override."""
    builder = SparkSession.builder.appName("tillcast").config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, num_rows: int, min_rows: int = MIN_ROWS_PER_TASK
) -> int:
    """Return the task count for ``num_rows`` rows: one per core, unless tasks would be too small or too large."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, math.ceil(num_rows / min_rows)),
        math.ceil(num_rows / MAX_ROWS_PER_TASK),
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection, since Spark only detects unreferenced shuffle files after a GC."""
    gc.collect()
    spark._jvm.System.gc()


def ship_with_tasks(function: T) -> T:
    """Decorate code that runs in Python tasks. The package is pickled by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return function

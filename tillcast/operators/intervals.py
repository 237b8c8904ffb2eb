"""Group means with confidence intervals."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    percentile,
    pmod,
    sqrt,
    stddev_samp,
    try_divide,
    xxhash64,
)

from tillcast.functions.numeric import clamp
from tillcast.functions.student import critical_value
from tillcast.operators.enrich import join_summary
from tillcast.operators.quantiles import value_counts
from tillcast.session import compute_task_count
from tillcast.sources.scratch import materialize, materialize_summary

NORMAL_95 = 1.96
VALUES_PER_BUCKET = 1_000


def mean_with_t_interval(
    df: DataFrame, by: Sequence[str], column: str, level: float = 0.95
) -> DataFrame:
    """Return each group's ``n``, ``mean``, ``std``, ``std_error`` and Student's t interval ``half_width``.

    The last three are null for a group with a single value.
    """
    return (
        df.groupBy(*by)
        .agg(
            count(column).alias("n"),
            avg(column).alias("mean"),
            stddev_samp(column).alias("std"),
        )
        .withColumn("std_error", col("std") / sqrt("n"))
        .withColumn(
            "half_width", col("std_error") * critical_value(col("n") - 1, level)
        )
    )


def normal_half_width(column: str) -> Column:
    """Return an aggregate expression for the half-width of the mean's large-sample 95% confidence interval."""
    return NORMAL_95 * stddev_samp(column) / sqrt(count(column))


def mean_with_bootstrap_interval(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    level: float = 0.68,
    num_resamples: int = 1_000,
    seed: int = 42,
) -> DataFrame:
    """Return each group's ``n``, ``mean`` and the ``lower`` and ``upper`` bounds of a percentile bootstrap interval.

    Uses the Poisson bootstrap: a value that occurs c times appears in each resample Poisson(c) times, so no task
    needs to see a whole group. Distinct values are hashed into buckets of about a thousand. Each bucket has its
    own random seed, which makes the result independent of partitioning and task retries.
    """
    counts_df = materialize(value_counts(df, column, by))
    group_stats = materialize_summary(
        counts_df.groupBy(*by).agg(
            F.sum("weight").alias("n"),
            (F.sum(col("value") * col("weight")) / F.sum("weight")).alias("mean"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            ceil(count("*") / VALUES_PER_BUCKET).alias("buckets"),
        )
    )

    def resample_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("value")
        rng = np.random.default_rng([seed, int(bucket["bucket"].iloc[0]) % 2**64])
        draws = rng.poisson(bucket["weight"].to_numpy(), (num_resamples, len(bucket)))
        sums = {
            "size": draws.sum(axis=1),
            "total": draws @ bucket["value"].to_numpy(float),
        }
        return (
            bucket[list(by)]
            .iloc[np.zeros(num_resamples, int)]
            .assign(resample=np.arange(num_resamples), **sums)
        )

    resample_schema = (
        counts_df.select(*by)
        .schema.add("resample", "long")
        .add("size", "long")
        .add("total", "double")
    )
    bounds_df = (
        join_summary(counts_df, group_stats, by)
        .select(
            *counts_df.columns,
            xxhash64(*by, pmod(xxhash64("value"), "buckets")).alias("bucket"),
        )
        # Resampling is CPU-heavy relative to its input size, so the partitions must not be coalesced by size.
        .repartition(
            compute_task_count(df.sparkSession, counts_df.count(), VALUES_PER_BUCKET),
            "bucket",
        )
        .groupBy(*by, "bucket")
        .applyInPandas(resample_bucket, resample_schema)
        .groupBy(*by, "resample")
        .agg(try_divide(F.sum("total"), F.sum("size")).alias("resampled_mean"))
        .groupBy(*by)
        .agg(
            percentile("resampled_mean", [(1 - level) / 2, (1 + level) / 2]).alias(
                "ends"
            )
        )
    )
    lower, upper = (
        clamp(col("ends")[index], col("low"), col("high")) for index in (0, 1)
    )
    return group_stats.join(bounds_df, list(by)).select(
        *by, "n", "mean", lower.alias("lower"), upper.alias("upper")
    )

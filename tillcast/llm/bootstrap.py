"""Propagate confidence from seed instances over a bipartite graph of patterns and instances.

Follows Agichtein and Gravano, "Snowball: Extracting Relations from Large Plain-Text Collections" (2000): a pattern is
scored by the instances it matches, and an instance takes the confidence of its best matching pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, struct

from tillcast.operators.enrich import join_dimension
from tillcast.operators.skew import Salting
from tillcast.sources.scratch import materialize_with_metrics

# Confidence is summed as integer millionths, so results do not depend on task completion order.
CONFIDENCE_SCALE = 1_000_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for confidence propagation.

    A pattern's confidence is the total confidence of its distinct instances divided by their count plus one, so
    repeated instances have no effect. A pattern is reliable if it reaches ``min_confidence`` and has at least
    ``min_support`` trusted instances. Confidence decays with each hop from the seeds and at most ``steps`` iterations
    are run, which limits semantic drift.
    """

    steps: int = 3
    min_confidence: float = 0.7
    min_support: int = 3

    def __post_init__(self) -> None:
        if self.steps < 1 or not 0 < self.min_confidence < 1:
            raise ValueError(
                "There must be a step, and min_confidence must lie between 0 and 1"
            )

    def trusted_instances(self, edges: DataFrame) -> DataFrame:
        """Return each trusted ``instance`` with its ``confidence`` and best ``pattern`` (1 and null for seeds).

        ``edges`` must be materialized, with one row per co-occurring ``pattern`` and ``instance`` and an ``is_seed``
        flag for the instance. Either join key may be arbitrarily skewed, so both joins are salted.
        """
        pairs = edges.select("pattern", "instance")
        instance_salting = Salting.fit(pairs, ["instance"])
        pattern_salting = Salting.fit(pairs, ["pattern"])
        seed_cols = lit(CONFIDENCE_SCALE).cast("long").alias("confidence"), lit(
            None
        ).cast("string").alias("pattern")
        seeds = edges.where("is_seed").select("instance", *seed_cols)
        trusted, total = seeds.distinct(), None
        for _ in range(self.steps):
            reliable = self._reliable_patterns(
                join_dimension(
                    pairs, trusted.drop("pattern"), ["instance"], instance_salting
                )
            )
            candidates = join_dimension(
                pairs, reliable, ["pattern"], pattern_salting
            ).where(col("confidence").isNotNull())
            best_match = F.max(struct("confidence", "pattern")).alias("best")
            updated = (
                seeds.unionByName(candidates)
                .groupBy("instance")
                .agg(best_match)
                .select("instance", "best.*")
            )
            previous_total, (trusted, total) = total, materialize_with_metrics(
                updated, F.sum("confidence")
            )
            # Confidence never decreases, so an unchanged total means the iteration has converged.
            if total == previous_total:
                break
        return trusted.withColumn("confidence", col("confidence") / CONFIDENCE_SCALE)

    def _reliable_patterns(self, scored_pairs: DataFrame) -> DataFrame:
        confidence = call_function("div", F.sum("confidence"), count("*") + 1)
        return (
            scored_pairs.groupBy("pattern")
            .agg(count("confidence").alias("support"), confidence.alias("confidence"))
            .where(
                (col("support") >= self.min_support)
                & (col("confidence") >= self.min_confidence * CONFIDENCE_SCALE)
            )
            .drop("support")
        )

"""Mix sources to target weights, sampling whole documents with pivotal dependent rounding."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillcast.llm.documents import (
    DOC_KEY,
    content_hash,
    unique_column_name,
    text_or_empty,
)
from tillcast.llm.joins import GroupTable, join_to_documents, join_on_doc_key
from tillcast.llm.words import WORD_PATTERN
from tillcast.operators.ordering import add_row_number
from tillcast.session import ship_with_tasks
from tillcast.sources.scratch import materialize, materialize_with_metrics


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, ordering sources by code point, nulls last."""
    sources = add_row_number(docs.select(_source_key()).distinct(), ["source_key"])
    weight = lit([float(value) for value in cycle])[
        ((col("position") - 1) % len(cycle)).cast("int")
    ]
    return sources.select("source_key.source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 42,
    fan_in: int = 256,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    The word budget is ``total_share`` times the corpus word count, allocated to sources by ``weights`` (``source``,
    ``weight``). Each ``target`` is capped at ``max_repeats`` times its ``source_size``, and the excess is redistributed
    to the other sources by weight. Each document gets ``floor(target / source_size)`` copies, plus one more with
    probability equal to the fractional part. These probabilities are rounded jointly (see :func:`pivotal_round`):
    first in groups of about ``fan_in`` documents, each passing at most one undecided document up a tree. A source's
    last undecided document is rounded to the nearest integer, so the sampled word count is within half a document of
    the target.

    Returns one row per input row: ``doc_id``, ``content_hash``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``copies`` and ``taken`` (size times copies). Random draws are hashes of the seed and the document, so
    results are deterministic regardless of partitioning. Null is treated as a regular source. A source with no words
    or no positive weight gets no copies, and multiple weights for the same source are summed. Rows with the same id,
    text and source are rounded as one document of their combined size.

    Other columns are ignored regardless of name, and empty input produces empty output. Texts are never truncated,
    and counting the words of one takes about ten times its size in memory.
    """
    if total_share < 0 or max_repeats < 1 or fan_in < 2:
        raise ValueError(
            "total_share must not be negative, max_repeats must be at least 1 and fan_in at least 2"
        )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        docs.select(
            "doc_id", content_hash("source"), _source_key(), word_count.alias("size")
        )
    )
    targets = _compute_source_targets(doc_sizes, weights, total_share, max_repeats)
    sampling_units = doc_sizes.groupBy(*DOC_KEY, "source_key").agg(
        F.sum("size").alias("mass")
    )
    rounded = _tree_pivotal_round(targets.join(sampling_units), seed, fan_in)
    copies = (floor(_sampling_rate()) + col("chance")).cast("long")
    return join_on_doc_key(doc_sizes.drop("source_key"), rounded).select(
        *DOC_KEY,
        "source_key.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated ``copies`` times according to a plan from :func:`plan_mix`."""
    copies_col = unique_column_name(docs, "_copies")
    copy_counts = (
        plan.where("copies > 0")
        .select(*DOC_KEY, col("copies").alias(copies_col))
        .distinct()
    )
    sampled_docs = join_to_documents(docs, copy_counts, "inner", hashed=["source"])
    return sampled_docs.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(copies_col)


def pivotal_round(
    probabilities: np.ndarray, masses: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round all but at most one probability to 0 or 1, preserving each expectation and the mass-weighted sum.

    The pivot (the current undecided item) is paired with the next item, and mass is transferred between them until
    one reaches 0 or 1. A uniform draw picks the direction, with odds that preserve both expectations. Items with zero
    mass are sampled independently.
    """
    rounded, masses, pivot = probabilities.tolist(), masses.tolist(), None
    for item, draw in enumerate(draws.tolist()):
        if not masses[item]:
            rounded[item] = float(draw < rounded[item])
        if not 0 < rounded[item] < 1:
            continue
        if pivot is None:
            pivot = item
            continue
        allocated = {i: rounded[i] * masses[i] for i in (pivot, item)}
        headroom = {i: masses[i] - allocated[i] for i in (pivot, item)}
        to_pivot = min(headroom[pivot], allocated[item])
        to_item = min(headroom[item], allocated[pivot])
        receiver, donor = (
            (pivot, item) if draw * (to_pivot + to_item) < to_item else (item, pivot)
        )
        if headroom[receiver] <= allocated[donor]:
            rounded[receiver], rounded[donor] = (
                1.0,
                (allocated[donor] - headroom[receiver]) / masses[donor],
            )
        else:
            rounded[receiver], rounded[donor] = (
                min(1.0, (allocated[receiver] + allocated[donor]) / masses[receiver]),
                0.0,
            )
        pivot = next((i for i in (receiver, donor) if 0 < rounded[i] < 1), None)
    return np.array(rounded)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key that sorts nulls last."""
    return struct(col("source").isNull().alias("is_null"), "source").alias("source_key")


def _sampling_rate() -> Column:
    return coalesce(try_divide("target", "source_size"), lit(0.0))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_repeats: int
) -> GroupTable:
    """Compute each source's ``source_size`` and ``target``.

    Only aggregates are collected to the driver, regardless of the number of sources.
    """
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("group_size")
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = GroupTable.store(
        source_sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0}),
        "source_key",
    )

    # Water-filling: raise the level (words per unit of weight) until no additional source reaches its cap.
    cap = (col("source_size") * max_repeats).cast("double")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        remaining_budget = F.sum("source_size") * total_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.table.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if (
            next_level is None
            or next_level <= level
            or math.isclose(next_level, level, rel_tol=1e-14)
        ):
            return replace(
                sources,
                table=sources.table.withColumn("target", least(cap, weight * level)),
            )
        level = next_level


def _tree_pivotal_round(sampling_units: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Round each unit's probability of an extra copy (``chance``) to exactly 0 or 1, one tree level at a time."""
    n_leaves = ceil(col("group_size") / fan_in)
    undecided = sampling_units.withColumns(
        {
            "chance": _sampling_rate() % 1,
            "nodes": n_leaves,
            "node": pmod(xxhash64(lit(seed), *DOC_KEY), n_leaves),
        }
    )
    decided = []
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    for level in itertools.count():
        draw = shiftrightunsigned(xxhash64(lit(seed), lit(level), *DOC_KEY), 11) / 2**53
        with_draws = undecided.withColumn("draw", draw)
        node_results = with_draws.groupBy("source_key", "node").applyInArrow(
            ship_with_tasks(_round_node), with_draws.schema
        )
        rounded, (n_undecided,) = materialize_with_metrics(
            node_results, count_if(is_undecided)
        )
        decided.append(rounded.where(~is_undecided))
        if not n_undecided:
            return reduce(DataFrame.unionByName, decided)
        parent_columns = {
            "nodes": ceil(col("nodes") / fan_in),
            "node": floor(col("node") / fan_in),
        }
        undecided = rounded.where(is_undecided).withColumns(parent_columns)


def _round_node(node: pa.Table) -> pa.Table:
    node = node.sort_by(
        [("mass", "descending"), ("content_hash", "ascending"), ("doc_id", "ascending")]
    )
    probabilities = pivotal_round(
        *(node[name].to_numpy() for name in ("chance", "mass", "draw"))
    )
    is_root = node["nodes"][0].as_py() == 1
    field_index = node.schema.get_field_index("chance")
    return node.set_column(
        field_index,
        node.schema.field(field_index),
        pa.array(probabilities.round() if is_root else probabilities),
    )

"""Test pivotal rounding invariants, and mix targets against hand-computed values and a reference implementation."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import to_pandas
from tests.llm.corpora import count_rows_by, make_documents_df
from tillcast.llm.mixing import (
    apply_mix,
    plan_mix,
    assign_cyclic_weights,
    pivotal_round,
)
from tillcast.sources.scratch import create_literal_df


def weights(spark, rows):
    return create_literal_df(spark, rows, "source string, weight double")


def test_pivotal_round_preserves_total_mass_and_expected_values():
    probabilities = np.array([0.1, 0.5, 0.9, 0.3, 0.0, 1.0, 0.7, 0.4])
    masses = np.array([5, 1, 30, 2, 9, 4, 0, 7])
    trials = np.random.default_rng(1).random((6_000, len(probabilities)))
    outcomes = np.array(
        [pivotal_round(probabilities, masses, draws) for draws in trials]
    )
    np.testing.assert_allclose(outcomes @ masses, probabilities @ masses)
    np.testing.assert_allclose(outcomes.mean(axis=0), probabilities, atol=0.02)
    assert (outcomes % 1 > 0).sum(axis=1).max() == 1


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "x", None, source)
            for source in ["b", "a10", "a9", None, "É", "B", "", "b"]
        ],
    )
    expected = dict(zip(["", "B", "a10", "a9", "b", "É", None], [3, 1, 2, 3, 1, 2, 3]))
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == expected


def test_redistributes_excess_budget_and_meets_targets_within_half_a_document(spark):
    # Of the 9,000-word budget, source a is capped at 200. Redistributing its excess pushes b to its cap of 3,000. The rest is split 1:2.
    sizes_by_source = {
        "a": [10] * 10,
        "b": [15] * 100,
        "c": [1, 3, 20] * 100,
        None: [0, 7, 13] * 100,
    }
    rows = [
        ("w " * size, None, source)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    weights_df = weights(
        spark, [("a", 9), ("b", 2), ("c", 0.5), ("c", 0.5), (None, 2), ("absent", 50)]
    )
    plan = to_pandas(plan_mix(docs_df, weights_df, total_share=1.5, fan_in=8))

    by_source = plan.fillna({"source": "null"}).groupby("source")
    assert by_source.target.max().to_dict() == pytest.approx(
        {"a": 200, "b": 3_000, "c": 5_800 / 3, "null": 11_600 / 3}
    )
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert ((plan.copies - plan.target / plan.source_size).abs() < 1).all()

    repartitioned_plan = to_pandas(
        plan_mix(docs_df.repartition(7), weights_df, total_share=1.5, fan_in=8)
    )
    assert dict(zip(repartitioned_plan.doc_id, repartitioned_plan.copies)) == dict(
        zip(plan.doc_id, plan.copies)
    )


def reference_budget_allocation(sizes, source_weights, budget):
    """Allocate the budget by weight, cap each source at twice its size, and recursively reallocate the remainder."""
    allocations = {
        source: budget * source_weights[source] / sum(map(source_weights.get, sizes))
        for source in sizes
    }
    capped = {
        source: 2 * size
        for source, size in sizes.items()
        if allocations[source] > 2 * size
    }
    uncapped_sizes = {
        source: size for source, size in sizes.items() if source not in capped
    }
    return (
        capped
        | reference_budget_allocation(
            uncapped_sizes, source_weights, budget - sum(capped.values())
        )
        if capped
        else allocations
    )


def test_targets_match_reference_budget_allocation(spark):
    rng = random.Random(9)
    sizes = {f"source {i}": rng.randint(0, 40) ** 2 for i in range(60)}
    source_weights = {source: rng.uniform(0.1, 5) for source in sizes}
    docs_df = make_documents_df(
        spark, [(size, "w " * size, None, source) for source, size in sizes.items()]
    )
    targets_df = plan_mix(
        docs_df, weights(spark, source_weights.items()), total_share=1.7
    ).select("source", "target")
    assert dict(targets_df.collect()) == pytest.approx(
        reference_budget_allocation(sizes, source_weights, 1.7 * sum(sizes.values()))
    )


def test_apply_mix_emits_planned_copies_for_edge_case_rows(spark):
    rng = random.Random(6)
    column_values = (
        [None, 1, 2, 3],
        [None, "", "a", "a b c", "w " * 50_000],
        [None],
        [None, "", "s", "unweighted"],
    )
    docs_df = make_documents_df(
        spark, [tuple(map(rng.choice, column_values)) for _ in range(120)]
    )
    plan_df = plan_mix(
        docs_df,
        weights(spark, [(None, 1), ("", 1), ("s", 5), ("unweighted", None)]),
        total_share=1.2,
    )
    planned_copies = Counter()
    for row in plan_df.collect():
        planned_copies[row.doc_id, row.source] += row.copies
    assert plan_df.count() == 120 and not any(
        count for (_, source), count in planned_copies.items() if source == "unweighted"
    )
    assert (
        count_rows_by(apply_mix(docs_df, plan_df), "doc_id", "source")
        == +planned_copies
    )


def test_budget_above_all_caps_uses_max_repeats_for_every_document(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b", None, "s"), (2, "c", None, "t"), (3, None, None, "empty")]
    )
    plan_df = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, [1]), total_share=9, max_repeats=3
    )
    assert set(count_rows_by(plan_df, "doc_id", "target", "taken")) == {
        (1, 6, 6),
        (2, 3, 3),
        (3, 0, 0),
    }

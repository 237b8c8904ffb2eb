"""Test the attention model against reference formulas and held-out texts, and the word baseline against word counts."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    words_of,
)
from tillcast.llm import lm_scoring
from tillcast.llm.attention import (
    Architecture,
    AttentionModel,
    ForwardPass,
    ModelWeights,
    adam_step,
)
from tillcast.llm.lm_scoring import TrainingConfig, attention_scores
from tillcast.llm.word_baseline import word_baseline_scores
from tillcast.sources.scratch import create_literal_df

SMALL_ARCHITECTURE = Architecture(width=4, window=6, overlap=2, groups=4)
VOCABULARY_SIZE = 25


@pytest.fixture(
    params=[
        SMALL_ARCHITECTURE,
        replace(SMALL_ARCHITECTURE, group_sizes=(1, 2, 2, 3, 8)),
    ],
    ids=["equal groups", "unequal groups"],
)
def model(request):
    rng = np.random.default_rng(1)
    untrained = AttentionModel.untrained(
        rng.integers(0, 50, VOCABULARY_SIZE), request.param, seed=1
    )
    return replace(untrained, parameters=rng.normal(0, 0.7, len(untrained.parameters)))


def test_gradients_match_finite_differences(model):
    inputs, targets = np.random.default_rng(2).integers(
        0, SMALL_ARCHITECTURE.slots, (2, 3, SMALL_ARCHITECTURE.window)
    )
    token_mask = np.arange(inputs.size).reshape(inputs.shape) < 16
    gradient = np.full_like(model.parameters, np.nan)

    def forward(parameters):
        return ForwardPass(
            ModelWeights(model.architecture, model.architecture.views(parameters)),
            inputs,
            targets,
            token_mask,
        )

    def loss(delta):
        return -forward(model.parameters + delta).log_probabilities().sum()

    forward(model.parameters).backward(model.architecture.views(gradient))
    numeric_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in np.eye(len(gradient)) * 1e-6
    ]
    np.testing.assert_allclose(gradient, numeric_gradient, atol=1e-6)


def reference_log_prob(model, context, token):
    """Compute the natural log probability of a token given its context, directly from the model's formulas."""
    weights = model.architecture.views(model.parameters)
    last_position = len(context) - 1
    embeddings = weights["token"][model.slot_of[context]]
    attention = shares(
        embeddings @ (embeddings[last_position] @ weights["query"])
        + weights["place"][last_position, : last_position + 1]
    )
    hidden = np.append(
        np.tanh(attention @ embeddings @ weights["value"] + embeddings[last_position])[
            :-1
        ],
        1,
    )
    slot = model.slot_of[token]
    group = np.searchsorted(model.architecture.bounds, slot, "right") - 1
    start, end = model.architecture.bounds[group : group + 2]
    probability = (
        shares(weights["group"] @ hidden)[group]
        * shares(weights["slot"][start:end] @ hidden)[slot - start]
    )
    return math.log(probability) + model.log_share[token]


def shares(logits):
    return 2**logits / (2**logits).sum()


def test_adam_step_matches_reference_update():
    parameters, expected, first_moment, second_moment, *optimizer_state = np.zeros(
        (6, 5)
    )
    for step, gradient in enumerate(np.random.default_rng(6).normal(size=(9, 5)), 1):
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        expected -= (
            0.02
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 0.01)
        )
        adam_step(parameters, gradient, optimizer_state, step, 0.02)
    np.testing.assert_allclose(parameters, expected)


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [([2, 1], [3]), ([3, 1], [4]), ([1, 10, 2], [4, 4, 4, 1]), ([], [])],
)
def test_token_chunks_respect_size_limit_and_preserve_all_tokens(lengths, expected):
    sequences = np.split(np.arange(sum(lengths)), np.cumsum(lengths, dtype=int))[:-1]
    chunks = list(lm_scoring._iter_token_chunks(sequences, 4))
    assert list(map(len, chunks)) == expected
    assert [token for chunk in chunks for token in chunk] == list(range(sum(lengths)))


def test_tree_sum_is_exact_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FAN_IN", 2)
    vectors = np.arange(27).reshape(9, 3) + 2**55
    vectors_df = create_literal_df(
        spark, [(vector.tobytes(),) for vector in vectors], "vector binary"
    )
    assert (
        lm_scoring._tree_sum_vectors(vectors_df, 9).tolist()
        == vectors.sum(axis=0).tolist()
    )


def test_next_token_probabilities_sum_to_one(model):
    assert sum(
        math.exp(reference_log_prob(model, [3, 7, 1], token))
        for token in range(VOCABULARY_SIZE)
    ) == pytest.approx(1)


def test_scores_stay_finite_with_large_weights(model):
    scaled_model = replace(model, parameters=(model.parameters * 20).astype(np.float32))
    assert np.isfinite(
        scaled_model.log10_probabilities(
            np.arange(VOCABULARY_SIZE), np.array([0, VOCABULARY_SIZE])
        )
    ).all()


def test_overlapping_windows_score_each_token_once_with_causal_context(model):
    rng = np.random.default_rng(3)
    stride = SMALL_ARCHITECTURE.window - SMALL_ARCHITECTURE.overlap
    sequences = [
        [*rng.integers(0, VOCABULARY_SIZE - 1, length), model.end_id]
        for length in (0, 1, 4, 5, 6, 9, 10, 31)
    ]

    def iter_log10_probs(ids):
        for position, token in enumerate(ids):
            start = max(0, (position - SMALL_ARCHITECTURE.overlap) // stride * stride)
            yield reference_log_prob(
                model, [model.end_id, *ids][start : position + 1], token
            ) / math.log(10)

    actual = model.log10_probabilities(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    np.testing.assert_allclose(
        actual, [sum(iter_log10_probs(ids)) for ids in sequences], rtol=1e-6
    )


def test_shard_averaging_learns_multi_token_context_regardless_of_partitioning(
    spark, word_tokenizer, configure
):
    # The last word of each phrase depends on the first, so the middle word alone cannot predict it.
    rng = random.Random(4)
    valid_phrases = ["cat and milk", "dog and bone"]
    swapped_phrases = ["cat and bone", "dog and milk"]
    rows = [
        (
            doc_id,
            " ".join(rng.choices(valid_phrases if doc_id else swapped_phrases, k=200)),
        )
        for doc_id in range(3_000)
    ]

    def compute_scores(num_partitions):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        docs_df = make_documents_df(spark, rows, num_partitions)
        training_config = TrainingConfig(rounds=2, tokens_per_shard=700_000)
        return collect_by_doc_id(
            attention_scores(
                docs_df, col("doc_id") > 1, word_tokenizer, training=training_config
            ).where("doc_id < 2")
        )

    actual = compute_scores(2)
    repartitioned = compute_scores(5)
    assert (
        actual[1].n_subwords == 601
        and actual[1].perplexity < 1.4
        and actual[0].perplexity > 3
    )
    assert actual[1].score == pytest.approx(repartitioned[1].score, rel=1e-6)


@pytest.mark.parametrize("used", [1_000, 1_024, 70_000])
def test_each_observed_token_id_gets_a_unique_slot(used):
    counts = np.append(np.arange(used) + 1, [0, 0, 0])
    model = AttentionModel.untrained(
        counts, Architecture().with_room_for(counts), seed=1
    )
    assert (np.bincount(model.slot_of)[model.slot_of[:used]] == 1).all()
    actual = model.log10_probabilities(
        np.arange(len(counts)), np.array([0, len(counts)])
    )
    assert actual[0] == pytest.approx(
        np.log10((counts + 1) / (counts + 1).sum()).sum(), rel=1e-5
    )


def test_frequency_based_groups_reduce_logits_per_prediction():
    counts = 10**8 // np.arange(1, 40_000)
    architecture = Architecture().with_room_for(counts)
    group_sizes = np.diff(architecture.bounds)
    mean_logit_count = len(group_sizes) + np.average(
        group_sizes[architecture.group_of[:-1]], weights=counts
    )
    assert architecture.slots == 200 * 200 and mean_logit_count < 0.65 * (200 + 200)


def test_model_uses_context_when_vocabulary_exceeds_initial_slots(
    spark, word_tokenizer
):
    # The letters alone exceed the 16 slots of four groups, and each is more frequent than the animal and food words.
    rng = random.Random(5)
    letters = " ".join("abcdefghijklmnopqrst")
    phrases = [letters, letters, "cat milk", "dog bone"]
    rows = [(0, "cat bone dog milk"), (1, "cat milk dog bone")]
    rows += [
        (doc_id, " ".join(rng.choices(phrases, k=50))) for doc_id in range(2, 2_000)
    ]
    docs_df = make_documents_df(spark, rows)
    train_filter = col("doc_id") > 1
    actual = collect_by_doc_id(
        attention_scores(
            docs_df,
            train_filter,
            word_tokenizer,
            Architecture(groups=4),
            TrainingConfig(rounds=1),
        )
    )
    assert actual[1].score > actual[0].score + 2


def test_empty_training_set_gives_uniform_distribution(spark, word_tokenizer):
    scored_df = attention_scores(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)),
        lit(None).cast("boolean"),
        word_tokenizer,
    )
    actual = collect_by_doc_id(scored_df)
    assert actual[0].n_subwords == actual[1].n_subwords == 1
    assert [row.perplexity for row in actual.values()] == pytest.approx(
        [49_409] * len(EDGE_CASE_TEXTS), rel=1e-3
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 60, 10**6])
def test_word_baseline_matches_reference_regardless_of_broadcast_size(
    spark, broadcast_bytes
):
    texts = [*EDGE_CASE_TEXTS, "a a a A b b c", "a b x", "a a c unseen X", ""]
    counts = Counter(token for text in texts[:-2] for token in [*words_of(text), None])
    docs_df = make_documents_df(spark, enumerate(texts))
    actual = collect_by_doc_id(
        word_baseline_scores(docs_df, col("doc_id") < len(texts) - 2, broadcast_bytes)
    )
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in [*words_of(text), None]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert actual[doc_id][2:] == pytest.approx(
            (len(token_counts), sum(map(bool, token_counts)), counts.total(), score)
        )

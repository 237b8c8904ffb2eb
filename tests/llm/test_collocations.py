"""Test the Misra-Gries error bound, and compare collocations with brute-force phrase counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    ascii_lower,
    generate_text,
)
from tillcast.llm import decontamination, frequent_keys, queries, queries_sql
from tillcast.llm.collocations import score_collocations, score, top_collocations
from tillcast.llm.frequent_keys import KeySpace, FrequencySummary
from tillcast.llm.words import HASH_BASE
from tillcast.sources.scratch import create_literal_df


def reference_collocations(rows, min_count, max_words, absorb_pct, top_k):
    counts = Counter()
    for _, text, lang, _ in rows:
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            spans = (
                (start, start + size)
                for size in range(max_words + 1)
                for start in range(len(words) - max(size, 1) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, words[start:end])
                for start, end in spans
            )
    candidates = [
        (lang, words, freq)
        for (lang, words), freq in counts.items()
        if len(words) > 1 and freq >= min_count
    ]

    scored = []
    for lang, words, freq in candidates:
        phrase, total = " ".join(words), counts[lang, ()]
        longer_freqs = (
            other_freq
            for other_lang, other, other_freq in candidates
            if other_lang == lang and other != words and contains(other, phrase)
        )
        if not any(
            100 * other_freq >= absorb_pct * freq for other_freq in longer_freqs
        ):
            split_counts = [
                (counts[lang, words[:i]], counts[lang, words[i:]])
                for i in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * freq * total // (pair[0] * pair[1]),
            )
            scored.append(
                (
                    lang,
                    phrase,
                    freq,
                    left,
                    right,
                    total,
                    1000 * freq * total // (left * right),
                )
            )
    ranks, ranked = Counter(), []
    for lang, *values in sorted(
        scored, key=lambda row: (row[0], -row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], *values))
    return [row for row in ranked if row[1] <= top_k]


def contains(words, phrase):
    return f" {phrase} " in f" {' '.join(words)} "


@pytest.fixture(scope="module")
def rows():
    """Return small-vocabulary texts with every delimiter, plus phrases at and just below the count threshold."""
    rng = random.Random(12)
    tokens = [
        "a",
        "a",
        "A",
        "b",
        "b",
        "É",
        "é",
        "日本",
        "x\xa0y",
        "new York City",
        *".,;:!?\n\x0b\x0c\r\t",
    ]

    def make_text():
        return " ".join(
            rng.choice([*tokens, generate_text(rng.random(), 2)]) for _ in range(120)
        )

    samples = [
        (make_text(), rng.choice(["en", "en", "de", "und", None, ""]))
        for _ in range(90)
    ]
    samples += (
        [("just enough of these six words", "fr")] * 7
        + [("one too few", "fr")] * 6
        + [("ho " * 12, "ja")]
    )
    return [
        *((doc_id, *row, None) for doc_id, row in enumerate(samples, 100)),
        *EDGE_CASE_ROWS,
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), min_size=1, max_size=8),
    st.integers(1, 6),
)
def test_merged_summaries_satisfy_error_bound(streams, capacity):
    partials = (
        FrequencySummary(np.array(stream, np.uint32), np.ones(len(stream), np.uint8))
        for stream in streams
    )
    summary = FrequencySummary.of_stream(
        (FrequencySummary.merged([partial], capacity) for partial in partials), capacity
    )
    true_counts = Counter(key for stream in streams for key in stream)
    estimates = dict(zip(summary.keys, summary.counts))
    assert len(estimates) <= capacity and summary.undercount <= true_counts.total() / (
        capacity + 1
    )
    assert all(
        0 <= count - estimates.get(key, 0) <= summary.undercount
        for key, count in true_counts.items()
    )


def test_keeps_frequent_hashes_spread_across_partitions_and_prunes_rare_ones(spark):
    def compute_hashes(batch):
        doc_values = [
            np.r_[0:50, doc_id * 10_000 : doc_id * 10_000 + 5_000]
            for doc_id in batch["doc_id"].to_pylist()
        ]
        return np.concatenate(doc_values).astype(np.uint64) * HASH_BASE

    docs = make_documents_df(
        spark, [(doc_id, "text") for doc_id in range(1, 21)], partitions=20
    )
    key_space = KeySpace(3)
    candidate_keys = (
        key_space.survivors(docs, compute_hashes, threshold=20)
        .toArrow()["key"]
        .to_numpy()
    )
    assert sorted(candidate_keys.view(np.uint64)) == sorted(
        key_space.keys(np.arange(50, dtype=np.uint64) * HASH_BASE)
    )


@pytest.mark.parametrize(
    ("longest", "absorb_pct", "top", "is_crowded"),
    [(5, 100, 2_000, False), (3, 60, 9, True)],
)
def test_collocations_match_brute_force_counts(
    spark, rows, monkeypatch, longest, absorb_pct, top, is_crowded
):
    if is_crowded:
        # Force key collisions and saturate the filter to simulate a very large corpus.
        monkeypatch.setattr(frequent_keys, "LOW_BITS", np.uint64(0xFF))
        monkeypatch.setattr(decontamination, "MAX_CELL_BITS", 1)
    conflicting_cols = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "phrase", "key", "a", "n", "rank"], lit("clash")
    )
    scored_df = score_collocations(
        make_documents_df(spark, rows).withColumns(conflicting_cols),
        7,
        longest,
        absorb_pct,
    )
    expected = reference_collocations(rows, 7, longest, absorb_pct, top)
    assert (
        len(expected) > 30
        and sorted(top_collocations(scored_df, top).collect()) == expected
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**12 + 1, 3 * 10**12 + 7, 10**13 - 1, 10**14 + 3),
        (10**15 - 1, 10**15, 10**15, 10**15 + 1),
    ]
    counts_df = create_literal_df(spark, counts, "a long, l long, r long, n long")
    actual = [row[0] for row in counts_df.select(score(*map(col, "alrn"))).collect()]
    assert actual == [
        1000 * freq * total // (left * right) for freq, left, right, total in counts
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " . "]], ids=["no rows", "no words"])
def test_input_without_words_returns_no_phrases(spark, texts):
    assert (
        top_collocations(
            score_collocations(make_documents_df(spark, enumerate(texts)), min_count=1)
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, larger_dir):
    actual = queries.phrase_collocations(spark, larger_dir).toArrow()
    assert len(actual) > 20
    assert_same_rows(actual, run_sql(larger_dir, queries_sql.STRONGEST_COLLOCATIONS))

"""Test near-duplicate detection against exact all-pairs Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    words_of,
)
from tillcast.llm import joins, near_dedup
from tillcast.llm.near_dedup import (
    BlockSize,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillcast.llm.sketches import SimilarityConfig


def shingles(text, size):
    words = words_of(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    labels = np.arange(len(texts))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            min_label, max_label = sorted(labels[[left_id, right_id]])
            labels[labels == max_label] = min_label
    return {
        doc_id: (len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    }


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng.random(), 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Build clusters near the similarity threshold, an edit chain, short texts, and unrelated texts dominated by a shared passage."""
    rng = random.Random(5)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A  B",
        "a b c",
        "a a a a a a",
        "a a a a a a a a",
    ]
    for num_words, max_edits in ((40, 2), (150, 6), (900, 34)):
        corpus += [
            apply_random_edits(
                rng, generate_text(num_words, num_words), rng.randint(1, max_edits)
            )
            for _ in range(45)
        ]
    corpus.append(generate_text("chain", 200))
    for _ in range(12):
        corpus.append(apply_random_edits(rng, corpus[-1], 4))
    corpus += [
        f"{generate_text('passage', 70)} {generate_text(-i, i // 2)}"
        for i in range(10, 70)
    ]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(
    ("size", "block_size", "heavy_keys"),
    [(4, BlockSize(), 20_000), (5, BlockSize(texts=6, shingles=3_000), 8)],
)
def test_components_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, texts, size, block_size, heavy_keys
):
    monkeypatch.setattr(joins, "MAX_HEAVY_KEYS", heavy_keys)
    actual = collect_by_doc_id(
        find_near_duplicates(
            make_documents_df(spark, enumerate(texts)),
            SimilarityConfig(size),
            block_size,
        )
    )
    summary = {
        doc_id: (row.n_shingles, row.component_id, row.kept)
        for doc_id, row in actual.items()
    }
    assert summary == brute_force_components(texts, size)


def test_sketches_keep_pairs_exactly_at_threshold():
    for size in range(5, 1_500, 15):
        words = [f"{size}-{i}" for i in range(size)]
        for prefix_length, expected in (
            (size * 4 // 5, [0, 0]),
            (size * 4 // 5 - 1, [0, 1]),
        ):
            pair = pa.array([" ".join(words), " ".join(words[:prefix_length])])
            assert (
                SimilarityConfig(shingle_words=1)
                .connect(pair, np.arange(2), np.ones(2, bool))
                .tolist()
                == expected
            )


def test_distinguishes_shingles_too_long_to_pack_into_one_integer():
    words = generate_text("wide", 400).split()
    for prefix_length, expected in ((324, [0, 0]), (323, [0, 1])):
        pair = pa.array([" ".join(words), " ".join(words[:prefix_length])])
        assert (
            SimilarityConfig(shingle_words=21)
            .connect(pair, np.arange(2), np.ones(2, bool))
            .tolist()
            == expected
        )


def test_deduplicates_large_cluster_and_rows_with_null_or_duplicate_ids(spark):
    cluster_rows = [
        (doc_id, f"{generate_text('hot', 60)} {doc_id % 1_000}")
        for doc_id in range(10, 2_000)
    ]
    edge_case_rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (2, None),
        (2, None),
        (1, "d"),
    ]
    actual = count_rows_by(
        drop_near_duplicates(make_documents_df(spark, cluster_rows + edge_case_rows)),
        "doc_id",
        "text",
    )
    assert actual == {
        cluster_rows[0]: 1,
        (1, "a b"): 1,
        (None, "c"): 1,
        (2, None): 2,
        (1, "d"): 1,
    }


def make_templated_pages(count):
    """Build pages from one template, each with 35 to 64 unique words (too many to match). Every fifth page has a near duplicate."""
    pages = [
        f"{generate_text('template', 240)} {generate_text(f'page {i}', 35 + i % 30)}"
        for i in range(count)
    ]
    return pages + [f"{page} again" for page in pages[::5]]


def test_block_assignments_scale_linearly_with_templated_pages(spark, monkeypatch):
    original_in_tiles = near_dedup._in_tiles
    assignment_counts = []

    def in_tiles_spy(assignments_df, *args):
        assignment_counts[-1] += assignments_df.count()
        return original_in_tiles(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_in_tiles", in_tiles_spy)
    for count in (300, 600):
        assignment_counts.append(0)
        pages = make_templated_pages(count)
        result_df = find_near_duplicates(
            make_documents_df(spark, enumerate(pages)),
            SimilarityConfig(4),
            BlockSize(texts=32),
        )
        assert collect_by_doc_id(result_df, "component_id") == dict(
            enumerate([*range(count), *range(0, count, 5)])
        )
    assert assignment_counts[1] <= 2.2 * assignment_counts[0] and assignment_counts[
        1
    ] < 4 * len(pages)


def test_templated_pages_near_threshold_match_brute_force(spark):
    rng = random.Random(9)
    parts = [generate_text(f"part {i}", 4 + i % 9) for i in range(30)]
    templates = (
        apply_random_edits(rng, generate_text("template", 120), i % 2)
        for i in range(200)
    )
    pages = [" ".join([template, *rng.sample(parts, 3)]) for template in templates]
    actual = collect_by_doc_id(
        find_near_duplicates(
            make_documents_df(spark, enumerate(pages)),
            SimilarityConfig(4),
            BlockSize(texts=8),
        )
    )
    expected = brute_force_components(pages, 4)
    assert 10 < sum(is_kept for *_, is_kept in expected.values()) < 190
    assert {
        doc_id: (row.n_shingles, row.component_id, row.kept)
        for doc_id, row in actual.items()
    } == expected

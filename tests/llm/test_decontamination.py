"""Test greedy string tiling against a naive implementation, and leak detection against all-pairs tiling."""

import random
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, size

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)
from tillcast.llm import decontamination, tiling
from tillcast.llm.decontamination import contamination_report, drop_contaminated, leaks
from tillcast.llm.tiling import Excerpt, greedy_tiles
from tillcast.sources.scratch import create_literal_df

TOKENS = st.sampled_from([0, 0, 0, 0, 1, -2])


def make_benchmark_df(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


def reference_tiles(item, doc, min_match):
    item, doc, tiles = [*item, None], [*doc, None], []

    def get_match_length(starts):
        pairs = enumerate(zip(item[starts[0] :], doc[starts[1] :]))
        return next(
            length
            for length, (item_token, doc_token) in pairs
            if item_token is None or item_token != doc_token
        )

    while True:
        item_start, doc_start = max(
            product(range(len(item)), range(len(doc))), key=get_match_length
        )
        if (length := get_match_length((item_start, doc_start))) < min_match:
            return tiles
        tiles.append((item_start, doc_start, length))
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length


@settings(deadline=None, max_examples=300)
@given(
    st.lists(TOKENS, max_size=45),
    st.lists(TOKENS, min_size=20, max_size=45),
    st.integers(1, 5),
)
def test_running_karp_rabin_matches_reference_tiles(item, doc, min_match):
    assert greedy_tiles(item, doc, min_match) == reference_tiles(item, doc, min_match)


def test_seed_join_matches_all_pairs_tiling(spark):
    rng = random.Random(4)
    items = [
        list("abcab") + rng.choices("abcd", k=rng.randrange(16)) for _ in range(12)
    ]
    docs = [rng.choices("abcd", k=rng.randrange(70)) for _ in range(60)]
    expected = {}
    for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items)):
        tiles = reference_tiles(item, doc, 4)
        if 2 * sum(length for *_, length in tiles) >= len(item):
            expected[doc_id, item_id] = tiles
    leaks_df = leaks(
        make_documents_df(spark, enumerate(map(" ".join, docs))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    assert len(expected) > 20
    assert {
        (row.doc_id, row.item_id): row.tiles for row in leaks_df.collect()
    } == expected


def test_detects_reordered_and_reformatted_items_but_not_short_quotes(spark):
    item = generate_text("item", 40)
    chunks = [" ".join(item.split()[start : start + 5]) for start in range(0, 40, 5)]
    overlapping_texts = [
        f"{generate_text(1, 30_000)} {item} {generate_text(2, 10)}",
        " filler ".join(chunks[::-1]),
        "“" + item.upper().replace(" ", ",\n") + "”",
        " ".join(chunks[:4]),
        " ".join(chunks[:3] * 5),
    ]
    docs = make_documents_df(spark, enumerate([*overlapping_texts, *EDGE_CASE_TEXTS]))
    leaks_df = leaks(
        docs,
        make_benchmark_df(
            spark, [(7, item), (7, item), (None, item), (8, None), (9, "x"), (10, "")]
        ),
    )
    report = collect_by_doc_id(contamination_report(docs, leaks_df))
    assert [report[doc_id].coverage for doc_id in sorted(report)] == [1, 1, 1, 0.5] + [
        0
    ] * (1 + len(EDGE_CASE_TEXTS))
    assert (report[1][1:3], report[4][1:3]) == ((True, [None, 7]), (False, []))


def test_drops_only_contaminated_rows_for_null_or_duplicate_ids(spark):
    item = generate_text("item", 20)
    docs = make_documents_df(
        spark, [(1, item), (1, item), (1, "clean"), (None, item), (None, None)]
    )
    clean_df = drop_contaminated(
        docs, leaks(docs, make_benchmark_df(spark, [(1, item)]))
    )
    assert count_rows_by(clean_df, "doc_id", "text") == {
        (1, "clean"): 1,
        (None, None): 1,
    }
    assert leaks(docs, make_benchmark_df(spark, [])).isEmpty()


def test_instruction_shared_by_all_items_is_not_used_as_seed(spark):
    rows = [
        (item_id, f"{generate_text('instruction', 9)} {generate_text(item_id, 11)}")
        for item_id in range(30)
    ]
    seeds_df = decontamination._prefix_filter_seeds(
        decontamination._hash_benchmark_items(make_benchmark_df(spark, rows), 4), 4, 0.5
    )
    assert set(count_rows_by(seeds_df, "seed").values()) == {1}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(TOKENS, max_size=12),
    st.lists(TOKENS | st.just(7), max_size=20),
    st.integers(1, 4),
    st.integers(1, 5),
)
def test_excerpt_tiles_match_full_document_tiles(item, chunk, min_match, num_repeats):
    doc = chunk * num_repeats
    excerpt = Excerpt(np.arange(len(doc)), np.array(doc, np.int64), min_match)
    assert excerpt.tiles(np.array(item, np.int64)) == reference_tiles(
        item, doc, min_match
    )


def test_tiling_input_is_bounded_when_document_repeats_shared_instruction(monkeypatch):
    items = [
        np.array([*range(9), *range(100 * i, 100 * i + 11)]) for i in range(1, 2_001)
    ]
    doc_lengths = []

    def spy_greedy_tiles(item, doc, min_match):
        doc_lengths.append(len(doc))
        return greedy_tiles(item, doc, min_match)

    monkeypatch.setattr(tiling, "greedy_tiles", spy_greedy_tiles)
    excerpt = Excerpt(np.arange(40_000), np.concatenate(items), 4)
    assert [excerpt.tiles(item) for item in items] == [
        [(0, start, 20)] for start in range(0, 40_000, 20)
    ]
    assert max(doc_lengths) <= 4 * 20


def test_tokens_per_item_are_bounded_when_document_contains_entire_benchmark(
    spark, monkeypatch
):
    original_tiled = decontamination._tiled
    token_counts = []

    def spy_tiled(bundles, min_match):
        token_counts.extend(
            bundles.agg(F.sum(size("tokens") + size(flatten("items.tokens")))).first()
        )
        return original_tiled(bundles, min_match)

    monkeypatch.setattr(decontamination, "_tiled", spy_tiled)
    items = [generate_text(f"item {item_id}", 30) for item_id in range(2_000)]
    leak_rows = leaks(
        make_documents_df(spark, [(1, "\n".join(items))]),
        make_benchmark_df(spark, enumerate(items)),
    ).collect()
    assert {row.item_id: row.tiles for row in leak_rows} == {
        item_id: [(0, 30 * item_id, 30)] for item_id in range(2_000)
    }
    assert sum(token_counts) <= 2 * 30 * len(items)


def test_short_text_matching_many_items_is_tiled_in_multiple_bundles(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MIN_BUNDLE_TOKENS", 50)
    items = [
        f"{generate_text('shared', 15)} {generate_text(item_id, 5)}"
        for item_id in range(40)
    ]
    leaks_df = leaks(
        make_documents_df(spark, [(1, generate_text("shared", 15))]),
        make_benchmark_df(spark, enumerate(items)),
    )
    assert count_rows_by(leaks_df, "item_id", "coverage") == {
        (item_id, 0.75): 1 for item_id in range(40)
    }

"""Test the tokenization, join and connected-components helpers shared by several operators."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, spark_partition_id

from tests.llm.corpora import count_rows_by, make_documents_df, words_of
from tillcast.llm import joins
from tillcast.llm.components import connected_components
from tillcast.llm.documents import content_hash, iter_byte_slices
from tillcast.llm.words import (
    BoundedCache,
    TokenizedTexts,
    split_by_offsets,
    aggregate_counts,
)
from tillcast.sources.scratch import create_literal_df


def decode_words(tokenized):
    return [
        tokenized.distinct.take(codes).to_pylist()
        for codes in split_by_offsets(tokenized.codes, tokenized.offsets)
    ]


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\xa0aé", max_size=12), max_size=6))
def test_splits_words_on_ascii_whitespace(texts):
    assert decode_words(
        TokenizedTexts.split(pa.array(["skipped", *texts])[1:])
    ) == list(map(words_of, texts))


def test_terms_ignore_unicode_case_and_punctuation():
    actual = decode_words(
        TokenizedTexts.terms(pa.array(["“Élan”—VITAL, it's 42!", "…", "", "a-b"]))
    )
    assert actual == [["élan", "vital", "it", "s", "42"], [], [], ["a", "b"]]


def test_byte_slices_cover_all_values_without_splitting_any():
    values = pa.array(["", "aaa", "b" * 20, "", "c", "dd"])
    assert [
        values[batch_slice].to_pylist() for batch_slice in iter_byte_slices(values, 5)
    ] == [["", "aaa", "b" * 20], ["", "c", "dd"]]
    assert list(iter_byte_slices(values[:0])) == []


def test_bounded_cache_computes_each_string_once_until_full():
    cache_misses = []

    def compute_lengths(strings):
        cache_misses.extend(strings.to_pylist())
        return pc.binary_length(strings)

    cache = BoundedCache(compute_lengths, limit=100)
    for strings in (["a", "bb"], ["bb", "ccc"], ["d" * 200], ["a"]):
        assert cache(pa.array(strings)).to_pylist() == list(map(len, strings))
    assert cache_misses == ["a", "bb", "ccc", "d" * 200, "a"]


def test_skewed_join_key_is_spread_across_partitions(spark, configure, monkeypatch):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "MAX_HEAVY_KEYS", 50)
    skewed_df = spark.range(9_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id div 2) AS key"
    )
    joined_df = joins.GroupTable.repeated(skewed_df, "key").join(skewed_df, "left")
    assert count_rows_by(joined_df, "group_size") == {
        (3_000,): 3_000,
        (2,): 3_000,
        (None,): 3_000,
    }
    assert max(count_rows_by(joined_df, spark_partition_id()).values()) < 1_000


def test_falls_back_to_shuffle_join_above_broadcast_limit(
    spark, configure, monkeypatch, plans_behind
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = make_documents_df(spark, [(1, "a"), (1, "b"), (None, "a"), (None, None)])
    decisions_df = docs.where("text = 'a'").select(
        "doc_id", content_hash(), array(lit(1), lit(2)).alias("marks")
    )
    for limit in (6, 5):
        monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", limit)
        joined_df = joins.join_to_documents(docs, decisions_df, "inner")
        assert count_rows_by(joined_df, "doc_id", "text") == {
            (1, "a"): 1,
            (None, "a"): 1,
        }
        assert ("BroadcastExchange" in plans_behind(joined_df)) == (limit == 6)


def test_connected_components_of_long_chains_in_random_order(spark):
    nodes = random.Random(1).sample(range(1_000), 60)
    chains = [chain.tolist() for chain in np.split(nodes, [40, 58])]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (5_000, 5_000)
    ]
    actual = dict(
        connected_components(
            create_literal_df(spark, edges * 2, "node long, other long")
        ).collect()
    )
    assert actual == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }


@pytest.mark.parametrize(("keys", "most_rows"), [(4, 4), (40, 120)])
def test_aggregate_counts_combines_low_cardinality_keys_and_preserves_totals(
    monkeypatch, keys, most_rows
):
    monkeypatch.setattr("tillcast.llm.words.TALLY_ROWS", 10)
    partial_counts = (pa.table({"key": [i % keys], "count": [2]}) for i in range(120))
    aggregated = pa.Table.from_batches(
        [
            pa.record_batch(columns, ["key", "count"])
            for columns in aggregate_counts(partial_counts)
        ]
    )
    assert len(aggregated) <= most_rows
    assert (
        aggregated.to_pandas().groupby("key")["count"].sum().tolist()
        == [240 // keys] * keys
    )

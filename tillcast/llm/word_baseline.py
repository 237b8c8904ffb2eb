"""Unigram language model with add-one (Laplace) smoothing, used as a context-free baseline for scoring texts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from tillcast.llm.documents import (
    DOC_KEY,
    BroadcastModel,
    add_arrow_columns,
    content_hash,
    map_partition_slices,
    text_or_empty,
)
from tillcast.llm.joins import join_salted
from tillcast.llm.words import TokenizedTexts, find_indices, aggregate_counts
from tillcast.sources.scratch import materialize

# End-of-text marker. Texts are split on whitespace, so it cannot collide with a real word.
END_TOKEN = " "


def word_baseline_scores(
    docs: DataFrame, learn_from: Column, broadcast_bytes: int = 24 << 20
) -> DataFrame:
    """Score every text with a unigram model trained on the documents that match ``learn_from``.

    A text's tokens are its ASCII-lowercased words plus one end token. Given N training tokens and a vocabulary of size
    V, a token with count c has probability (c + 1) / (N + V + 1). Counts for the most frequent words are broadcast, up
    to ``broadcast_bytes``, and the remaining words are looked up with a join. The join is salted to handle skew,
    because a word that is rare in the training texts may be frequent in the others.

    Returns one row per input row: ``doc_id``, ``content_hash``, ``n_tokens``, ``n_known`` (tokens with c > 0),
    ``train_tokens`` (N) and ``base_score`` (the sum of log10 probabilities). A null or empty text has only the end
    token. Duplicate rows are counted each time, and every score is 0 if there are no training texts.
    """
    partial_counts_df = map_partition_slices(
        docs.where(learn_from).select(text_or_empty()),
        _count_tokens,
        "word string, count long",
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    stats = counts_df.select(
        F.sum("count"), count("*"), F.sum(when(col("word") == END_TOKEN, col("count")))
    ).first()
    train_tokens, vocabulary_size, n_end_tokens = (stat or 0 for stat in stats)
    frequent_words = BroadcastModel(
        docs.sparkSession, _most_frequent_words(counts_df, broadcast_bytes)
    )

    enriched_df = add_arrow_columns(
        docs.select(
            "doc_id",
            content_hash(),
            "text",
            monotonically_increasing_id().alias("serial"),
        ),
        lambda texts: _lookup_word_counts(texts, frequent_words.value),
        "n_words long, n_common long, common_logs double, others array<string>",
    )
    doc_stats_df = materialize(enriched_df.drop("text"))
    rare_stats_df = (
        join_salted(
            doc_stats_df.select("serial", explode("others").alias("word")),
            counts_df,
            "word",
        )
        .groupBy("serial")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    n_tokens = col("n_words") + 1
    log_count_sum = (
        col("common_logs") + zeroifnull("rare_logs") + math.log10(n_end_tokens + 1)
    )
    return doc_stats_df.join(rare_stats_df, "serial", "left").select(
        *DOC_KEY,
        n_tokens.alias("n_tokens"),
        (col("n_common") + zeroifnull("n_rare") + int(n_end_tokens > 0)).alias(
            "n_known"
        ),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum - n_tokens * math.log10(train_tokens + vocabulary_size + 1)
        ).alias("base_score"),
    )


def _count_tokens(parts: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words = TokenizedTexts.split(pc.ascii_lower(batch["text"]))
        tokens = pa.concat_arrays(
            [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
        )
        return pa.table(
            {"word": tokens, "count": np.append(np.bincount(words.codes), len(batch))}
        )

    return aggregate_counts(map(count_batch, parts))


def _most_frequent_words(counts_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent words, using the lowest power-of-two count threshold that fits in ``max_bytes``."""
    bucket = length(F.bin("count"))
    bucket_sizes = (
        counts_df.groupBy(bucket.alias("tier"))
        .agg(F.sum(octet_length("word") + 12))
        .collect()
    )
    min_bucket, total_bytes = 64, 0
    for bucket_id, size in sorted(bucket_sizes, reverse=True):
        total_bytes += size
        min_bucket = bucket_id if total_bytes <= max_bytes else min_bucket
    return counts_df.where(bucket >= min_bucket).toArrow().combine_chunks()


def _lookup_word_counts(texts: pa.Array, frequent_words: pa.Table) -> list:
    """Return each text's word count, frequent-word count, log10(c + 1) sum over frequent words, and unmatched words."""
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    counts = np.append(frequent_words["count"].to_numpy(), 0)[
        find_indices(frequent_words["word"], words.distinct)
    ]
    unmatched = np.flatnonzero((counts == 0)[words.codes])
    unmatched_words = pa.ListArray.from_arrays(
        np.searchsorted(unmatched, words.offsets),
        words.distinct.take(words.codes[unmatched]),
    )
    return [
        words.counts,
        words.totals(counts > 0),
        words.totals(np.log10(counts + 1)),
        unmatched_words,
    ]

"""Quality classifier: a linear SVM on binary n-gram features scaled by naive Bayes log-count ratios (NBSVM).

The model follows Wang and Manning, "Baselines and Bigrams" (2012), and the solver follows Hsieh et al., "A Dual
Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, octet_length, xxhash64

from tillcast.errors import DataCheckError
from tillcast.llm.documents import (
    BroadcastModel,
    add_arrow_columns,
    map_partition_slices,
    unique_column_name,
)
from tillcast.llm.joins import broadcast_if_small
from tillcast.llm.words import (
    BoundedCache,
    TokenizedTexts,
    hash_strings,
    split_by_offsets,
    to_string_buffers,
    from_string_buffers,
    segment_sums,
    rolling_hashes,
)
from tillcast.sources.scratch import materialize, scratch_scope

# Word n-grams hash to the first 2**FEATURE_HASH_BITS features, and word-shape n-grams to the next 2**FEATURE_HASH_BITS.
FEATURE_HASH_BITS = 18
NUM_FEATURES = 2 << FEATURE_HASH_BITS
WORD_ORDERS, SHAPE_ORDERS = (1, 2), (1, 2, 3)

# A word shape keeps symbols and collapses each run of non-uppercase letters, uppercase letters or digits to one character.
SHAPE_RULES = {r"[\p{Ll}\p{Lm}\p{Lo}\pM]+": "a", r"[\p{Lu}\p{Lt}]+": "A", r"\pN+": "0"}

# N-gram extraction needs about 50x the text size in memory, so use smaller slices than the default.
NGRAM_SLICE_BYTES = 1 << 20
SHAPE_CACHE_BYTES = 8 << 20

# The score is a logistic function of the margin. This slope maps a margin of 1 (the support vectors) to 0.95.
SCORE_SLOPE = 3.0

GRADIENT_TOLERANCE = 0.05
MAX_EPOCHS = 1_000


class NgramFeaturizer:
    """Extracts hashed n-gram features. Shape features generalize to unseen words and flag consecutive repeats."""

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature indices as one flat array, plus the per-text offsets into it."""
        words = TokenizedTexts.split(texts)
        text_ids = words.owners.astype(np.int64)
        is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
            np.diff(text_ids, prepend=-1) == 0
        )
        word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
        shape_hashes = (
            self._shape_hashes(words.distinct).to_numpy()[words.codes] + is_repeat
        )

        key_arrays = []
        for namespace, (hashes, orders) in enumerate(
            [(word_hashes, WORD_ORDERS), (shape_hashes, SHAPE_ORDERS)]
        ):
            for order in orders:
                buckets = (
                    rolling_hashes(hashes, order) >> (64 - FEATURE_HASH_BITS)
                ).view(np.int64)
                start_text = text_ids[: len(buckets)]
                end_text = text_ids[order - 1 :]
                key_arrays.append(
                    (
                        start_text * NUM_FEATURES
                        + (namespace << FEATURE_HASH_BITS)
                        + buckets
                    )[start_text == end_text]
                )
        keys = np.sort(np.concatenate(key_arrays))
        keys = keys[np.diff(keys, prepend=-1) != 0]
        return (keys & (NUM_FEATURES - 1)).astype(np.int32), np.searchsorted(
            keys, np.arange(len(texts) + 1) * NUM_FEATURES
        )

    @cached_property
    def _shape_hashes(self) -> BoundedCache:
        def hash_shapes(words: pa.Array) -> pa.Array:
            for pattern, replacement in SHAPE_RULES.items():
                words = pc.replace_substring_regex(words, pattern, replacement)
            return pa.array(hash_strings(words))

        return BoundedCache(hash_shapes, SHAPE_CACHE_BYTES)


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier: a log-count ratio and a weight per feature (8 MB in total), plus an intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) without a shuffle.

        Only the text column is read. Null texts and texts without words have no features and are scored on the
        intercept alone. Long texts are processed in full, using about 50x their size in memory. Existing columns with
        either name are overwritten and all others pass through. Empty input returns no rows.
        """
        return self._scored(docs, "score").withColumn(
            "predicted", (col("score") >= 0.5).cast("int")
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows predicted as 1, leaving their columns unchanged."""
        score_col = unique_column_name(docs, "_score")
        return (
            self._scored(docs, score_col).where(col(score_col) >= 0.5).drop(score_col)
        )

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Evaluate the linear decision function on each text's features."""
        return (
            segment_sums(
                scale_and_normalize(self.ratios, features, offsets)
                * self.weights[features],
                offsets,
            )
            + self.intercept
        )

    def _scored(self, docs: DataFrame, name: str) -> DataFrame:
        broadcast_model = BroadcastModel(docs.sparkSession, (self, NgramFeaturizer()))

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            model, featurizer = broadcast_model.value
            return [
                (1 + np.tanh(SCORE_SLOPE * model.margins(*featurizer.of(texts)) / 2))
                / 2
            ]

        return add_arrow_columns(
            docs, score_batch, f"{name} double", slice_bytes=NGRAM_SLICE_BYTES
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = 1.0,
    max_examples: int = 50_000,
    max_indicators: int = 6_000_000,
) -> QualityModel:
    """Train a classifier to predict the binary ``label`` column of ``labels``, joined to ``docs`` on ``doc_id``.

    Log-count ratios are computed from all labelled texts. The SVM is fitted on a hash-based sample of at most
    ``max_examples`` distinct examples with at most ``max_indicators`` features in total.

    Null ids and labels other than 0 or 1 are ignored. Multiple labels for an id are resolved by majority vote, and ties
    are dropped. With no examples every score is 0.5, and with a single class that class is always predicted.
    """
    votes = (
        labels.where(col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("vote"))
    )
    majority_labels = votes.where("vote != 0.5").select(
        "doc_id", (col("vote") > 0.5).alias("is_good")
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(majority_labels), "doc_id"
    )
    broadcast_featurizer = BroadcastModel(docs.sparkSession, NgramFeaturizer())

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        features, offsets = broadcast_featurizer.value.of(texts)
        return [from_string_buffers(features, offsets * features.itemsize, pa.binary())]

    hashed = labelled.select(
        "is_good", "text", xxhash64("text", "is_good").alias("ticket")
    )
    featurized = add_arrow_columns(
        hashed, featurize_batch, "features binary", slice_bytes=NGRAM_SLICE_BYTES
    )
    with scratch_scope():
        examples = materialize(featurized.drop("text"))
        ratios = log_count_ratios(_count_features_by_class(examples))
        sample = _sample_examples(examples, max_examples, max_indicators)

    signs = np.where(sample["is_good"].to_numpy(), 1.0, -1.0)
    if len(set(signs)) < 2:
        return QualityModel(ratios, np.zeros(NUM_FEATURES), float(signs[:1].sum()))
    features, offsets = _unpack_features(sample["features"].combine_chunks())
    rows = list(
        zip(
            split_by_offsets(features, offsets),
            split_by_offsets(scale_and_normalize(ratios, features, offsets), offsets),
        )
    )
    return QualityModel(ratios, *dual_coordinate_descent(rows, signs, cost))


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in good (row 1) vs. bad (row 0) texts; 0 if unseen."""
    bad, good = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    return np.where(counts.any(axis=0), np.log(good / bad), 0.0)


def scale_and_normalize(
    ratios: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Scale each binary feature by its ratio, then L2-normalize each text so that its length has no effect."""
    values = ratios[features]
    norms = np.sqrt(segment_sums(values**2, offsets))
    values /= np.repeat(np.where(norms > 0, norms, 1), np.diff(offsets))
    return values


def dual_coordinate_descent(
    rows: Sequence[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize half their squared L2 norm plus ``cost`` times the hinge loss.

    Each row is a pair of feature indices and values. Each step solves the dual exactly for one row's multiplier.
    """
    weights = np.zeros(NUM_FEATURES)
    intercept = 0.0
    alphas = np.zeros(len(rows))
    hessian_diag = [values @ values + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            features, values = rows[i]
            gradient = signs[i] * (weights[features] @ values + intercept) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (new_alpha - alphas[i]) * signs[i]:
                alphas[i] = new_alpha
                weights[features] += step * values
                intercept += step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < GRADIENT_TOLERANCE:
            return weights, float(intercept)
    raise DataCheckError(
        f"The classifier has not converged after {MAX_EPOCHS} sweeps; lower its cost"
    )


def _unpack_features(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_string_buffers(packed)
    return data.view(np.int32), offsets // 4


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    """Compute each feature's document frequency per class. Tasks pre-aggregate, so only partial sums are shuffled."""

    def count_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        counts = np.zeros(2 * NUM_FEATURES, np.int64)
        for batch in batches:
            features, offsets = _unpack_features(batch["features"])
            is_good = np.repeat(
                batch["is_good"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            counts += np.bincount(
                is_good * NUM_FEATURES + features, minlength=len(counts)
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_partition_slices(
        examples, count_partition, "cell int, count long", by="features"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), 2 * NUM_FEATURES
    ).reshape(2, NUM_FEATURES)


def _sample_examples(
    examples: DataFrame, max_examples: int, max_indicators: int
) -> pa.Table:
    """Collect the distinct examples with the lowest hashes (``ticket``) that fit both limits, sorted by hash."""
    sizes = examples.select(
        "ticket", (octet_length("features") / 4).alias("size")
    ).distinct()
    candidates = sizes.orderBy("ticket").limit(max_examples).toArrow()
    sampled_hashes = candidates["ticket"].to_numpy()[
        candidates["size"].to_numpy().cumsum() <= max_indicators
    ]
    is_sampled = (
        col("ticket") <= int(sampled_hashes[-1]) if len(sampled_hashes) else lit(False)
    )
    return examples.where(is_sampled).distinct().toArrow().sort_by("ticket")

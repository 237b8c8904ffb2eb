"""Train the attention model on a full corpus and score every text with it."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, when, xxhash64

from tillcast.llm.attention import Architecture, AttentionModel
from tillcast.llm.documents import (
    DOC_KEY,
    BroadcastModel,
    add_arrow_columns,
    content_hash,
    map_partition_slices,
)
from tillcast.llm.subwords import SubwordEncoder
from tillcast.llm.words import split_by_offsets, to_string_buffers, from_string_buffers
from tillcast.session import get_shuffle_partitions
from tillcast.sources.outputs import OutputStore

NOT_TRAINED_ON = -1

# Parameter updates are summed as integer multiples of this step, so the result is independent of task completion order.
QUANTIZATION_STEP = 2.0**-28
FAN_IN = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for one training epoch, split into rounds that double in size while the learning rate decays.

    Each round's texts are hash-partitioned into shards of about ``tokens_per_shard`` tokens, and each shard is split
    into chunks of at most that size. Each chunk trains a model replica, and the replicas are averaged. This bounds the
    number of steps between averages and makes the model independent of input partitioning and cluster size. More text
    adds replicas and reduces the variance of the average, but only more ``rounds`` or larger shards add steps.
    """

    rounds: int = 6
    tokens_per_shard: int = 2_000_000
    rate: float = 0.02
    seed: int = 42


def attention_scores(
    docs: DataFrame,
    learn_from: Column,
    tokenizer_json: str,
    architecture: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train a model on every token of the documents matching ``learn_from``, and score all documents.

    Texts are lowercased (ASCII only) and tokenized once; training and scoring read the stored token ids. Returns one
    row per input row: ``doc_id``, ``content_hash``, ``n_subwords`` (including the end-of-sequence token), ``score``
    (the total log10 probability) and ``perplexity`` per subword. A null or empty text has only the end-of-sequence
    token. Duplicate rows are trained on once per occurrence, a null condition is treated as false, and without
    training data the model is uniform over token ids. Empty input produces empty output, and other columns are used
    only by the condition. Texts are never truncated, and scoring one takes tens of times its size in memory.
    """
    spark = docs.sparkSession
    encoder = SubwordEncoder(tokenizer_json)
    eos_id = encoder.vocabulary_size
    broadcast_encoder = BroadcastModel(spark, encoder)
    codec = _TokenIdCodec(np.min_scalar_type(eos_id))

    bucket = (
        pmod(xxhash64(lit(training.seed), *DOC_KEY), lit(2**training.rounds - 1)) + 1
    )
    assigned_round = when(col("is_learned"), length(F.bin(bucket)) - 1).otherwise(
        NOT_TRAINED_ON
    )
    flagged = docs.select(
        "doc_id", content_hash(), "text", learn_from.alias("is_learned")
    )
    encoded = add_arrow_columns(
        flagged,
        lambda texts: [
            codec.pack(*broadcast_encoder.value.encode(pc.ascii_lower(texts), eos_id))
        ],
        "ids binary",
    )
    rows = OutputStore(spark).store(
        "ids",
        encoded.select(*DOC_KEY, "ids", assigned_round.alias("round")),
        partition_by="round",
    )

    counts = _count_ids(
        rows.where(col("round") != NOT_TRAINED_ON), codec, training.rounds, eos_id + 1
    )
    counts_by_id = counts.sum(axis=0)
    model = AttentionModel.untrained(
        counts_by_id, architecture.with_room_for(counts_by_id), training.seed
    )
    for round_index, n_tokens in enumerate(counts.sum(axis=1).tolist()):
        if n_tokens:
            learning_rate = training.rate * (1 - round_index / training.rounds)
            round_rows = rows.where(col("round") == round_index)
            model = _train_round(
                round_rows,
                codec,
                model,
                learning_rate,
                training.tokens_per_shard,
                n_tokens,
            )
    broadcast_model = BroadcastModel(spark, model)

    def score_batch(packed: pa.Array) -> list[np.ndarray]:
        ids, offsets = codec.unpack(packed)
        return [
            np.diff(offsets),
            broadcast_model.value.log10_probabilities(ids, offsets),
        ]

    scored = add_arrow_columns(
        rows, score_batch, "n_subwords long, score double", col("ids")
    )
    perplexity = F.pow(10, -col("score") / col("n_subwords"))
    return scored.select(
        *DOC_KEY, "n_subwords", "score", perplexity.alias("perplexity")
    )


@dataclass(frozen=True)
class _TokenIdCodec:
    """Serializes a text's token ids as one binary value, which Spark transfers much faster than an array."""

    id_type: np.dtype

    def pack(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return from_string_buffers(
            ids.astype(self.id_type), offsets * self.id_type.itemsize, pa.binary()
        )

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_string_buffers(packed)
        return data.view(self.id_type), offsets // self.id_type.itemsize


def _count_ids(
    rows: DataFrame, codec: _TokenIdCodec, rounds: int, vocabulary_size: int
) -> np.ndarray:
    """Count the occurrences of each token id in each round."""

    def count_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        counts = np.zeros(rounds * vocabulary_size, np.int64)
        for batch in batches:
            ids, offsets = codec.unpack(batch["ids"])
            flat_indices = (
                np.repeat(batch["round"].to_numpy() * vocabulary_size, np.diff(offsets))
                + ids
            )
            counts += np.bincount(flat_indices, minlength=len(counts))
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_partition_slices(
        rows.select("round", "ids"), count_partition, "cell long, count long", by="ids"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), rounds * vocabulary_size
    ).reshape(rounds, -1)


def _train_round(
    rows: DataFrame,
    codec: _TokenIdCodec,
    model: AttentionModel,
    learning_rate: float,
    tokens_per_shard: int,
    n_tokens: float,
) -> AttentionModel:
    """Train a model replica on each chunk and return their token-weighted average. Failed tasks are safe to retry."""
    base_model = BroadcastModel(rows.sparkSession, model)
    n_shards = math.ceil(n_tokens / tokens_per_shard)

    def train_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[list[bytes]]]:
        rows_by_batch = (
            zip(
                batch["shard"].to_numpy(), split_by_offsets(*codec.unpack(batch["ids"]))
            )
            for batch in batches
        )
        update = np.zeros(len(base_model.value.parameters), np.int64)
        for _, shard_rows in groupby(chain.from_iterable(rows_by_batch), itemgetter(0)):
            for ids in _iter_token_chunks(
                map(itemgetter(1), shard_rows), tokens_per_shard
            ):
                delta = (
                    base_model.value.trained_on(ids, learning_rate).parameters
                    - base_model.value.parameters
                )
                update += np.rint(
                    delta * (len(ids) / tokens_per_shard / QUANTIZATION_STEP)
                ).astype(np.int64)
        yield [[update.tobytes()]]

    n_partitions = min(n_shards, get_shuffle_partitions(rows.sparkSession))
    sharded = (
        rows.withColumn("shard", pmod(xxhash64(*DOC_KEY), lit(n_shards)).cast("int"))
        .repartitionById(n_partitions, "shard")
        .sortWithinPartitions("shard", "content_hash")
        .select("shard", "ids")
    )
    update = _tree_sum_vectors(
        map_partition_slices(sharded, train_partition, "vector binary", by="ids"),
        n_partitions,
    )
    return replace(
        model,
        parameters=np.float32(
            model.parameters
            + update * (QUANTIZATION_STEP * tokens_per_shard / n_tokens)
        ),
    )


def _tree_sum_vectors(vectors: DataFrame, count: int) -> np.ndarray:
    """Sum ``count`` packed integer vectors by tree reduction, collecting at most ``FAN_IN`` to the driver."""

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        packed_vectors = (vector for batch in batches for vector in batch["vector"])
        return sum(
            (np.frombuffer(vector.as_buffer(), np.int64) for vector in packed_vectors),
            np.zeros(1, np.int64),
        )

    while count > FAN_IN:
        count = math.ceil(count / FAN_IN)
        vectors = map_partition_slices(
            vectors.repartition(count),
            lambda batches: [[[sum_batches(batches).tobytes()]]],
            "vector binary",
            "vector",
        )
    return sum_batches(vectors.toArrow().to_batches())


def _iter_token_chunks(texts: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate the texts' tokens and yield them in chunks of ``size``. The last chunk may be shorter."""
    buffer, remaining = [], size
    for ids in texts:
        while len(ids) >= remaining:
            yield np.concatenate([*buffer, ids[:remaining]])
            buffer, ids, remaining = [], ids[remaining:], size
        buffer.append(ids)
        remaining -= len(ids)
    if remaining < size:
        yield np.concatenate(buffer)

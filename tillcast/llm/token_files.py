"""Pack token ids into fixed-length sequences, stored in Arrow files that a trainer can memory-map.

A token directory contains ``shards/<run>/*.arrow`` and the Parquet table ``manifest``, which lists the latest run's
files in order. Each file is an Arrow IPC stream with a footer that indexes its batches. Each row is one sequence:

* ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them.
* ``attention_mask``: a fixed-size list, false for the padding in the last sequence of a file.
* ``end_mask``: a fixed-size list, true for the last token of each document. The EOS id alone is ambiguous because it
  can also occur as a regular token.
* ``doc_ids``: the ids of the documents that end in the sequence.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from tillcast.errors import DataCheckError
from tillcast.llm.documents import (
    BroadcastModel,
    content_hash,
    map_partition_slices,
    text_or_empty,
)
from tillcast.llm.subwords import SubwordEncoder
from tillcast.llm.words import from_string_buffers
from tillcast.session import ship_with_tasks
from tillcast.sources import files
from tillcast.sources.outputs import OutputStore

MANIFEST_SCHEMA = (
    "shard int, file string, n_documents long, n_tokens long, n_sequences long"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


class EncodedDocuments(NamedTuple):
    """Flattened token ids, an end-of-document mask, and the ids of the documents that end in this chunk."""

    ids: np.ndarray
    ends: np.ndarray
    doc_ids: pa.Array

    def followed_by(self, other: EncodedDocuments) -> EncodedDocuments:
        """Return this chunk concatenated with ``other``."""
        ids = np.concatenate([self.ids, other.ids])
        end_mask = np.concatenate([self.ends, other.ends])
        return EncodedDocuments(
            ids, end_mask, pa.concat_arrays([self.doc_ids, other.doc_ids])
        )

    def split(self, n_tokens: int) -> tuple[EncodedDocuments, EncodedDocuments]:
        """Split into the first ``n_tokens`` tokens and the remainder."""
        n_docs = np.count_nonzero(self.ends[:n_tokens])
        head = EncodedDocuments(
            self.ids[:n_tokens], self.ends[:n_tokens], self.doc_ids[:n_docs]
        )
        return head, EncodedDocuments(
            self.ids[n_tokens:], self.ends[n_tokens:], self.doc_ids[n_docs:]
        )


@dataclass(frozen=True)
class TokenFileLayout:
    """The layout of a token file. Every batch except the last has ``sequences_per_batch`` rows."""

    id_type: pa.DataType
    sequence_length: int
    sequences_per_batch: int

    @property
    def schema(self) -> pa.Schema:
        """The Arrow schema of a token file."""
        ids = pa.list_(self.id_type, self.sequence_length)
        mask = pa.list_(pa.bool_(), self.sequence_length)
        return pa.schema(
            {
                "input_ids": ids,
                "attention_mask": mask,
                "end_mask": mask,
                "doc_ids": pa.list_(pa.int64()),
            }
        )

    def pack(self, chunks: Iterable[EncodedDocuments]) -> Iterator[pa.RecordBatch]:
        """Pack a stream of encoded documents into record batches. A document may span multiple sequences."""
        tokens_per_batch = self.sequence_length * self.sequences_per_batch
        buffer = EncodedDocuments(
            np.empty(0, np.int32), np.empty(0, bool), pa.array([], pa.int64())
        )
        for chunk in chunks:
            buffer = buffer.followed_by(chunk)
            while len(buffer.ids) >= tokens_per_batch:
                full_chunk, buffer = buffer.split(tokens_per_batch)
                yield self._batch(full_chunk)
        if len(buffer.ids):
            yield self._batch(buffer)

    def _batch(self, chunk: EncodedDocuments) -> pa.RecordBatch:
        padding = (0, -len(chunk.ids) % self.sequence_length)
        ids, attention_mask, end_mask = (
            np.pad(values, padding)
            for values in (chunk.ids, np.ones_like(chunk.ends), chunk.ends)
        )
        flat_arrays = (
            pa.array(ids, self.id_type),
            pa.array(attention_mask),
            pa.array(end_mask),
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(values, self.sequence_length)
            for values in flat_arrays
        ]
        doc_offsets = np.append(
            0, end_mask.reshape(-1, self.sequence_length).sum(axis=1).cumsum()
        )
        return pa.record_batch(
            [*columns, pa.ListArray.from_arrays(doc_offsets, chunk.doc_ids)],
            schema=self.schema,
        )


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_json: str,
    eos_id: int,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
) -> DataFrame:
    """Encode all texts, append ``eos_id`` to each, write them in ascending ``doc_id`` order, and return the manifest.

    Documents are range-partitioned and each partition writes one file, so a skewed id is spread across several files.
    Every task attempt writes to a unique file name, and the manifest, which Spark commits, lists only the files of
    successful attempts. Executor loss and retries therefore never expose a partially written file to readers.

    A null or empty text is encoded as just the EOS id. Null ids sort last, ties are broken by content hash, and
    duplicate rows are preserved. Empty input gives an empty manifest. ``directory`` must be an absolute path or a URI
    that both Spark and Arrow can open. Each run writes to its own subdirectory, and earlier runs are retained.

    All other columns are ignored, regardless of name. Texts are never truncated; each needs about 10x its size in
    memory.
    """
    spark = docs.sparkSession
    encoder = SubwordEncoder(tokenizer_json)
    fits_16_bits = max(encoder.vocabulary_size - 1, eos_id) < 2**16
    layout = TokenFileLayout(
        pa.uint16() if fits_16_bits else pa.uint32(),
        sequence_length,
        sequences_per_batch,
    )
    broadcast_encoder = BroadcastModel(spark, encoder)
    root = files.qualify_path(spark, directory)
    run_id = uuid.uuid4().hex

    def encode(batch: pa.RecordBatch) -> EncodedDocuments:
        ids, offsets = broadcast_encoder.value.encode(batch["text"], eos_id)
        end_mask = np.zeros(len(ids), bool)
        end_mask[offsets[1:] - 1] = True
        return EncodedDocuments(ids, end_mask, batch["doc_id"])

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if (first := next(batches, None)) is not None:
            shard = TaskContext.get().partitionId()
            name = f"shards/{run_id}/tokens-{shard:06d}-{uuid.uuid4().hex}.arrow"
            counts = _write_file(
                f"{root}/{name}",
                layout.schema,
                layout.pack(map(encode, chain([first], batches))),
            )
            yield [[value] for value in (shard, name, *counts)]

    sort_keys = [asc_nulls_last("doc_id"), "content_hash"]
    sorted_df = (
        docs.select(
            col("doc_id").cast("long"),
            text_or_empty(),
            content_hash(),
            spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    return OutputStore(spark, root).store(
        "manifest", map_partition_slices(sorted_df, write_shard, MANIFEST_SCHEMA)
    )


def read_token_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read the documents in a token directory, using one task per file.

    Returns ``doc_id``, ``start`` (the global token offset, excluding padding), ``n_tokens`` and ``token_ids``
    (little-endian unsigned 32-bit integers). Fails if a file's token count does not match its manifest entry.
    """
    root = files.qualify_path(spark, directory)
    manifest = OutputStore(spark, root).load("manifest", MANIFEST_SCHEMA)
    # An unpartitioned window is safe here because the manifest has only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")

    def read_shards(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(
            batch.to_pylist() for batch in manifest_batches
        ):
            with SequenceFile(f"{root}/{entry['file']}") as file:
                yield from _reassemble_documents(
                    file, entry["start"], entry["n_tokens"]
                )

    shards_df = manifest.withColumn("start", start_offset).repartition(
        max(1, manifest.count())
    )
    return shards_df.mapInArrow(ship_with_tasks(read_shards), DOCUMENT_SCHEMA)


class SequenceFile:
    """Random-access reader for the sequences in a token file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str) -> None:
        filesystem, fs_path = _resolve_filesystem(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._rows_per_batch = len(self._reader.get_batch(0))

    def __enter__(self) -> SequenceFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * self._rows_per_batch + len(
            self._reader.get_batch(last_index)
        )

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the columns of the sequence at ``index``."""
        batch_index, row_index = divmod(range(len(self))[index], self._rows_per_batch)
        batch = self._reader.get_batch(batch_index)
        return {name: batch[name][row_index].values for name in batch.schema.names}

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over all record batches in order."""
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _write_file(
    path: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> tuple[int, int, int]:
    """Write the batches and return the document, token and sequence counts."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    n_documents = n_tokens = n_sequences = 0
    with filesystem.open_output_stream(fs_path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
            n_documents += batch["end_mask"].flatten().true_count
            n_tokens += batch["attention_mask"].flatten().true_count
            n_sequences += len(batch)
    return n_documents, n_tokens, n_sequences


def _reassemble_documents(
    file: SequenceFile, start: int, expected_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble a file's documents, carrying any incomplete document over to the next batch."""
    carryover, position = np.empty(0, "<u4"), start
    for batch in file.batches():
        attention_mask, end_mask = (
            batch[name].flatten().to_numpy(zero_copy_only=False)
            for name in ("attention_mask", "end_mask")
        )
        ids = np.concatenate(
            [carryover, batch["input_ids"].flatten().to_numpy()[attention_mask]],
            dtype="<u4",
        )
        offsets = np.append(0, len(carryover) + np.flatnonzero(end_mask) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": position + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": from_string_buffers(
                    ids, offsets * ids.itemsize, pa.binary()
                ),
            }
        )
        carryover = ids[offsets[-1] :]
        position = position + offsets[-1]
    if len(carryover) or position - start != expected_tokens:
        raise DataCheckError(
            f"A token file holds {position - start} tokens where its manifest lists {expected_tokens}"
        )

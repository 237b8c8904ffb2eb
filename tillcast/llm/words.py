"""Dictionary-encode the words in a batch of texts, so that expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd base for the Karp-Rabin hashes, which are computed modulo 2**64. It is 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

MEMO_BYTES = 40 << 20
TALLY_ROWS = 1_500_000

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        """Build from a flat array of words and per-text offsets, dropping empty strings."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        empty_code = distinct.index("").as_py()
        if empty_code < 0:
            return cls(distinct, codes, offsets.astype(np.int64))
        offsets = offsets - np.searchsorted(
            np.flatnonzero(codes == empty_code), offsets
        )
        codes = codes[codes != empty_code]
        return cls(
            pa.concat_arrays([distinct[:empty_code], distinct[empty_code + 1 :]]),
            codes - (codes > empty_code),
            offsets,
        )

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace, which is equivalent to matching ``WORD_PATTERN``."""
        word_lists = pc.ascii_split_whitespace(texts)
        return cls.of(word_lists.values, word_lists.offsets.to_numpy())

    @classmethod
    def terms(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into lowercase runs of Unicode letters and digits, dropping all punctuation."""
        data, offsets = to_string_buffers(texts)
        ascii_split = cls.split(
            from_string_buffers(
                data.tobytes().translate(_SEPARATORS_TO_SPACES), offsets
            )
        )
        lowercased = pc.utf8_lower(ascii_split.distinct)
        has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
        cleaned = pc.replace_substring_regex(
            lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", " "
        )
        unicode_split = cls.split(
            pc.replace_with_mask(lowercased, has_non_alnum, cleaned)
        )
        return cls(
            unicode_split.distinct,
            *ascii_split.expand(
                pa.ListArray.from_arrays(unicode_split.offsets, unicode_split.codes)
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.distinct)[self.codes]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the words of each text."""
        return segment_sums(word_values[self.codes], self.offsets)

    def expand(self, word_values: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its list in ``word_values`` and return the flattened elements and per-text offsets."""
        lists = word_values.take(self.codes)
        return lists.values.to_numpy(), lists.offsets.to_numpy()[self.offsets].astype(
            np.int64
        )


class BoundedCache:
    """Cache for a vectorized string function. Above ``limit`` bytes, only the latest call's entries are retained."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = MEMO_BYTES
    ) -> None:
        self._compute, self._limit = compute, limit
        self._keys = pa.array([], pa.string())
        self._values = compute(self._keys)

    def __call__(self, query_keys: pa.Array) -> pa.Array:
        """Return the value for each key, computing only cache misses. The keys must be distinct."""
        query_keys = query_keys.cast(pa.string())
        indices = find_indices(self._keys, query_keys)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._keys) + np.arange(len(misses))
        new_keys = query_keys.take(misses)
        keys = pa.concat_arrays([self._keys, new_keys])
        values = pa.concat_arrays([self._values, self._compute(new_keys)])
        result = values.take(indices)
        self._keys, self._values = (
            (keys, values)
            if keys.nbytes + values.nbytes <= self._limit
            else (query_keys, result)
        )
        return result


def find_indices(keys: pa.Array, query_keys: pa.Array) -> np.ndarray:
    """Return the index in ``keys`` of each distinct query key, or -1. Only the smaller query side is hash-indexed."""
    query_indices = pc.index_in(keys, value_set=query_keys).fill_null(-1).to_numpy()
    matched = np.flatnonzero(query_indices >= 0)
    indices = np.full(len(query_keys), -1)
    indices[query_indices[matched]] = matched
    return indices


def aggregate_counts(partial_counts: Iterable[pa.Table]) -> Iterator[list[pa.Array]]:
    """Pre-aggregate tables in bounded memory, summing the last column, ``count``, grouped by all other columns."""

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(tables)
        sums = table.group_by(table.column_names[:-1], use_threads=False).aggregate(
            [("count", "sum")]
        )
        return sums.rename_columns(table.column_names)

    buffer: list[pa.Table] = []
    for counts in partial_counts:
        buffer.append(counts)
        if sum(map(len, buffer)) > TALLY_ROWS:
            buffer = [sum_by_key(buffer)]
            # Flush only if the buffer is still over half full, to avoid emitting recurring keys repeatedly.
            if 2 * len(buffer[0]) > TALLY_ROWS:
                yield from (batch.columns for batch in buffer.pop().to_batches())
    if buffer:
        yield from (batch.columns for batch in sum_by_key(buffer).to_batches())


def to_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and each value's offset into it."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, values.offset * 4)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_string_buffers(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from a data buffer and offsets. This is the inverse of :func:`to_string_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each sliding window of ``width`` values, or an empty array if there are too few."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        window_hashes += hashes[shift : shift + n_windows]
        window_hashes *= HASH_BASE
    return window_hashes


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into the segments between consecutive offsets."""
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive offsets, using a 64-bit accumulator."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums

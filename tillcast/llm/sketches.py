"""Bottom-k sketches of word shingles, and pairwise comparison within a bounded block of documents."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.words import (
    TokenizedTexts,
    split_by_offsets,
    to_string_buffers,
    rolling_hashes,
)

PADDING = np.iinfo(np.int64).max
DIGEST_BYTES = 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words, or all the words of a shorter text. A sketch
    holds a text's ``sketch_size`` smallest shingle hashes under a single hash function. The sketch filter's false
    negative rate is below ``miss_rate`` for pairs at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not self.least_overlap
        ):
            raise ValueError(
                "Shingles need a word, the percentage must be 1 to 100, and the sketch large enough"
            )

    @cached_property
    def least_overlap(self) -> int:
        """Minimum number of hashes two matching texts share in a full sketch of their union, up to ``miss_rate``."""
        n, p = self.sketch_size, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > self.miss_rate)

    def describe(
        self, texts: pa.Array
    ) -> tuple[list[bytes], np.ndarray, list[np.ndarray]]:
        """Return each text's digest (identical for exact duplicates), distinct shingle count and sketch."""
        lowercased = pc.ascii_lower(texts)
        digests = [
            hashlib.sha256(text).digest()[:DIGEST_BYTES]
            for text in split_by_offsets(*to_string_buffers(lowercased))
        ]
        return digests, *self._sketch(TokenizedTexts.split(lowercased))

    def connect(
        self, texts: pa.Array, labels: np.ndarray, in_first_block: np.ndarray
    ) -> np.ndarray:
        """Merge the components of matching texts, keeping the smallest label, and return the updated labels.

        If the texts come from two blocks, only cross-block pairs are compared. Pairs that already share a label are
        skipped, so a block of near-duplicates needs just one comparison per text.
        """
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        sizes, sketches = self._sketch(words)
        sketch_matrix = np.full((len(sizes), self.sketch_size), PADDING)
        for row, sketch in zip(sketch_matrix, sketches):
            row[: len(sketch)] = sketch
        shingle_sets = self._shingle_sets(words)

        labels = labels.copy()
        is_pending = in_first_block.all() | ~in_first_block
        for i in np.flatnonzero(in_first_block).tolist():
            is_pending[i] = False
            is_similar_size = 100 * np.minimum(
                sizes, sizes[i]
            ) >= self.percent * np.maximum(sizes, sizes[i])
            candidates = np.flatnonzero(
                is_pending & is_similar_size & (labels != labels[i])
            )
            if not len(candidates):
                continue
            for j in candidates[
                self._may_be_linked(sketches[i], sketch_matrix[candidates])
            ].tolist():
                min_label, max_label = sorted((labels[i], labels[j]))
                if min_label != max_label and self._are_linked(
                    shingle_sets[i], shingle_sets[j]
                ):
                    labels[labels == max_label] = min_label
        return labels

    def beyond_first(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle hashes that do not occur in the first text."""
        hash_sets = list(self._hash_sets(TokenizedTexts.split(pc.ascii_lower(texts))))
        reference = np.append(hash_sets[0], PADDING)
        return [
            hashes[reference[np.searchsorted(reference, hashes)] != hashes]
            for hashes in hash_sets
        ]

    def _hash_sets(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        for hashes in split_by_offsets(words.hashes(), words.offsets):
            yield _sorted_unique(
                rolling_hashes(hashes, min(self.shingle_words, len(hashes)) or 1).view(
                    np.int64
                )
            )

    def _sketch(self, words: TokenizedTexts) -> tuple[np.ndarray, list[np.ndarray]]:
        sizes, sketches = [], []
        for hashes in self._hash_sets(words):
            sizes.append(len(hashes))
            sketches.append(hashes[: self.sketch_size])
        return np.array(sizes, np.int64), sketches

    def _shingle_sets(self, words: TokenizedTexts) -> list[np.ndarray]:
        """Encode each text's shingles as integers whose digits are word codes. Unlike hashes, these never collide."""
        base = len(words.distinct) + 1
        pad_width = self.shingle_words - 1
        # Pad every text with a sentinel digit, which also completes the single shingle of a short text.
        digits = np.insert(
            words.codes.astype(np.int64),
            np.repeat(words.offsets[1:], pad_width),
            base - 1,
        )
        shingle_ids = digits
        for shift in range(1, pad_width + 1):
            if shingle_ids.max(initial=0) >= PADDING // base:
                shingle_ids = np.unique(shingle_ids, return_inverse=True)[1]
            shingle_ids = shingle_ids[:-1] * base + digits[shift:]
        starts = words.offsets[:-1] + pad_width * np.arange(len(words.counts))
        ends = starts + np.maximum(words.counts - pad_width, words.counts > 0)
        return [
            _sorted_unique(shingle_ids[start:end]) for start, end in zip(starts, ends)
        ]

    def _may_be_linked(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Prefilter candidates against one sketch by counting the shared hashes in the sketch of each pair's union."""
        insert_positions = np.searchsorted(sketch, candidates)
        is_shared = sketch[np.minimum(insert_positions, len(sketch) - 1)] == candidates
        union_rank = (
            np.arange(self.sketch_size)
            + insert_positions
            - (is_shared.cumsum(axis=1) - is_shared)
        )
        overlap = (is_shared & (union_rank < self.sketch_size)).sum(axis=1)
        union_size = (
            len(sketch) + (candidates != PADDING).sum(axis=1) - is_shared.sum(axis=1)
        )
        return np.where(
            union_size <= self.sketch_size,
            100 * overlap >= self.percent * union_size,
            overlap >= self.least_overlap,
        )

    def _are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique``, which uses hashing."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])

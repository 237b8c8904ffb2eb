"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import groupby
from typing import NamedTuple

import numpy as np

from tillcast.llm.words import HASH_BASE, rolling_hashes

# The rolling hash is computed modulo a Mersenne prime.
BASE, MODULUS = 1_000_003, 2**61 - 1
INITIAL_SEARCH_LENGTH = 16

Tokens = list[int | None]


class Tile(NamedTuple):
    """A contiguous token span shared by a test item and a document. Positions are zero-based."""

    item_start: int
    doc_start: int
    length: int


class Excerpt:
    """A subset of a document's ``tokens`` (64-bit hashes) and their ``positions``, indexed by seed n-gram.

    A seed is the hash of ``min_match`` consecutive tokens. Every token in a tile is covered by a seed that also occurs
    in the item, so tiling can skip all other tokens.
    """

    def __init__(
        self, positions: np.ndarray, tokens: np.ndarray, min_match: int
    ) -> None:
        self._places = positions
        self._tokens = tokens
        self._min_match = min_match
        seeds = rolling_hashes(tokens.view(np.uint64), min_match)
        contiguous_starts = np.flatnonzero(
            positions[min_match - 1 :] - positions[: len(seeds)] == min_match - 1
        )
        self._starts = contiguous_starts[np.argsort(seeds[contiguous_starts])]
        self._seeds = seeds[self._starts]

    def tiles(self, item: np.ndarray) -> list[Tile]:
        """Run :func:`greedy_tiles` on the item and the document, replacing gaps between spans with a marked token."""
        indices = self._without_spare_copies(
            self._under_seeds_of(item), len(item) // self._min_match
        )
        gaps = np.flatnonzero(np.diff(self._places[indices]) > 1) + 1
        doc = np.insert(self._tokens[indices].astype(object), gaps, None)
        positions = np.insert(self._places[indices], gaps, -1)
        tiles = greedy_tiles(item.tolist(), doc.tolist(), self._min_match)
        return [
            tile._replace(doc_start=int(positions[tile.doc_start])) for tile in tiles
        ]

    def _under_seeds_of(self, item: np.ndarray) -> np.ndarray:
        item_seeds = np.unique(rolling_hashes(item.view(np.uint64), self._min_match))
        lower, upper = (
            np.searchsorted(self._seeds, item_seeds, side) for side in ("left", "right")
        )
        starts = np.sort(
            self._starts[
                np.repeat(lower, upper - lower) + _concat_ranges(upper - lower)
            ]
        )
        lengths = np.minimum(np.diff(starts, append=len(self._tokens)), self._min_match)
        return np.repeat(starts, lengths) + _concat_ranges(lengths)

    def _without_spare_copies(self, indices: np.ndarray, max_tiles: int) -> np.ndarray:
        """Keep the first ``max_tiles`` copies of each span. Tiles use the first unmarked copy, so no more are needed."""
        starts = np.flatnonzero(np.diff(self._places[indices], prepend=-2) > 1)
        if len(starts) <= max_tiles:
            return indices
        lengths = np.diff(starts, append=len(indices))
        weights = np.cumprod(np.full(lengths.max(), HASH_BASE))[_concat_ranges(lengths)]
        span_hashes = np.add.reduceat(
            self._tokens[indices].view(np.uint64) * weights, starts
        ) + lengths.astype(np.uint64)
        order = np.argsort(span_hashes, kind="stable")
        is_redundant = np.zeros(len(starts), bool)
        is_redundant[order[max_tiles:]] = (
            span_hashes[order[max_tiles:]] == span_hashes[order[:-max_tiles]]
        )
        return indices[~np.repeat(is_redundant, lengths)]


def greedy_tiles(
    item: Sequence[int], doc: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common span of unmarked tokens until none has at least ``min_match`` tokens.

    Tiles never overlap and may appear in any order. Ties are broken by earliest position in the item, then in the
    document. ``None`` represents a marked token and never matches.
    """
    item, doc, tiles = list(item), list(doc), []
    search_length = max(min_match, INITIAL_SEARCH_LENGTH)
    while True:
        heap = [
            (-length, item_pos, doc_pos)
            for item_pos, doc_pos, length in _find_maximal_matches(
                item, doc, search_length
            )
        ]
        heapify(heap)
        while heap:
            negated_length, item_pos, doc_pos = heappop(heap)
            match = Tile(item_pos, doc_pos, -negated_length)
            for segment in _split_unmarked_tiles(item, doc, match):
                if segment == match:
                    tiles.append(match)
                    item[item_pos : item_pos + match.length] = doc[
                        doc_pos : doc_pos + match.length
                    ] = [None] * match.length
                elif segment.length >= search_length:
                    heappush(
                        heap, (-segment.length, segment.item_start, segment.doc_start)
                    )
        if search_length == min_match:
            return tiles
        search_length = max(min_match, search_length // 2)


def _concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def _find_maximal_matches(
    item: Tokens, doc: Tokens, search_length: int
) -> Iterator[Tile]:
    """Yield the maximal unmarked matches of at least ``search_length`` tokens, verified token by token."""
    starts_by_hash = defaultdict(list)
    for item_pos, window_hash in _rolling_hashes(item, search_length):
        starts_by_hash[window_hash].append(item_pos)
    if not starts_by_hash:
        return
    for doc_pos, window_hash in _rolling_hashes(doc, search_length):
        for item_pos in starts_by_hash.get(window_hash, ()):
            if (
                item_pos
                and doc_pos
                and item[item_pos - 1] is not None
                and item[item_pos - 1] == doc[doc_pos - 1]
            ):
                continue
            length = 0
            max_length = min(len(item) - item_pos, len(doc) - doc_pos)
            while (
                length < max_length
                and item[item_pos + length] is not None
                and item[item_pos + length] == doc[doc_pos + length]
            ):
                length += 1
            if length >= search_length:
                yield Tile(item_pos, doc_pos, length)


def _rolling_hashes(tokens: Tokens, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and hash of every window of unmarked tokens."""
    outgoing_weight = pow(BASE, width, MODULUS)
    window_hash = run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_token = tokens[position - width] if run_length > width else 0
        window_hash = (
            window_hash * BASE + token - outgoing_token * outgoing_weight
        ) % MODULUS
        if run_length >= width:
            yield position - width + 1, window_hash


def _split_unmarked_tiles(item: Tokens, doc: Tokens, match: Tile) -> list[Tile]:
    def is_unmarked(offset: int) -> bool:
        return (
            item[match.item_start + offset] is not None
            and doc[match.doc_start + offset] is not None
        )

    runs = (
        list(offsets)
        for unmarked, offsets in groupby(range(match.length), is_unmarked)
        if unmarked
    )
    return [
        Tile(match.item_start + offsets[0], match.doc_start + offsets[0], len(offsets))
        for offsets in runs
    ]

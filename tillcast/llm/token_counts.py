"""Count byte-level BPE tokens per text without generating token ids."""

from __future__ import annotations

import json
import re
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.pre_tokenizers import ByteLevel

from tillcast.llm.documents import BroadcastModel, add_arrow_columns, text_or_empty
from tillcast.llm.subwords import pretokenize
from tillcast.llm.words import BoundedCache

# The symbol for a space in the byte-level alphabet. ASCII letters map to themselves.
SPACE_SYMBOL = "Ġ"

_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_SPECIAL_TOKEN = re.compile(r"<[^\s.,;:!?]*")


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns without a shuffle. Both are 0 for null or empty text.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``. A special token that appears literally
    in a text counts as one token.

    Existing columns with those names are overwritten and all others pass through. Duplicate rows get the same counts,
    and empty input gives empty output. Texts are never truncated; each needs about 10x its size in memory.
    """
    counter = BroadcastModel(docs.sparkSession, BpeTokenCounter(tokenizer_json))
    with_bytes_df = docs.withColumn(
        "n_bytes", octet_length(text_or_empty()).cast("long")
    )
    return add_arrow_columns(
        with_bytes_df, lambda texts: [counter.value.count(texts)], "n_tokens long"
    )


def bpe_token_count(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Return a word's BPE token count: the number of initial symbols minus the number of merges.

    A heap yields the lowest-ranked adjacent pair (leftmost on ties), and a doubly linked list tracks its neighbours.
    Stale heap entries are skipped when popped, so a word of n bytes takes O(n log n) time.
    """
    get_rank, n_symbols = ranks.get, len(word)
    heap = [
        (rank, left)
        for left, pair in enumerate(pairwise(word))
        if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    # The trailing empty string is a sentinel for both ends of the list, since index -1 wraps around to it.
    symbols = [*word, ""]
    next_index = list(range(1, n_symbols + 2))
    prev_index = list(range(-1, n_symbols))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        n_merges += 1
        previous = prev_index[left]
        following = next_index[right]
        next_index[left], prev_index[following] = following, left
        if (rank := get_rank((symbols[previous], merged))) is not None:
            heappush(heap, (rank, previous))
        if (rank := get_rank((merged, symbols[following]))) is not None:
            heappush(heap, (rank, left))
    return n_symbols - n_merges


class BpeTokenCounter:
    """Token counter that uses a tokenizer's merge ranks and keeps a bounded cache of per-piece counts."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "Only byte-level BPE tokenizers without a normalizer or word affixes can be counted"
            )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces = pretokenize(texts)
        return pieces.totals(self._memo(pieces.distinct).to_numpy())

    @cached_property
    def _memo(self) -> BoundedCache:
        return BoundedCache(
            lambda pieces: pa.array(
                map(self._count_piece, pieces.to_numpy(zero_copy_only=False)),
                pa.int32(),
            )
        )

    @cached_property
    def _splitter(self) -> ByteLevel:
        return ByteLevel(add_prefix_space=False)

    def _count_piece(self, piece: str) -> int:
        if _PLAIN_WORD.fullmatch(piece):
            return bpe_token_count(piece.replace(" ", SPACE_SYMBOL), self._ranks)
        segments = self._special.split(piece)
        words = (
            word
            for segment in segments
            for word, _ in self._splitter.pre_tokenize_str(segment)
        )
        return (
            len(segments)
            - 1
            + sum(bpe_token_count(word, self._ranks) for word in words)
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and all(
            _SPECIAL_TOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )

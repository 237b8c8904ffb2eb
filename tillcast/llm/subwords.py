"""Encoding texts with a published tokenizer, piece by piece, so that each distinct piece is encoded only once."""

from __future__ import annotations

import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcast.errors import MissingInputError
from tillcast.llm.words import (
    BoundedCache,
    TokenizedTexts,
    to_string_buffers,
    from_string_buffers,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TEXTS_PER_CALL = WORDS_PER_TEXT = 64

# A text with every kind of place at which `cut_pieces` cuts.
PROBE_TEXT = "One two, three.  Four\n\nfive\tsix; it's 12 34! é? b: ...\r\n- x\n"

_SPACE = 1
_BREAK = 2
_SOLID = 4
_LETTER = 8
_STOP = 16


def _build_byte_flags() -> bytes:
    """Each byte's flags. A solid byte surely starts neither Unicode white space nor a special token."""
    kinds = np.zeros(256, np.uint8)
    kinds[0x21:] = _SOLID
    kinds[[ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = 0
    kinds[list(b" \n")] |= _SPACE
    kinds[list(b"\n")] |= _BREAK
    kinds[list(string.ascii_letters.encode())] |= _LETTER
    kinds[list(b".,;:!?")] |= _STOP
    return kinds.tobytes()


_BYTE_FLAGS = _build_byte_flags()


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON of a tokenizer file on this machine. The folder defaults to the variable ``TOKENIZER_DIR``.

    The JSON is broadcast, so executors need no copy of the file.
    """
    path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
    if not path.is_file():
        raise MissingInputError(
            f"Cannot find the tokenizer {path}; pass its folder or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return path.read_text(encoding="utf-8")


def pretokenize(texts: pa.Array) -> TokenizedTexts:
    """Cut texts at places that no token of a byte-level or word-level tokenizer spans or looks across.

    These are before the last white space ahead of a word, after it if it is a line feed, and between an ASCII letter
    and a punctuation mark. No byte is dropped.
    """
    data, offsets = to_string_buffers(texts)
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_FLAGS), np.uint8)

    def pairs(first: int, second: int) -> np.ndarray:
        return (kinds[:-1] & first != 0) & (kinds[1:] & second != 0)

    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = pairs(_SPACE, _SOLID)
    starts[offsets[offsets > 0] - 1] = False
    starts[1:-1] |= pairs(_BREAK, _SOLID) | pairs(_LETTER, _STOP)
    starts[offsets] = True
    bounds = np.flatnonzero(starts)
    return TokenizedTexts.of(
        from_string_buffers(data, bounds), np.searchsorted(bounds, offsets)
    )


class SubwordEncoder:
    """Gives the ids that the ``tokenizers`` library gives for whole texts, without added special tokens.

    A tokenizer that encodes ``PROBE`` differently in pieces than at once is given whole texts, which is slower.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer_json = tokenizer_json

    def __reduce__(self) -> tuple:
        return type(self), (self.tokenizer_json,)

    @cached_property
    def vocabulary_size(self) -> int:
        """One more than the largest id."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text followed by ``end_id``, and the texts' offsets into them."""
        if self._can_cut:
            ids, offsets = self._encode_pieces(pretokenize(texts))
        else:
            ids, offsets = self._encode_pieces(
                TokenizedTexts.of(texts, np.arange(len(texts) + 1))
            )
        return np.insert(
            ids.astype(np.int32), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, and the library would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """For each id, whether its token bears the suffix with which some tokenizers mark the end of a word."""
        marked = np.zeros(self.vocabulary_size, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            marked[
                [
                    number
                    for token, number in self._tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True
        return marked

    @cached_property
    def _memo(self) -> BoundedCache:
        return BoundedCache(self._encode_new)

    @cached_property
    def _can_cut(self) -> bool:
        added = (
            f"\n\n{token.content} a"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = PROBE_TEXT + "".join(added)
        in_pieces, _ = self._encode_pieces(pretokenize(pa.array([probe])))
        return (
            in_pieces.tolist()
            == self._tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def _encode_pieces(self, pieces: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        return pieces.expand(self._memo(pieces.distinct))

    def _encode_new(self, pieces: pa.Array) -> pa.ListArray:
        """Plain words are encoded many to a text, which is twice as fast, if their last tokens tell them apart."""
        is_plain = pc.utf8_is_alpha(pc.ascii_ltrim_whitespace(pieces)).to_numpy(
            zero_copy_only=False
        )
        texts = pieces.to_numpy(zero_copy_only=False)
        if self._ends_word.any():
            words = texts[is_plain].tolist()
            joined = [
                " ".join(words[at : at + WORDS_PER_TEXT])
                for at in range(0, len(words), WORDS_PER_TEXT)
            ]
            ids = self._encode_each(joined).values.to_numpy()
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(words):
                both = [
                    self._encode_each(texts[~is_plain].tolist()),
                    pa.ListArray.from_arrays(np.append(0, ends), ids),
                ]
                return pa.concat_arrays(both).take(
                    np.argsort(np.argsort(is_plain, kind="stable"))
                )
        return self._encode_each(texts.tolist())

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        ids, offsets = [], [0]
        for start in range(0, len(texts), TEXTS_PER_CALL):
            part = texts[start : start + TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                part, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets), np.array(ids, np.min_scalar_type(self.vocabulary_size))
        )

"""Encode text to token ids with a ``tokenizers`` file, caching the ids of each distinct word."""

from __future__ import annotations

import os
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from chartferry.llm.batches import get_bytes_and_offsets
from chartferry.sources.folders import Folder

DEFAULT_FILE = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

# A full cache of short words and their ids uses about 200 MB per worker.
_MEMO_WORDS = 1_200_000
_MEMO_WORD_BYTES = 48
_WORDS_PER_CALL = 128

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# The lowest UTF-8 lead byte of a combining character.
_MIN_COMBINING_LEAD_BYTE = 0xCC
# If this text gets the same ids whole and word by word, the tokenizer is insensitive to the
# splitting and normalization in _split_words.
_PROBE_TEXT = " The Cat,the cat.\tIt's  CAT...\nTh\N{COMBINING ACUTE ACCENT}e 12 1,5 of the\r\n(end). "


@dataclass(frozen=True)
class WordEncoder:
    """Encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer ignores case and whitespace, it is called only for uncached words. Otherwise
    it is called on the full texts.

    Attributes:
        definition: The content of the tokenizer's JSON file.
    """

    definition: str

    @classmethod
    def load(cls, path: Folder | None = None) -> WordEncoder:
        """Load a tokenizer file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        path = (
            Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
            if path is None
            else Path(path)
        )
        return cls(path.read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return type(self), (self.definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and zero-based offsets of all texts. Nulls yield no ids."""
        texts = texts.fill_null("")
        if self.works_by_word:
            return self._encode_by_word(texts)
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        parts = [
            np.zeros(0, ID_TYPE),
            *(np.array(encoding.ids, ID_TYPE) for encoding in encodings),
        ]
        return np.concatenate(parts), np.cumsum([len(part) for part in parts])

    @cached_property
    def works_by_word(self) -> bool:
        """Whether encoding word by word gives the same ids as encoding the full text."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)]
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        return self._encode_by_word(pa.array([probe]))[0].tolist() == expected_ids

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = _split_words(texts)
        dict_array = words.dictionary_encode()
        packed_ids = pa.array(
            self._look_up(dict_array.dictionary.to_numpy(False)), pa.large_binary()
        )
        data, offsets = get_bytes_and_offsets(packed_ids.take(dict_array.indices))
        return data.view(ID_TYPE), offsets[first_word_indices] // ID_TYPE.itemsize

    def _look_up(self, words: Sequence[bytes]) -> list[bytes]:
        """Return the packed ids of each word, encoding cache misses in batches."""
        cache = self._memo
        if len(cache) > _MEMO_WORDS:
            cache.clear()
        packed_ids = list(map(cache.get, words))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                batch_indices, self._ask([words[i].decode() for i in batch_indices])
            ):
                packed_ids[i] = ids
                if len(words[i]) <= _MEMO_WORD_BYTES:
                    cache[words[i]] = ids
        return packed_ids

    def _ask(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        packed_ids = np.array(encoding.ids, ID_TYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, range(len(words) + 1)) * ID_TYPE.itemsize
        )
        return [
            packed_ids[start:end]
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
        ]

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _memo(self) -> dict[bytes, bytes]:
        return {}


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with each text's first word index.

    A word starts at whitespace, or at a comma or period after a letter. To reduce the number of
    distinct words, whitespace is normalized to spaces and the following letter is lowercased.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    padded = np.append(data, np.zeros(2, np.uint8))
    is_boundary = (padded == ord(" ")) | ((padded >= ord("\t")) & (padded <= ord("\r")))
    space_indices = np.flatnonzero(is_boundary)
    padded[space_indices] = ord(" ")
    first_char_indices = (
        space_indices[padded[space_indices + 2] < _MIN_COMBINING_LEAD_BYTE] + 1
    )
    padded[first_char_indices] = _LOWERCASE_TABLE[padded[first_char_indices]]

    punct_indices = np.flatnonzero((padded == ord(".")) | (padded == ord(",")))
    is_boundary[punct_indices[_IS_LETTER[padded[punct_indices - 1]]]] = True
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(padded)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, word_offsets.searchsorted(text_offsets)

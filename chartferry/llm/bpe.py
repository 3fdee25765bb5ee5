"""Linear-time byte-level BPE encoding and decoding.

The BPE encoding of a text is the unique token sequence in which every adjacent pair is also the
encoding of its own bytes, so there is no need to run merges over the text. An Aho-Corasick
automaton finds the longest token at each position, and the encoder backtracks to a shorter token
or an earlier position whenever a pair is invalid. It never backtracks from the same position twice.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chartferry.llm.batches import get_bytes_and_offsets, map_rows
from chartferry.llm.pieces import SPLIT_PATTERN, split_texts

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20
"""Maximum size of the broadcast vocabulary."""

_MEMO_ENTRIES = 500_000
_MEMO_KEY_LENGTH = 64
_MEMO_MISSES = 8 * _MEMO_ENTRIES
_TAIL_LENGTH = 10
_PIECE_START = -1


class Tokenizer:
    """A byte-level BPE tokenizer. Lookup tables are built lazily in each process.

    Args:
        tokens: Token bytes indexed by id, which is also the merge rank. Unused ids are empty.
        pattern: Pre-tokenization regex. Each matched piece is encoded independently.
    """

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> None:
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if sum(map(len, tokens)) + len(tokens) > MAX_VOCABULARY_BYTES:
            raise ValueError("the vocabulary is too large to broadcast")
        self.tokens, self.pattern = list(tokens), pattern

    @classmethod
    def load(
        cls, path: str | os.PathLike | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file with one base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        path = (
            Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
            if path is None
            else Path(path)
        )
        lines = filter(None, map(bytes.split, path.read_bytes().splitlines()))
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pattern
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.tokens, self.pattern)

    def encode(self, text: str | None) -> np.ndarray:
        """Encode text as token ids; null yields no ids. Special tokens are not recognized."""
        return self.encode_all(pa.array([text], pa.large_string())).flatten().to_numpy()

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts, looking up each distinct piece only once."""
        pieces = split_texts(texts, self.pattern)
        dict_encoded = pieces.flatten().dictionary_encode()
        unique_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            list(map(self._piece_ids.__getitem__, unique_pieces)), pa.large_binary()
        )
        id_bytes, piece_offsets = get_bytes_and_offsets(
            packed.take(dict_encoded.indices)
        )
        ids = id_bytes.view(np.intc)
        text_offsets = piece_offsets[pieces.offsets.to_numpy()] // ids.itemsize
        return pa.ListArray.from_arrays(pa.array(text_offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or null if the list is null or has a null or unknown id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        token_bytes = self._token_bytes.take(pc.if_else(in_range, ids, None))
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        token_lists = pa.ListArray.from_arrays(
            offsets, token_bytes, mask=id_lists.is_null()
        )
        return pc.binary_join(token_lists, b"")

    def character_spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's zero-based start and end offsets, in code points.

        A span covers every character that shares a byte with the token. End offsets are exclusive.
        """
        char_start_counts, starts_mid_char = self._character_tables
        lengths = char_start_counts.take(ids)
        ends = lengths.cumsum()
        return ends - lengths - starts_mid_char.take(ids), ends

    @cached_property
    def _piece_ids(self) -> _BoundedCache:
        return _BoundedCache(_BacktrackingEncoder(self.tokens).encode)

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        return pa.array([token or None for token in self.tokens], pa.binary())

    @cached_property
    def _character_tables(self) -> tuple[np.ndarray, np.ndarray]:
        continuation_bytes = bytes(range(0x80, 0xC0))
        char_start_counts = [
            len(token.translate(None, continuation_bytes)) for token in self.tokens
        ]
        starts_mid_char = [
            bool(token) and token[0] in continuation_bytes for token in self.tokens
        ]
        return np.array(char_start_counts, np.int64), np.array(
            starts_mid_char, np.int64
        )


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text: str = "text",
    decode: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Encode each row's full text in linear time, without a shuffle.

    Null or empty text yields no ids. Equally ranked merges are applied leftmost first.
    Duplicate rows are preserved.

    Args:
        decode: Also decode the ids as :func:`decode_ids` does, avoiding a second Python round trip.

    Returns:
        The columns in ``keep`` (all by default), ``token_ids``, and ``decoded`` if requested.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode_all(texts)
        return [ids, tokenizer_bc.value.decode(ids)] if decode else [ids]

    output_ddl = (
        "token_ids array<int>, decoded binary" if decode else "token_ids array<int>"
    )
    return map_rows(docs, [text], encode_batch, output_ddl, keep)


def decode_ids(
    df: DataFrame,
    tokenizer: Tokenizer,
    *,
    ids: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode each row's token ids to bytes, which are valid UTF-8 if the ids encode a full text.

    An empty list yields empty bytes. A null list, or one with a null or unknown id, yields null.

    Returns:
        The columns in ``keep`` (all by default) and ``decoded``.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    return map_rows(
        df,
        [ids],
        lambda id_lists: [tokenizer_bc.value.decode(id_lists)],
        "decoded binary",
        keep,
    )


class _BoundedCache(dict):
    """A size-limited memoization cache.

    Long keys are not cached, and no entries are added once the cache is full. It is cleared only
    after many further misses, which indicate that the input distribution has changed.
    """

    def __init__(self, compute: Callable) -> None:
        self._compute, self._misses = compute, 0

    def __missing__(self, key: bytes | str | int) -> object:
        value = self._compute(key)
        self._misses += 1
        if self._misses <= _MEMO_ENTRIES:
            if isinstance(key, int) or len(key) <= _MEMO_KEY_LENGTH:
                self[key] = value
        elif self._misses > _MEMO_MISSES:
            self._misses = 0
            self.clear()
        return value


class _BacktrackingEncoder:
    """Encoder for single pieces. The automaton requires strings, so bytes are decoded as Latin-1."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        token_strs = [token.decode("latin-1") for token in tokens]
        self._ranks = {
            token_str: rank for rank, token_str in enumerate(token_strs) if token_str
        }
        self._sizes = [len(token_str) for token_str in token_strs]
        self._max_size = max(self._sizes)
        self._automaton = ahocorasick.Automaton()
        for token_str, rank in self._ranks.items():
            self._automaton.add_word(token_str, rank)
        self._automaton.make_automaton()
        self._shorter = [
            self._longest_match(token_str[:-1], 0) for token_str in token_strs
        ]
        self._compatible = _BoundedCache(
            partial(_is_valid_token_pair, token_strs, self._ranks)
        )
        self._tails = _BoundedCache(self._backtrack)

    def encode(self, piece: bytes) -> bytes:
        """Return the piece's token ids, packed as C integers."""
        text = piece.decode("latin-1")
        exact_match = self._ranks.get(text)
        return array(
            "i", self._backtrack(text) if exact_match is None else [exact_match]
        ).tobytes()

    def _backtrack(self, text: str) -> tuple[int, ...]:
        """Return the ids BPE merging would produce. Short suffixes recur, so they are cached."""
        sizes = self._sizes
        prefix_ids = self._shorter
        compatible = self._compatible
        ids = [_PIECE_START]
        dead_ends = set()
        vocab_size = len(sizes)
        position, token = 0, self._longest_match(text, 0)
        while True:
            while token is None:
                dead_ends.add(position)
                position -= sizes[ids[-1]]
                token = prefix_ids[ids.pop()]
            end = position + sizes[token]
            if end not in dead_ends and compatible[ids[-1] * vocab_size + token]:
                if len(text) - end > _TAIL_LENGTH:
                    ids.append(token)
                    position = end
                    token = self._longest_match(text, end)
                    continue
                tail = self._tails[text[end:]] if end < len(text) else ()
                if not tail or compatible[token * vocab_size + tail[0]]:
                    return *ids[1:], token, *tail
            token = prefix_ids[token]

    def _longest_match(self, text: str, start: int) -> int | None:
        size = self._automaton.longest_prefix(text[start : start + self._max_size])
        while (token := self._ranks.get(text[start : start + size])) is None and size:
            size -= 1
        return token


def _is_valid_token_pair(
    spellings: list[str], ranks: dict[str, int], pair: int
) -> bool:
    """Check whether merging two tokens' bytes, lowest rank first, reproduces the same two tokens.

    ``pair`` is packed as ``left_id * vocab_size + right_id``. At the start of a piece the single
    token is checked on its own, because a vocabulary may contain tokens that no merge produces.
    """
    expected = [
        spellings[token]
        for token in divmod(pair, len(spellings))
        if token != _PIECE_START
    ]
    parts = list("".join(expected))
    no_merge = len(spellings)
    merge_ranks = [
        ranks.get(left + right, no_merge) for left, right in zip(parts, parts[1:])
    ]
    while merge_ranks and (min_rank := min(merge_ranks)) < no_merge:
        i = merge_ranks.index(min_rank)
        parts[i] += parts.pop(i + 1)
        del merge_ranks[i]
        if i:
            merge_ranks[i - 1] = ranks.get(parts[i - 1] + parts[i], no_merge)
        if i < len(merge_ranks):
            merge_ranks[i] = ranks.get(parts[i] + parts[i + 1], no_merge)
    return parts == expected

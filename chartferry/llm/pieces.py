"""Pre-tokenize a batch of texts into the pieces that BPE encodes independently."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from chartferry.llm.batches import get_bytes_and_offsets

# Matches contractions, words, numbers, punctuation and other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code point ranges of letters and digits added after Unicode 16. tiktoken treats them as symbols.
_AFTER_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EEE 11B0A 11DB0-11DF1 1246F-1247F 12550-12686 16EA0-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F""".split()
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _NUMBER, _BLANK = range(4)


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the pattern's matches in each text as UTF-8 bytes, or an empty list for null.

    For ``SPLIT_PATTERN``, match boundaries are derived from the classes of adjacent characters.
    This is vectorized over the whole batch, and the matches are zero-copy views of the texts.
    """
    texts = texts.fill_null("")
    if pattern != SPLIT_PATTERN:
        find_matches = regex.compile(pattern).finditer
        matches = [
            [match[0] for match in find_matches(text)] for text in texts.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.large_binary()))

    text_bytes, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[text_offsets] = True
    is_char_start = np.append(text_bytes & 0xC0 != 0x80, True)
    code_points = np.frombuffer(str(text_bytes, "utf-8").encode("utf-32-le"), "<u4")
    is_boundary[is_char_start] = _find_piece_bounds(
        code_points, is_boundary[is_char_start]
    )
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text_bytes)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        pa.array(offsets.searchsorted(text_offsets), pa.int32()), pieces
    )


def _find_piece_bounds(
    code_points: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Return a piece boundary mask, with one entry before each character and one after the last."""
    char_classes = _build_character_class_table()[code_points]
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= char_classes[:-1] != char_classes[1:]

    # Split off the last character of a whitespace run. If it is a space, it joins the next piece.
    is_whitespace = char_classes == _BLANK
    ends_whitespace_run = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_boundary[:-2] |= ends_whitespace_run
    is_boundary[1:-1] &= ~(ends_whitespace_run & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_boundary[starts + 1] = False
        is_boundary[starts + 1 + len(suffix)] = True
    return is_boundary


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, as of Unicode 16."""
    all_chars = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    all_chars = all_chars.decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(all_chars), _SIGN, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    for code_range in _AFTER_UNICODE_16:
        bounds = [int(code, 16) for code in code_range.split("-")]
        char_classes[bounds[0] : bounds[-1] + 1] = _SIGN
    return char_classes

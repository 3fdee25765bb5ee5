import sys
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken

from chartferry.llm.pieces import SPLIT_PATTERN, split_texts


def assert_split_matches_regex(texts):
    find_all = regex.compile(SPLIT_PATTERN).findall
    expected = pa.array(map(find_all, texts), pa.list_(pa.large_binary()))
    assert split_texts(pa.array(texts, pa.string())).equals(expected)


def test_split_matches_regex_for_all_short_texts():
    alphabet = "'slre1. \n\N{NO-BREAK SPACE}é"
    assert_split_matches_regex(
        [
            "".join(chars)
            for length in range(6)
            for chars in product(alphabet, repeat=length)
        ]
    )


def test_contractions_match_only_at_pretoken_start():
    assert_split_matches_regex(["I'd've I'm can't 'tis ''s"])


def test_unicode_character_classes_match_tiktoken():
    alphabet = "".join(
        map(chr, [*range(0x80, 0xD800), *range(0xE000, sys.maxunicode + 1)])
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = {"a": r"\p{L}", "1": r"\p{N}", "\n": r"\s", ".": r"[^\s\p{L}\p{N}]"}
    class_texts = []
    for sample_char, pattern in char_classes.items():
        encoding = tiktoken.Encoding(
            "c", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        class_texts.append(
            bytes(encoding.encode_ordinary(sample_char + alphabet)).decode()
        )
    assert sum(map(len, class_texts)) == len(alphabet) + len(char_classes)
    assert split_texts(pa.array(class_texts)).value_lengths().to_pylist() == [1] * len(
        char_classes
    )


@pytest.mark.parametrize(
    "texts", [[], [""], ["", ""], ["'"], [" "], ["it'", "s"], ["a ", "b"]]
)
def test_pretokens_do_not_cross_text_boundaries(texts):
    assert_split_matches_regex(texts)


def test_custom_pattern_returns_full_matches():
    pretokens = split_texts(pa.array(["ab 12", None]), r"(\w)\w")
    assert pretokens.to_pylist() == [[b"ab", b"12"], []]

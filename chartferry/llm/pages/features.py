"""Feature vectors for the block labeller: tag path, hashed bag of words and shape features."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Sequence
from itertools import chain
from math import log1p

import numpy as np

from chartferry.llm.pages.blocks import BIT, Block

WORD_BUCKETS = 128
SHAPE_WIDTH = 10
WIDTH = len(BIT) + WORD_BUCKETS + SHAPE_WIDTH

_PATH_BYTES = len(BIT) // 8 + 1


def block_shapes(page: Sequence[Block]) -> list[tuple[float, ...]]:
    """Compute each block's shape features: length, link density, punctuation and DOM position."""
    non_link_chars = Counter()
    for block in page:
        non_link_chars[block.parent] += len(block.text) * (1 - block.link_share)
    max_non_link_chars = max(non_link_chars.values(), default=0) or 1

    shapes = []
    previous_depth = 0
    headline_depth = None
    headline_common_depth = 0
    for block in page:
        headline_common_depth = min(headline_common_depth, block.common_depth)
        if block.path & BIT["leaf h1"]:
            headline_depth = headline_common_depth = block.depth
        headline_distance = (
            9 if headline_depth is None else headline_depth - headline_common_depth
        )
        shapes.append(
            (
                min(log1p(len(block.text)), 7) / 2 - 2,
                2 * block.link_share,
                block.text[-1] in ".!?。",
                min(block.depth, 12) / 6,
                min(previous_depth - block.common_depth, 4) / 2,
                min(block.depth - block.common_depth, 4) / 2,
                previous_depth == block.depth <= block.common_depth + 1,
                2 * non_link_chars[block.parent] / max_non_link_chars,
                2 * (headline_distance <= 1),
                headline_distance <= 2,
            )
        )
        previous_depth = block.depth
    return shapes


def vectorize_blocks(
    blocks: Sequence[Block], shapes: Sequence[tuple[float, ...]]
) -> np.ndarray:
    """Return a feature matrix of shape ``(len(blocks), WIDTH)``. Requires at least one block."""
    packed = b"".join([block.path.to_bytes(_PATH_BYTES, "little") for block in blocks])
    packed = np.frombuffer(packed, np.uint8).reshape(len(blocks), _PATH_BYTES)
    paths = np.unpackbits(packed, axis=1, count=len(BIT), bitorder="little")

    words = [block.text.encode().lower().split() for block in blocks]
    lengths = np.array([len(block_words) for block_words in words])
    buckets = (
        np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.int64)
        % WORD_BUCKETS
    )
    indices = np.arange(len(blocks)).repeat(lengths) * WORD_BUCKETS + buckets
    counts = np.bincount(indices, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return np.hstack(
        (paths, counts / lengths[:, None], np.array(shapes)), dtype=np.float32
    )

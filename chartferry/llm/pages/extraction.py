"""Train the block labeller and use it to extract the main text of HTML pages."""

from __future__ import annotations

import string
from collections.abc import Sequence
from html import escape
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.llm.batches import map_rows
from chartferry.llm.pages.blocks import (
    Block,
    infer_label_from_markup,
    joined_text,
    page_blocks,
)
from chartferry.llm.pages.features import WIDTH, block_shapes, vectorize_blocks
from chartferry.llm.pages.layouts import generate_synthetic_page
from chartferry.llm.pages.lstm import BiLstm

_BLOCKS_PER_STEP = 4096
_FILLER_WORDS = [
    string.ascii_lowercase[start : start + 2 + start % 7] for start in range(20)
]


def fit_block_labeller(
    pages_df: DataFrame,
    *,
    html: str = "html",
    sample_pages: int = 200,
    sample_page_chars: int = 200_000,
    sample_blocks: int = 20_000,
    practice_pages: int = 2500,
    epochs: int = 4,
) -> BiLstm:
    """Train a weakly supervised block labeller on a bounded sample of the pages.

    The training set combines sampled blocks labelled from their markup with synthetic pages built
    from the sample's vocabulary. If the input is empty, only synthetic pages are used. Training is
    deterministic and independent of row order.

    Args:
        sample_pages: Maximum number of distinct pages to sample, selected by hash.
        sample_page_chars: Maximum page length in characters. Longer pages are not sampled.
        sample_blocks: Maximum total number of blocks across the sampled pages.
        practice_pages: Number of synthetic pages to add.
        epochs: Number of passes over the training set.
    """
    sample, block_budget = [], sample_blocks
    for page in map(
        page_blocks, _sample_pages(pages_df, html, sample_pages, sample_page_chars)
    ):
        if 0 < len(page) <= block_budget:
            sample.append(page)
            block_budget -= len(page)
    words = [
        word for page in sample for block in page for word in escape(block.text).split()
    ]
    words = [word for word in words if len(word) <= 20] or _FILLER_WORDS

    labelled = [
        (page, [infer_label_from_markup(block) for block in page]) for page in sample
    ]
    labelled += [generate_synthetic_page(words, seed) for seed in range(practice_pages)]
    examples = [
        (vectorize_blocks(page, block_shapes(page)), np.array(labels, np.float32))
        for page, labels in labelled
    ]
    labeller = BiLstm(WIDTH)
    labeller.fit(examples, epochs)
    return labeller


def extract_main_text(
    pages_df: DataFrame,
    labeller: BiLstm,
    *,
    html: str = "html",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Extract the blocks of each page that are classified as main text, without a shuffle.

    The labeller processes each page in both directions without truncation. Blocks with a
    probability of at least 0.5 count as main text. Scripts, styles and hidden elements are skipped,
    and ``<br>`` is treated as whitespace. A page that is null, empty or has no main text yields an
    empty string. Duplicate rows each get the same result.

    Returns:
        The columns in ``keep`` (all by default); ``text``, the kept blocks joined by newlines;
        and the counts ``n_blocks`` and ``n_kept_blocks``.
    """

    def extract_batch(sources: pa.Array) -> list[list]:
        parsed_pages = [page_blocks(source) for source in sources.to_pylist()]
        labels = label_blocks(labeller, parsed_pages)
        texts = list(map(joined_text, parsed_pages, labels))
        return [
            texts,
            list(map(len, parsed_pages)),
            list(map(np.count_nonzero, labels)),
        ]

    return map_rows(
        pages_df,
        [html],
        extract_batch,
        "text string, n_blocks int, n_kept_blocks int",
        keep,
    )


def label_blocks(
    labeller: BiLstm, pages: Sequence[Sequence[Block]]
) -> list[Sequence[bool]]:
    """Return a boolean mask of the main text blocks for each page."""
    blocks = list(chain.from_iterable(pages))
    if not blocks:
        return [[] for _ in pages]
    shapes = list(chain.from_iterable(map(block_shapes, pages)))
    batches = [
        slice(i, i + _BLOCKS_PER_STEP) for i in range(0, len(blocks), _BLOCKS_PER_STEP)
    ]
    embedded = [
        labeller.embed(vectorize_blocks(blocks[batch], shapes[batch]))
        for batch in batches
    ]
    lengths = [len(page) for page in pages]
    return np.split(
        labeller.logits(np.vstack(embedded), lengths) >= 0, np.cumsum(lengths)[:-1]
    )


def _sample_pages(
    pages_df: DataFrame, html: str, max_pages: int, max_chars: int
) -> list[str]:
    """Return the distinct pages with the lowest hashes. Finding the cutoff shuffles only hashes."""
    html_df = pages_df.select(F.col(html).alias("html")).where(
        F.length("html") <= max_chars
    )
    hashed_df = html_df.withColumn("hash", F.xxhash64("html"))
    lowest_hashes_df = (
        hashed_df.select("hash").distinct().orderBy("hash").limit(max_pages)
    )
    cutoff = lowest_hashes_df.agg(F.max("hash")).first()[0]
    sample_df = (
        hashed_df.where(F.col("hash") <= F.lit(cutoff))
        .select("hash", "html")
        .distinct()
    )
    return [row.html for row in sorted(sample_df.collect())]

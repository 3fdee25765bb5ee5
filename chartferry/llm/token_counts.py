"""Count tokens per field or section by encoding each document once.

Encoding the parts separately would produce different tokens from those the model sees. Instead,
each token's character offsets are matched against the spans. A token that crosses a boundary is
assigned to the span containing its anchor character, so the counts of spans that partition a text
always sum to its total.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.llm.batches import map_rows, named
from chartferry.llm.bpe import Tokenizer

# Each rule picks the anchor character that assigns a token to a span. With "middle", a token shared
# by two spans goes to the one containing more of its characters; ties go to the later span.
CROSSING_RULES = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: (starts + ends) >> 1,
    "last": lambda starts, ends: ends - 1,
}

_OUTPUT_SCHEMA = """
    n_tokens long,
    sections array<struct<name: string, start: long, end: long, n_tokens: long, n_crossing: long>>
"""

Span = tuple[str | None, int | None, int | None]


def count_span_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text: str = "text",
    spans: str = "spans",
    rule: str = "middle",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Count each row's tokens and assign them to the given spans, without a shuffle.

    Null text is treated as empty, and null span arrays or entries are ignored. Offsets are clamped
    to the text, null offsets default to its start or end, and reversed spans are empty. Spans are
    counted independently, so they may overlap or leave gaps. Texts may have any length, and rows
    are not deduplicated.

    Args:
        spans: Column holding an array of structs with ``name``, ``start`` and ``end``. Offsets are
            zero-based code points, and ``end`` is exclusive.
        rule: A key of :data:`CROSSING_RULES`.

    Returns:
        The columns in ``keep`` (all by default), the text's ``n_tokens``, and ``sections``: the
        spans with their ``n_tokens`` and ``n_crossing``. The latter counts tokens that lie only
        partly inside the span, regardless of which span they are assigned to.
    """

    def parse_spans(_text: str, entries: list[dict | None] | None) -> list[Span]:
        return [
            (span["name"], span["start"], span["end"]) for span in entries or () if span
        ]

    return _count(docs, tokenizer, [text, spans], parse_spans, rule, keep)


def count_section_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text: str = "text",
    separator: str = r"\n\s*",
    rule: str = "middle",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Like :func:`count_span_tokens`, but split the text after each match of ``separator``.

    By default the sections are paragraphs. They are named by their one-based index and cover the
    text without gaps or overlaps. Null or empty text has no sections.
    """
    boundary = re.compile(separator)

    def split_sections(content: str) -> list[Span]:
        offsets = sorted(
            {0, len(content), *(match.end() for match in boundary.finditer(content))}
        )
        return [
            (str(number), *bounds)
            for number, bounds in enumerate(zip(offsets, offsets[1:]), 1)
        ]

    return _count(docs, tokenizer, [text], split_sections, rule, keep)


def join_fields(fields: Sequence[str], separator: str = "\n") -> dict[str, Column]:
    """Concatenate text columns into one document and return its ``text`` and ``spans`` columns.

    Null fields are treated as empty, and each field's span includes its trailing separator.
    """
    parts = [F.coalesce(named(field), F.lit("")) for field in fields]
    parts = [*(F.concat(part, F.lit(separator)) for part in parts[:-1]), parts[-1]]
    spans, start = [], F.lit(0)
    for field, part in zip(fields, parts):
        end = start + F.length(part)
        spans.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    return {"text": F.concat(*parts), "spans": F.array(*spans)}


def _count(
    docs: DataFrame,
    tokenizer: Tokenizer,
    input_cols: list[str],
    find_spans: Callable[..., list[Span]],
    rule: str,
    keep: Sequence[str] | None,
) -> DataFrame:
    if rule not in CROSSING_RULES:
        raise ValueError(f"rule must be one of {', '.join(CROSSING_RULES)}")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch(texts: pa.Array, *extra_cols: pa.Array) -> list[tuple]:
        rows = zip(
            texts.fill_null("").to_pylist(),
            *(column.to_pylist() for column in extra_cols),
        )
        results = []
        for row, ids in zip(rows, tokenizer_bc.value.encode_all(texts)):
            starts, ends = tokenizer_bc.value.character_spans(ids.values.to_numpy())
            results.append(
                _assign_tokens_to_spans(
                    starts, ends, len(row[0]), find_spans(*row), rule
                )
            )
        return list(zip(*results))

    return map_rows(docs, input_cols, count_batch, _OUTPUT_SCHEMA, keep)


def _assign_tokens_to_spans(
    starts: np.ndarray, ends: np.ndarray, text_length: int, spans: list[Span], rule: str
) -> tuple[int, list]:
    """Assign tokens to spans by binary search, relying on sorted token start and end offsets."""
    anchors = CROSSING_RULES[rule](starts, ends)
    span_starts = [min(max(start or 0, 0), text_length) for _, start, _ in spans]
    span_ends = [
        text_length if end is None else min(end, text_length) for _, _, end in spans
    ]
    span_ends = list(map(max, span_starts, span_ends))

    n_assigned = anchors.searchsorted(span_ends) - anchors.searchsorted(span_starts)
    n_overlapping = starts.searchsorted(span_ends) - ends.searchsorted(
        span_starts, "right"
    )
    n_contained = (
        ends.searchsorted(span_ends, "right") - starts.searchsorted(span_starts)
    ).clip(0)
    span_stats = zip(
        spans,
        span_starts,
        span_ends,
        n_assigned.tolist(),
        (n_overlapping - n_contained).tolist(),
    )
    return len(starts), [
        (span[0], start, end, n_tokens, n_crossing if start < end else 0)
        for span, start, end, n_tokens, n_crossing in span_stats
    ]

from random import Random

import pytest

from chartferry.llm import jobs
from chartferry.llm.token_counts import (
    count_section_tokens,
    count_span_tokens,
    join_fields,
)
from tests.llm.support import make_documents_df, read_table_rows
from tests.support import make_df

SPANS_SCHEMA = "text string, spans array<struct<name: string, start: int, end: int>>"


def collect_section_counts(result_df):
    return [
        (row.n_tokens, list(map(tuple, row.sections))) for row in result_df.collect()
    ]


@pytest.mark.parametrize(
    "rule, counts", [("first", [2, 0, 0]), ("middle", [1, 1, 0]), ("last", [1, 0, 1])]
)
def test_boundary_crossing_token_is_assigned_to_one_span_by_rule(
    spark, tokenizer, rule, counts
):
    docs_df = make_df(
        spark,
        SPANS_SCHEMA,
        [("Hello world", [("a", 0, 7), ("b", 7, 10), ("c", 10, 11)])],
    )
    [(total_tokens, sections)] = collect_section_counts(
        count_span_tokens(docs_df, tokenizer, rule=rule)
    )
    assert total_tokens == 2
    assert [section[3:] for section in sections] == [(count, 1) for count in counts]


def test_random_span_counts_match_brute_force(spark, tokenizer, merging_encoder):
    rng = Random(0)
    text = "".join(
        rng.choices(["naïve ", "🙂", "語彙", " tokenization", "\n\n", "a"], k=60)
    )
    spans = [("s", *sorted(rng.sample(range(len(text) + 1), 2))) for _ in range(200)]
    byte_to_char = iter(
        [offset for offset, char in enumerate(text) for _ in char.encode()]
    )
    token_bytes = merging_encoder.decode_tokens_bytes(
        merging_encoder.encode_ordinary(text)
    )
    token_offsets = [
        sorted({next(byte_to_char) for _ in token}) for token in token_bytes
    ]
    expected = [
        (
            *span,
            sum(
                span[1] <= offsets[len(offsets) // 2] < span[2]
                for offsets in token_offsets
            ),
            sum(
                len({span[1] <= offset < span[2] for offset in offsets}) == 2
                for offsets in token_offsets
            ),
        )
        for span in spans
    ]
    docs_df = make_df(spark, SPANS_SCHEMA, [(text, spans)])
    assert collect_section_counts(count_span_tokens(docs_df, tokenizer)) == [
        (len(token_offsets), expected)
    ]


def test_handles_null_reversed_and_out_of_bounds_spans(spark, tokenizer):
    spans = [None, (None, None, None), ("back", 8, 2), ("wide", -3, 99)]
    rows = [("Hello world", spans), ("Hello", None), (None, [("a", 0, 4)])]
    docs_df = make_df(spark, SPANS_SCHEMA, rows)
    assert collect_section_counts(count_span_tokens(docs_df, tokenizer)) == [
        (2, [(None, 0, 11, 2, 0), ("back", 8, 8, 0, 0), ("wide", 0, 11, 2, 0)]),
        (1, []),
        (0, [("a", 0, 0, 0, 0)]),
    ]


def test_fields_are_tokenized_as_one_concatenated_text(spark, tokenizer):
    records_df = make_df(
        spark, "title string, note string, body string", [("Hel", None, "lo world")]
    )
    docs_df = records_df.withColumns(
        join_fields(["title", "note", "body"], separator="")
    )
    assert collect_section_counts(count_span_tokens(docs_df, tokenizer)) == [
        (2, [("title", 0, 3, 1, 1), ("note", 3, 3, 0, 0), ("body", 3, 11, 1, 1)])
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer):
    texts = [None, "", "a\n\nb", "a\n\nb", "word\n" * 50_000]
    docs_df = make_df(
        spark, "text string, n_tokens string", [(text, "x") for text in texts]
    )
    *short_doc_counts, (total_tokens, sections) = collect_section_counts(
        count_section_tokens(docs_df, tokenizer)
    )
    assert (
        short_doc_counts
        == [(0, [])] * 2 + [(4, [("1", 0, 3, 3, 0), ("2", 3, 4, 1, 0)])] * 2
    )
    assert (total_tokens, len(sections), {section[3] for section in sections}) == (
        100_000,
        50_000,
        {2},
    )
    assert count_section_tokens(make_documents_df(spark, []), tokenizer).count() == 0


def test_paragraph_token_counts_sum_to_document_total(
    spark, corpus_dir, merging_encoder
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }
    for row in jobs.paragraph_token_counts(spark, corpus_dir).collect():
        expected = len(merging_encoder.encode_ordinary(texts.pop(row.doc_id)))
        assert (
            row.n_tokens
            == sum(section.n_tokens for section in row.sections)
            == expected
        )
    assert not texts

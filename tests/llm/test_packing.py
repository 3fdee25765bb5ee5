"""Test that packing keeps every token exactly once with little padding, using synthetic texts."""

import json
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations as subsets
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartferry.llm import jobs, packing_plan, word_ids
from chartferry.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from chartferry.llm.packing_plan import combinations, plan_sequences, solve_repeats
from chartferry.llm.word_ids import WordEncoder
from tests.llm.support import make_documents_df, generate_text, read_table_rows
from tests.support import to_multiset, make_df

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x00\x85\xa0.,'!aAsSJIΣİ1é字😀\u030c\u0307\u0301",
    *["<|endoftext|>", "<|Endoftext|>", "'ll", " The", "..."],
]


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder.load()


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = tokenizers.Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def check_sequence_lengths(chunks, max_length):
    """Assert that (sequence_id, offset, length) chunks fit without gaps; return each sequence's length."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(chunks):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= max_length
    return list(sequence_lengths.values())


def expand_runs(runs):
    return [
        (
            run.first_sequence + sequence_index,
            run.offset + copy_index * run.length,
            run.length,
        )
        for run in runs
        for sequence_index in range(run.sequences)
        for copy_index in range(run.copies)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.works_by_word
    assert encode_to_lists(encoder, texts) == [plain_ids(text) for text in texts]


def test_word_cache_resets_when_full(plain_ids, monkeypatch):
    monkeypatch.setattr(word_ids, "_MEMO_WORDS", 50)
    encoder = WordEncoder.load()
    for seed in range(5):
        assert encode_to_lists(encoder, [generate_text(seed, 300)]) == [
            plain_ids(generate_text(seed, 300))
        ]
        assert len(encoder._memo) <= 350


def test_case_or_whitespace_sensitive_tokenizers_fall_back_to_full_text_encoding(
    encoder,
):
    cased_definition = json.dumps(
        {**json.loads(encoder.definition), "normalizer": None}
    )
    byte_bpe_definition = Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    ).read_text(encoding="utf-8")
    text = "Two  Spaces,\n\nand a Capital."
    for definition in (cased_definition, byte_bpe_definition):
        expected = tokenizers.Tokenizer.from_str(definition).encode(
            text, add_special_tokens=False
        )
        assert not WordEncoder(definition).works_by_word
        assert encode_to_lists(WordEncoder(definition), [text, None]) == [
            expected.ids,
            [],
        ]


def test_combinations_are_integer_partitions_with_up_to_three_parts_or_two_sizes():
    def generate_integer_partitions(total, max_part):
        if not total:
            yield ()
        for size in range(1, min(total, max_part) + 1):
            yield from (
                (size, *rest)
                for rest in generate_integer_partitions(total - size, size)
            )

    actual = [
        tuple(np.repeat(row, counts.astype(int)))
        for row, counts in zip(*combinations(18))
    ]
    expected = [
        parts
        for parts in generate_integer_partitions(18, 18)
        if len(parts) <= 3 or len(set(parts)) <= 2
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("seed", range(6))
def test_solver_residual_matches_brute_force_minimum(seed, monkeypatch):
    monkeypatch.setattr(packing_plan, "_TOLERANCE", 1e-9)
    size_classes, copies = combinations(6)
    matrix = np.array(
        [np.bincount(row, counts, 7) for row, counts in zip(size_classes, copies)]
    ).T
    demand = np.random.default_rng(seed).integers(0, 50, 7) * np.array(
        [0, 0.1, 0.2, 1, 1, 1, 1]
    )
    residuals = []
    for columns in (
        c for size in range(1, 7) for c in subsets(range(len(size_classes)), size)
    ):
        coefficients = np.linalg.lstsq(matrix[:, columns], demand)[0]
        if coefficients.min() >= 0:
            residuals.append(np.linalg.norm(matrix[:, columns] @ coefficients - demand))
    repeats = solve_repeats(size_classes, copies, demand)
    assert repeats.min() >= 0
    assert np.linalg.norm(matrix @ repeats - demand) == pytest.approx(
        min(residuals), abs=1e-6
    )


@settings(max_examples=150, deadline=None)
@given(st.data(), st.sampled_from([1, 2, 7, 16, 60, 1025]))
def test_plan_assigns_every_chunk_exactly_once(data, window):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 60), max_size=8)
    )
    chunks = expand_runs(plan_sequences(histogram, window))
    check_sequence_lengths(chunks, window)
    assert Counter(length for *_, length in chunks) == histogram


def test_solver_finds_perfect_packing_that_longest_first_greedy_misses():
    runs = plan_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100)
    assert check_sequence_lengths(expand_runs(runs), 100) == [100] * 900
    assert all(run.solved for run in runs)


def test_plan_for_billions_of_chunks_is_compact_with_little_padding_or_greedy_fallback():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1.1, 500_000).astype(int) % 4096 + 1
    )
    histogram = {
        length: 20_001 * count for length, count in Counter(lengths.tolist()).items()
    }
    runs = plan_sequences(histogram, 4096)
    num_sequences = max(run.first_sequence + run.sequences for run in runs)
    num_greedy_chunks = sum(
        run.sequences * run.copies for run in runs if not run.solved
    )
    assert len(runs) < 30_000
    assert (
        sum(length * count for length, count in histogram.items())
        > 0.995 * 4096 * num_sequences
    )
    assert num_greedy_chunks < 0.001 * sum(histogram.values())


def test_edge_case_rows_round_trip_through_packing(spark, encoder, plain_ids):
    rng = Random(1)
    rows = [(doc_id, generate_text(doc_id, rng.randint(0, 25))) for doc_id in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (62, " \n"),
        (None, "no id"),
        (63, generate_text(0, 20_000)),
    ]
    rows += [(64, "twice"), (64, "twice"), (65, "a " * 63), (66, "a " * 64)]
    colliding_columns = dict.fromkeys(
        ["ids", "length", "offset", "id", "pieces"], F.lit("x")
    )
    chunks_df = chunk_documents(
        make_documents_df(spark, rows).withColumns(colliding_columns),
        encoder,
        window=64,
    )
    actual = []
    for sequence in assemble_sequences(
        pack_pieces(chunks_df, window=64), window=64
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        is_power_of_two = sequence.n_tokens.bit_count() == 1
        assert ids[sequence.n_tokens :] == [0] * (
            0 if is_power_of_two else 64 - sequence.n_tokens
        )
        for offset, length, doc_id, start in sequence.pieces:
            actual.append((doc_id, start, *ids[offset : offset + length]))
    tokenized_docs = [(doc_id, [*plain_ids(text), 2]) for doc_id, text in rows]
    expected = [
        (doc_id, pos, *ids[pos : pos + 64])
        for doc_id, ids in tokenized_docs
        for pos in range(0, len(ids), 64)
    ]
    assert Counter(actual) == Counter(expected)


def test_packing_is_independent_of_partitioning_and_extra_columns(spark):
    rows = [(doc_id, 0, doc_id % 7 + 1, "old", "kept") for doc_id in range(300)]
    chunks_df = make_df(
        spark, "doc_id long, start long, length long, offset string, `a.b` string", rows
    )
    packed_df = pack_pieces(chunks_df, window=16)
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "solved"]
    assert to_multiset(packed_df) == to_multiset(
        pack_pieces(chunks_df.repartition(5), window=16)
    )


def test_empty_input_returns_no_sequences(spark, encoder):
    packed_df = pack_pieces(chunk_documents(make_documents_df(spark, []), encoder))
    assert packed_df.count() == assemble_sequences(packed_df).count() == 0


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_chunk_length(spark, length):
    chunks_df = make_df(spark, "doc_id long, start long, length long", [(1, 0, length)])
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack_pieces(chunks_df, window=16)


def test_jobs_pack_corpus_with_little_padding(spark, corpus_dir, plain_ids):
    docs = read_table_rows(corpus_dir, "documents")
    tokens_by_doc = {
        row["doc_id"]: np.array([*plain_ids(row["text"]), 2], "<u4") for row in docs
    }
    layout = jobs.packing_layout(spark, corpus_dir).collect()
    sequences = jobs.training_sequences(spark, corpus_dir).select("sequence_id", "ids")
    sequences = dict(sequences.collect())
    doc_offsets = Counter()
    for chunk in sorted(layout):
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        doc_offsets[chunk.doc_id] += chunk.length
        expected_bytes = tokens_by_doc[chunk.doc_id][chunk.start :][
            : chunk.length
        ].tobytes()
        assert chunk.ids_crc32 == zlib.crc32(expected_bytes)
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(
            expected_bytes
        )
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    sequence_lengths = check_sequence_lengths(
        [(c.sequence_id, c.offset, c.length) for c in layout], 4096
    )
    assert sum(sequence_lengths) > 0.99 * 4096 * len(sequence_lengths)

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import generate_text
from tests.support import make_df

DOCUMENTS_SCHEMA = """
    doc_id long, text string, lang string, source string, n_chars long,
    rejected string, contaminated string, n_lines string
"""
PASSAGE = "\n".join(generate_text(seed, 20) for seed in range(200, 203))
BENCHMARK_ITEM = generate_text(300, 25)
CLEAN_TEXTS = {
    **{doc_id: generate_text(doc_id, 10 + 4 * doc_id) for doc_id in range(30)},
    30: PASSAGE,
    31: generate_text(31, 60_000),
    None: generate_text(32, 40),
}
# Synthetic documents that give each stage something to modify or filter out.
DIRTY_TEXTS = {
    40: None,
    41: "",
    42: "Съешь же ещё этих мягких булок, да выпей чаю",
    43: f"{generate_text(43, 30)}\n{PASSAGE}",
    44: PASSAGE,
    45: CLEAN_TEXTS[29] + " kari",
    46: f"{generate_text(46, 50)} {BENCHMARK_ITEM} {generate_text(47, 50)}",
}


def run_pipeline_on_texts(spark, data_dir, texts):
    rows = [
        (
            doc_id,
            text,
            None if doc_id in (7, 42) else "aa",
            None,
            len(text or "") or None,
            *"xyz",
        )
        for doc_id, text in texts
    ]
    make_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    corpus_pipeline.run(spark, data_dir, data_dir / "out")
    return {
        name: spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    texts = [*CLEAN_TEXTS.items(), *DIRTY_TEXTS.items(), (5, CLEAN_TEXTS[5])]
    return run_pipeline_on_texts(spark, tmp_path_factory.mktemp("corpus"), texts)


@pytest.mark.parametrize(
    "stage, besides_clean",
    [
        ("language_id", [5, 43, 44, 45, 46]),
        ("line_dedup", [5, 43, 45, 46]),
        ("near_duplicates", [43, 46]),
        ("decontamination", [43]),
    ],
)
def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, outputs, stage, besides_clean
):
    rows = outputs[stage].collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        map(str, [*CLEAN_TEXTS, *besides_clean])
    )
    assert outputs[stage].dtypes == make_df(spark, DOCUMENTS_SCHEMA, []).dtypes
    assert all(row.n_chars == len(row.text) and row[5:] == tuple("xyz") for row in rows)


def test_bpe_stage_encodes_cleaned_texts(outputs, merging_encoder):
    rows = outputs["bpe_encoding"].collect()
    decoded = {row.doc_id: merging_encoder.decode(row.token_ids) for row in rows}
    assert decoded == {**CLEAN_TEXTS, 43: generate_text(43, 30)}
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_empty_input_produces_empty_outputs(spark, tmp_path):
    assert [
        df.count() for df in run_pipeline_on_texts(spark, tmp_path, []).values()
    ] == [0] * 5


@pytest.mark.parametrize(
    "stage, staying",
    [
        ("language_id", [4, 4]),
        ("line_dedup", [1, 2, 3, 4, 4]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("decontamination", [1, 2, 3, 4, 4]),
        ("bpe_encoding", [1, 2, 3, 4, 4]),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(
    spark, corpus_dir, stage, staying
):
    texts = [(1, None), (2, ""), (3, " \n\n\n "), (4, PASSAGE), (4, PASSAGE)]
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, "aa", None, None, *"xyz") for row in texts]
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, corpus_dir)
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(staying)


def test_multiline_near_duplicates_leave_no_fragments(spark, corpus_dir):
    texts, expected = {}, {}
    for doc_id in range(50):
        lines = [
            generate_text(100 * doc_id + line_index, 12) for line_index in range(10)
        ]
        texts[doc_id] = expected[doc_id] = "\n".join(lines)
        lines[doc_id % 10] += " changed"
        texts[100 + doc_id] = "\n".join(lines)
    # Short unique text followed by a long quotation is not a near-duplicate; the unique text is kept.
    expected[200] = generate_text(9000, 6)
    texts[200] = "\n".join([expected[200], *texts[0].split("\n")[:6]])
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, list(texts.items()))
    deduplicated_rows = corpus_pipeline.remove_repeated_passages(
        spark, docs_df, corpus_dir
    ).collect()
    assert {row.doc_id: row.text for row in deduplicated_rows} == expected

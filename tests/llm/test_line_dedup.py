from random import Random

import pytest

from chartferry.llm import jobs
from chartferry.llm.line_dedup import remove_repeated_lines
from tests.llm.support import run_sql_definition, make_documents_df
from tests.support import to_multiset, make_df, rows_of


def brute_force_line_dedup(rows, window_size):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n") if text else [], set()
        non_blank_lines = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            indices, window = zip(*non_blank_lines[start : start + window_size])
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        result.append((doc_id, deduplicated_text, len(lines), len(removed_indices)))
    return result


def test_removes_later_duplicates_and_keeps_repeats_shorter_than_window(spark):
    doc_lines = ["abcde", "xabcdey", "abzde", "cdeqabc", "abcde", "mnomnomno"]
    rows = [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(doc_lines)]
    actual = sorted(rows_of(remove_repeated_lines(make_documents_df(spark, rows))))
    assert [row[1].replace("\n", "") for row in actual] == [
        "abcde",
        "xy",
        "abzde",
        "q",
        "",
        "mno",
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_random_texts_match_brute_force(spark, large, size):
    rng = Random(size)
    lines = [*"abcdefgh", " a", "b\r", "", " "]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(200)]
    result_df = remove_repeated_lines(make_documents_df(spark, rows[::-1]), window=size)
    assert to_multiset(result_df) == to_multiset(brute_force_line_dedup(rows, size))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, "a\nb\nc\nd"), (1, None), (2, ""), (3, "a\nb\nc"), (3, "a\nb\nc")]
    rows.append((4, "same\n" * 150_000 + "end"))
    schema = "doc_id long, text string, document string, n_lines string"
    result_df = remove_repeated_lines(
        make_df(spark, schema, [(*row, "kept", "lost") for row in rows])
    )
    assert to_multiset(result_df) == {
        (None, "d", "kept", 4, 3): 1,
        (1, None, "kept", 0, 0): 1,
        (2, "", "kept", 0, 0): 1,
        (3, "a\nb\nc", "kept", 3, 0): 2,
        (4, "same\nend", "kept", 150_001, 149_999): 1,
    }
    assert remove_repeated_lines(make_documents_df(spark, [])).count() == 0


def test_job_matches_sql_definition(spark, corpus_dir):
    expected = run_sql_definition(corpus_dir, "documents", "deduplicated_lines")
    assert to_multiset(jobs.deduplicated_lines(spark, corpus_dir)) == to_multiset(
        expected
    )

import re
import string
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from chartferry.llm import jaccard, jobs, shingles
from chartferry.llm.jaccard import cheapest_boundary, group_near_duplicates
from tests.llm.support import make_documents_df, generate_text, read_table_rows
from tests.support import to_multiset, make_df, get_physical_plan, rows_of

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(rows, shingle_size, threshold):
    shingle_sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if (
            0
            < numerator * max(len(set_a), len(set_b))
            <= denominator * min(len(set_a), len(set_b))
        ):
            overlap = len(set_a & set_b)
            if denominator * overlap >= numerator * (len(set_a) + len(set_b) - overlap):
                merged = clusters[id_a] | clusters[id_b]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.randrange(6)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def generate_near_duplicate_groups():
    """Generate rows of near-duplicate texts.

    Includes groups of varied sizes with similarities on both sides of the threshold, a chain of
    overlapping texts, and texts that share a passage.
    """
    rng, texts = Random(0), []
    for seed, length in enumerate(
        [1, 2, 3, 4, 6, 9, 12, 18, 22, 25, 27, 30, 45, 80, 200, 900]
    ):
        group_size = 90 if length == 45 else 7
        for _ in range(group_size):
            texts.append(
                apply_random_edits(
                    rng, generate_text(seed, length), rng.randint(0, 1 + length // 12)
                )
            )
    chain_words = generate_text(50, 120).split()
    texts += [" ".join(chain_words[start : start + 40]) for start in range(0, 80, 3)]
    texts += [
        f"{generate_text(60, 50)} {generate_text(100 + suffix_len, suffix_len)}"
        for suffix_len in range(2, 30)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("boundary, threshold", [(0, 0.8), (24, 0.5), (10**6, 0.8)])
def test_clusters_match_brute_force_for_any_size_boundary(
    spark, large, monkeypatch, boundary, threshold
):
    monkeypatch.setattr(jaccard, "cheapest_boundary", lambda costs: boundary)
    monkeypatch.setattr(jaccard, "TILE", 16)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 30_000)
    result_df = group_near_duplicates(
        make_documents_df(spark, generate_near_duplicate_groups()),
        words=2,
        threshold=threshold,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_clusters(generate_near_duplicate_groups(), 2, threshold)
    )


@pytest.fixture
def checked(monkeypatch):
    """Record the size of each batch of candidate pairs verified against their full shingle sets."""
    batch_sizes = []
    original_similar = jaccard.SizeAwareJoin._similar

    def similar_spy(join, pairs_df):
        batch_sizes.append(pairs_df.count())
        return original_similar(join, pairs_df)

    monkeypatch.setattr(jaccard.SizeAwareJoin, "_similar", similar_spy)
    return batch_sizes


def generate_templated_texts(count):
    """Generate rows from a template with 14 binary slots. Texts match if at most three slots differ."""
    rng = Random(count)
    parts = [generate_text(seed, 8) for seed in range(14)]
    texts = (
        " ".join(f"{part} {rng.choice('xy')}" for part in parts) for _ in range(count)
    )
    return list(enumerate(f"{text} the end" for text in texts))


def test_comparisons_scale_linearly_in_cluster_without_hub(spark, checked):
    for count in (500, 2000):
        checked.clear()
        rows = generate_templated_texts(count)
        actual = to_multiset(
            group_near_duplicates(
                make_documents_df(spark, rows), words=2, threshold=0.9
            )
        )
        assert sum(checked) < 3 * count
        if count == 500:
            assert actual == to_multiset(brute_force_clusters(rows, 2, 0.9))
        else:
            assert {component_id for _, _, component_id in actual} == {0}


def test_skips_contraction_when_join_costs_less_than_task_overhead(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "ENTRY_COST", 0)
    monkeypatch.setattr(jaccard, "CIRCLE", 1)
    monkeypatch.setattr(
        jaccard.SizeAwareJoin, "_tries", lambda *_: pytest.fail("a round started")
    )
    rows = generate_templated_texts(60)
    result_df = group_near_duplicates(
        make_documents_df(spark, rows), words=2, threshold=0.9
    )
    assert to_multiset(result_df) == to_multiset(brute_force_clusters(rows, 2, 0.9))


def test_near_duplicate_cluster_needs_at_most_one_comparison_per_distinct_text(
    spark, checked
):
    rows = [
        (doc_id, f"{generate_text(1, 100)} x{doc_id // 2}") for doc_id in range(4000)
    ]
    assert to_multiset(
        group_near_duplicates(make_documents_df(spark, rows)).select("component_id")
    ) == {(0,): 4000}
    assert sum(checked) < 2000


def test_profiles_are_independent_of_task_and_fan_out_limits(spark, monkeypatch):
    def build_profiles():
        deduplicated = shingles.deduplicate_texts(
            make_documents_df(spark, generate_near_duplicate_groups()),
            F.col("doc_id"),
            "text",
        )
        return shingles.profile_sets(deduplicated, 2, Fraction(4, 5))

    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    expected = sorted(rows_of(build_profiles().drop("digest")))
    monkeypatch.setattr(shingles, "MAX_TASKS", 2)
    assert re.search(
        r"hashpartitioning\(block#\w+, 2\)", get_physical_plan(build_profiles())
    )
    assert sorted(rows_of(build_profiles().drop("digest"))) == expected
    monkeypatch.setattr(shingles, "MAX_FAN_OUT", 2)
    assert "relay" in get_physical_plan(build_profiles())
    assert sorted(rows_of(build_profiles().drop("digest"))) == expected


def test_deduplicates_texts_before_block_assignment_even_with_null_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 50_000)
    frequent_text = generate_text(1, 40)
    rare_text = generate_text(2, 40)
    docs_df = make_documents_df(
        spark,
        [(None, frequent_text)] * 3000
        + [(9, frequent_text), (4, rare_text), (3, rare_text), (5, None)],
    )
    deduplicated = shingles.deduplicate_texts(docs_df, F.col("doc_id"), "text")
    assert deduplicated.block_count == 1
    assert to_multiset(deduplicated.texts.select("id")) == to_multiset(
        [(9,), (3,), (5,)]
    )
    clusters_df = group_near_duplicates(docs_df).select("doc_id", "component_id")
    assert to_multiset(clusters_df) == to_multiset(
        [(None, 9)] * 3000 + [(9, 9), (4, 3), (3, 3), (5, 5)]
    )


def test_size_boundary_minimises_total_cost():
    assert cheapest_boundary([]) == 0
    assert cheapest_boundary([(10, 5.0, 1.0)]) == 0
    assert cheapest_boundary([(80, 90, 9), (10, 1, 5), (20, 6, 5), (40, 2, 7)]) == 40


def test_handles_edge_case_rows_threshold_ties_and_column_name_collisions(spark):
    twelve_words = "a b c d e f g h i j k l"
    long_text = " ".join(map(str, range(150_000)))
    expected = {
        (1, None): (0, 1),
        (2, ""): (0, 2),
        (3, " \t\n"): (0, 3),
        (4, "Two  Words"): (1, 4),
        (5, "two\vwords\r\n"): (1, 4),
        (None, "TWO words"): (1, 4),
        (6, "two\xa0words"): (1, 6),
        (7, "É"): (1, 7),
        (8, "é"): (1, 8),
        (9, twelve_words): (10, 9),
        (10, twelve_words[:-2]): (9, 9),
        (11, twelve_words[:-4]): (8, 11),
        (12, long_text): (149_998, 12),
        (13, "other start " + long_text): (150_000, 12),
        (None, "alone"): (1, None),
    }
    rows = [*expected, (2, ""), (7, "É")]
    schema = "doc_id long, text string, id string, block string, component_id string"
    docs_df = make_df(spark, schema, [(*row, "x", "y", "z") for row in rows])
    result_df = group_near_duplicates(docs_df, words=3, threshold=0.9)
    assert to_multiset(result_df) == to_multiset(
        [(row[0], *expected[row]) for row in rows]
    )


def test_empty_input_returns_no_clusters(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus_dir, "documents")
    ]
    assert to_multiset(jobs.near_copy_components(spark, corpus_dir)) == to_multiset(
        brute_force_clusters(rows, 3, 0.9)
    )

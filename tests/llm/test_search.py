from unittest import mock

import numpy as np
import pytest

from chartferry.llm import block_balls, jobs, search
from chartferry.llm.cover_tree import SCALE_STEP, CoverTree, DualTreeSearch
from chartferry.llm.regions import MAX_WIDTH, partition_into_regions
from chartferry.llm.search import quantize, top_inner_products
from chartferry.sources.folders import materialize
from tests.llm.support import run_sql_definition
from tests.support import to_multiset, make_df, rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-1000, 1000, (20, 8))
    return centres[rng.integers(20, size=count)] + rng.integers(-20, 20, (count, 8))


def brute_force_knn(queries, data, k):
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in data if i != query_id
        ]
        rows += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(
        np.arange(300), generate_clustered_vectors(300).astype(float), leaf_size=1
    )
    assert sorted(tree.ids) == list(range(300))
    stack = [tree.root]
    while stack:
        node = stack.pop()
        assert (
            np.linalg.norm(tree.vectors[node.rows] - node.centre, axis=1).max()
            <= node.radius
        )
        if node.children:
            cover_radius = node.radius / SCALE_STEP
            centres = np.array([child.centre for child in node.children])
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert (centres[0] == node.centre).all()
            assert max(child.radius for child in node.children) <= cover_radius
            assert distances[np.triu_indices(len(centres), 1)].min() > cover_radius
            stack += node.children


def test_prunes_most_pairs_of_clustered_vectors():
    vectors = generate_clustered_vectors(4000).astype(float)
    query_tree = CoverTree(np.arange(400), vectors[:400], 16)
    data_tree = CoverTree(np.arange(4000), vectors)
    search = DualTreeSearch(query_tree, data_tree, 5, skip_same_id=False)
    assert search.scored_pairs < 0.25 * 400 * 4000
    np.testing.assert_array_equal(
        search.scores, -np.sort(-query_tree.vectors @ vectors.T)[:, :5]
    )


@pytest.mark.parametrize("spread", [2, 1000, 900_000_000])
def test_block_search_matches_brute_force_with_ties_and_skew(spark, spread):
    vectors = np.random.default_rng(1).integers(-spread, spread, (900, 6))
    vectors[::3] = vectors[0]
    data = list(enumerate(vectors.tolist(), -50))
    queries = data[::20]
    input_dfs = [make_df(spark, VECTORS_SCHEMA, records) for records in (queries, data)]
    result_df = top_inner_products(*input_dfs, 7, block_rows=40 if spread == 2 else 600)
    assert to_multiset(result_df) == to_multiset(brute_force_knn(queries, data, 7))


def test_prunes_most_clustered_block_pairs_before_shuffle(spark):
    data = list(enumerate(generate_clustered_vectors(4000).tolist()))
    queries, pair_counts = data[::8], []

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        if label == "block-pairs":
            pair_counts.append(materialized_df.count())
        return materialized_df

    input_dfs = [make_df(spark, VECTORS_SCHEMA, records) for records in (queries, data)]
    with mock.patch.object(search, "materialize", materialize_spy):
        result_df = top_inner_products(*input_dfs, 5, block_rows=50, region_count=40)
    assert to_multiset(result_df) == to_multiset(brute_force_knn(queries, data, 5))
    assert 0 < sum(pair_counts) < 0.4 * (500 / 50) * (4000 / 50)


def test_visits_per_query_stay_bounded_when_clusters_outnumber_regions(
    spark, monkeypatch
):
    visits_per_query = []
    original_further_visits = search._BlockIndex.further_visits

    def further_visits_spy(index, first_visits_df):
        further_visits_df = original_further_visits(index, first_visits_df)
        visits_per_query.append(1 + further_visits_df.count() / 50)
        return further_visits_df

    monkeypatch.setattr(search._BlockIndex, "further_visits", further_visits_spy)
    monkeypatch.setattr(block_balls, "FAN_OUT", 16)
    monkeypatch.setattr(block_balls, "SHELF_BALLS", 32)
    for cluster_count in (25, 200):
        rng = np.random.default_rng(cluster_count)
        centres = rng.integers(-1000, 1000, (cluster_count, 8)).repeat(50, axis=0)
        data = list(enumerate((centres + rng.integers(-5, 5, centres.shape)).tolist()))
        queries = data[::cluster_count]
        input_dfs = [
            make_df(spark, VECTORS_SCHEMA, records) for records in (queries, data)
        ]
        result_df = top_inner_products(*input_dfs, 5, block_rows=40, region_count=3)
        assert to_multiset(result_df) == to_multiset(brute_force_knn(queries, data, 5))
    assert visits_per_query[1] < 2 * visits_per_query[0] < 6


def test_handles_high_dimensional_vectors_and_score_overflow(spark):
    zeros, large_value = [0] * 50_000, 2**40
    data = list(enumerate(generate_clustered_vectors(60).tolist()))
    data += [
        (60, [1, *zeros, 9000]),
        (61, [2, *zeros, 8000]),
        (62, [3, *zeros, -9000]),
        (63, []),
    ]
    data += [
        (64, [large_value]),
        (65, [2 * large_value]),
        (66, [3 * large_value]),
        (67, [-large_value]),
    ]
    queries = [data[0], data[60], data[63], data[64]]
    input_dfs = [make_df(spark, VECTORS_SCHEMA, records) for records in (queries, data)]
    expected = [
        (*row[:3], min(row[3], 2**63 - 1)) for row in brute_force_knn(queries, data, 5)
    ]
    assert to_multiset(top_inner_products(*input_dfs, 5, block_rows=10)) == to_multiset(
        expected
    )
    regions, _ = partition_into_regions(
        input_dfs[1].selectExpr("embedding AS vector"), 68
    )
    assert regions.centres.shape[1] <= MAX_WIDTH


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, -0.3]),
        (1, [1.0, -0.3]),
        (2, [0.5]),
        (3, []),
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    raw_df = make_df(spark, "vec_id long, embedding array<float>", rows)
    vectors_df = raw_df.withColumns(
        {"embedding": quantize("embedding", 4), "score": raw_df.vec_id}
    )
    queries_df = vectors_df.where("vec_id IN (1, 4, 6)")
    result_df = top_inner_products(
        queries_df, vectors_df.withColumn("id", vectors_df.vec_id)
    )
    assert sorted(rows_of(result_df)) == [(1, 1, 2, 8), (1, 2, 3, 0)]


def test_float_vectors_can_self_match_and_empty_inputs_produce_no_rows(spark):
    vectors_df = make_df(
        spark, "vec_id long, embedding array<double>", [(1, [0.5]), (2, [-2.0])]
    )
    result_df = top_inner_products(vectors_df, vectors_df, 1, skip_same_id=False)
    assert sorted(rows_of(result_df)) == [(1, 1, 1, 0.25), (2, 1, 2, 4.0)]
    assert top_inner_products(vectors_df, vectors_df.limit(0)).count() == 0
    assert top_inner_products(vectors_df.limit(0), vectors_df).count() == 0


def test_job_matches_sql_definition(spark, corpus_dir):
    expected = run_sql_definition(corpus_dir, "embeddings", "nearest_embeddings")
    assert to_multiset(jobs.nearest_embeddings(spark, corpus_dir)) == to_multiset(
        expected
    )

"""Test the generic operators against brute-force implementations on skewed input."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from chartferry.operators.graphs import connected_components, trace_roots
from chartferry.operators.joins import compare_tables
from chartferry.operators.lists import concat_group_values
from chartferry.operators.ranking import top_n_per_key
from chartferry.operators.running import (
    OrderedRows,
    running_max,
    running_last,
    number_rows,
    running_sum,
)
from tests.support import to_multiset, make_df, rows_of


@pytest.fixture(scope="module")
def skewed():
    """Return (key, position, value) rows with two hot keys (one null) and mostly null values."""
    rng = random.Random(3)
    keys = rng.choices(["hot", None, *"abcdefgh"], [12, 6, *[1] * 8], k=3000)
    values = [rng.randrange(-50, 50) if rng.random() < 0.01 else None for _ in keys]
    return list(zip(keys, rng.sample(range(10**6), len(keys)), values))


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_running_aggregates_carry_across_hot_key_slices(spark, skewed, large):
    expected = []
    for group in group_by_key(skewed):
        seen = []
        for row in group:
            expected.append(
                (*row, sum(seen), max(seen, default=None), seen[-1] if seen else None)
            )
            seen += [row[2]] if row[2] is not None else []

    ordered = OrderedRows.of(
        make_df(spark, "k string, at int, v int", skewed), ["k"], ["at"]
    )
    value = F.col("v")
    result = ordered.with_preceding(
        a=running_sum(value), b=running_max(value), c=running_last(value)
    )
    assert to_multiset(result.rows()) == to_multiset(expected)
    slice_counts = rows_of(ordered.hot.groupBy("k", "_slice").count())
    assert {key for key, _, _ in slice_counts} == {"hot", None}
    assert max(size for _, _, size in slice_counts) < len(skewed) / 8


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(200_000).select(
        F.xxhash64("id").alias("lot"), F.sha2(F.hex("id"), 256)
    )
    numbered = number_rows(df.toDF("lot", "ballast"), ["lot"], "n").select("lot", "n")
    assert len(numbered.inputFiles()) > 1
    assert [n for _, n in sorted(rows_of(numbered))] == list(range(1, 200_001))


@pytest.mark.parametrize("count", [3, 1100])
def test_top_n_per_key(spark, skewed, count):
    result = top_n_per_key(
        make_df(spark, "k string, at int, v int", skewed), ["k"], ["at"], count
    )
    expected = [
        (*row, n)
        for group in group_by_key(skewed)
        for n, row in enumerate(group[:count], 1)
    ]
    assert to_multiset(result) == to_multiset(expected)


def test_concat_group_values_keeps_duplicates_and_empty_strings_in_order(spark):
    rows = [(1, "B", "x"), (1, None, "a"), (1, "A", "y"), (1, "A", None), (1, "B", "x")]
    rows += [
        (2, "A", None),
        (None, "A", ""),
        (None, "A", ""),
        (3, "A", "😀"),
        (3, "A", "\uffff"),
    ]
    df = make_df(spark, "k int, title string, v string", rows)
    result = concat_group_values(df, ["k"], "v", "; ", order_by=["title"])
    assert dict(rows_of(result)) == {
        1: "y; x; x; a",
        2: "",
        None: "; ",
        3: "\uffff; 😀",
    }


def test_compare_tables_uses_null_safe_equality(spark):
    old_df = make_df(spark, "k int, v string", [(None, None), (1, None), (2, None)])
    new_df = make_df(spark, "k int, v string", [(None, None), (1, ""), (3, None)])
    changes = dict(
        rows_of(compare_tables(old_df, new_df, ["k"]).select("k", "change_type"))
    )
    assert changes == {None: "unchanged", 1: "updated", 2: "deleted", 3: "inserted"}


def find_root(parents, node):
    ancestor = node
    for depth in range(len(parents)):
        if parents[ancestor] in (None, ancestor):
            return node, "rooted", ancestor, depth
        if parents[ancestor] not in parents:
            return node, "orphaned", ancestor, depth
        ancestor = parents[ancestor]
    return node, "cyclic", None, None


@pytest.mark.parametrize(
    ("length", "top"), [(5, -1), (6, None), (17, -1), (18, 0), (300, -1)]
)
def test_trace_roots_handles_deep_chains_and_cycles(spark, length, top):
    chain = {0: top, **{node: node - 1 for node in range(1, length)}}
    cycle = {1000 + step: 1000 + (step + 1) % 4 for step in range(4)}
    parents = {**chain, **cycle, 2000: 1000, 2001: 2000, 3000: 3000}
    roots = trace_roots(
        make_df(spark, "node bigint, parent bigint", list(parents.items()))
    )
    assert to_multiset(roots) == to_multiset(
        [find_root(parents, node) for node in parents]
    )


def test_connected_components_on_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((599, leaf) for leaf in range(500, 599))]
    edges += [(900, 901), (901, 902), (902, 900), (901, 900), (950, 950)]
    labels = connected_components(make_df(spark, "a bigint, b bigint", edges))
    components = [range(200), range(500, 600), range(900, 903)]
    assert to_multiset(labels) == to_multiset(
        [(node, nodes[0]) for nodes in components for node in nodes[1:]]
    )

"""Test the manifest against reference Merkle trees built level by level, using synthetic documents."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from chartferry.llm import jobs
from chartferry.llm.merkle import (
    FIELDS,
    WitnessTree,
    build_manifest,
    compare_manifests,
    verify_documents,
    witness_digest,
)
from tests.llm.support import generate_text, read_table_rows
from tests.support import to_multiset, make_df, rows_of

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_reference_tree(leaves, arity):
    """Return the Merkle root and each leaf's witness path of (left, right) sibling hashes per level."""
    level, paths, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(level) > 1:
        groups = [level[start : start + arity] for start in range(0, len(level), arity)]
        for leaf_index, path in enumerate(paths):
            group_index, pos = divmod(leaf_index // leaves_per_node, arity)
            path.append(
                (
                    "".join(groups[group_index][:pos]),
                    "".join(groups[group_index][pos + 1 :]),
                )
            )
        level, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * arity
    return level[0], paths


def build_reference_manifest(rows, arity=3):
    """Return (doc_id, leaf hash, subroot, root, witness path) for each row."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(row))
    ):
        rows_by_source[row[1]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_reference_tree([hash_leaf(row) for row in rows_by_source[source]], arity)
        for source in sources
    ]
    root, upper_paths = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row[0], hash_leaf(row), subroot, root, path + upper_path)
        for source, (subroot, paths), upper_path in zip(sources, subtrees, upper_paths)
        for row, path in zip(rows_by_source[source], paths)
    ]


def assert_matches_reference(manifest_df, rows, arity=3):
    result_df = manifest_df.select(
        "doc_id", "leaf", "subroot", "root", witness_digest()
    )
    reference = build_reference_manifest(rows, arity)
    assert to_multiset(result_df) == Counter(
        (*entry, digest(*map("".join, path))) for *entry, path in reference
    )


def corpus(source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    Random(0).shuffle(sources)
    return [
        (i - 5, source, "aa", i, generate_text(i, 3))
        for i, source in enumerate(sources)
    ]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_incremental_tree_matches_reference_root_and_witnesses(arity):
    for size in range(1, 130):
        leaves = [digest(str(i)) for i in range(size)]
        tree = WitnessTree(arity)
        for leaf in leaves:
            tree.append(leaf)
        assert (tree.close(), tree.witnesses) == build_reference_tree(leaves, arity)


def test_witness_is_extended_as_soon_as_siblings_are_complete():
    tree, witness_lengths = WitnessTree(3), []
    for i in range(10):
        tree.append(digest(str(i)))
        witness_lengths.append(len(tree.witnesses[0]))
    assert witness_lengths == [0, 0, 1, 1, 1, 1, 1, 1, 2, 2]


@pytest.mark.parametrize("arity, block_height", [(3, 1), (3, 2), (2, 3)])
def test_manifest_is_independent_of_block_height(spark, large, arity, block_height):
    source_sizes = {f"s{size}": size for size in (1, 2, 3, 4, 8, 9, 10, 27, 28, 82)}
    rows = corpus({**source_sizes, None: 5, "": 1, "\uffff": 2, "😀": 1, "Z": 3})
    docs_df = make_df(spark, SCHEMA, rows).repartition(3)
    assert_matches_reference(
        build_manifest(docs_df, arity=arity, block_height=block_height), rows, arity
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None,) * 5, (None, None, None, None, ""), (1, "a", "", 0, "é" * 2_000_000)]
    rows += [(2, "a", "-", 1, "x")] * 3 + [
        (2, "a", None, 1, "x"),
        (None, "a", "1:", 2, ""),
    ]
    colliding_columns = dict.fromkeys(
        ["tree", "node", "root", "position", "a.b"], F.lit("mine")
    )
    docs_df = make_df(spark, SCHEMA, rows).withColumns(colliding_columns)
    manifest_df = build_manifest(docs_df, keep=list(colliding_columns))
    assert_matches_reference(manifest_df, rows)
    assert set(rows_of(manifest_df.select("tree", "node", "`a.b`"))) == {("mine",) * 3}
    assert [
        row.verified for row in verify_documents(docs_df, manifest_df).collect()
    ] == [True] * 8


def test_handles_single_document_and_empty_input(spark):
    rows = corpus({"a": 1})
    entry = build_manifest(make_df(spark, SCHEMA, rows)).first()
    assert (entry.leaf, entry.subroot, entry.root, entry.witness) == (
        *[hash_leaf(rows[0])] * 3,
        [],
    )
    assert build_manifest(make_df(spark, SCHEMA, [])).count() == 0


def test_only_changed_and_unknown_documents_fail_verification(spark):
    rows = corpus({"a": 20, "b": 4})
    manifest_df = build_manifest(make_df(spark, SCHEMA, rows), block_height=2)
    changed_rows = [
        (*rows[0][:4], "forged"),
        (rows[1][0], "moved", *rows[1][2:]),
        (99, *rows[2][1:]),
    ]
    results = verify_documents(
        make_df(spark, SCHEMA, changed_rows + rows[5:]), manifest_df
    ).collect()
    assert len(results) == 22
    failed_roots = {row.doc_id: row.folded_root for row in results if not row.verified}
    assert set(failed_roots) == {-5, -4, 99} and failed_roots[99] is None
    computed_hash = hash_leaf(changed_rows[0])
    for left, right in next(
        entry[4] for entry in build_reference_manifest(rows) if entry[0] == -5
    ):
        computed_hash = digest(left, computed_hash, right)
    assert failed_roots[-5] == computed_hash


def test_manifest_diff_reports_added_removed_and_changed_documents(spark):
    unchanged = [
        (1, "kept", "aa", 1, "x"),
        (2, "kept", None, None, None),
        (3, "a", "aa", 1, "x"),
    ]
    before = [(4, "a", "aa", 1, "x"), (5, "a", "aa", 1, "x"), (None, None, None, 0, "")]
    after = [
        (4, "a", "aa", 1, "y"),
        (5, "b", "aa", 1, "x"),
        (None, None, None, 0, None),
        unchanged[2],
    ]
    old_df, new_df = (
        build_manifest(make_df(spark, SCHEMA, unchanged + rows))
        for rows in (before, after)
    )
    changed = [("a", 4, "changed"), (None, None, "changed")]
    moved = [("a", 5, "removed"), ("b", 5, "added")]
    duplicated = [("a", 3, "added")]
    assert to_multiset(compare_manifests(old_df, new_df)) == to_multiset(
        changed + moved + duplicated
    )
    assert compare_manifests(old_df, old_df).count() == 0
    assert to_multiset(compare_manifests(old_df, new_df.limit(0)).select("change")) == {
        ("removed",): 6
    }


def test_job_matches_reference_manifest(spark, corpus_dir):
    rows = [
        tuple(row[name] for name in FIELDS)
        for row in read_table_rows(corpus_dir, "documents")
    ]
    assert_matches_reference(jobs.document_manifest(spark, corpus_dir), rows)

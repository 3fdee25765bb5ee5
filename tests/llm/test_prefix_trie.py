"""Test the prefix trie against a dict-based reference. All conversations are synthetic."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from chartferry.llm import jobs, prefix_trie
from chartferry.llm.prefix_trie import build_prefix_trie
from tests.llm.support import read_table_rows
from tests.support import to_multiset, make_df, session_settings, written_plans

SCHEMA = "conv_id long, turn long, role string, text string"


def build_reference_trie(conversations):
    """Compute the trie's first eight columns from a mapping of ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    nodes = Counter()
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_stats = ids_by_prefix[prefix], children[prefix]
        word_count = (
            len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        )
        leaf_count = sum(child[0] for child in child_stats) or 1
        saved_words = (len(ids) - 1) * word_count + sum(
            child[1] for child in child_stats
        )
        terminal_ids = ",".join(
            str(member_id)
            for member_id in ids
            if len(conversations[member_id]) == len(prefix)
        )
        node_fields = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            len(child_stats),
        )
        nodes[
            *node_fields,
            leaf_count,
            saved_words,
            sha256(terminal_ids.encode()).hexdigest(),
        ] += 1
        children[prefix[:-1]].append((leaf_count, saved_words))
    return nodes


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 10 * turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    Random(0).shuffle(rows)
    return make_df(spark, SCHEMA, rows)


def collect_nodes(trie_df):
    return to_multiset(trie_df.select(trie_df.columns[:8]))


def generate_branching_conversations(seed):
    rng, conversations = Random(seed), {0: []}
    turns = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("", "a b", "a\tb c\xa0d")
    ]
    for conv_id in rng.sample(range(-40, 200), 70):
        base_turns = rng.choice(list(conversations.values()))
        prefix = base_turns[
            : rng.choice([len(base_turns), rng.randint(0, len(base_turns))])
        ]
        conversations[conv_id] = prefix + rng.choices(
            turns, k=rng.choice([0, 0, 1, 3, 9])
        )
    return conversations


@pytest.mark.parametrize("columns", [1, 3, 8])
def test_trie_matches_reference_for_any_block_width(spark, columns):
    conversations = generate_branching_conversations(columns)
    conv_ids_df = make_df(
        spark, "conv_id long", [(conv_id,) for conv_id in [*conversations, None]]
    )
    trie_df = build_prefix_trie(
        make_turns_df(spark, conversations), conv_ids_df, columns=columns
    )
    assert collect_nodes(trie_df) == build_reference_trie(conversations)


def test_splits_long_conversations_and_large_duplicate_groups(
    spark, large, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "_CHUNK_BITS", 3)
    long_conversation = [("user", f"turn {i % 3}") for i in range(700)]
    conversations = {i: long_conversation[:2] for i in range(-150, 150)}
    conversations |= {
        1000: long_conversation,
        1001: [*long_conversation[:333], ("user", "else")],
    }
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        with written_plans() as plans:
            trie_df = build_prefix_trie(make_turns_df(spark, conversations))
        assert collect_nodes(trie_df) == build_reference_trie(conversations)
    assert any("rangepartitioning(conv_id" in plan for plan in plans)
    assert any("spark_grouping_id" in plan for plan in plans)


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, None, None),
        (1, -3, "user", long_text),
        (None, 0, "user", "nobody's"),
    ]
    rows += [(2, 5, "", ""), (2, 6, "user", long_text), (2, 6, "user", long_text)]
    rows += [(3, 0, "ab", "c"), (4, 0, "a", "bc")]
    conflicting_columns = dict.fromkeys(
        ["depth", "node", "content", "before", "words"], F.lit("x")
    )
    prefix = [("", ""), ("user", long_text)]
    expected = {1: prefix, 2: [*prefix, prefix[1]], 3: [("ab", "c")], 4: [("a", "bc")]}
    trie_df = build_prefix_trie(
        make_df(spark, SCHEMA, rows).withColumns(conflicting_columns)
    )
    assert collect_nodes(trie_df) == build_reference_trie(expected)


def test_tied_turns_sort_deterministically_and_nodes_reference_parents(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 7, "user", "y"),
        (2, 7, "user", "x"),
    ]
    nodes = build_prefix_trie(make_df(spark, SCHEMA, rows)).orderBy("depth").collect()
    assert [node.n_convs for node in nodes] == [2, 2, 2]
    assert [node.parent_node_id for node in nodes] == [
        None,
        nodes[0].node_id,
        nodes[1].node_id,
    ]


def test_empty_input_produces_empty_trie(spark):
    assert build_prefix_trie(make_df(spark, SCHEMA, [])).count() == 0


def test_job_matches_reference_trie_on_corpus(spark, corpus_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_table_rows(corpus_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert collect_nodes(
        jobs.conversation_prefixes(spark, corpus_dir)
    ) == build_reference_trie(conversations)

"""Build a trie of conversation prefixes to measure savings from prefix caching or shared encoding.

Each conversation is pivoted into positional columns of turn ids, and a single ROLLUP over these
columns aggregates all prefixes; ``grouping_id`` gives each result's depth. A conversation with more
turns than columns is split into blocks, one per row, each keyed by the node at which it starts.

A turn id is a 120-bit hash of the turn's depth, role and text, and a node id is the XOR of the turn
ids on its path. Each block's starting node can therefore be computed without iterating over blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.llm.batches import ship_library, split_batches
from chartferry.llm.documents import freeing_shuffles
from chartferry.operators.joins import join_aggregated
from chartferry.operators.running import RunningAggregate, OrderedRows, running_sum
from chartferry.sources.folders import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_FIELDS = ("high", "low")
# The ids of conversations that end at the same node are serialized in chunks of at most 2 ** 14.
_CHUNK_BITS = 14
_DIGESTS_PER_BATCH = 10_000


def build_prefix_trie(
    turns: DataFrame, members: DataFrame | None = None, *, columns: int = 8
) -> DataFrame:
    """Return one row per distinct conversation prefix, including the empty prefix as the root.

    Turns are ordered by ``turn``, nulls first. Ties are broken by a hash of role and text, and a
    duplicate row counts as an extra turn. A null role or text is treated as empty. Rows with a null
    ``conv_id`` are ignored. Texts of any length are hashed map-side and never shuffled. No task
    collects a whole conversation or all members of a node. With no conversations, the result is
    empty and has no root.

    Args:
        turns: ``conv_id`` (an integer), ``turn``, ``role`` and ``text``.
        members: Additional ``conv_id`` values, used to include conversations with no turns.
        columns: The number of turn columns per block. Does not affect the result.

    Returns:
        Per node: ``conv_id``, its smallest member id, whose turn at ``depth`` is the node's last;
        ``parent_conv_id`` (null at the root); ``n_convs``; ``n_children``; ``n_leaves`` and
        ``saved_tokens``, summed over the node and its descendants, where a node saves ``n_words``
        for every member but one; ``ends_sha256``, the hash of the ascending, comma-joined ids of
        the members that end at the node; ``n_words``, ``node_id`` and ``parent_node_id``.
    """
    if not 1 <= columns <= 60:
        raise ValueError("columns must lie between 1 and 60")
    with freeing_shuffles(turns.sparkSession):
        steps = materialize(_steps(turns, members), "steps")
        blocks = materialize(_build_turn_blocks(steps, columns), "turn-blocks")
        member_aggs = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
        nodes = materialize(
            _aggregate_prefixes(blocks, columns, *member_aggs), "prefixes"
        )
        nodes = materialize(_with_parent_and_child_count(nodes), "trie")

    trie = _with_subtree_totals(nodes, blocks, columns).join(
        _compute_end_digests(steps), "node", "left"
    )
    return trie.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        "n_words",
        _node_id_to_hex(F.col("node")).alias("node_id"),
        F.when(F.col("depth") > 0, _node_id_to_hex(F.col("parent"))).alias(
            "parent_node_id"
        ),
    )


def _steps(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Return ``conv_id``, ``depth`` and ``turn_id`` for each turn and each conversation's root."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turns = turns.where(F.isnotnull("conv_id"))
    hashed = turns.select(
        "conv_id",
        "turn",
        F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)).alias(
            "content"
        ),
        F.regexp_count(text, F.lit(_WORD_PATTERN)).alias("words"),
    )
    ordered = OrderedRows.of(hashed, ["conv_id"], ["turn", "content"])
    numbered = ordered.with_preceding(before=running_sum(F.lit(1))).rows()
    conv_ids = turns.select("conv_id")
    if members is not None:
        conv_ids = conv_ids.union(members.select("conv_id").dropna())
    roots = conv_ids.distinct().selectExpr("conv_id", "0", "X''", "0")
    steps = numbered.selectExpr(
        "conv_id", "before + 1 AS depth", "content", "words"
    ).union(roots)

    turn_hash = F.sha2(
        F.concat("content", F.col("depth").cast("string").cast("binary")), 256
    )
    hash_parts = (
        F.conv(F.substring("placed", 1 + 15 * i, 15), 16, 10).cast("long").alias(field)
        for i, field in enumerate(_HASH_FIELDS)
    )
    return steps.withColumn("placed", turn_hash).select(
        F.col("conv_id").cast("long"),
        "depth",
        F.struct(*hash_parts, "words").alias("turn_id"),
    )


def _build_turn_blocks(steps: DataFrame, columns: int) -> DataFrame:
    """Pivot turn ids into ``turn_N`` columns per conversation block, and add its ``prior`` node."""
    pivot_columns = (
        F.any_value(
            F.when(F.col("depth") % columns == i, F.col("turn_id")), True
        ).alias(name)
        for i, name in enumerate(_turn_columns(columns))
    )
    by_block = steps.groupBy("conv_id", F.expr(f"depth DIV {columns}").alias("block"))
    blocks = by_block.agg(*pivot_columns, _path_id().alias("own"))

    def running_xor(field: str) -> RunningAggregate:
        return RunningAggregate(
            F.col("own")[field],
            F.bit_xor,
            lambda value, _: F.bit_xor(value),
            lambda a, b: F.zeroifnull(a).bitwiseXOR(F.zeroifnull(b)),
        )

    ordered = OrderedRows.of(blocks, ["conv_id"], ["block"], like=steps)
    chained = ordered.with_preceding(
        **{field: running_xor(field) for field in _HASH_FIELDS}
    ).rows()
    return chained.withColumn("prior", F.struct(*_HASH_FIELDS)).drop(
        "own", *_HASH_FIELDS
    )


def _aggregate_prefixes(
    blocks: DataFrame, columns: int, *aggregates: Column
) -> DataFrame:
    """Aggregate over each node's members, and add ``node``, ``parent``, ``depth``, ``n_words``."""
    names = _turn_columns(columns)
    rolled_up = blocks.rollup("block", "prior", *names).agg(
        (columns - F.bit_count(F.grouping_id())).alias("taken"), *aggregates
    )
    # A group with no last turn is either not a node or holds conversations that ended earlier.
    last_turn = F.coalesce(
        *(F.when(F.col("taken") == i, F.col(n)) for i, n in enumerate(names, 1))
    )
    nodes = rolled_up.withColumn("last", last_turn).where(F.isnotnull("last"))
    nodes = nodes.withColumn("node", _xor_ids("prior", *names))
    derived_columns = {
        "parent": _xor_ids("node", "last"),
        "depth": F.col("block") * columns + F.col("taken") - 1,
        "n_words": F.col("last.words").cast("long"),
    }
    return nodes.withColumns(derived_columns).drop(
        "block", "prior", "taken", "last", *names
    )


def _with_parent_and_child_count(nodes: DataFrame) -> DataFrame:
    """Add ``n_children`` and ``parent_conv_id``. The join handles skewed parent keys."""
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    with_counts = nodes.join(child_counts, "node", "left").fillna(0, "n_children")
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    return join_aggregated(with_counts, parents, "parent")


def _with_subtree_totals(
    nodes: DataFrame, blocks: DataFrame, columns: int
) -> DataFrame:
    """Add ``n_leaves`` and ``saved_tokens`` without traversing the tree.

    Each node is attributed to its smallest member id. The nodes attributed to a node's members are
    its subtree, plus any ancestors that share its smallest member. A second ROLLUP therefore sums
    the per-conversation totals, and a running total subtracts those ancestors.
    """
    leaf_flag = (F.col("n_children") == 0).cast("long")
    saved_tokens = (F.col("n_convs") - 1) * F.col("n_words")
    conv_totals = nodes.groupBy("conv_id").agg(
        F.sum(leaf_flag).alias("leaves"), F.sum(saved_tokens).alias("saved")
    )
    joined = join_aggregated(blocks, conv_totals, "conv_id", "inner")
    sums = (F.sum(name).alias(name) for name in ("leaves", "saved"))
    member_totals = _aggregate_prefixes(joined, columns, *sums).select(
        "node", "leaves", "saved"
    )

    ordered = OrderedRows.of(nodes, ["conv_id"], ["depth"])
    with_ancestor_totals = ordered.with_preceding(
        saved_above=running_sum(saved_tokens)
    ).rows()
    totals = {
        "n_leaves": F.col("leaves"),
        "saved_tokens": F.col("saved") - F.col("saved_above"),
    }
    return with_ancestor_totals.join(member_totals, "node").withColumns(totals)


def _compute_end_digests(steps: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for each ``node`` at which a conversation ends.

    SHA-256 must read its input sequentially. The ids are sorted and serialized in chunks across
    the cluster, and the chunks are then streamed through the hash one at a time.
    """
    ship_library(steps.sparkSession)
    end_nodes = steps.groupBy("conv_id").agg(_path_id().alias("node"))
    ids_csv = F.concat_ws(
        ",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    )
    by_chunk = end_nodes.groupBy(
        "node.high", "node.low", F.shiftright("conv_id", _CHUNK_BITS)
    )
    chunks = by_chunk.agg(ids_csv.cast("binary")).toDF(*_HASH_FIELDS, "chunk", "ids")
    ordered = (
        chunks.repartition(*_HASH_FIELDS)
        .sortWithinPartitions(*_HASH_FIELDS, "chunk")
        .drop("chunk")
    )
    digests = ordered.mapInArrow(
        _hash_chunks, "high long, low long, ends_sha256 string"
    )
    return digests.select(F.struct(*_HASH_FIELDS).alias("node"), "ends_sha256")


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(chunks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(chunks)[-1])
        for *_, ids in chunks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (
        row
        for batch in split_batches(batches)
        for row in zip(*batch.to_pydict().values())
    )
    digests = (
        (*node, compute_digest(chunks))
        for node, chunks in groupby(rows, itemgetter(0, 1))
    )
    while batch_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(
            list(zip(*batch_rows)), names=[*_HASH_FIELDS, "ends_sha256"]
        )


def _turn_columns(count: int) -> list[str]:
    return [f"turn_{i}" for i in range(count)]


def _path_id() -> Column:
    """Return an aggregate expression that XORs the ``turn_id`` values in a group."""
    return F.struct(
        *(F.bit_xor(F.col("turn_id")[field]).alias(field) for field in _HASH_FIELDS)
    )


def _xor_ids(*ids: str) -> Column:
    """XOR the given id columns, ignoring nulls."""

    def xor_field(field: str) -> Column:
        return F.expr(
            " ^ ".join(f"zeroifnull({id_column}.{field})" for id_column in ids)
        )

    return F.struct(*(xor_field(field).alias(field) for field in _HASH_FIELDS))


def _node_id_to_hex(node: Column) -> Column:
    return F.lower(
        F.concat(*(F.lpad(F.hex(node[field]), 15, "0") for field in _HASH_FIELDS))
    )

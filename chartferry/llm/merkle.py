"""A Merkle manifest: one hash for a dataset, one per source, and a proof for every document.

Leaves are appended one by one to a tree that keeps only its open subtrees. Each of those carries
the partial witnesses of its leaves, and whenever a run of siblings completes they all grow by a
step. Tasks do this for aligned blocks of leaves. The blocks' roots are then appended in the same
way, tier upon tier, and a block's witness continues those of its leaves.

Hashes are lowercase hexadecimal SHA-256, and a parent is the hash of its children's text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartferry.llm.batches import named, ship_library
from chartferry.llm.documents import freeing_shuffles
from chartferry.operators.joins import join_null_safe
from chartferry.operators.running import number_rows_per_key
from chartferry.sources.folders import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MANIFEST_COLUMNS = ("position", "leaf", "subroot", "root", "witness")

_SUBTREE_RESULT_SCHEMA = (
    "top string, witness array<struct<before: string, after: string>>"
)


class _Subtree(NamedTuple):
    digest: str
    witnesses: list[list[tuple[str, str]]]


class WitnessTree:
    """A Merkle tree that grows by appending, and builds every leaf's witness as it goes.

    Attributes:
        witnesses: Per leaf and level, the siblings before and after the path, each side joined.
    """

    def __init__(self, arity: int) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        self._arity = arity
        self._open: list[list[_Subtree]] = []

    def append(self, digest: str) -> None:
        """Add a leaf, or the root of a block of leaves."""
        self.witnesses.append([])
        self._add(0, _Subtree(digest, self.witnesses[-1:]))

    def close(self, height: int = 0) -> str:
        """Complete the short runs at the right edge, up to at least ``height``; return the root."""
        level = 0
        while level < max(height, len(self._open) - 1) or len(self._open[level]) > 1:
            if self._open[level]:
                self._complete(level)
            level += 1
        return self._open[level][0].digest

    def _add(self, level: int, subtree: _Subtree) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append(subtree)
        if len(self._open[level]) == self._arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        digests = [subtree.digest for subtree in run]
        witnesses = []
        for place, subtree in enumerate(run):
            step = "".join(digests[:place]), "".join(digests[place + 1 :])
            for witness in subtree.witnesses:
                witness.append(step)
            witnesses += subtree.witnesses
        parent = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._add(level + 1, _Subtree(parent, witnesses))


def build_manifest(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    fields: Sequence[str] = FIELDS,
    arity: int = 3,
    block_height: int = 6,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Commit to all documents, and give each the witness that ties it to the root.

    A source's leaves ascend by id. While several nodes remain, every ``arity`` in a row become
    their hash, as does a shorter last run; a lone leaf is its own subroot. The subroots, ordered
    bytewise by source, give the root in the same way.

    Null sources form a source of their own, and it and null ids come first. Equal ids are ordered
    by leaf, and each repeated row is a leaf. Null and empty fields hash differently. A text of any
    length is hashed whole where it is read, and never shuffled.

    Args:
        fields: The columns that a leaf commits to; see :func:`leaf_hash`.
        block_height: A task holds ``arity ** block_height`` nodes at once, however large a source
            is. It never changes the result.
        keep: Further columns to carry along, such as a file name.

    Returns:
        Per row: the id, the source, ``position`` in that source, ``leaf``, ``subroot``, ``root``,
        ``witness`` (per level, the siblings ``before`` and ``after``) and the kept columns.
    """
    if arity < 2 or block_height < 1:
        raise ValueError("arity must be at least 2, and block_height at least 1")
    ship_library(docs.sparkSession)
    kept = [
        name for name in keep if name.lower() not in (doc_id, source, *MANIFEST_COLUMNS)
    ]
    carried = [f"kept_{number}" for number in range(len(kept))]
    leaves = docs.select(
        named(source), named(doc_id), leaf_hash(*fields), *map(named, kept)
    )

    with freeing_shuffles(docs.sparkSession):
        leaves = materialize(leaves.toDF("tree", "id", "node", *carried), "leaves")
        leaves = number_rows_per_key(leaves, ["tree"], ["id", "node"], "position")
        below, subroots = _build_merkle_trees(leaves, arity, block_height)
        sources = subroots.selectExpr("0 AS tree", "tree AS source", "top AS node")
        sources = number_rows_per_key(sources, ["tree"], ["source"], "position")
        above, _ = _build_merkle_trees(sources, arity, block_height)

    above = above.selectExpr("source AS tree", "top AS root", "witness AS further")
    return join_null_safe(below, above, ["tree"]).select(
        F.col("id").alias(doc_id),
        F.col("tree").alias(source),
        "position",
        F.col("node").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.concat("witness", "further").alias("witness"),
        *(F.col(slot).alias(name) for slot, name in zip(carried, kept)),
    )


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    *,
    doc_id: str = "doc_id",
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Check a copy of some or all documents against their manifest.

    Each row is folded along the witness of its id. Where an id has several, that of an equal leaf
    is taken, or else that of its least leaf. Null ids match each other.

    Returns:
        Per row: the id, ``folded_root`` (null if the manifest lacks the id) and ``verified``.
    """
    entries = manifest.select(
        named(doc_id).alias("id"), "leaf", "position", "root", "witness"
    )
    proof = F.min(F.struct("leaf", "position", "root", "witness"))
    by_leaf = entries.groupBy("id", "leaf").agg(proof.alias("own"))
    by_id = by_leaf.groupBy("id").agg(F.min("own").alias("least"))
    shown = docs.select(named(doc_id).alias("id"), leaf_hash(*fields).alias("leaf"))
    shown = join_null_safe(shown, by_leaf, ["id", "leaf"], "left")
    shown = join_null_safe(shown, by_id, ["id"], "left")
    proofs = shown.withColumn("proof", F.coalesce("own", "least"))
    proofs = proofs.select("id", "leaf", "proof.root", "proof.witness")
    return proofs.select(F.col("id").alias(doc_id), *verify_witness(F.col("leaf")))


def compare_manifests(
    old: DataFrame, new: DataFrame, *, doc_id: str = "doc_id", source: str = "source"
) -> DataFrame:
    """The documents in which two editions of a dataset differ, from their manifests alone.

    A source whose subroot is the same in both is left out before its leaves are grouped. Null ids
    and sources match each other, and a row that is repeated more or less often is a difference. A
    document that moves is removed from one source and added to the other.

    Returns:
        Per source and id that differs: ``change``, which is added, removed or changed.
    """

    def entries(manifest: DataFrame) -> DataFrame:
        keys = named(source).alias("tree"), named(doc_id).alias("id")
        return manifest.select(*keys, "leaf", "position", "subroot")

    def in_changed_sources(own: DataFrame, other: DataFrame, sign: int) -> DataFrame:
        subroots = entries(other).where("position = 0").select("tree", "subroot")
        leaves = join_null_safe(
            entries(own), subroots, ["tree", "subroot"], "left_anti"
        )
        return leaves.withColumn("sign", F.lit(sign))

    signed = in_changed_sources(old, new, -1).unionByName(
        in_changed_sources(new, old, 1)
    )
    gains = (
        signed.groupBy("tree", "id", "leaf")
        .agg(F.sum("sign").alias("gain"))
        .where("gain != 0")
    )
    change = F.when(F.min("gain") > 0, "added").when(F.max("gain") < 0, "removed")
    changes = gains.groupBy("tree", "id").agg(change.otherwise("changed"))
    return changes.toDF(source, doc_id, "change")


def leaf_hash(*fields: Column | str) -> Column:
    """The hash of the fields as text: each ``-`` if null, else its byte count, ``:`` and itself."""
    texts = [
        (named(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    framed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(text, F.lit("-")) for text in framed)), 256)


def verify_witness(leaf: Column) -> list[Column]:
    """``folded_root``, where a leaf and the row's ``witness`` lead, and if that is its ``root``."""
    folded = F.aggregate(
        "witness",
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )
    return [
        folded.alias("folded_root"),
        F.expr("(folded_root = root) IS TRUE").alias("verified"),
    ]


def witness_digest(witness: Column | str = "witness") -> Column:
    """The hash of all siblings in a witness, level by level and from left to right."""
    steps = F.transform(witness, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(steps, ""), 256)


def _build_merkle_trees(
    nodes: DataFrame, arity: int, height: int
) -> tuple[DataFrame, DataFrame]:
    """Build one tree per ``tree`` over the digests ``node``, given their ``position`` from 0.

    Returns:
        The nodes with their tree's ``top`` and their ``witness``; and ``tree`` and ``top`` alone.
    """
    blocked = nodes.withColumn("block", F.expr(f"position DIV {arity**height}"))
    added = StructType.fromDDL(_SUBTREE_RESULT_SCHEMA)
    top_field, witness_field = to_arrow_schema(added)

    def append_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree = WitnessTree(arity)
        for digest in block["node"].to_pylist():
            tree.append(digest)
        # A block after the first has siblings, so even a short one rises to the full height.
        top = tree.close(height if block["block"][0].as_py() else 0)
        witnesses = pa.array(tree.witnesses, witness_field.type)
        block = block.append_column(top_field, pa.repeat(top, len(block)))
        return block.append_column(witness_field, witnesses)

    schema = StructType([*blocked.schema, *added]).toNullable()
    tier = materialize(
        blocked.groupBy("tree", "block").applyInArrow(append_block, schema), "tier"
    )
    roots = tier.where(F.col("position") % arity**height == 0)
    if tier.where("block > 0").isEmpty():
        return tier.drop("block"), roots.select("tree", "top")

    next_tier = roots.selectExpr("tree", "block AS position", "top AS node")
    above, tops = _build_merkle_trees(next_tier, arity, height)
    above = above.selectExpr("tree", "position AS block", "top", "witness AS further")
    joined = join_null_safe(tier.drop("top"), above, ["tree", "block"])
    extended = joined.withColumn("witness", F.concat("witness", "further"))
    return extended.drop("block", "further"), tops

"""Exact near-duplicate grouping using a size-aware Jaccard similarity join on word shingles.

The signatures of similar sets share at least two shingles (see ``shingles``). Candidate pairs are
generated as in Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees" (2018).
Small sets enumerate every two-shingle subset of their signature and are joined on those subsets.
Large sets have too many subsets, so they scan their shingles' inverted lists and count
co-occurrences. The boundary between small and large minimizes the estimated cost. Every candidate
pair is then verified against the full sets.

Only connected components are needed, so sets already known to be connected are never compared.
Before the join, each dense group of near duplicates is linked to its most representative member
(its leader) and becomes one cluster. Dense groups without such a leader are contracted in rounds,
with a few comparisons per cluster in each. The cost of a dense group therefore scales with its
members rather than its pairs. Inverted lists are never truncated and no candidates are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartferry.llm.documents import document_key, freeing_shuffles, temp_column_name
from chartferry.llm.shingles import SKETCH_WORDS, deduplicate_texts, profile_sets
from chartferry.operators.graphs import connected_components
from chartferry.operators.joins import join_aggregated
from chartferry.sources.folders import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

CROWD = 8
"""Inverted list length above which a round of linking sets to the list's leader is worthwhile."""
CIRCLE = 32
"""Target size of the buckets in which list entries are paired in the first contraction round."""
TRIES = 2
"""Number of candidate pairs verified per cluster in the first contraction round."""
TILE = 1024
"""Approximate entries per side of the tiles that spread a long list's comparisons across tasks."""
ENTRY_COST = 30
"""Cost of creating and shuffling a list entry, measured in pairwise entry comparisons."""
TASK_COST = 100_000
"""Cost of launching a task (about 10 ms), measured in pairwise entry comparisons."""

_SKETCH = [f"sketch_{word}" for word in range(SKETCH_WORDS)]


def group_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: Column | str = "doc_id",
    text: str = "text",
    words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Group documents that are linked, directly or transitively, by similar shingle sets.

    Two documents are linked if their Jaccard similarity is at least ``threshold``. The comparison
    uses integer arithmetic, so exact ties are included. Texts of any length are shingled in full,
    as in ``hash_shingles``. Null texts and texts without words are never linked. Each row is
    grouped by its own text, so duplicate rows share a group, and rows with null or duplicate ids
    are treated like any other.

    Args:
        doc_id: A column of any orderable type.
        words: Number of words per shingle.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id`` for each row. ``component_id`` is the
        minimum id in the group, and is null only if every id in the group is null.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be at least 1, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    id_col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    with scratch_scope() as persist_result, freeing_shuffles(docs.sparkSession):
        texts = deduplicate_texts(docs, id_col, text)
        profiles = materialize(profile_sets(texts, words, ratio), "profiles")
        sets = _deduplicate_sets(profiles)
        labels = connected_components(SizeAwareJoin(sets, ratio).links())
        members = sets.join(labels, "node", "left").select(
            "fingerprint",
            "least_id",
            F.coalesce("component", "node").alias("component"),
        )
        min_ids = members.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        set_components = join_aggregated(members, min_ids, "component").select(
            "fingerprint", "component_id"
        )
        text_components = profiles.join(set_components, "fingerprint", "left").select(
            "digest", "size", F.coalesce("component_id", "id").alias("least_id")
        )
        groups = texts.members.join(text_components, "digest").selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            "IF(size > 0, least_id, id) AS component_id",
        )
        return persist_result(groups, "near-copies")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, in each :func:`group_near_duplicates` group.

    Null ids sort last. Rows with the same id and text are deduplicated.
    """
    key_col = temp_column_name()
    row_num_col = temp_column_name()
    doc_key = document_key(doc_id, text)
    groups = group_near_duplicates(
        docs, doc_id=doc_key, text=text, words=words, threshold=threshold
    )
    duplicate_keys = groups.where("doc_id != component_id").select(
        F.col("doc_id").alias(key_col)
    )
    canonical_docs = docs.withColumn(key_col, doc_key).join(
        duplicate_keys, key_col, "left_anti"
    )
    numbered = canonical_docs.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return numbered.where(F.col(row_num_col) == 1).drop(key_col, row_num_col)


@dataclass(frozen=True)
class SizeAwareJoin:
    """Similarity self-join of distinct sets, each a ``profile_sets`` row with a numeric ``node``.

    An inverted list entry is a row with ``key``; ``position``, the index of the key's last shingle
    in the ordered set; and ``set``, a struct of the set metadata used by the candidate filters.
    """

    sets: DataFrame
    threshold: Fraction

    def links(self) -> DataFrame:
        """Return enough edges between similar nodes ``a`` and ``b`` to connect all similar sets."""
        leader_edges = self._follow_leaders()
        entries, contraction_edges = self._contract_crowds(self._entries(leader_edges))
        signatures = materialize(_build_signatures(entries), "signatures")
        boundary = cheapest_boundary(self._costs(signatures))
        small_pairs = self._by_subsets(signatures, boundary)
        large_pairs = self._by_lists(entries, boundary)
        join_edges = self._similar(small_pairs.unionByName(large_pairs))
        return reduce(
            DataFrame.unionByName, [leader_edges, *contraction_edges, join_edges]
        )

    def _by_subsets(self, signatures: DataFrame, boundary: int) -> DataFrame:
        """Generate candidate pairs in which both sets have at most ``boundary`` shingles."""
        small_sets = signatures.where(F.col("set.size") <= boundary)
        exploded = small_sets.select(
            "*", F.posexplode("shingles").alias("index", "last")
        )
        subsets = exploded.withColumn(
            "first", F.explode(F.slice("shingles", 1, "index"))
        ).select(
            F.xxhash64("first.key", "last.key").alias("key"),
            "last.position",
            "set",
            "cluster",
        )
        return self._meetings(
            materialize(self._with_rivals(subsets), "subsets")
        ).distinct()

    def _by_lists(self, entries: DataFrame, boundary: int) -> DataFrame:
        """Generate candidate pairs in which either set has more than ``boundary`` shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        eligible_entries = entries.where(
            denominator * F.col("set.size") > numerator * boundary
        )
        cooccurrences = self._meetings(eligible_entries, above=boundary)
        return (
            cooccurrences.groupBy("a", "b").count().where("count >= 2").select("a", "b")
        )

    def _costs(self, signatures: DataFrame) -> list[tuple[int, float, float]]:
        """Return (maximum size, subset enumeration cost, list scan cost) for each size bucket.

        The candidate count of a set's subsets is estimated from its two rarest shingles.
        """
        rarest_pair_key = F.xxhash64(
            F.col("shingles")[0]["key"], F.col("shingles")[1]["key"]
        )
        probes = signatures.select(
            rarest_pair_key.alias("key"),
            F.col("shingles")[1]["position"].alias("position"),
            F.size("shingles").cast("double").alias("count"),
            "set",
            "cluster",
            "list_cost",
        )
        subset_count = F.col("count") * (F.col("count") - 1) / 2
        subset_cost = subset_count * (
            ENTRY_COST + F.coalesce(_candidate_count(), F.lit(0))
        )
        size_buckets = self._with_rivals(probes, "left").groupBy(
            F.ceil(2 * F.log2("set.size"))
        )
        costs = size_buckets.agg(
            F.max("set.size"), F.sum(subset_cost), F.sum("list_cost")
        )
        return [tuple(row[1:]) for row in costs.collect()]

    def _entries(self, leader_edges: DataFrame) -> DataFrame:
        """Build the inverted index of signatures. A set's ``cluster`` is its leader or itself."""
        sketch = [
            F.col("sketch")[word].alias(name) for word, name in enumerate(_SKETCH)
        ]
        clustered = self.sets.join(leader_edges, F.col("node") == F.col("a"), "left")
        entries = clustered.select(
            F.posexplode("signature").alias("index", "key"),
            F.struct("commonness", "node", "size", "own", *sketch).alias("set"),
            F.coalesce("b", "node").alias("cluster"),
        )
        return entries.withColumn("position", F.col("set.own") + F.col("index")).drop(
            "index"
        )

    def _follow_leaders(self) -> DataFrame:
        """Link sets ``a`` in long lists to a similar leader ``b`` while the pair count halves."""
        leader_edges = self.sets.select(
            F.col("node").alias("a"), F.col("node").alias("b")
        ).limit(0)
        prev_pair_count = inf
        while True:
            unassigned = self._entries(leader_edges).where("cluster = set.node")
            leader = F.max(F.struct("set", "position")).alias("y")
            list_stats = unassigned.groupBy("key").agg(
                F.count("*").alias("length"), leader
            )
            long_lists, metrics = materialize_with_metrics(
                list_stats.where(F.col("length") > CROWD),
                "crowds",
                {"pairs": F.sum(F.pow("length", 2))},
            )
            pair_count = metrics["pairs"]
            if not pair_count or pair_count > prev_pair_count / 2:
                return leader_edges
            entries = unassigned.select("key", F.struct("set", "position").alias("x"))
            candidates = entries.join(long_lists, "key").where(
                "x.set.node != y.set.node"
            )
            by_node = candidates.where(self._may_link()).groupBy(
                F.col("x.set.node").alias("a")
            )
            edges = self._similar(by_node.agg(F.max("y.set")["node"].alias("b")))
            leader_edges = leader_edges.unionByName(materialize(edges, "followers"))
            prev_pair_count = pair_count

    def _contract_crowds(self, entries: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        """Merge linked clusters in rounds for as long as a round is cheaper than the join.

        Contraction is skipped if the join's comparisons would cost less than launching its tasks.
        Each round doubles the number of candidates sampled per remaining cluster. If a round does
        not halve the total candidate count, the next one uses larger buckets.

        Returns:
            The entries that still have candidates, with updated clusters, and each round's edges.
        """
        edges_by_round = []
        bucket_scale = 1
        prev_total = inf
        metric_exprs = {
            "mean": F.avg(_candidate_count()),
            "all": F.sum(_candidate_count().cast("double")),
        }
        n_tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        while True:
            entries, metrics = materialize_with_metrics(
                self._with_rivals(entries), "entries", metric_exprs
            )
            if not edges_by_round and (metrics["all"] or 0) <= n_tasks * TASK_COST:
                return entries, edges_by_round
            bucket_scale *= 4 if (metrics["all"] or 0) > prev_total / 2 else 1
            if (metrics["mean"] or 0) <= ENTRY_COST + bucket_scale * CIRCLE:
                return entries, edges_by_round
            similar_pairs = self._similar(
                self._tries(entries, bucket_scale, len(edges_by_round))
            )
            edges = similar_pairs.selectExpr("cluster_a AS a", "cluster_b AS b")
            edges, edge_metrics = materialize_with_metrics(
                edges, "links", {"links": F.count("*")}
            )
            if not edge_metrics["links"]:
                return entries, edges_by_round
            labels = connected_components(edges).withColumnRenamed("node", "cluster")
            entries = entries.join(labels, "cluster", "left").select(
                "key",
                "position",
                "set",
                F.coalesce("component", "cluster").alias("cluster"),
            )
            edges_by_round = [*edges_by_round, edges]
            prev_total = metrics["all"]

    def _tries(
        self, entries: DataFrame, bucket_scale: int, round_number: int
    ) -> DataFrame:
        """Sample a few candidate pairs (``a``, ``b``) per cluster from each list's hash buckets."""
        n_buckets = F.ceil(F.col("length") / (bucket_scale * CIRCLE))
        bucket = F.pmod(
            F.xxhash64("key", "set.node", F.lit(round_number)), n_buckets
        ).alias("circle")
        entry = F.struct("set", "position", "cluster")
        minority_entries = entries.where("cluster != main").select(
            "key", bucket, entry.alias("x")
        )
        pairs = minority_entries.join(
            entries.select("key", bucket, entry.alias("y")), ["key", "circle"]
        )
        candidates = pairs.where(
            F.expr("x.cluster != y.cluster") & self._may_link()
        ).selectExpr(
            f"xxhash64(x.set.node, y.set.node, {round_number}) AS draw",
            "x.set.node AS a",
            "y.set.node AS b",
            "x.cluster AS cluster_a",
            "y.cluster AS cluster_b",
        )
        sample_groups = candidates.groupBy(
            "cluster_a", F.pmod("draw", F.lit(TRIES << round_number))
        )
        sampled = sample_groups.agg(
            F.min(F.struct("draw", "a", "b", "cluster_b")).alias("pair")
        )
        return sampled.select("pair.a", "pair.b", "cluster_a", "pair.cluster_b")

    def _with_rivals(self, entries: DataFrame, how: str = "inner") -> DataFrame:
        """Join entries to the statistics of the inverted lists that can still produce a new edge.

        The statistics are ``length``, ``main`` (the cluster with the most entries) and
        ``outsiders`` (the number of entries in other clusters). In a similar pair, the shared
        shingles start early enough in the smaller set to match a set of equal size, so lists with
        no entry in that prefix are pruned.
        """
        size = F.col("set.size")
        is_in_prefix = self._reaches(size - F.col("position") + 1, size, size)
        cluster_stats = entries.groupBy("key", "cluster").agg(
            F.count("*").alias("n"), F.max(is_in_prefix).alias("early")
        )
        list_stats = cluster_stats.groupBy("key").agg(
            F.sum("n").alias("length"),
            F.max(F.struct("n", "cluster"))["cluster"].alias("main"),
            (F.sum("n") - F.max("n")).alias("outsiders"),
            F.max("early").alias("early"),
        )
        candidate_lists = list_stats.where("outsiders > 0 AND early").drop("early")
        return join_aggregated(entries, candidate_lists, "key", how)

    def _meetings(self, entries: DataFrame, above: int = 0) -> DataFrame:
        """Return cross-cluster pairs (``a``, ``b``) that pass the filters, once per shared list.

        At least one set in each pair must have more than ``above`` shingles.
        """

        def assign_tiles(
            df: DataFrame, side: str, axis: str, other_axis: str
        ) -> DataFrame:
            """Hash each entry to one slice of ``axis`` and replicate it across ``other_axis``."""
            n_slices, n_other_slices = (
                F.ceil(F.col(name) / TILE) for name in (axis, other_axis)
            )
            return df.select(
                "key",
                F.pmod(F.xxhash64("set.node"), n_slices).alias(axis),
                F.explode(F.sequence(F.lit(0), n_other_slices - 1)).alias(other_axis),
                F.struct("set", "position", "cluster", "main").alias(side),
            )

        minority_entries = assign_tiles(
            entries.where("cluster != main"), "x", "outsiders", "length"
        )
        all_entries = assign_tiles(entries, "y", "length", "outsiders")
        pairs = minority_entries.join(all_entries, ["key", "outsiders", "length"])
        is_canonical_order = F.expr("y.cluster = y.main OR x.cluster < y.cluster")
        has_large_set = F.greatest("x.set.size", "y.set.size") > above
        candidates = pairs.where(is_canonical_order & has_large_set & self._may_link())
        nodes = ["x.set.node", "y.set.node"]
        return candidates.select(
            F.least(*nodes).alias("a"), F.greatest(*nodes).alias("b")
        )

    def _may_link(self) -> Column:
        """Build the positional and sketch filter for entries ``x`` and ``y``.

        It never rejects entries at the first two shared shingles of a similar pair. The overlap
        bound assumes at most one common shingle before these entries. Each differing sketch bit
        implies a ``shared`` shingle that only one of the two sets contains.
        """
        hamming_sql = " + ".join(
            f"bit_count(x.set.{name} ^ y.set.{name})" for name in _SKETCH
        )
        max_overlap = F.least(
            F.expr("x.set.size - x.position + 1"),
            F.expr("y.set.size - y.position + 1"),
            F.expr(
                f"(x.set.size - x.set.own + y.set.size - y.set.own - ({hamming_sql})) DIV 2"
            ),
        )
        return self._reaches(max_overlap, F.col("x.set.size"), F.col("y.set.size"))

    def _similar(self, pairs: DataFrame) -> DataFrame:
        """Keep the node pairs (``a``, ``b``) whose full sets meet the Jaccard threshold."""
        for side in ("a", "b"):
            set_struct = F.struct("size", "shared").alias(f"set_{side}")
            pairs = pairs.join(
                self.sets.select(F.col("node").alias(side), set_struct), side
            )
        overlap = F.size(F.array_intersect("set_a.shared", "set_b.shared")).cast("long")
        is_similar = self._reaches(overlap, F.col("set_a.size"), F.col("set_b.size"))
        return pairs.where(is_similar).drop("set_a", "set_b")

    def _reaches(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (numerator + denominator) * overlap >= numerator * (size + other_size)


def cheapest_boundary(costs: list[tuple[int, float, float]]) -> int:
    """Return the size cutoff for subset enumeration that minimizes the total estimated cost."""
    costs = sorted(costs)
    extra_costs = accumulate(
        (subset_cost - list_cost for _, subset_cost, list_cost in costs), initial=0
    )
    return min(zip(extra_costs, [0, *(size for size, _, _ in costs)]))[1]


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate the sets with non-empty signatures and assign each a numeric ``node`` id."""
    set_columns = ["size", "commonness", "shared", "signature", "sketch"]
    by_set = profiles.where(F.size("signature") > 0).groupBy("fingerprint")
    first_values = [F.first(name).alias(name) for name in set_columns]
    sets = by_set.agg(F.min("id").alias("least_id"), *first_values)
    numbered = sets.withColumns(
        {
            "node": F.monotonically_increasing_id(),
            "own": F.col("size") - F.size("shared"),
        }
    )
    return materialize(numbered, "sets")


def _build_signatures(entries: DataFrame) -> DataFrame:
    """Collect the ordered ``shingles`` and list scan cost of each set with two or more entries."""
    signatures = entries.groupBy("set", "cluster").agg(
        F.sort_array(F.collect_list(F.struct("position", "key"))).alias("shingles"),
        F.sum(ENTRY_COST + _candidate_count().cast("double")).alias("list_cost"),
    )
    return signatures.where(F.size("shingles") >= 2)


def _candidate_count() -> Column:
    return F.expr("IF(cluster = main, outsiders, length - 1)")

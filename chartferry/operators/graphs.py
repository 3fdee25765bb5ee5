"""Graph traversal to any depth, in O(log depth) iterations.

Each iteration is materialized to the shared scratch folder, so losing an executor only requires
recomputing part of one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.sources.folders import materialize

ROOTED = "rooted"
ORPHANED = "orphaned"
CYCLIC = "cyclic"

_JUMPS_PER_PASS = 3


def trace_roots(links: DataFrame, with_paths: bool = False) -> DataFrame:
    """Find the root of every node using pointer jumping.

    Args:
        links: One row per ``node`` with its ``parent``. A root's parent is null or itself.
        with_paths: Also return each node's ``path``, ordered from its topmost ancestor down.

    Returns:
        ``node``; ``outcome``: rooted, orphaned (a parent is missing) or cyclic (the walk enters
        a cycle); ``top``, the node at which the walk ends; and ``depth``, the number of links
        followed. The last two are null for cyclic walks.
    """
    initial_walks = materialize(links.select("node", "parent"), "links").selectExpr(
        "node",
        "node AS top",
        "0 AS depth",
        "nullif(parent, node) AS next",
        f"IF(nullif(parent, node) IS NULL, '{ROOTED}', NULL) AS outcome",
        *["array(node) AS path"] * with_paths,
    )
    # Most nodes are leaves, which no walk passes through. Resolve them with one jump at the end.
    parents = initial_walks.selectExpr("next AS node").distinct()
    parent_walks = _finish_walks(
        materialize(initial_walks.join(parents, "node", "left_semi"), "walks")
    )
    return _jump_pointers(initial_walks, parent_walks).selectExpr(
        "node",
        f"coalesce(outcome, '{CYCLIC}') AS outcome",
        "IF(outcome IS NULL, NULL, top) AS top",
        "IF(outcome IS NULL, NULL, depth) AS depth",
        *["IF(outcome IS NULL, NULL, path) AS path"] * with_paths,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node in their connected component.

    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees.
    The number of nodes that still have an edge at least halves every two iterations.

    Args:
        edges: Undirected edges between the non-null nodes ``a`` and ``b``.

    Returns:
        ``node`` and ``component``, for every node except the smallest in each component.
    """
    edges = _normalize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a AS parent")
        trees = trace_roots(
            endpoints.groupBy("node").agg(F.min("parent").alias("parent"))
        )
        mapping = trees.where("node != top").selectExpr("node", "top AS component")
        mappings.append(materialize(mapping, "components"))
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        )

    labels = (
        mappings.pop() if mappings else edges.selectExpr("b AS node", "a AS component")
    )
    for mapping in reversed(mappings):
        labels = materialize(
            _relabel(mapping, "component", labels).unionByName(labels), "components"
        )
    return labels


def _finish_walks(walks: DataFrame) -> DataFrame:
    """Extend unresolved walks until only the cyclic ones remain unresolved."""
    resolved: list[DataFrame] = []
    span = 1
    while True:
        known_walks = reduce(DataFrame.unionByName, resolved, walks)
        resolved.append(walks.where("outcome IS NOT NULL"))
        walks = walks.where("outcome IS NULL")
        for _ in range(_JUMPS_PER_PASS):
            walks = _jump_pointers(walks, known_walks)
        walks = materialize(walks, "walks")
        span *= _JUMPS_PER_PASS + 1
        unresolved_count, max_depth = walks.selectExpr(
            "count_if(outcome IS NULL)", "max(depth) FILTER (WHERE outcome IS NOT NULL)"
        ).first()
        # Every walk of up to span - 2 links is now resolved. A longer acyclic walk would pass
        # through a node of exactly that depth; without such a node, the rest must be cyclic.
        if not unresolved_count or max_depth is None or max_depth < span - 2:
            return reduce(DataFrame.unionByName, resolved, walks)


def _jump_pointers(walks: DataFrame, known_walks: DataFrame) -> DataFrame:
    """Extend each unresolved walk with the known walk of its ``next`` node."""
    walk_fields = ", ".join(
        column for column in known_walks.columns if column != "node"
    )
    next_walks = known_walks.selectExpr(
        "node AS start", f"struct({walk_fields}) AS ahead"
    )
    # Resolved walks join on their own node to avoid skew on a null join key.
    joined = walks.join(next_walks, F.expr("coalesce(next, node) = start"), "left")
    can_jump = "outcome IS NULL AND start IS NOT NULL"
    return joined.selectExpr(
        "node",
        f"IF({can_jump}, ahead.top, top) AS top",
        f"IF({can_jump}, depth + 1 + ahead.depth, depth) AS depth",
        f"IF({can_jump}, ahead.next, NULL) AS next",
        f"IF({can_jump}, ahead.outcome, coalesce(outcome, '{ORPHANED}')) AS outcome",
        *[f"IF({can_jump}, concat(ahead.path, path), path) AS path"]
        * ("path" in walks.columns),
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order the endpoints so that ``a < b``, and deduplicate the edges."""
    ordered = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct(), "edges")


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, if it has one."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    relabelled = rows.join(lookup, column, "left")
    return relabelled.withColumn(column, F.coalesce("_label", column)).select(
        *rows.columns
    )

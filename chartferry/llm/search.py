"""Exact top-k search by inner product, pruned by covering radii between and within blocks."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chartferry.llm.batches import to_list_array, map_rows
from chartferry.llm.block_balls import OVERSIZED_REGION_BLOCKS, BlockBallIndex
from chartferry.llm.cover_tree import CoverTree, DualTreeSearch
from chartferry.llm.regions import (
    partition_into_regions,
    to_padded_matrix,
    aggregate_per_region,
    relax_lower_bounds,
)
from chartferry.operators.ranking import RANK, top_n_per_key
from chartferry.sources.folders import materialize, scratch_scope

_BLOCK_PAIR = ["query_block", "data_block"]
_NARROW_VECTOR_WIDTH = 64


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    skip_same_id: bool = True,
    block_rows: int = 8192,
    region_count: int = 512,
) -> DataFrame:
    """Return each query's top ``k`` data vectors by inner product, or all if there are fewer.

    The data is covered by balls, and both sides are partitioned into blocks by these regions. An
    oversized region is split by distance into blocks with their own radii, and duplicate vectors
    are spread across blocks, so a task holds two blocks regardless of skew. Each query first probes
    its best candidate block. Its ``k``-th score there is a lower bound that prunes regions and
    blocks by radius, and only the remaining block pairs are shuffled. Each pair is indexed and
    searched with cover trees.

    Ties are broken by the smaller id. Rows are dropped if their id or vector is null, or if a
    component is null or not finite. Rows are deduplicated by id, keeping the smallest vector.
    Shorter vectors, including empty ones, are treated as zero-padded. Very long vectors are scored
    in full, separately from the rest.

    Args:
        vec_id: The integer id column of both sides.
        vector: The array column of both sides. If both hold integers, scores are exact integers; a
            score that overflows a ``long`` is ranked by its rounded value and clamped in the output.
        skip_same_id: Whether to exclude the data row with the same id as the query.
        block_rows: The mean number of vectors per block.
        region_count: The maximum number of regions. Bounds the sample and the broadcast centres.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [df.schema[vector].dataType.elementType for df in (queries, data)]
    kind = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    schema = f"query_id long, vec_id long, score {kind}, rounded double"

    def search(probes: DataFrame, blocks: DataFrame) -> DataFrame:
        def search_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
            return _search_blocks(query_block, data_block, k, skip_same_id)

        block_pairs = materialize(probes.select(*_BLOCK_PAIR).distinct(), "block-pairs")
        probed_blocks = blocks.join(block_pairs, "data_block")
        cogrouped = probes.groupBy(*_BLOCK_PAIR).cogroup(
            probed_blocks.groupBy(*_BLOCK_PAIR)
        )
        return cogrouped.applyInArrow(search_pair, schema)

    with scratch_scope() as keep:
        queries, data = (
            _prepare_vectors(df, vec_id, vector, kind) for df in (queries, data)
        )
        index = _BlockIndex(data, region_count, block_rows)
        first_probes = index.first_visits(queries, k)
        matches = materialize(search(first_probes, index.blocks), "first-scores")
        kth_score = F.when(F.count("*") >= k, F.min("rounded")).alias("floor")
        lower_bounds = matches.groupBy(F.col("query_id").alias("id")).agg(kth_score)
        probes = index.further_visits(
            first_probes.drop("floor").join(lower_bounds, "id", "left")
        )
        matches = matches.unionByName(search(probes, index.blocks))
        top_k = top_n_per_key(
            matches, ["query_id"], [F.desc("rounded"), F.desc("score"), "vec_id"], k
        )
        return keep(
            top_k.select("query_id", F.col(RANK).alias("rank"), "vec_id", "score"),
            "best",
        )


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component ``x`` to the integer ``floor(scale * x)``, or null if it is not finite."""
    return F.transform(
        vector, lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale))
    )


class _BlockIndex:
    """An index that partitions the data into blocks and routes queries to them.

    A probe (or visit) pairs a query's ``id``, ``vector``, ``floor`` and ``query_block`` with a
    ``data_block``. ``floor`` is a lower bound on the query's ``k``-th score, or null if unknown.
    """

    def __init__(self, data: DataFrame, region_count: int, block_rows: int) -> None:
        regions, assigned = partition_into_regions(data, region_count)
        self._is_crowded = regions.counts > OVERSIZED_REGION_BLOCKS * block_rows
        self._counts = np.where(self._is_crowded, 0, regions.counts)
        self._block_rows = block_rows
        self._regions = data.sparkSession.sparkContext.broadcast(regions)
        is_oversized = F.col("region").isin(np.flatnonzero(self._is_crowded).tolist())
        block = self._block(self._counts).alias("data_block")
        self.blocks = assigned.where(~is_oversized).select(block, "id", "vector")
        self._balls = None
        if self._is_crowded.any():
            self._balls = BlockBallIndex(assigned.where(is_oversized), block_rows)
            self.blocks = self.blocks.unionByName(self._balls.blocks)

    def first_visits(self, queries: DataFrame, k: int) -> DataFrame:
        """Return one probe per query, targeting a block in its highest-scoring region."""
        regions = self._regions
        routed = map_rows(
            queries,
            ["vector"],
            lambda rows: [regions.value.most_promising(rows)],
            "region int",
        )
        routed = materialize(routed, "queries")
        query_block = self._block(
            aggregate_per_region(routed, "count(*)", len(self._counts))
        )
        routed = routed.withColumn("query_block", query_block)
        data_block = self._block(self._counts)
        if self._balls:
            best_balls = materialize(
                self._balls.most_promising(routed, k), "best-balls"
            )
            routed = routed.join(best_balls, "id", "left")
            data_block = F.coalesce("ball", data_block)
        null_bound = F.lit(None).cast("double").alias("floor")
        return routed.select(
            "query_block", data_block.alias("data_block"), "id", "vector", null_bound
        )

    def further_visits(self, first_probes: DataFrame) -> DataFrame:
        """Return a probe for each unsearched block where a row may meet the query's lower bound."""
        regions = self._regions
        is_oversized = self._is_crowded
        ends = self._counts.cumsum()
        first_blocks = (ends - self._counts) // self._block_rows
        last_blocks = (ends - 1) // self._block_rows

        def route(vectors: pa.ListArray, lower_bounds: pa.Array) -> list[pa.Array]:
            candidates = regions.value.within_reach(vectors, lower_bounds)
            oversized = [
                np.flatnonzero(row).astype(np.int32)
                for row in candidates & is_oversized
            ]
            return [
                _block_ranges(candidates & ~is_oversized, first_blocks, last_blocks),
                to_list_array(oversized),
            ]

        route_schema = (
            "ranges array<struct<first: long, last: long>>, crowded array<int>"
        )
        routes = map_rows(first_probes, ["vector", "floor"], route, route_schema)
        routes = materialize(
            routes.withColumnRenamed("data_block", "searched"), "routes"
        )
        probes = routes.select("*", F.inline("ranges"))
        probes = probes.withColumn("data_block", F.explode(F.sequence("first", "last")))
        if self._balls:
            region = F.explode("crowded").alias("region")
            ball_queries = routes.select("query_block", region, "id", "vector", "floor")
            ball_probes = routes.join(self._balls.within_reach(ball_queries), "id")
            probes = probes.drop("first", "last").unionByName(ball_probes)
        return probes.where("data_block != searched").select(
            *_BLOCK_PAIR, "id", "vector", "floor"
        )

    def _block(self, counts: np.ndarray) -> Column:
        """Compute a row's block from its region's start offset plus a hashed offset within it."""

        def lookup_by_region(values: np.ndarray) -> Column:
            return F.expr(
                f"array({', '.join(f'{value}L' for value in values)})[region]"
            )

        offset = F.pmod(F.xxhash64("id"), lookup_by_region(counts.clip(1)))
        return F.floor(
            (lookup_by_region(counts.cumsum() - counts) + offset) / self._block_rows
        )


def _block_ranges(
    candidates: np.ndarray, first_blocks: np.ndarray, last_blocks: np.ndarray
) -> pa.ListArray:
    """Merge the blocks of each query's candidate regions into disjoint ranges."""
    queries, regions = np.nonzero(candidates)
    first_blocks = first_blocks[regions]
    last_blocks = last_blocks[regions]
    is_start = np.ones(len(queries), bool)
    is_start[1:] = (queries[1:] != queries[:-1]) | (
        first_blocks[1:] > last_blocks[:-1] + 1
    )
    is_end = np.roll(is_start, -1)
    ranges = pa.StructArray.from_arrays(
        [first_blocks[is_start], last_blocks[is_end]], ["first", "last"]
    )
    offsets = queries[is_start].searchsorted(np.arange(len(candidates) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ranges)


def _is_finite(number: Column) -> Column:
    return F.coalesce(F.abs(number.cast("double")) < float("inf"), F.lit(False))


def _prepare_vectors(rows: DataFrame, vec_id: str, vector: str, kind: str) -> DataFrame:
    vectors = rows.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast(f"array<{kind}>").alias("vector"),
    )
    valid = vectors.where(F.col("id").isNotNull() & F.forall("vector", _is_finite))
    return materialize(
        valid.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _search_blocks(
    queries: pa.Table, data: pa.Table, k: int, skip_same_id: bool
) -> pa.Table:
    """Return each query's top ``k`` per length bucket. Bucketing avoids excessive padding."""
    score_type = data.schema.field("vector").type.value_type
    id_type = pa.int64()
    fields = {
        "query_id": id_type,
        "vec_id": id_type,
        "score": score_type,
        "rounded": pa.float64(),
    }
    schema = pa.schema(fields)
    if not len(queries) or not len(data):
        return schema.empty_table()
    pairs = product(_bucket_by_length(queries), _bucket_by_length(data))
    results = (_search_trees(*pair, k, skip_same_id) for pair in pairs)
    return pa.concat_tables(pa.table(columns, schema=schema) for columns in results)


def _bucket_by_length(rows: pa.Table) -> list[pa.Table]:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    buckets = np.ceil(np.log2(lengths.clip(_NARROW_VECTOR_WIDTH)))
    return [rows.filter(buckets == bucket) for bucket in np.unique(buckets)]


def _search_trees(
    queries: pa.Table, data: pa.Table, k: int, skip_same_id: bool
) -> list:
    query_vectors, data_vectors = _to_aligned_matrices(
        queries["vector"], data["vector"]
    )
    query_tree = CoverTree(np.arange(len(queries)), query_vectors)
    lower_bounds = relax_lower_bounds(queries["floor"])[query_tree.ids]
    query_tree.ids = queries["id"].to_numpy()[query_tree.ids]
    data_tree = CoverTree(data["id"].to_numpy(), data_vectors)
    top_k = DualTreeSearch(
        query_tree, data_tree, min(k, len(data)), skip_same_id, lower_bounds
    )
    rows, cols = np.nonzero(top_k.scores > -np.inf)
    scores = top_k.scores[rows, cols]
    rounded = scores.astype(float)
    if pa.types.is_integer(data["vector"].type.value_type):
        int64_info = np.iinfo(np.int64)
        scores = (
            scores.astype(np.longdouble)
            .clip(int64_info.min, int64_info.max)
            .astype(np.int64)
        )
    return [query_tree.ids[rows], top_k.ids[rows, cols], scores, rounded]


def _to_aligned_matrices(
    queries: pa.ChunkedArray, data: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert both sides to equal-width matrices of a float type that keeps integer products exact.

    The wider side is truncated, as its extra components would only be multiplied by zero.
    """
    widths = [pc.max(pc.list_value_length(side)).as_py() for side in (queries, data)]
    vectors = pa.concat_arrays([*queries.chunks, *data.chunks])
    if min(widths) < max(widths):
        vectors = pc.list_slice(vectors, 0, max(min(widths), 1))
    values = vectors.flatten().to_numpy()
    max_product = np.abs(values.astype(float)).max(initial=0) ** 2 * min(widths)
    needs_longdouble = values.dtype.kind == "i" and max_product >= 2**53
    matrix = to_padded_matrix(
        vectors, kind=np.longdouble if needs_longdouble else float
    )
    return np.split(matrix, [len(queries)])

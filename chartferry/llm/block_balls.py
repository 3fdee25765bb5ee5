"""Block-level vector index: splits oversized regions by distance, with a bounding ball per block.

The number of balls grows with the table, so they stay on the executors. They are stored in shards
of bounded size (the ``shelf`` column), and a query is routed only to the shards of its candidate
regions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.llm.batches import to_list_array
from chartferry.llm.regions import (
    SAMPLE_ROWS_PER_REGION,
    Regions,
    find_nearest_centres,
    compress_vectors,
    sample_farthest_points,
)
from chartferry.sources.folders import materialize, materialize_with_metrics

OVERSIZED_REGION_BLOCKS = 2
"""Size threshold, in blocks, above which a region or cell is split."""
FAN_OUT = 64
SHELF_BALLS = 1024

_COGROUP_KEYS = ["query_block", "region", "shelf"]


class BlockBallIndex:
    """Index that groups rows of ``region``, ``id`` and ``vector`` into blocks of nearby vectors.

    Attributes:
        blocks: DataFrame of ``data_block`` (always negative), ``id`` and ``vector``.
    """

    def __init__(self, rows: DataFrame, block_rows: int) -> None:
        blocks = materialize(_split_oversized_cells(rows, block_rows), "cells")
        schema = "region int, ball long, centre array<double>, radius double, rows long"
        balls = materialize(
            blocks.groupBy("data_block").applyInArrow(_compute_bounding_ball, schema),
            "balls",
        )
        shard_counts = balls.groupBy("region").agg(
            F.ceil(F.count("*") / SHELF_BALLS).alias("shelves")
        )
        joined_df = balls.join(F.broadcast(shard_counts), "region")
        self._balls = joined_df.withColumn("shelf", F.pmod("ball", "shelves"))
        self.blocks = blocks.drop("region")

    def most_promising(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the highest-scoring ``ball`` for each query ``id`` within its ``region``.

        Balls with more than ``k`` rows take priority.
        """

        def select_best_ball(
            query_batch: pa.Table, ids: np.ndarray, balls: Regions
        ) -> pa.Table:
            is_full = balls.counts > k
            eligible = is_full if is_full.any() else ~is_full
            scores = np.where(
                eligible, balls.promises(_get_vectors(query_batch)), -np.inf
            )
            best = scores.argmax(axis=1)
            columns = [query_batch["id"], is_full[best], scores.max(axis=1), ids[best]]
            return pa.table(columns, ["id", "is_full", "promise", "ball"])

        candidates = self._ask(
            queries,
            select_best_ball,
            "id long, is_full boolean, promise double, ball long",
        )
        best = F.max(F.struct("is_full", "promise", "ball"))["ball"]
        return candidates.groupBy("id").agg(best.alias("ball"))

    def within_reach(self, queries: DataFrame) -> DataFrame:
        """Return every candidate ``data_block`` for each query ``id`` within its ``region``.

        A block is a candidate if it could contain a score of at least the query's ``floor``.
        """

        def find_candidates(
            query_batch: pa.Table, ids: np.ndarray, balls: Regions
        ) -> pa.Table:
            matches = balls.within_reach(
                _get_vectors(query_batch), query_batch["floor"]
            )
            return pa.table(
                {
                    "id": query_batch["id"],
                    "balls": to_list_array([ids[m] for m in matches]),
                }
            )

        candidates = self._ask(queries, find_candidates, "id long, balls array<long>")
        return materialize(candidates, "reached").select(
            "id", F.explode("balls").alias("data_block")
        )

    def _ask(self, queries: DataFrame, search_fn: Callable, schema: str) -> DataFrame:
        """Cogroup each query block with every shard of its regions and apply ``search_fn``."""

        def search_shard(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
            centres = compress_vectors(shard["centre"].combine_chunks())
            balls = Regions(
                centres, shard["radius"].to_numpy(), shard["rows"].to_numpy()
            )
            return search_fn(query_batch, shard["ball"].to_numpy(), balls)

        query_regions = materialize(
            queries.select("query_block", "region").distinct(), "wanted-regions"
        )
        shards = materialize(
            self._balls.select("region", "shelf").distinct(), "shelves"
        )
        grouped_queries = queries.join(shards, "region").groupBy(*_COGROUP_KEYS)
        grouped_balls = self._balls.join(query_regions, "region").groupBy(
            *_COGROUP_KEYS
        )
        return grouped_queries.cogroup(grouped_balls).applyInArrow(search_shard, schema)


def _split_oversized_cells(rows: DataFrame, block_rows: int) -> DataFrame:
    """Split oversized cells one level at a time.

    Cells that barely shrink, such as those with duplicate vectors, are hash-partitioned by id.
    """
    max_rows = OVERSIZED_REGION_BLOCKS * block_rows
    rows = rows.withColumns(
        {"cell": F.xxhash64("region"), "rows_above": F.lit(None).cast("long")}
    )
    should_split = F.expr(
        f"rows > {max_rows} AND coalesce(4 * rows <= 3 * rows_above, true)"
    )
    leaf_dfs = []
    metric_exprs = {"cells": F.count_if("splits")}
    while True:
        cell_sizes = rows.groupBy("cell", "rows_above").agg(F.count("*").alias("rows"))
        cell_sizes = cell_sizes.select("cell", "rows", should_split.alias("splits"))
        cell_sizes, metrics = materialize_with_metrics(
            cell_sizes, "cell-sizes", metric_exprs
        )
        bucket = F.pmod(F.xxhash64("id"), F.ceil(F.col("rows") / max_rows))
        bucketed_df = rows.join(cell_sizes, "cell").withColumn("part", bucket)
        block = F.expr("~shiftrightunsigned(xxhash64(cell, part), 1) AS data_block")
        leaf_dfs.append(
            bucketed_df.where("NOT splits").select("region", block, "id", "vector")
        )
        if not metrics["cells"]:
            return reduce(DataFrame.unionByName, leaf_dfs)
        rows = materialize(
            _split_cells_once(bucketed_df.where("splits"), block_rows), "cells"
        )


def _split_cells_once(rows: DataFrame, block_rows: int) -> DataFrame:
    """Select centres from a sample of each cell and assign every row to its nearest centre."""

    def select_centres(sample: pa.Table) -> pa.Table:
        count = min(-(-sample["rows"][0].as_py() // block_rows), FAN_OUT)
        centres = sample_farthest_points(
            compress_vectors(_get_vectors(sample.sort_by("id"))), count
        )
        cell_metadata = sample.select(["cell", "rows"])[: len(centres)]
        children = cell_metadata.append_column(
            "child", pa.array(np.arange(len(centres)))
        )
        return children.append_column("centre", to_list_array(centres))

    def assign_to_centres(bucket: pa.Table, centres: pa.Table) -> pa.Table:
        bucket = bucket.select(["region", "cell", "rows", "id", "vector"])
        nearest = np.zeros(len(bucket), np.int64)
        if len(bucket) and len(centres):
            centre_vectors = compress_vectors(
                centres.sort_by("child")["centre"].combine_chunks()
            )
            nearest, _ = find_nearest_centres(_get_vectors(bucket), centre_vectors)
        return bucket.append_column("child", pa.array(nearest))

    is_sampled = (
        F.pmod(F.xxhash64("cell", "id"), "rows") < FAN_OUT * SAMPLE_ROWS_PER_REGION
    )
    schema = "cell long, rows long, child long, centre array<double>"
    centres = materialize(
        rows.where(is_sampled).groupBy("cell").applyInArrow(select_centres, schema),
        "centres",
    )
    buckets = F.sequence(
        F.lit(0), F.ceil(F.col("rows") / (OVERSIZED_REGION_BLOCKS * block_rows)) - 1
    )
    grouped_centres = centres.withColumn("part", F.explode(buckets)).groupBy(
        "cell", "part"
    )
    assigned_df = rows.select(
        "region", "cell", "rows", "id", "vector", F.col("cell").alias("child")
    )
    assigned_df = (
        rows.groupBy("cell", "part")
        .cogroup(grouped_centres)
        .applyInArrow(assign_to_centres, assigned_df.schema)
    )
    return assigned_df.selectExpr(
        "region", "xxhash64(cell, child) AS cell", "rows AS rows_above", "id", "vector"
    )


def _compute_bounding_ball(block: pa.Table) -> pa.Table:
    points = compress_vectors(_get_vectors(block))
    centre = points.mean(axis=0)
    radius = np.linalg.norm(points - centre, axis=1).max()
    columns = [
        *block.select(["region", "data_block"])[:1].columns,
        to_list_array([centre]),
    ]
    names = ["region", "ball", "centre", "radius", "rows"]
    return pa.table([*columns, pa.array([radius]), pa.array([len(block)])], names)


def _get_vectors(rows: pa.Table) -> pa.ListArray:
    return rows["vector"].combine_chunks()

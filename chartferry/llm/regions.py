"""The top level of a table-wide cover tree: a bounded number of balls that cover all rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.llm.batches import map_rows
from chartferry.llm.cover_tree import ROUNDING_TOLERANCE, CoverTree
from chartferry.sources.folders import materialize

SAMPLE_ROWS_PER_REGION = 8
MAX_WIDTH = 2048
"""Maximum dimension of a centre. Scores always use the full vectors; see ``compress_vectors``."""


class Regions(NamedTuple):
    """Bounding balls of a set of vectors, ordered to preserve spatial locality.

    Attributes:
        radii: The distance from each centre to its farthest row.
        counts: The number of rows in each ball; each row is assigned only to its nearest centre.
    """

    centres: np.ndarray
    radii: np.ndarray
    counts: np.ndarray

    def promises(self, queries: pa.ListArray) -> np.ndarray:
        """Return the inner product of each query with each centre."""
        points, centres = _pad_to_same_width(queries, self.centres)
        return points @ centres.T

    def most_promising(self, queries: pa.ListArray) -> np.ndarray:
        """Return, per query, the non-empty region whose centre gives the largest inner product."""
        return np.where(self.counts > 0, self.promises(queries), -np.inf).argmax(axis=1)

    def within_reach(self, queries: pa.ListArray, lower_bounds: pa.Array) -> np.ndarray:
        """Return, per query, a mask of regions where a row may score at least its lower bound."""
        points, centres = _pad_to_same_width(queries, self.centres)
        radii = self.radii + ROUNDING_TOLERANCE * (
            np.linalg.norm(centres, axis=1) + self.radii
        )
        upper_bounds = points @ centres.T + np.outer(
            np.linalg.norm(points, axis=1), radii
        )
        return ~(upper_bounds < relax_lower_bounds(lower_bounds)[:, None]) & (
            self.counts > 0
        )


def partition_into_regions(
    vectors: DataFrame, max_regions: int
) -> tuple[Regions, DataFrame]:
    """Cover ``vector`` with at most ``max_regions`` balls, and assign each row a ``region``.

    The centres come from a sample of at most ``SAMPLE_ROWS_PER_REGION`` rows per region. Radii and
    counts are computed over all rows, so a poor sample only loosens the bounds.
    """
    sample_size = max_regions * SAMPLE_ROWS_PER_REGION
    fraction = sample_size / max(vectors.count(), sample_size)
    truncated = vectors.select(F.slice("vector", 1, MAX_WIDTH).alias("head"))
    # Sampling the smallest hashes is independent of partitioning. The filter keeps the sort small.
    row_hash = F.xxhash64("head")
    sample = (
        truncated.where(row_hash / 2.0**64 + 0.5 <= 2 * fraction)
        .orderBy(row_hash)
        .limit(sample_size)
        .toArrow()
    )
    centres = sample_farthest_points(
        compress_vectors(sample["head"].combine_chunks()), max_regions
    )
    broadcast_centres = vectors.sparkSession.sparkContext.broadcast(centres)

    def assign_regions(rows: pa.ListArray) -> list[np.ndarray]:
        return find_nearest_centres(rows, broadcast_centres.value)

    assigned = map_rows(
        vectors, ["vector"], assign_regions, "region int, distance double"
    )
    assigned = materialize(assigned, "regions")
    radii = aggregate_per_region(assigned, "max(distance)", len(centres))
    counts = aggregate_per_region(assigned, "count(*)", len(centres))
    return Regions(centres, radii, counts), assigned.drop("distance")


def aggregate_per_region(df: DataFrame, agg_expr: str, region_count: int) -> np.ndarray:
    """Evaluate a SQL aggregate for each region, returning 0 for empty regions."""
    by_region = dict(df.groupBy("region").agg(F.expr(agg_expr)).collect())
    return np.array([by_region.get(region, 0) for region in range(region_count)])


def find_nearest_centres(
    vectors: pa.ListArray, centres: np.ndarray
) -> list[np.ndarray]:
    """Return the index of each vector's nearest centre, and the distance to it."""
    points, centres = _pad_to_same_width(vectors, centres)
    nearest = (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return [nearest, np.linalg.norm(points - centres[nearest], axis=1)]


def relax_lower_bounds(lower_bounds: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lower each bound by one ULP, as a large integer score may round up when cast to double."""
    return np.nextafter(lower_bounds.fill_null(-np.inf).to_numpy(), -np.inf)


def compress_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to matrix rows, replacing all components past ``MAX_WIDTH`` with their norm.

    The inner product of two compressed vectors is at least that of the originals, so upper bounds
    on it also hold for the originals.
    """
    long_rows = np.flatnonzero(vectors.value_lengths().to_numpy() > MAX_WIDTH)
    if not long_rows.size:
        return to_padded_matrix(vectors)
    tail_norms = np.zeros(len(vectors))
    tail_norms[long_rows] = [
        np.linalg.norm(vectors[i].values[MAX_WIDTH:].to_numpy()) for i in long_rows
    ]
    return np.column_stack(
        [to_padded_matrix(pc.list_slice(vectors, 0, MAX_WIDTH)), tail_norms]
    )


def to_padded_matrix(
    vectors: pa.ListArray, min_width: int = 0, kind: type = float
) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded to the longest and to at least ``min_width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), kind)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Return up to ``count`` points by farthest-point sampling, or the origin for empty input."""
    if not len(points):
        return np.zeros((1, 0))
    selected = []
    distances = np.full(len(points), np.inf)
    while len(selected) < count and distances.max() > 0:
        selected.append(distances.argmax())
        distances = np.minimum(
            distances, np.linalg.norm(points - points[selected[-1]], axis=1)
        )
    return CoverTree(np.array(selected), points[selected], leaf_size=1).vectors


def _pad_to_same_width(vectors: pa.ListArray, centres: np.ndarray) -> list[np.ndarray]:
    matrices = [compress_vectors(vectors), centres]
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]

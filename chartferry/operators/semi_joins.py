"""Semi-join pre-filters that drop unmatched rows before a join's shuffle, using bounded memory.

There are three filters. Range predicates on the parent keys let the scan skip files. Small key sets
are then broadcast, and larger ones are replaced by a Bloom filter. If the keys exceed the filter's
capacity, it is built from only the sparsest key ranges, where it is most selective.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from chartferry.operators.joins import join_null_safe
from chartferry.sources.folders import materialize_with_metrics

# Broadcasting this many IDs takes tens of megabytes.
MAX_BROADCAST_IDS = 2_000_000
# The equivalent limit for composite string keys.
MAX_BROADCAST_KEYS = 100_000
# A Bloom filter for this many keys has a 64 MB bit array.
MAX_FILTER_KEYS = 1 << 25
# A narrower key range spans only a file or two, so gaps within it do not help with file skipping.
NARROW_RANGE_WIDTH = 1 << 20

# 16 bits per key, with 8 set by each key, give a false positive rate of about 0.1%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
_HISTOGRAM_BINS = 1024
_MAX_RANGES = 16
_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter, represented as a DataFrame with one row per block.

    Each key hashes to one block and one bit in each of that block's words. Building is a single
    aggregation and probing is a single broadcast hash join lookup; both run in generated code.
    """

    blocks: DataFrame
    block_count: int
    key_type: DataType

    @classmethod
    def of(cls, rows: DataFrame, key: str, num_keys: int) -> BloomFilter:
        """Build a filter for about ``num_keys`` keys.

        Beyond ``MAX_FILTER_KEYS``, the size is capped and the false positive rate rises.
        """
        block_count = min(num_keys, MAX_FILTER_KEYS) // _KEYS_PER_BLOCK + 1
        words = (
            F.expr(f"bit_or({bit}) AS _word_{i}")
            for i, bit in enumerate(_bit_mask_exprs())
        )
        hashed = _with_bloom_hashes(rows.select(key).dropna(), F.col(key), block_count)
        return cls(
            hashed.groupBy("_block").agg(*words), block_count, rows.schema[key].dataType
        )

    def sift(self, rows: DataFrame, key: str, exempt: str = "false") -> DataFrame:
        """Keep rows whose key may be in the filter or that satisfy the SQL predicate ``exempt``."""
        probed, might_contain = self._probed(rows, key)
        return probed.where(f"{exempt} OR {might_contain}").select(*rows.columns)

    def divide(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        probed, might_contain = self._probed(rows, key)
        # Without coalesce, Spark folds the predicate into the join and pushes later semi joins
        # ahead of it.
        passes = F.expr(f"coalesce({might_contain}, false)")
        return tuple(
            probed.where(cond).select(*rows.columns) for cond in (passes, ~passes)
        )

    def _probed(self, rows: DataFrame, key: str) -> tuple[DataFrame, str]:
        """Return the rows joined to their blocks, and a predicate that all their bits are set."""
        hashed = _with_bloom_hashes(
            rows, F.col(key).try_cast(self.key_type), self.block_count
        )
        all_set = " AND ".join(
            f"_word_{i} & {bit} != 0" for i, bit in enumerate(_bit_mask_exprs())
        )
        probed = hashed.join(F.broadcast(self.blocks), "_block", "left")
        return probed, f"`{key}` IS NOT NULL AND {all_set}"


class KeySet:
    """Join keys for null-safe semi and anti joins that avoid a full shuffle of a large table.

    Small key sets are broadcast. For larger ones, a Bloom filter is broadcast instead, and only the
    rows that pass it are shuffled for an exact comparison.

    Args:
        keys: The key columns only. Should be materialized, as it is read several times.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._count = keys.count()
        self._is_few = self._count <= MAX_BROADCAST_KEYS
        self._keys = F.broadcast(keys) if self._is_few else keys

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._joined(self._divided(rows)[0], "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        candidates, non_candidates = self._divided(rows)
        unmatched = self._joined(candidates, "left_anti")
        return unmatched if non_candidates is None else non_candidates.union(unmatched)

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        return join_null_safe(rows, self._keys, self._keys.columns, how)

    def _divided(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        # Skip the Bloom filter on a type mismatch: equal keys of different types hash differently.
        if self._is_few or rows.select(*self._keys.columns).dtypes != self._keys.dtypes:
            return rows, None
        key_hash = F.xxhash64(*self._keys.columns).alias(_KEY_HASH)
        bloom_filter = BloomFilter.of(
            self._keys.select(key_hash), _KEY_HASH, self._count
        )
        splits = bloom_filter.divide(rows.select("*", key_hash), _KEY_HASH)
        return tuple(df.drop(_KEY_HASH) for df in splits)


class KeyRange(NamedTuple):
    """An inclusive key range and its row count."""

    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class ParentIndex:
    """Materialized parent rows with a histogram of their integer keys.

    Attributes:
        max_broadcast_ids: Maximum row count for broadcasting the keys instead of a Bloom filter.
    """

    rows: DataFrame
    key: str
    stretches: Sequence[KeyRange]
    max_broadcast_ids: int

    @classmethod
    def store(
        cls, rows: DataFrame, key: str, max_broadcast_ids: int | None = None
    ) -> ParentIndex:
        """Materialize the rows and bin their keys into at most a few thousand ranges."""
        aggs = {"low": F.min(key), "high": F.max(key), "rows": F.count(key)}
        parents, metrics = materialize_with_metrics(rows, "parents", aggs)
        full_range = KeyRange(**metrics)
        buckets = [full_range] if full_range.rows else []

        def needs_split(bucket: KeyRange) -> bool:
            min_width = 1 if bucket.rows > MAX_FILTER_KEYS else NARROW_RANGE_WIDTH
            return (
                2 * bucket.rows > full_range.rows
                and bucket.high - bucket.low >= min_width
            )

        # One outlier key can leave all others in a single bucket, so split skewed buckets again.
        while skewed := list(filter(needs_split, buckets)):
            buckets.remove(skewed[0])
            buckets += _split_key_range(parents, key, skewed[0])
        limit = MAX_BROADCAST_IDS if max_broadcast_ids is None else max_broadcast_ids
        return cls(parents, key, sorted(buckets), limit)


def children_of(children: DataFrame, parents: ParentIndex) -> DataFrame:
    """Pre-filter child rows by parent key without shuffling them.

    Every row with a parent is kept exactly once. A few false positives may remain for the
    downstream join to remove.
    """
    key = parents.key
    in_range = children.where(_build_range_predicate(key, parents.stretches))
    if sum(bucket.rows for bucket in parents.stretches) <= parents.max_broadcast_ids:
        return in_range.join(F.broadcast(parents.rows.select(key)), key, "left_semi")

    by_density = sorted(parents.stretches, key=lambda b: b.rows / (b.high - b.low + 1))
    totals = [n for n in accumulate(b.rows for b in by_density) if n <= MAX_FILTER_KEYS]
    is_dense = _build_range_predicate(key, by_density[len(totals) :])
    bloom = BloomFilter.of(
        parents.rows.where(f"NOT {is_dense}"), key, max(totals, default=0)
    )
    return bloom.sift(in_range, key, exempt=is_dense)


def _split_key_range(rows: DataFrame, key: str, key_range: KeyRange) -> list[KeyRange]:
    """Split a range into up to ``_HISTOGRAM_BINS`` equal-width bins, omitting empty ones."""
    shift = ((key_range.high - key_range.low) // _HISTOGRAM_BINS).bit_length()
    bins = rows.where(_build_range_predicate(key, [key_range])).groupBy(
        F.shiftright(key, shift)
    )
    return [
        KeyRange(*row[1:])
        for row in bins.agg(F.min(key), F.max(key), F.count(key)).collect()
    ]


def _build_range_predicate(key: str, key_ranges: Sequence[KeyRange]) -> str:
    """Build a SQL predicate that covers ``key_ranges`` and excludes only the widest gaps."""
    ordered = sorted(key_ranges)
    if not ordered:
        return "false"
    by_gap = sorted(
        range(1, len(ordered)), key=lambda i: ordered[i - 1].high - ordered[i].low
    )
    starts = [0, *sorted(by_gap[: _MAX_RANGES - 1]), len(ordered)]
    bounds = (
        (ordered[start].low, ordered[end - 1].high)
        for start, end in zip(starts, starts[1:])
    )
    predicates = (f"`{key}` >= {low}L AND `{key}` <= {high}L" for low, high in bounds)
    return f"({' OR '.join(predicates)})"


def _with_bloom_hashes(rows: DataFrame, key: Column, block_count: int) -> DataFrame:
    block = F.pmod(F.xxhash64(key, F.lit(1)), F.lit(block_count))
    return rows.withColumns({"_block": block, "_hash": F.xxhash64(key)})


def _bit_mask_exprs() -> list[str]:
    return [
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    ]

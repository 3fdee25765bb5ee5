"""Per-key running aggregates that stay parallel under data skew.

A window sends all rows of a key to one task. Here hot keys are isolated and range-partitioned into
consecutive slices. The window runs within each slice, and one partial aggregate per slice is
carried forward to later slices. Slicing only balances the load: the result is exact regardless of
which keys are classified as hot.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartferry.operators.grouping import repartition_by_keys
from chartferry.operators.joins import join_null_safe
from chartferry.sources.folders import materialize
from chartferry.sources.tables import create_literal_table

# Slices smaller than this do not justify the overhead of a separate task.
MIN_SLICE_ROWS = 25_000
# Slices are hash-partitioned, so several smaller ones per partition balance the load.
_SLICES_PER_PARTITION = 4
# Expected number of rows sampled from a minimum-size slice when estimating key sizes.
_SAMPLES_PER_SLICE = 25

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows that can be merged from per-slice partial aggregates.

    Attributes:
        value: The expression to aggregate.
        running: The window function.
        summary: The same aggregate for a whole slice, given the value and the row's sort key.
        combine: Merges the result within a slice with that of all earlier slices.
    """

    value: Column
    running: Callable[[Column], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum over the preceding rows, or null if there is none."""
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def running_last(value: Column) -> RunningAggregate:
    """Return the last non-null value in the preceding rows, or null if there is none."""
    return RunningAggregate(
        value,
        lambda v: F.last(v, ignorenulls=True),
        lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        F.coalesce,
    )


@dataclass(frozen=True)
class HotKeys:
    """The hashes of skewed keys that have too many rows for a single task."""

    columns: Sequence[str]
    hashes: Sequence[int]

    @classmethod
    def of(cls, keys: DataFrame) -> HotKeys:
        """Estimate the hot keys by sampling a DataFrame that contains only the key columns."""
        return cls(
            keys.columns, _estimate_skew(keys.select(F.xxhash64(*keys.columns)))[0]
        )

    def test(self) -> Column:
        """Return a predicate that is true for rows with a hot key; it is never null."""
        return F.xxhash64(*self.columns).isin(list(self.hashes))


@dataclass(frozen=True)
class OrderedRows:
    """Rows processed per key, in ascending order with nulls first.

    Example:
        ``OrderedRows.of(rows, ["account"], ["time"]).with_preceding(before=running_sum(x)).rows()``
    """

    keys: Sequence[str]
    order: Sequence[str]
    cold: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
        distinct: bool = False,
    ) -> OrderedRows:
        """Detect any hot keys and split them into slices. The order of tied rows is undefined.

        Args:
            like: A cheaper table with the same key distribution, such as the raw input from which
                ``rows`` is derived. It is used to estimate key sizes.
            distinct: Deduplicate the rows. For non-skewed keys, deduplication and the window then
                share a single shuffle into partitions of bounded size.
        """
        like = rows if like is None else like

        def prepare_cold_rows(df: DataFrame) -> DataFrame:
            return (
                repartition_by_keys(df, keys, like.count()).distinct()
                if distinct
                else df
            )

        key_hash = F.xxhash64(*keys)
        hot_hashes, slice_count = _estimate_skew(like.select(key_hash))
        if not hot_hashes:
            return cls(keys, order_by, prepare_cold_rows(rows))
        is_hot = key_hash.isin(hot_hashes)
        hot_rows = rows.where(is_hot).distinct() if distinct else rows.where(is_hot)
        partitioned = hot_rows.repartitionByRange(slice_count, *keys, *order_by)
        # Range bounds are resampled on every evaluation, so materialize to keep the slices stable.
        hot = materialize(
            partitioned.withColumn(_SLICE, F.spark_partition_id()), "hot-keys"
        )
        return cls(keys, order_by, prepare_cold_rows(rows.where(~is_hot)), hot)

    def with_preceding(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add one column per aggregate, computed over the preceding rows of the same key."""
        cold = self._folded(self.cold, self.keys, aggregates, lambda _: F.lit(None))
        if self.hot is None:
            return replace(self, cold=cold)
        slice_keys = [*self.keys, _SLICE]
        # Safe to broadcast: one row per slice and hot key is only a few per shuffle partition,
        # regardless of data size.
        hot = join_null_safe(
            self.hot, F.broadcast(self._carried(aggregates)), slice_keys
        )
        hot = self._folded(
            hot, slice_keys, aggregates, lambda name: F.col("_carried")[name]
        )
        return replace(self, cold=cold, hot=hot.drop("_carried"))

    def where(self, condition: Column | str) -> OrderedRows:
        """Filter the rows, preserving their slice assignments."""
        hot = None if self.hot is None else self.hot.where(condition)
        return replace(self, cold=self.cold.where(condition), hot=hot)

    def rows(self) -> DataFrame:
        """Return all rows, with the columns added so far."""
        return (
            self.cold
            if self.hot is None
            else self.cold.unionByName(self.hot.drop(_SLICE))
        )

    def _folded(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        aggregates: Mapping[str, RunningAggregate],
        get_prefix_agg: Callable[[str], Column],
    ) -> DataFrame:
        window = _preceding_window(partition_by, self.order)
        return rows.withColumns(
            {
                name: agg.combine(
                    agg.running(agg.value).over(window), get_prefix_agg(name)
                )
                for name, agg in aggregates.items()
            }
        )

    def _carried(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """For each slice of a hot key, compute the aggregates over that key's earlier slices."""
        sort_key = F.struct(*self.order)
        partial_aggs = self.hot.groupBy(*self.keys, _SLICE).agg(
            *(
                agg.summary(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        window = _preceding_window(self.keys, [_SLICE])
        prefix_aggs = (
            agg.running(F.col(name)).over(window).alias(name)
            for name, agg in aggregates.items()
        )
        return partial_aggs.select(
            *self.keys, _SLICE, F.struct(*prefix_aggs).alias("_carried")
        )


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    name: str,
    store: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Assign consecutive row numbers from 1, without moving all rows to a single partition.

    The rows are globally sorted and numbered within each partition. Only per-partition statistics
    are collected, to compute each partition's offset.

    Args:
        store: Materializes the sorted rows. Override it if they must outlive the current scratch
            scope.
    """
    id_columns = {_SLICE: F.spark_partition_id(), name: F.monotonically_increasing_id()}
    ranked = store(rows.orderBy(*order_by).withColumns(id_columns), "numbered")
    partition_stats = sorted(
        ranked.groupBy(_SLICE).agg(F.count("*"), F.min(name)).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets = [
        {_SLICE: partition_id, "_shift": start - min_id}
        for (partition_id, _, min_id), start in zip(partition_stats, starts)
    ]
    offset_table = create_literal_table(
        rows.sparkSession, offsets, f"{_SLICE} int, _shift bigint"
    )
    joined = ranked.join(F.broadcast(offset_table), _SLICE)
    return joined.withColumn(name, F.col(name) + F.col("_shift")).drop(_SLICE, "_shift")


def number_rows_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Number each key's rows from 0, for low-cardinality or hot keys. Null keys compare equal.

    A single range-partitioned sort spreads each key over as many partitions as it needs.
    """
    numbered = number_rows(rows, [*keys, *order_by], name)
    key_offsets = numbered.groupBy(*keys).agg(F.min(name).alias("_first"))
    joined = join_null_safe(numbered, materialize(key_offsets, "first-numbers"), keys)
    return joined.select(*rows.columns, (F.col(name) - F.col("_first")).alias(name))


def _estimate_skew(key_hashes: DataFrame) -> tuple[list[int], int]:
    """Return the hashes of keys too large for a shuffle partition, and their total slice count.

    Sizes are estimated from a random sample. There cannot be more hot keys than partitions.
    """
    shuffle_partitions = int(
        key_hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(_SAMPLES_PER_SLICE / MIN_SLICE_ROWS, 1.0)
    largest_keys = (
        key_hashes.toDF("key")
        .sample(fraction, seed=0)
        .rollup("key")
        .agg((F.count("*") / fraction).alias("size"))
        .where(F.col("size") >= 2 * MIN_SLICE_ROWS)
        .orderBy(F.desc("size"))
        .limit(shuffle_partitions + 1)
    )
    key_sizes = dict(largest_keys.collect())
    rows_per_partition = key_sizes.pop(None, 0) / shuffle_partitions
    hot_key_sizes = {
        key: size for key, size in key_sizes.items() if size > rows_per_partition
    }
    rows_per_slice = max(rows_per_partition / _SLICES_PER_PARTITION, MIN_SLICE_ROWS)
    return list(hot_key_sizes), math.ceil(sum(hot_key_sizes.values()) / rows_per_slice)


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

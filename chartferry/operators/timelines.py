"""Resolve overlapping intervals into a timeline of leading holders, without a self-join.

Each key's interval boundaries divide time into numbered slots. An interval covers a range of slots,
and a slot's leader is the holder of the highest-priority interval covering it. No step buffers more
than a few rows per key, regardless of how many intervals the key has or how many overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.operators.intervals import filter_valid_periods, period_end_sort_key
from chartferry.operators.running import (
    OrderedRows,
    running_max,
    running_last,
    number_rows,
    running_sum,
)
from chartferry.sources.folders import materialize, materialize_with_metrics

_FAN_OUT = 16


def build_leader_timeline(
    df: DataFrame, key: str, *, holder: str, start: str, end: str
) -> DataFrame:
    """Return each key's maximal covered periods with a constant leader and holder count.

    Intervals are half-open, ``[start, end)``, and a null end means open-ended. Intervals that are
    empty, inverted, or have a null key or start are ignored; duplicates have no effect. Priority
    goes to the latest start, then the latest end, then the smallest holder, so an earlier interval
    leads again once later ones end.

    Returns:
        The key, ``held_from``, ``held_until`` (null if open-ended), ``holder_count`` (distinct
        holders), and the leader in the ``holder`` column.
    """
    valid_df = filter_valid_periods(df, key, start, end)
    intervals = valid_df.groupBy(
        key, holder, period_end_sort_key(start).alias("_from")
    ).agg(F.max(period_end_sort_key(end)).alias("_to"))
    intervals = materialize(intervals, "claims")
    deltas = materialize(_holder_count_deltas(intervals, key, holder), "claim-bounds")
    bounds = number_rows(deltas, [key, "_at"], "slot")

    # Among intervals with the same start, only the longest can ever lead.
    precedence = F.struct(
        ~F.col("_to.endless"), F.col("_from.until") - F.col("_to.until"), holder
    )
    longest = F.min_by(F.struct("_to", holder), precedence).alias("_best")
    ranges = (
        intervals.groupBy(key, "_from").agg(longest).select(key, "_from", "_best.*")
    )
    for time_col, slot_col in (("_from", "low"), ("_to", "high")):
        slots = bounds.select(
            key, F.col("_at").alias(time_col), F.col("slot").alias(slot_col)
        )
        ranges = ranges.join(slots, [key, time_col])
    leaders = max_value_per_slot(
        ranges.select("low", "high", F.struct("low", holder).alias("value"))
    )

    leader = F.col("value")[holder]
    periods = (
        OrderedRows.of(
            bounds.join(leaders, "slot", "left"), [key], ["slot"], like=deltas
        )
        .with_preceding(
            holder_count=running_sum(F.col("_change")),
            _led=running_last(F.array(leader)),
        )
        .where((F.col("_change") != 0) | ~leader.eqNullSafe(F.col("_led")[0]))
        .with_preceding(held_from=running_last(F.col("_at.until")))
        .rows()
    )
    return periods.where("holder_count > 0").selectExpr(
        key,
        "held_from",
        "_at.until AS held_until",
        "holder_count",
        f"_led[0] AS {holder}",
    )


def max_value_per_slot(ranges: DataFrame) -> DataFrame:
    """Return the maximum ``value`` per covered ``slot`` over ranges with ``low <= slot < high``.

    Slots must be non-negative. Each range is decomposed into aligned blocks of 1, 16, 256, ...
    slots, at most 30 of each size. Block maxima are propagated down level by level, so the cost is
    linear in the number of slots plus logarithmic in each range's length.
    """
    ranges, metrics = materialize_with_metrics(
        ranges, "ranges", {"longest": F.expr("max(high - low)")}
    )
    size, blocks = 1, None
    while size * _FAN_OUT <= (metrics["longest"] or 0):
        size *= _FAN_OUT
    while size:
        candidates = ranges.where(f"high - low >= {size}")
        candidates = candidates.select(
            F.explode(_maximal_aligned_blocks(size)).alias("slot"), "value"
        )
        if blocks is not None:
            child_blocks = _range_array(
                F.col("slot") * _FAN_OUT, (F.col("slot") + 1) * _FAN_OUT
            )
            candidates = candidates.union(
                blocks.select(F.explode(child_blocks), "value")
            )
        blocks = candidates.groupBy("slot").agg(F.max("value").alias("value"))
        size //= _FAN_OUT
    return blocks


def _holder_count_deltas(intervals: DataFrame, key: str, holder: str) -> DataFrame:
    """Return the ``_change`` in distinct holder count per key and interval boundary ``_at``."""
    ordered = OrderedRows.of(intervals, [key, holder], ["_from"])
    with_prior_end = ordered.with_preceding(_held=running_max(F.col("_to"))).rows()
    # To avoid double counting, count an interval only after its holder's earlier intervals end.
    events_expr = """inline(array(
        struct(_from AS _at, 0 AS _change),
        struct(least(greatest(_from, _held), _to) AS _at, 1 AS _change),
        struct(_to AS _at, -1 AS _change)))"""
    by_time = with_prior_end.selectExpr(key, events_expr).groupBy(key, "_at")
    return by_time.agg(F.sum("_change").alias("_change"))


def _maximal_aligned_blocks(size: int) -> Column:
    """Return a range's aligned blocks of ``size`` that none of its larger blocks cover."""

    def block_bounds(width: int) -> tuple[Column, Column]:
        return F.expr(f"(low + {width - 1}) DIV {width}"), F.expr(f"high DIV {width}")

    start, end = block_bounds(size)
    parent_start, parent_end = (
        bound * _FAN_OUT for bound in block_bounds(size * _FAN_OUT)
    )
    edge_blocks = F.concat(
        _range_array(start, parent_start), _range_array(parent_end, end)
    )
    return F.when(parent_start < parent_end, edge_blocks).otherwise(
        _range_array(start, end)
    )


def _range_array(start: Column, end: Column) -> Column:
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())

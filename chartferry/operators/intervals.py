"""Match timestamps to periods without a range join.

A range join compares every timestamp of a key with every period of that key, which is quadratic
for a hot key. These operators union both into one timeline and scan it once. Periods are half-open
intervals, ``[start, end)``, and a null end means the period is open-ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.operators.running import (
    RunningAggregate,
    OrderedRows,
    running_max,
    running_last,
    running_sum,
)
from chartferry.sources.folders import materialize


def join_as_of(
    facts: DataFrame, history: DataFrame, key: str, *, at: str, since: str
) -> DataFrame:
    """Add to each fact the value columns of the latest history row at or before its timestamp.

    ``history`` must have at most one row per key and timestamp. Unmatched facts get nulls.
    """
    value_columns = [name for name in history.columns if name not in (key, since)]
    changes = history.dropna(subset=[key, since]).select(
        key, F.col(since).alias(at), F.struct(*value_columns).alias("_state")
    )
    enriched = _with_running_aggregates(
        changes, facts, key, at, _held=running_last(F.col("_state"))
    )
    return enriched.select(*facts.columns, "_held.*")


def flag_covered(
    facts: DataFrame,
    periods: DataFrame,
    key: str,
    *,
    at: str,
    start: str,
    end: str,
    name: str,
) -> DataFrame:
    """Add a boolean column marking facts whose timestamp falls within any period of their key."""
    period_starts = periods.dropna(subset=[key, start]).groupBy(
        key, F.col(start).alias(at)
    )
    period_starts = period_starts.agg(F.max(period_end_sort_key(end)).alias("_reach"))
    enriched = _with_running_aggregates(
        period_starts, facts, key, at, _cover=running_max(F.col("_reach"))
    )
    is_covered = F.col("_cover.endless") | (F.col("_cover.until") > F.col(at))
    return enriched.select(
        *facts.columns, F.coalesce(is_covered, F.lit(False)).alias(name)
    )


def count_in_periods(
    periods: DataFrame,
    facts: DataFrame,
    key: str,
    *,
    at: str,
    start: str,
    end: str,
    name: str,
) -> DataFrame:
    """Count the facts that fall in each period.

    A period is identified by all its columns except the key, and has one row for each key it
    applies to, or one row with a null key. Its start must not be null. The count is the number of
    facts before its end minus the number before its start; it is 0 if the end precedes the start.
    """
    id_columns = [column for column in periods.columns if column != key]
    bounds = F.expr(
        f"""inline(array(
            struct(false AS _endless, {start} AS _time, -1 AS _sign),
            struct({end} IS NULL AS _endless, greatest({start}, {end}) AS _time, 1 AS _sign)))"""
    )
    # _spread is a salt, so a hot key can be split among periods starting at the same shift change.
    boundary_events = periods.select(
        "*", bounds, F.xxhash64(*id_columns).alias("_spread")
    )
    fact_counts = (
        facts.dropna(subset=[key, at])
        .groupBy(key, F.lit(False).alias("_endless"), F.col(at).alias("_time"))
        .agg(F.count("*").alias("_facts"))
    )
    timeline = materialize(
        boundary_events.unionByName(fact_counts, allowMissingColumns=True), "timeline"
    )
    # Boundary events have a null _facts, so they sort before facts with the same timestamp.
    return (
        OrderedRows.of(timeline, [key], ["_endless", "_time", "_facts", "_spread"])
        .with_preceding(_before=running_sum(F.col("_facts")))
        .rows()
        .where("_sign IS NOT NULL")
        .groupBy(*id_columns)
        .agg(F.expr("sum(_sign * _before)").alias(name))
    )


def find_period_gaps(
    periods: DataFrame, key: str, *, start: str, end: str
) -> DataFrame:
    """Return the gaps between each key's periods, as ``gap_start`` and ``gap_end``.

    Overlapping or adjacent periods leave no gap. Empty and inverted periods are ignored.
    """
    valid_periods = filter_valid_periods(periods, key, start, end)
    period_starts = valid_periods.groupBy(key, start).agg(
        F.max(period_end_sort_key(end)).alias("_reach")
    )
    return (
        OrderedRows.of(period_starts, [key], [start], like=valid_periods)
        .with_preceding(_cover=running_max(F.col("_reach")))
        .rows()
        .where(f"_cover.until < {start}")
        .selectExpr(key, "_cover.until AS gap_start", f"{start} AS gap_end")
    )


def find_overlapping_periods(
    periods: DataFrame, key: str, *, start: str, end: str
) -> DataFrame:
    """Return the distinct periods that overlap an earlier period with the same key.

    ``overlap_end`` is the end of the overlap, or null if it is open-ended. Periods with the same
    start are ordered by the remaining columns.
    """
    valid_periods = filter_valid_periods(periods, key, start, end)
    order_by = [start, *(name for name in periods.columns if name not in (key, start))]
    return (
        OrderedRows.of(valid_periods.distinct(), [key], order_by, like=valid_periods)
        .with_preceding(_cover=running_max(period_end_sort_key(end)))
        .rows()
        .where(f"_cover.endless OR _cover.until > {start}")
        .select(*periods.columns, F.least("_cover.until", end).alias("overlap_end"))
    )


def filter_valid_periods(
    periods: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Return the periods that have a non-null key and start, and are neither empty nor inverted."""
    return periods.dropna(subset=[key, start]).where(
        f"{end} IS NULL OR {end} > {start}"
    )


def period_end_sort_key(end: str) -> Column:
    """Return a sort key for a period's end, in which open-ended periods sort last."""
    return F.struct(F.isnull(end).alias("endless"), F.col(end).alias("until"))


def _with_running_aggregates(
    events: DataFrame,
    facts: DataFrame,
    key: str,
    at: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add to each fact the aggregates over its key's events at or before its timestamp."""
    # Events have a null _spread, so they sort before facts with the same timestamp.
    salted_facts = facts.withColumn("_spread", F.xxhash64(*facts.columns))
    timeline = materialize(
        salted_facts.unionByName(events, allowMissingColumns=True), "timeline"
    )
    aggregated = OrderedRows.of(timeline, [key], [at, "_spread"]).with_preceding(
        **aggregates
    )
    return aggregated.rows().where("_spread IS NOT NULL")

"""Aggregate the values of each group into a delimited string."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartferry.functions.text import to_sql_literals
from chartferry.operators.running import HotKeys


def concat_group_values(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    separator: str,
    *,
    order_by: Sequence[str] = (),
    flags: Sequence[str] = (),
    hot: HotKeys | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Return one row per key with its non-null values concatenated, including duplicates.

    Values are sorted by ``order_by`` (nulls last) and then by ``value``, so the result does not
    depend on input order. A group with no values produces ``''``.

    Regular groups use Spark's ``listagg``, which takes one shuffle but buffers every row of a
    group. Hot groups are instead pre-aggregated into counts and expanded at the end, so a task
    holds one entry per distinct value. Both strategies produce the same string.

    Args:
        flags: Boolean columns to keep, each true if it is true on any row of the group.
        hot: The hot values of some or all keys, from a table that is cheaper to read than ``rows``.
        gathered: Whether each regular group is already in a single partition. If so, one sort is
            enough, whereas ``listagg`` would build partial lists and sort twice. The result is
            the same.
    """
    flag_aggs = [F.max(flag).alias(flag) for flag in flags]
    order_sql = ", ".join(f"{column} NULLS LAST" for column in [*order_by, value])
    listagg_sql = f"coalesce(listagg({value}, {to_sql_literals(separator)}) WITHIN GROUP (ORDER BY {order_sql}), '')"

    def concat_directly(df: DataFrame) -> DataFrame:
        if not gathered:
            return df.groupBy(*keys).agg(F.expr(listagg_sql).alias(value), *flag_aggs)
        ordered_window = Window.partitionBy(*keys).orderBy(
            *map(F.asc_nulls_last, [*order_by, value])
        )
        group_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        collected = df.select(
            *keys,
            F.collect_list(value).over(group_window).alias("_values"),
            *(F.max(flag).over(group_window).alias(flag) for flag in flags),
            F.row_number().over(ordered_window).alias("_place"),
        )
        concatenated = F.array_join("_values", separator).alias(value)
        return collected.where("_place = 1").select(*keys, concatenated, *flags)

    def concat_from_counts(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*keys, *order_by, value)
        value_counts = grouped.agg(F.count("*").alias("_copies"), *flag_aggs)
        sort_fields = "".join(f"{column} IS NULL, {column}, " for column in order_by)
        repeat_sql = f"{value} || repeat({to_sql_literals(separator)} || {value}, int(_copies) - 1)"
        entries = F.collect_list(
            F.expr(f"struct({sort_fields}{value}, {repeat_sql} AS text)")
        )
        concatenated = F.array_join(F.sort_array(entries)["text"], separator)
        return value_counts.groupBy(*keys).agg(concatenated.alias(value), *flag_aggs)

    if rows.isStreaming or not keys:
        return concat_from_counts(rows)
    hot = hot or HotKeys.of(rows.select(*keys))
    if not hot.hashes:
        return concat_directly(rows)
    return concat_directly(rows.where(~hot.test())).union(
        concat_from_counts(rows.where(hot.test()))
    )


def concat_distinct_values(
    rows: DataFrame, keys: Sequence[str], value: str, separator: str, *, count_as: str
) -> DataFrame:
    """Return one row per key with its distinct non-null values counted, sorted and concatenated."""
    deduplicated = rows.select(*keys, value).distinct()
    return deduplicated.groupBy(*keys).agg(
        F.count(value).alias(count_as), _concat_sorted(value, separator).alias(value)
    )


def _concat_sorted(value: str, separator: str) -> Column:
    return F.array_join(F.sort_array(F.collect_list(value)), separator)

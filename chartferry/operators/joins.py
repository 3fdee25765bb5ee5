"""Helpers for joins that are easy to get wrong in Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"

_RANGES_PER_BATCH = 32


def join_aggregated(
    df: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a table that was just aggregated on the join key.

    The result is the same as ``df.join(aggregated, on, how)``. However, a plain join would reuse
    the aggregate's partitioning, and adaptive query execution (AQE) cannot split a hot key of
    ``df`` in a join that shares its partitioning with another operator.
    """
    keys = [on] if isinstance(on, str) else on
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    return join_null_safe(df, aggregated.where(keys_not_null), keys, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality. Each join key column appears once in the result.

    A null-safe join never shares its partitioning with an upstream or downstream aggregate, so
    adaptive query execution can always split its hot keys.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def compare_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two snapshots of a table that has one row per key.

    Returns:
        The keys; the other columns as structs ``old`` and ``new``, each null where that snapshot
        lacks the key; and ``change_type``: inserted, deleted, updated or unchanged.
    """
    values = F.struct(*(name for name in old.columns if name not in keys))
    joined = join_null_safe(
        old.select(*keys, values.alias("old")),
        new.select(*keys, values.alias("new")),
        keys,
        "full",
    )
    change_type = (
        F.when(F.isnull("old"), INSERTED)
        .when(F.isnull("new"), DELETED)
        .when(F.col("old") == F.col("new"), UNCHANGED)
        .otherwise(UPDATED)
    )
    return joined.withColumn("change_type", change_type)


def filter_by_batch_range(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter ``table`` to the batch's value ranges for a numeric or timestamp ``column``."""
    return filter_by_batch_overlap(table, (column, column), batch, (column, column))


def filter_by_batch_overlap(
    table: DataFrame,
    bounds: tuple[str, str],
    batch: DataFrame,
    batch_bounds: tuple[str, str],
) -> DataFrame:
    """Filter ``table`` to rows whose period may overlap one in the batch, with inclusive bounds.

    The batch is eagerly reduced to a few ranges, since Parquet file skipping needs literal
    predicates. An outlier gets its own range instead of widening the others. A null end is
    open-ended, and null starts match each other.
    """
    start, end = batch_bounds
    data_type = batch.schema[start].dataType
    numeric_start = F.col(start)
    if data_type == TimestampNTZType():
        numeric_start = (numeric_start - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
            "long"
        )
    numeric_start = numeric_start.cast("double")
    min_start, max_start = (
        bound or 0
        for bound in batch.agg(F.min(numeric_start), F.max(numeric_start)).first()
    )
    bucket = F.floor(
        (numeric_start - min_start)
        * (_RANGES_PER_BATCH - 1)
        / (max_start - min_start or 1)
    )
    range_end = F.when(F.count(end) == F.count("*"), F.max(end))
    ranges = (
        batch.groupBy(bucket)
        .agg(F.min(start).cast("string"), range_end.cast("string"))
        .collect()
    )

    def build_overlap_predicate(low: str | None, high: str | None) -> str:
        if low is None:
            return f"{bounds[0]} IS NULL"
        open_end_clause = "" if bounds[0] == bounds[1] else f" OR {bounds[1]} IS NULL"
        end_predicate = f"({bounds[1]} >= CAST('{low}' AS {data_type.simpleString()}){open_end_clause})"
        start_predicate = f"{bounds[0]} <= CAST('{high}' AS {data_type.simpleString()})"
        return (
            end_predicate if high is None else f"{end_predicate} AND {start_predicate}"
        )

    return table.where(
        " OR ".join(build_overlap_predicate(*row[1:]) for row in ranges) or "false"
    )

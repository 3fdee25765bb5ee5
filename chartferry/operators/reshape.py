"""Pivot and unpivot tables, and list distinct values in order of first appearance.

DataFrames have no row order, so "first" and "last" refer to an ``ordinal`` column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartferry.functions.text import to_sql_literals
from chartferry.operators.running import number_rows
from chartferry.sources.folders import materialize
from chartferry.sources.tables import create_literal_table

NULL_KEY = "null"
MAX_WIDTH_SETTING = "spark.sql.pivotMaxValues"

# Expand sparse cells, sorted by position, into a dense array with a null for each skipped column.
_DENSE_ARRAY_EXPR = """flatten(transform(_cells, (cell, i) -> concat(
    array_repeat(
        IF(false, cell._value, NULL), cell._position - nvl(get(_cells, i - 1)._position, 0) - 1),
    array(cell._value))))"""


class WideTable(NamedTuple):
    """A pivoted table: the group columns plus one column per pivot key, up to the maximum width.

    Attributes:
        row_bytes: An upper estimate of the mean row size when serialized as text.
    """

    rows: DataFrame
    keys: list[str]
    row_bytes: int


@dataclass(frozen=True)
class Pivot:
    """A dynamic pivot that supports any number of columns and keeps the latest value per cell.

    The long-format input is read once, regardless of the number of output tables. The driver holds
    only one table's keys at a time.

    Attributes:
        cells: The materialized result of :func:`get_latest_cells`, with its ordinal as
            ``_ordinal``.
        columns: Per ``pivot_column``: ``cell_count``, ``byte_count``, and a 1-based
            ``column_position`` in order of first appearance.
        width: The maximum number of keys per table, from ``spark.sql.pivotMaxValues``.
    """

    group_by: Sequence[str]
    cells: DataFrame
    columns: DataFrame
    column_count: int
    width: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group_by: Sequence[str],
        key: str,
        value: str,
        ordinal: str,
    ) -> Pivot:
        """Aggregate long-format rows to one per cell, and assign the column positions."""
        spark = rows.sparkSession
        max_width = int(spark.conf.get(MAX_WIDTH_SETTING))
        order_by = ["_ordinal", "pivot_column"]
        cells = get_latest_cells(rows, group_by, key, value, ordinal)
        cells = materialize(cells.withColumnRenamed(ordinal, "_ordinal"), "cells")
        column_stats = cells.groupBy("pivot_column").agg(
            F.min("_ordinal").alias("_ordinal"),
            F.count("*").alias("cell_count"),
            F.zeroifnull(F.sum(F.octet_length("cell_value"))).alias("byte_count"),
        )
        limited_stats = (
            column_stats.orderBy(*order_by).limit(max_width + 1).drop("_ordinal")
        )
        arrow_stats = limited_stats.toArrow()
        if len(arrow_stats) > max_width:
            columns = number_rows(column_stats, order_by, "column_position").drop(
                "_ordinal"
            )
            return cls(group_by, cells, columns, columns.count(), max_width)
        arrow_stats = arrow_stats.append_column(
            "column_position", pa.array(range(1, len(arrow_stats) + 1), pa.int64())
        )
        schema = StructType([*limited_stats.schema]).add("column_position", "long")
        columns = F.broadcast(spark.createDataFrame(arrow_stats, schema))
        return cls(group_by, cells, columns, len(arrow_stats), max_width)

    def tables(
        self, *, keep_order: bool = False, storable: bool = False
    ) -> Iterator[WideTable]:
        """Yield one or more wide tables, each with a row per group and ``''`` for missing cells.

        Args:
            keep_order: Sort the groups by first appearance.
            storable: Name the columns with :func:`deduplicate_column_names` instead of using the
                keys verbatim.

        Raises:
            ValueError: If a pivot column's name collides with a group column. Raised before any
                table is yielded.
        """
        if not storable:
            collisions = self.columns.where(
                F.col("pivot_column").isin(list(self.group_by))
            ).collect()
            _check_name_collisions(
                [row.pivot_column for row in collisions], self.group_by
            )
        offset = F.col("column_position") - 1
        indexed_cells = self.cells.join(self.columns, "pivot_column").select(
            *map(_quote_identifier, self.group_by),
            F.floor(offset / self.width).cast("int").alias("table_no"),
            (offset % self.width + 1).cast("int").alias("_position"),
            F.col("cell_value").alias("_value"),
            "_ordinal",
        )
        table_count = max(-(-self.column_count // self.width), 1)
        if table_count > 1:
            indexed_cells = materialize(
                indexed_cells, "placed-cells", partition_by=["table_no"]
            )
            groups = self.cells.groupBy(*map(_quote_identifier, self.group_by))
            groups = materialize(
                groups.agg(F.min("_ordinal").alias("_ordinal")), "groups"
            )
        for table_no in range(table_count):
            cells = indexed_cells
            if table_count > 1:
                cells = indexed_cells.where(F.col("table_no") == table_no).unionByName(
                    groups, True
                )
            first_position = table_no * self.width + 1
            last_position = (table_no + 1) * self.width
            table_columns = self.columns.where(
                F.col("column_position").between(first_position, last_position)
            )
            columns = sorted(
                table_columns.collect(), key=lambda column: column.column_position
            )
            keys = [column.pivot_column for column in columns]
            min_row_count = max((column.cell_count for column in columns), default=1)
            row_bytes = (
                sum(column.byte_count for column in columns) // min_row_count
                + len(keys)
                + 1
            )
            names = deduplicate_column_names(keys, self.group_by) if storable else keys
            yield WideTable(
                _cells_to_columns(cells, self.group_by, names, "", keep_order),
                keys,
                row_bytes,
            )

    def blank_table(self) -> WideTable:
        """Return a table of only the group columns, to overwrite stale output of a wider pivot."""
        return WideTable(
            self.cells.select(*map(_quote_identifier, self.group_by)).distinct(), [], 1
        )


def distinct_keys_in_order(
    rows: DataFrame, keys: Sequence[str], ordinal: str, rank_column: str
) -> DataFrame:
    """Return the distinct keys with their minimum ``ordinal``, numbered from 1 in that order."""
    first_seen = rows.groupBy(*keys).agg(F.min(ordinal).alias(ordinal))
    return number_rows(first_seen, [ordinal], rank_column)


def distinct_cells(
    rows: DataFrame, columns: Sequence[str], ordinal: str, rank_column: str
) -> DataFrame:
    """Return the distinct pairs of ``column_name`` and ``cell_value``, compared as strings.

    Each pair has its minimum ``ordinal`` and is numbered from 1 in row-major order.
    """
    string_values = F.array(*(F.col(name).cast("string") for name in columns))
    cells = rows.select(
        ordinal, F.posexplode(string_values).alias("_column", "cell_value")
    )
    first_seen = cells.groupBy("_column", "cell_value").agg(
        F.min(ordinal).alias(ordinal)
    )
    return number_rows(first_seen, [ordinal, "_column"], rank_column).select(
        F.get(F.lit(list(columns)), "_column").alias("column_name"),
        "cell_value",
        ordinal,
        rank_column,
    )


def get_pivot_keys(rows: DataFrame, key: str, ordinal: str) -> list[str]:
    """Return the distinct values of ``key`` as strings, in order of first appearance.

    Raises:
        ValueError: If there are too many for one table; use :class:`Pivot` to produce several.
    """
    max_width = int(rows.sparkSession.conf.get(MAX_WIDTH_SETTING))
    first_seen = rows.groupBy(_key_as_string(key).alias("key")).agg(
        F.min(ordinal).alias("ordinal")
    )
    keys = [
        row.key
        for row in first_seen.orderBy("ordinal", "key").limit(max_width + 1).collect()
    ]
    if len(keys) > max_width:
        raise ValueError(
            f"{key} has over {max_width} values; pivot it into several tables"
        )
    return keys


def get_latest_cells(
    rows: DataFrame, group_by: Sequence[str], key: str, value: str, ordinal: str
) -> DataFrame:
    """Return the latest ``cell_value`` and minimum ordinal per group and ``pivot_column``."""
    return rows.groupBy(
        *map(_quote_identifier, group_by), _key_as_string(key).alias("pivot_column")
    ).agg(
        F.max_by(_quote_identifier(value), ordinal).cast("string").alias("cell_value"),
        F.min(ordinal).alias(ordinal),
    )


def pivot_last(
    rows: DataFrame,
    group_by: Sequence[str],
    key: str,
    value: str,
    ordinal: str,
    *,
    keys: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
    fill: str | None = "",
    keep_order: bool = False,
) -> DataFrame:
    """Pivot to one row per group and one column per key, keeping the latest value per cell.

    Spark's ``pivot`` compares every row with every key. Here rows are first aggregated to one per
    cell, and each group's sorted cells are then expanded into a dense array that the columns index.

    Args:
        keys: The keys to pivot into columns; by default all, in order of first appearance. A group
            with none of these keys still gets a row.
        names: The output column names; by default the keys.
        fill: The fill value for missing cells. With ``None`` they are null, and values keep their
            type.
        keep_order: Sort the groups by first appearance.

    Raises:
        ValueError: If a pivot column's name collides with a group column.
    """
    keys = get_pivot_keys(rows, key, ordinal) if keys is None else keys
    names = keys if names is None else names
    _check_name_collisions(names, group_by)

    long_df = rows.select(
        *group_by,
        _key_as_string(key).alias("pivot_column"),
        (F.col(value) if fill is None else F.col(value).cast("string")).alias("_value"),
        F.col(ordinal).alias("_ordinal"),
    )
    cells = (
        long_df.join(_build_key_positions(rows, keys), "pivot_column", "left")
        .groupBy(*group_by, F.col("column_position").alias("_position"))
        .agg(
            F.max_by("_value", "_ordinal").alias("_value"),
            F.min("_ordinal").alias("_ordinal"),
        )
    )
    return _cells_to_columns(cells, group_by, names, fill, keep_order)


def unpivot_cells(
    wide_df: DataFrame, group_by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Unpivot a wide table into ``pivot_column``, ``column_position`` and ``cell_value``.

    Input columns are matched by position: the group columns, then one string column per key.
    """
    value_columns = [f"_{position}" for position in range(len(keys))]
    values = F.expr(f"CAST(array({', '.join(value_columns)}) AS array<string>)")
    return (
        wide_df.toDF(*group_by, *value_columns)
        .select(*group_by, F.posexplode(values).alias("_offset", "cell_value"))
        .withColumn("column_position", F.col("_offset") + 1)
        .join(_build_key_positions(wide_df, keys), "column_position")
        .select(*group_by, "pivot_column", "column_position", "cell_value")
    )


def deduplicate_column_names(
    keys: Sequence[str], taken: Sequence[str] = ()
) -> list[str]:
    """Return column names for case-insensitive formats, adding a numeric suffix on collision."""
    used_names = {"", *(name.lower() for name in taken)}
    names = []
    for key in keys:
        name, suffix = key, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{key} ({suffix})"
        used_names.add(name.lower())
        names.append(name)
    return names


def _cells_to_columns(
    cells: DataFrame,
    group_by: Sequence[str],
    names: Sequence[str],
    fill: str | None,
    keep_order: bool,
) -> DataFrame:
    """Build each group's row in O(width) time. Cells with a null ``_position`` fill no column."""
    cell = F.when(F.isnotnull("_position"), F.struct("_position", "_value"))
    groups = cells.groupBy(*map(_quote_identifier, group_by)).agg(
        F.sort_array(F.collect_list(cell)).alias("_cells"),
        F.min("_ordinal").alias("_ordinal"),
    )
    if keep_order:
        groups = groups.orderBy("_ordinal")
    fill_sql = "NULL" if fill is None else to_sql_literals(fill)
    column_exprs = (
        f"coalesce(get(_dense, {offset}), {fill_sql})" for offset in range(len(names))
    )
    dense_df = groups.withColumn("_dense", F.expr(_DENSE_ARRAY_EXPR))
    return dense_df.selectExpr(*map(_quote_identifier, group_by), *column_exprs).toDF(
        *group_by, *names
    )


def _check_name_collisions(names: Sequence[str], group_by: Sequence[str]) -> None:
    if collisions := sorted(set(names) & set(group_by)):
        raise ValueError(f"pivot keys {collisions} are named like group columns")


def _quote_identifier(name: str) -> str:
    """Quote a column name, since names from CSV headers may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def _key_as_string(key: str) -> Column:
    return F.coalesce(F.col(_quote_identifier(key)).cast("string"), F.lit(NULL_KEY))


def _build_key_positions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a key-to-position lookup. With one row per pivot column, it is safe to broadcast."""
    records = [
        {"pivot_column": key, "column_position": i} for i, key in enumerate(keys, 1)
    ]
    schema = "pivot_column string, column_position int"
    return F.broadcast(create_literal_table(rows.sparkSession, records, schema))

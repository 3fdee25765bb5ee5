"""Export raw events for downstream tools, as CSV or pivoted to one row per encounter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartferry.operators.reshape import Pivot
from chartferry.sources.csv_text import read_csv, write_csv
from chartferry.sources.folders import (
    Folder,
    numbered_folders,
    output_folder,
    write_table,
)
from chartferry.sources.tables import Source, read_table


def csv_write_read(
    spark: SparkSession, source: Source, *, out_dir: Folder | None = None
) -> DataFrame:
    """Export the event table to ``out_dir/events`` as CSV and read it back as string columns."""
    path = f"{output_folder(spark, out_dir, 'csv-export')}/events"
    write_csv(read_table(spark, source, "clinical_event"), path)
    return read_csv(spark, path)


def pivot_dynamic(
    spark: SparkSession,
    source: Source,
    *,
    group_by: Sequence[str] = ("person_id", "encntr_id"),
    key: str = "event_title_text",
    value: str = "result_val",
    out_dir: Folder | None = None,
) -> DataFrame:
    """Pivot events into ``out_dir/wide``, with one row per encounter and one column per title.

    Each cell holds the latest value. The table's schema depends on the data, so the job returns
    the non-empty cells in long format, with their exact titles. In the table, a title that differs
    from an earlier one only in case is numbered to avoid a name collision. Columns beyond
    ``spark.sql.pivotMaxValues`` are written to additional tables in sibling folders.
    """
    pivot = _pivot_results(spark, source, group_by, key, value)
    path = f"{output_folder(spark, out_dir, 'pivot')}/wide"
    tables = pivot.tables(storable=True)
    for folder, table in numbered_folders(spark, path, tables, pivot.blank_table()):
        write_table(table.rows, folder)

    non_empty_cells = pivot.cells.where("cell_value != ''").join(
        pivot.columns, "pivot_column"
    )
    position = non_empty_cells.column_position.cast("int").alias("column_position")
    return non_empty_cells.select(*group_by, "pivot_column", position, "cell_value")


def pivot_column_directory(
    spark: SparkSession,
    source: Source,
    *,
    group_by: Sequence[str] = ("person_id", "encntr_id"),
    key: str = "event_title_text",
    value: str = "result_val",
) -> DataFrame:
    """List the columns that ``pivot_dynamic`` would write, to size the export before running it.

    Returns:
        ``pivot_column``, ``column_position``, the wide table's 1-based ``table_no``, and the
        ``cell_count`` and ``byte_count`` of the column's cells.
    """
    pivot = _pivot_results(spark, source, group_by, key, value)
    return pivot.columns.selectExpr(
        "pivot_column",
        "column_position",
        f"(column_position - 1) DIV {pivot.width} + 1 AS table_no",
        "cell_count",
        "byte_count",
    )


def _pivot_results(
    spark: SparkSession, source: Source, group_by: Sequence[str], key: str, value: str
) -> Pivot:
    results = read_table(spark, source, "clinical_event").dropna(subset=[key, value])
    return Pivot.of(results, group_by, key, value, "clinical_event_id")

"""Pivot converted slit-lamp and fundus findings to one column per concept for import."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.ordering import ascending, sort_key
from chartferry.operators.lists import concat_distinct_values
from chartferry.operators.reshape import NULL_KEY, Pivot, pivot_last, unpivot_cells
from chartferry.plans.conversion.convert import (
    RECORD,
    VALUE,
    VALUE_KEY,
    Conversion,
    run_conversion,
)
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.csv_dialect import LOADED
from chartferry.sources.csv_loads import FILE_ORDER, read_csv_in_order
from chartferry.sources.csv_text import (
    LINE_END,
    read_csv,
    estimate_rows_per_file,
    write_csv,
)
from chartferry.sources.folders import (
    Folder,
    materialize,
    numbered_folders,
    output_folder,
    scratch_scope,
    write_table,
)
from chartferry.sources.publications import Publication
from chartferry.sources.tables import Source

log = logging.getLogger(__name__)

SLIT_FUNDUS_MAP = "slit_fundus.csv"

# The concept IDs of the fixed import schema, in column order.
IMPORT_LAYOUT = tuple(f"EYE#{number}" for number in range(101, 126))

_LONG_COLUMNS = [*RECORD, "pivot_column", VALUE]


def wide_column_name() -> Column:
    """Build a concept's column name, ``area_element_cui``; null if any part is null."""
    return F.concat(
        F.translate("target_exam_area", " /", "__"),
        F.lit("_"),
        F.translate("target_data_element", " ", "_"),
        F.lit("_"),
        F.translate("target_cui", "#", "_"),
    )


def convert_exam_prepivot(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = SLIT_FUNDUS_MAP,
    days: int = 10,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
    results: DataFrame | None = None,
) -> DataFrame:
    """Convert recent findings to long format with a pivot key, leaving their values unchanged."""
    conversion = Conversion.open(spark, source, map_file, days, settings)
    return _to_long_format(run_conversion(conversion, out_dir, results))


def conversion_wide_export(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = SLIT_FUNDUS_MAP,
    days: int = 10,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Export the findings as CSV to ``out_dir/long``, then pivot to ``out_dir/wide`` for import.

    The wide schema depends on the data, so the job reads the files back and returns them unpivoted.
    """
    folder = output_folder(spark, out_dir, "wide-export")
    values = Conversion.open(spark, source, map_file, days, settings).values()
    write_csv(_build_long_export(values), f"{folder}/long")
    # These files are small and well-formed, so they need neither splitting nor a quarantine.
    long_df = read_csv(
        spark,
        f"{folder}/long",
        columns=_LONG_COLUMNS,
        ordinal=FILE_ORDER,
        line_end=LINE_END,
    )
    pivot = Pivot.of(long_df, RECORD, "pivot_column", VALUE, FILE_ORDER)
    cell_dfs, column_offset = [], 0
    for path, pivot_keys in _write_wide(pivot, f"{folder}/wide"):
        wide_df = read_csv(
            spark, path, columns=[*RECORD, *pivot_keys], line_end=LINE_END
        )
        cells = unpivot_cells(wide_df, RECORD, pivot_keys)
        cells = cells.withColumn(
            "column_position", cells.column_position + column_offset
        )
        # Materialize each table after the first so the query plan is no wider than one table.
        cell_dfs.append(materialize(cells, "wide-cells") if cell_dfs else cells)
        column_offset += len(pivot_keys)
    return reduce(DataFrame.union, cell_dfs)


def conversion_import_package(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = SLIT_FUNDUS_MAP,
    days: int = 10,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Atomically publish the long CSV, the wide CSV pivoted from it and the wide column list.

    They are the outputs ``long``, ``wide-1``, ``wide-2`` and so on, and ``columns``, of the next
    edition of the ``Publication`` in ``out_dir``. Readers never see a mix of files from two runs.

    Returns:
        ``output_name``, ``format``, ``row_count`` and ``column_count`` for each output.
    """
    values = Conversion.open(spark, source, map_file, days, settings).values()
    publication = Publication(spark, output_folder(spark, out_dir, "import-package"))
    with scratch_scope(), publication.draft(
        as_of=settings.as_of, map_file=map_file
    ) as draft:
        draft.write_csv("long", _build_long_export(values))
        pivot = _read_long(spark, draft.path("long"))
        for table_no, table in enumerate(pivot.tables(keep_order=True), 1):
            draft.write_csv(
                f"wide-{table_no}", table.rows, estimate_rows_per_file(table.row_bytes)
            )
        draft.write_csv("columns", pivot.columns.orderBy("column_position"))
    return draft.manifest()


def pivot_csv(
    spark: SparkSession,
    long_path: str,
    wide_path: str,
    group_by: Sequence[str] = tuple(RECORD),
    key: str = "pivot_column",
    value: str = VALUE,
    quarantine_path: str | None = None,
) -> list[str]:
    """Pivot CSV files of any size from long to wide format, and return the folders written.

    Records and columns are ordered by first appearance, and each cell keeps its last value. Columns
    beyond ``spark.sql.pivotMaxValues`` are written to additional folders with the same records.

    Args:
        quarantine_path: If set, malformed records are written here and skipped.

    Raises:
        ValueError: If there are malformed records and ``quarantine_path`` is not set.
    """
    with scratch_scope():
        pivot = _read_long(spark, long_path, group_by, key, value, quarantine_path)
        return [folder for folder, _ in _write_wide(pivot, wide_path)]


def pivot_static(
    spark: SparkSession,
    source: Source,
    *,
    cuis: Sequence[str] = IMPORT_LAYOUT,
    map_file: str = SLIT_FUNDUS_MAP,
    days: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Pivot the findings on a fixed list of concepts, so that the import schema never changes.

    If several elements share a concept ID, the last one ordered by area and element is kept.
    """
    values = Conversion.open(spark, source, map_file, days, settings).values()
    with_order = values.withColumn(
        "order", sort_key("target_exam_area", "target_data_element")
    )
    col_names = [re.sub(r"\W", "_", cui.lower()) for cui in cuis]
    return pivot_last(
        with_order, RECORD, "target_cui", VALUE, "order", keys=cuis, names=col_names
    )


def pivot_conditional(
    spark: SparkSession,
    source: Source,
    *,
    pivot_column: str = "Slit_Lamp_Fundus_Right_Eye_Conjunctiva_EYE_104",
    name: str = "right_eye_conjunctiva",
    map_file: str = SLIT_FUNDUS_MAP,
    days: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add a column with one concept's values to the long-format rows, without aggregating them."""
    long_df = _to_long_format(
        Conversion.open(spark, source, map_file, days, settings).values()
    )
    return long_df.withColumn(
        name, F.when(F.col("pivot_column") == pivot_column, F.col(VALUE))
    )


def pivot_key_list(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = SLIT_FUNDUS_MAP,
    days: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the wide column names in use as a sorted, quoted list for writing a static pivot."""
    extract = Conversion.open(spark, source, map_file, days, settings).extract()
    pivot_keys = extract.select(wide_column_name().alias("key_list"))
    key_list_df = concat_distinct_values(
        pivot_keys, [], "key_list", "', '", count_as="key_count"
    )
    return key_list_df.select(
        F.format_string("'%s'", "key_list").alias("key_list"), "key_count"
    )


def _to_long_format(values: DataFrame) -> DataFrame:
    return values.select(*RECORD, wide_column_name().alias("pivot_column"), VALUE)


def _build_long_export(values: DataFrame) -> DataFrame:
    return _to_long_format(values.orderBy(*ascending(*VALUE_KEY))).fillna(
        {"pivot_column": NULL_KEY}
    )


def _read_long(
    spark: SparkSession,
    path: str,
    group_by: Sequence[str] = tuple(RECORD),
    key: str = "pivot_column",
    value: str = VALUE,
    quarantine_path: str | None = None,
) -> Pivot:
    load_result = read_csv_in_order(spark, path)
    if rejected_count := sum(load_result.counts.values()) - load_result.counts[LOADED]:
        if quarantine_path is None:
            raise ValueError(f"{rejected_count} records of {path} cannot be read")
        log.warning(
            "%d records cannot be read; see %s", rejected_count, quarantine_path
        )
    if quarantine_path is not None:
        write_table(load_result.rejected, quarantine_path)
    return Pivot.of(load_result.loaded.fillna(""), group_by, key, value, FILE_ORDER)


def _write_wide(pivot: Pivot, path: str) -> Iterator[tuple[str, list[str]]]:
    """Write each wide table as CSV, yielding its folder and pivot keys."""
    tables = pivot.tables(keep_order=True)
    spark = pivot.cells.sparkSession
    for folder, table in numbered_folders(spark, path, tables, pivot.blank_table()):
        write_csv(table.rows, folder, estimate_rows_per_file(table.row_bytes))
        yield folder, table.keys

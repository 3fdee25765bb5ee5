"""Load large CSV extracts in file order, quarantining and counting bad records."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.operators.reshape import deduplicate_column_names
from chartferry.sources.csv_dialect import (
    LOADED,
    STANDARD,
    CsvDialect,
    bind_fields,
    status_counts,
)
from chartferry.sources.csv_records import MAX_RECORD_BYTES, CsvRecords
from chartferry.sources.folders import (
    Folder,
    materialize_with_metrics,
    output_folder,
    scratch_scope,
)
from chartferry.sources.publications import Publication

log = logging.getLogger(__name__)

FILE_ORDER = "file_order"

_LINEAGE_COLUMNS = ["file_name", "first_line", "last_line"]
_REJECTION_COLUMNS = ["load_status", "record_text"]


class CsvLoadResult(NamedTuple):
    """The loaded records, rejected records and status counts of a CSV load.

    Attributes:
        loaded: The ordering column, ``file_name``, ``first_line``, ``last_line`` and parsed fields.
        rejected: The same first four columns, the reason as ``load_status``, and ``record_text``.
        counts: Record counts by status, collected during the write.
    """

    loaded: DataFrame
    rejected: DataFrame
    counts: dict[str, int]

    def records(self) -> DataFrame:
        """Return all records with their ``load_status``. Rejected records have null fields."""
        loaded = self.loaded.withColumn("load_status", F.lit(LOADED))
        return self.rejected.drop("record_text").unionByName(
            loaded, allowMissingColumns=True
        )


def load_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, int | str] | None = None,
    dialect: CsvDialect = STANDARD,
    *,
    max_record_bytes: int = MAX_RECORD_BYTES,
    out_dir: Folder | None = None,
) -> CsvLoadResult:
    """Load CSV files of any size, adding a 1-based ``record_no``. Quoted values may span lines.

    A single pass writes the ``loaded`` and ``quarantine`` tables and counts their rows. They
    replace the previous tables together, as the next version of the ``Publication`` in ``out_dir``.

    Args:
        columns: Column names in file order, mapped to a maximum length or a Spark type. By default,
            names come from the header and all columns are unbounded strings. Duplicate names and
            names reserved by the loader get a numeric suffix.
        max_record_bytes: Larger multiline records are rejected as ``too_long``, with null text.
    """
    publication = Publication(spark, output_folder(spark, out_dir, "csv-load"))
    with scratch_scope(), publication.draft(source=path) as draft:
        records = CsvRecords.scan(spark, path, dialect, max_record_bytes)
        parsed = _parse_records(records, records.numbered_rows(), "record_no", columns)
        table_columns = {
            "loaded": [
                name for name in parsed.columns if name not in _REJECTION_COLUMNS
            ],
            "quarantine": ["record_no", *_LINEAGE_COLUMNS, *_REJECTION_COLUMNS],
        }
        destination = F.when(F.col("load_status") == LOADED, "loaded").otherwise(
            "quarantine"
        )
        counts = draft.write_split(parsed, destination, table_columns, status_counts())
        draft.notes["counts"] = counts
    log.info("%s: %s", path, counts)
    return CsvLoadResult(draft.read("loaded"), draft.read("quarantine"), counts)


def read_csv_in_order(
    spark: SparkSession, path: str, dialect: CsvDialect = STANDARD
) -> CsvLoadResult:
    """Read CSV as string columns named by the header, with :data:`FILE_ORDER` as the sort key.

    The result is meant for immediate use. Unlike :func:`load_csv`, this publishes nothing and
    avoids the shuffle needed to number the records.
    """
    records = CsvRecords.scan(spark, path, dialect)
    parsed = _parse_records(
        records, records.rows().withColumnRenamed("position", FILE_ORDER), FILE_ORDER
    )
    materialized, counts = materialize_with_metrics(
        parsed, "csv-fields", status_counts()
    )
    is_loaded = F.col("load_status") == LOADED
    rejected = materialized.where(~is_loaded).select(
        FILE_ORDER, *_LINEAGE_COLUMNS, *_REJECTION_COLUMNS
    )
    return CsvLoadResult(
        materialized.where(is_loaded).drop(*_REJECTION_COLUMNS), rejected, counts
    )


def _parse_records(
    records: CsvRecords,
    df: DataFrame,
    order_col: str,
    columns: Mapping[str, int | str] | None = None,
) -> DataFrame:
    names = records.header() if columns is None else list(columns)
    specs = ["string"] * len(names) if columns is None else columns.values()
    names = deduplicate_column_names(
        names, taken=[order_col, *_LINEAGE_COLUMNS, *_REJECTION_COLUMNS, "output_name"]
    )
    rejected_text = f"IF(load_status = '{LOADED}', NULL, record_text) AS record_text"
    select_exprs = [order_col, *_LINEAGE_COLUMNS, "load_status", rejected_text]
    return bind_fields(
        df, "record_text", dict(zip(names, specs)), records.dialect, select_exprs
    )

"""Lossless reading and writing of standard CSV files with a header and string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartferry.sources.folders import safe_overwrite_writer

# Values may contain line breaks, so files are not splittable. Small files keep reads parallel.
ROWS_PER_FILE = 250_000
BYTES_PER_FILE = 64 << 20
LINE_END = "\n"

# A doubled quote is the only escape sequence. Without charToEscapeQuoteEscaping, the reader would
# drop NUL characters.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


def estimate_rows_per_file(row_bytes: int) -> int:
    """Return the number of rows to write per file for the given row size."""
    return min(max(BYTES_PER_FILE // row_bytes, 1), ROWS_PER_FILE)


def write_csv(rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a folder of CSV files, each with a header, overwriting any previous output.

    Nulls are written as empty strings. If the rows are sorted, file names follow the sort order.
    """
    safe_overwrite_writer(rows, path).options(
        **_DIALECT,
        lineSep=LINE_END,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=rows_per_file,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    columns: Sequence[str] | None = None,
    ordinal: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with a header. All columns are strings, and empty fields are ``''``.

    Each file is read by a single task, which suits the small files from :func:`write_csv`. For
    large files, see :mod:`chartferry.sources.csv_loads`.

    Args:
        columns: Column names, if known. Otherwise Spark renames columns that differ only in case.
        ordinal: Name of an extra column for sorting the rows in file order.
        line_end: Line separator. Defaults to the first line ending found in each file.
    """
    reader = spark.read.options(**_DIALECT, multiLine=True)
    if columns is not None:
        reader = reader.schema(
            StructType(
                [StructField(f"_{i}", StringType()) for i in range(len(columns))]
            )
        )
    df = reader.csv(path, lineSep=line_end)
    names = list(df.columns if columns is None else columns)
    exprs = [f"coalesce(_{i}, '')" for i in range(len(names))]
    if ordinal is not None:
        df = df.select("*", _file_order())
        exprs.append(f"_{len(names)}")
        names.append(ordinal)
    return (
        df.toDF(*(f"_{i}" for i in range(len(names)))).selectExpr(*exprs).toDF(*names)
    )


def _file_order() -> Column:
    """Return a sort key that orders rows by file, then by position within the file.

    Relies on each file being read by a single task. Shorter paths sort first, so that part 99999
    precedes part 100000.
    """
    path = F.col("_metadata.file_path")
    return F.struct(F.length(path), path, F.monotonically_increasing_id())

"""Helpers for running NumPy code over Arrow batches on the executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from chartferry.sources.folders import scratch_file

SLICE_BYTES = 1 << 20


def map_rows(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    batch_fn: Callable[..., Sequence[Sequence]],
    output_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append computed columns, processing batches of about 1 MB without a shuffle.

    Args:
        input_cols: Columns passed to ``batch_fn``, as one Arrow array each.
        batch_fn: Returns one array or list per output column, with one value per row.
        output_ddl: DDL schema of the new columns.
        keep: Input columns to pass through ahead of the new ones. Defaults to all columns that
            are not replaced by an output column.
    """
    ship_library(df.sparkSession)
    added_schema = StructType.fromDDL(output_ddl)
    replaced_cols = {name.lower() for name in added_schema.names}
    requested_cols = df.columns if keep is None else keep
    keep_cols = [name for name in requested_cols if name.lower() not in replaced_cols]
    input_df = df.select(*map(named, keep_cols), *input_cols)
    types = [
        field.dataType for field in [*input_df.schema[: len(keep_cols)], *added_schema]
    ]
    schema = StructType(
        [StructField(f"_{i}", dtype) for i, dtype in enumerate(types)]
    ).toNullable()
    added_types = to_arrow_schema(added_schema).types

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            results = batch_fn(*batch.columns[len(keep_cols) :])
            arrays = [
                pa.array(values, dtype) for values, dtype in zip(results, added_types)
            ]
            yield pa.record_batch(
                [*batch.columns[: len(keep_cols)], *arrays], names=schema.names
            )

    positional_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    return positional_df.mapInArrow(append_columns, schema).toDF(
        *keep_cols, *added_schema.names
    )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches until each fits in ``SLICE_BYTES`` or has one row, dropping empty batches."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
            mid = batch.num_rows // 2
            yield from split_batches(iter([batch[:mid], batch[mid:]]))
        elif batch.num_rows:
            yield batch


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array. Requires at least one array."""
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate(arrays)
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array and its offsets, rebased to 0."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the Python workers so that it need not be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(
        scratch_file(spark, "library", ".zip", buffer.getvalue())
    )

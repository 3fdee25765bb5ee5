"""Readers for warehouse tables backed by Parquet files, DataFrames or a catalog."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartferry.sources.folders import modified_at
from chartferry.sources.schemas import check_schema, declared_schema

Source = str | os.PathLike | Mapping[str, DataFrame | str]
"""A folder holding ``<table>.parquet``, or a DataFrame or catalog name for each table."""


def read_table(
    spark: SparkSession, source: Source, table: str, also: Iterable[str] = ()
) -> DataFrame:
    """Read a warehouse table's declared columns, plus any columns in ``also`` that exist.

    Missing columns are omitted rather than read as null, so jobs that require them fail while
    other jobs still run.
    """
    stored_fields = {
        field.name.lower(): field for field in _get_stored_schema(spark, source, table)
    }
    declared_fields = [
        field for field in declared_schema(table) if field.name in stored_fields
    ]
    schema = StructType(
        [
            *declared_fields,
            *(stored_fields[name] for name in also if name in stored_fields),
        ]
    )
    if isinstance(source, Mapping):
        return _resolve_table(spark, source[table]).select(*schema.names)
    return spark.read.schema(schema).parquet(table_path(source, table))


def read_setup_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read one of the setup tables that are unioned into ``site_reference``."""
    return read_table(spark, source, "site_reference").where(
        F.col("source_table") == table
    )


def check_table(
    spark: SparkSession,
    source: Source,
    table: str,
    columns: Iterable[str] | None = None,
) -> None:
    """Raise ``SchemaError`` unless the stored table is compatible with its declared schema.

    Validates ``columns``, or all declared columns by default.
    """
    check_schema(table, _get_stored_schema(spark, source, table), columns)


def table_path(folder: str | os.PathLike, table: str) -> str:
    """Return the table's path under ``folder``: a Parquet file or a folder of Parquet files."""
    return f"{os.fspath(folder).rstrip('/')}/{table}.parquet"


def create_literal_table(
    spark: SparkSession,
    records: Sequence[Mapping[str, object]],
    schema: StructType | str,
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    schema = schema.toNullable()
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _resolve_table(spark: SparkSession, table: DataFrame | str) -> DataFrame:
    return spark.table(table) if isinstance(table, str) else table


def _get_stored_schema(spark: SparkSession, source: Source, table: str) -> StructType:
    if isinstance(source, Mapping):
        return _resolve_table(spark, source[table]).schema
    path = table_path(source, table)
    return _read_file_schema(spark, path, modified_at(spark, path))


@lru_cache(maxsize=128)
def _read_file_schema(spark: SparkSession, path: str, _modified: int) -> StructType:
    """Read a Parquet schema. This runs a Spark job, so it is cached until the path is modified."""
    return spark.read.parquet(path).schema

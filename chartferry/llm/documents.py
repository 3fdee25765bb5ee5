"""Helpers for building document keys and joining per-document results back to the input rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Build a non-null join key that is equal only for rows with the same id and text.

    Keys sort by id, nulls last, and then by text hash.
    """
    return F.struct(
        F.isnull(doc_id).alias("lacks_id"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )


def join_document_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add or replace the columns derived from them.

    Args:
        results: Must have at most one row per ``document`` key.
        build_columns: Builds the columns from the matching row, passed as a struct that is null
            when there is no match.
    """
    result_col = temp_column_name()
    result_structs = results.select(F.struct("*").alias(result_col))
    joined = docs.join(result_structs, key == F.col(result_col)["document"], "left")
    return joined.withColumns(build_columns(F.col(result_col))).drop(result_col)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each query's shuffle files as soon as it finishes.

    A job that materializes each step then only needs enough disk space for its largest shuffle.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)

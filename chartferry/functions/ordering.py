"""Sort orders for reports and tie-breaks. Unlike Spark's default, null is the largest value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def descending(*columns: str) -> list[Column]:
    """Return descending sort expressions with nulls first."""
    return [F.desc_nulls_first(column) for column in columns]


def sort_key(*columns: str) -> Column:
    """Build a struct that sorts like ``ascending(*columns)``, for ``min_by`` and ``max_by``."""
    fields = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    return F.expr(f"struct({fields})")

"""Mergeable sketches that approximate sets too large to shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(column, _LOG_REGISTERS)

"""Z-order clustering, so that a filter on any clustered column can skip most files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def z_value(df: DataFrame, cols: Sequence[Column], bits: int = 10) -> Column:
    """Compute each row's Z-order value over one to five integer columns.

    Each column is ranked into ``2 ** bits`` quantile buckets, so that skewed and sparse columns
    carry the same weight as uniform ones. The bits of the ranks are then interleaved. Nulls rank
    lowest. Computing the quantiles scans the columns once; approximation error affects only
    clustering quality.
    """
    if not 1 <= len(cols) <= 5 or not 1 <= bits <= 12:
        raise ValueError("a curve takes one to five columns of one to twelve bits")
    probabilities = F.expr(
        f"array({', '.join(f'{step / 2**bits}D' for step in range(1, 2**bits))})"
    )
    quantile_exprs = (
        F.percentile_approx(col.cast("long"), probabilities) for col in cols
    )
    z_index = F.lit(0)
    for col, boundaries in zip(cols, df.agg(*quantile_exprs).first()):
        # Parsing binary digits in base 2**n places them n bits apart, ready for interleaving.
        spread_bits = F.conv(
            F.bin(_quantile_rank(col, boundaries, bits)), 2 ** len(cols), 10
        ).cast("long")
        z_index = z_index * 2 + spread_bits
    return z_index


def _quantile_rank(col: Column, boundaries: list[int] | None, bits: int) -> Column:
    """Count the sorted boundaries that are less than the column's value, using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.expr(
        f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    )

    def advance(rank: Column, step: Column) -> Column:
        return F.when(boundary_array[rank + step - 1] < col, rank + step).otherwise(
            rank
        )

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(bits))]), F.lit(0), advance
    )

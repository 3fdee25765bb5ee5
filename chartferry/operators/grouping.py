"""Repartition by key in one shuffle, keeping partition size stable as the table grows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Sorting or grouping this many rows of a warehouse table takes tens of megabytes of memory.
ROWS_PER_TASK = 300_000


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, so that later grouping by them or a superset needs no shuffle.

    Adaptive query execution sizes partitions by compressed bytes, which can mean millions of rows
    each. For large tables, the partition count is therefore derived from the row count. A key is
    never split across partitions.

    Args:
        row_count: Approximate number of rows, used only to size the partitions.
    """
    spark = rows.sparkSession
    target_partitions = math.ceil(row_count / ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if target_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*keys)
    return rows.repartition(target_partitions, *keys)

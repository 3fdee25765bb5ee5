"""Select the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "_rank"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, such as the current record in a change history."""
    return top_n_per_key(df, keys, order_by, 1).drop(RANK)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the column :data:`RANK`.

    Hot keys are pruned before their rows are shuffled to one partition. Spark does this itself for
    small ``n``: each task keeps only its local top rows per key before the shuffle
    (``WindowGroupLimit``). For larger ``n``, a first pass over salted keys does the same.
    """
    conf = df.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64("*"), F.lit(int(conf.get("spark.sql.shuffle.partitions")))
        )
        df = _rank_and_limit(df, [*keys, salt], order_by, n).drop(RANK)
    return _rank_and_limit(df, keys, order_by, n)


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(RANK, F.row_number().over(window)).where(F.col(RANK) <= n)

"""Adapters that convert separate child and setup tables to the warehouse layout jobs expect."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.operators.joins import join_aggregated
from chartferry.sources.schemas import declared_schema


def nest_children(
    parent_df: DataFrame, child_df: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Nest each parent's child rows in the array column ``output_col``.

    Intended for small collections, such as a patient's aliases.
    """
    child_struct = F.struct(
        *(column for column in child_df.columns if column != join_key)
    )
    return join_aggregated(
        parent_df,
        child_df.groupBy(join_key).agg(F.collect_list(child_struct).alias(output_col)),
        join_key,
    )


def union_setup_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named setup tables into ``site_reference``, filling missing columns with null."""
    fields = [
        field
        for field in declared_schema("site_reference")
        if field.name != "source_table"
    ]

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        columns = {column.lower(): F.col(column) for column in df.columns}
        exprs = (
            columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in fields
        )
        return df.select(F.lit(name).alias("source_table"), *exprs)

    return reduce(
        DataFrame.union, (align_schema(name, df) for name, df in tables.items())
    )

"""Split documents into contiguous shards of nearly equal size using running byte totals."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartferry.llm.documents import document_key, temp_column_name
from chartferry.operators.joins import join_aggregated
from chartferry.sources.folders import materialize
from chartferry.sources.tables import create_literal_table

MAX_SHARDS = 1_000_000
"""Limits the size of the broadcast table of shard start positions."""

DUPLICATE_RULES = ("cut", "whole")

_SORT_COLUMNS = ("first_copy", "document", "row")


def plan_shards(
    docs: DataFrame,
    shard_count: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    copies: str = "cut",
) -> DataFrame:
    """Assign documents to shards by splitting the concatenated corpus into equal byte ranges.

    Documents are ordered by id, except that duplicates of a text follow its first occurrence.
    Texts are never shuffled, and a large duplicate group is spread across many tasks.

    A document's size is its UTF-8 byte length plus one for a separator, so a null or empty text has
    size 1 and checksum 0. Null ids sort last, and each duplicate row gets its own slot. Shards may
    be empty if there are too few documents, or if one document spans several ranges.

    Args:
        copies: How to assign groups of duplicate texts, regardless of size. With ``cut``, a
            document goes to the range containing its midpoint: no shard deviates from the mean size
            by more than the largest document, and a group may be split at a shard boundary. With
            ``whole``, the group's midpoint is used, and the largest group bounds the deviation.

    Returns:
        Per row: the id, ``size``, ``text_crc32``, ``shard``, ``slot`` (0-based and consecutive
        within the shard), the global ``byte_offset`` and the row's ``document`` key.
    """
    if not 1 <= shard_count <= MAX_SHARDS:
        raise ValueError(f"shard_count must lie between 1 and {MAX_SHARDS}")
    if copies not in DUPLICATE_RULES:
        raise ValueError(f"copies must be one of {DUPLICATE_RULES}")
    content = F.coalesce(text, F.lit("")).cast("binary")
    sizes = docs.select(
        document_key(doc_id, text).alias("document"),
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    layout, total_bytes = _compute_running_totals(
        _with_first_occurrence(materialize(sizes, "sizes"))
    )
    if copies == "whole":
        group_midpoints = layout.groupBy("first_copy").agg(
            (2 * F.min("byte_offset") + F.sum("size")).alias("twice_middle")
        )
        layout = join_aggregated(layout, group_midpoints, "first_copy")
    else:
        layout = layout.withColumn(
            "twice_middle", 2 * F.col("byte_offset") + F.col("size")
        )

    shard = F.expr(
        f"CAST(twice_middle AS DECIMAL(20)) * {shard_count} DIV {2 * max(total_bytes, 1)}"
    )
    layout = materialize(layout.withColumn("shard", shard.cast("int")), "placed")
    shard_starts = layout.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    return layout.join(F.broadcast(shard_starts), "shard").select(
        F.col("document.id").alias(doc_id),
        "size",
        "text_crc32",
        "shard",
        (F.col("position") - F.col("first_position")).alias("slot"),
        "byte_offset",
        "document",
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shard_count: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    copies: str = "cut",
) -> DataFrame:
    """Write documents to new ``shard=N`` Parquet partitions, as assigned by :func:`plan_shards`.

    Each partition holds one file sorted by ``slot``. Rows with the same id and text are written as
    copies of one of them.

    Returns:
        The shard plan, for use as a manifest.
    """
    plan = plan_shards(docs, shard_count, doc_id=doc_id, text=text, copies=copies)
    join_key = temp_column_name()
    keyed = docs.drop("shard", "slot").withColumn(join_key, document_key(doc_id, text))
    assignments = plan.select(F.col("document").alias(join_key), "shard", "slot")
    sharded = (
        keyed.dropDuplicates([join_key]).join(assignments, join_key).drop(join_key)
    )
    ordered = sharded.repartitionById(shard_count, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.mode("errorifexists").partitionBy("shard").parquet(path)
    return plan


def _with_first_occurrence(sizes: DataFrame) -> DataFrame:
    """Add ``first_copy``, the key of the first document with the same text."""
    text_keys = ["text_hash", "text_crc32"]
    keyed = sizes.select("*", "document.text_hash")
    groups = keyed.groupBy(*text_keys).agg(
        F.min("document").alias("first"), F.count("*").alias("n")
    )
    return join_aggregated(keyed, groups.where("n > 1"), text_keys).select(
        *sizes.columns, F.coalesce("first", "document").alias("first_copy")
    )


def _compute_running_totals(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with their global ``position`` and ``byte_offset``, and the total size.

    The rows are range-partitioned and materialized so that task retries see the same partitions.
    Running sums are computed per partition, and partition totals are collected to derive offsets.
    """
    partitioned = df.repartitionByRange(*_SORT_COLUMNS).withColumn(
        "part", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    totals = sorted(
        partitioned.groupBy("part").agg(F.count("*"), F.sum("size")).collect()
    )
    rows_before = accumulate((total[1] for total in totals), initial=0)
    bytes_before = accumulate((total[2] for total in totals), initial=0)
    records = [
        {"part": total.part, "rows_before": count, "bytes_before": size}
        for total, count, size in zip(totals, rows_before, bytes_before)
    ]
    schema = "part int, rows_before long, bytes_before long"
    partition_offsets = create_literal_table(df.sparkSession, records, schema)

    window = Window.partitionBy("part").orderBy(*_SORT_COLUMNS)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    layout = partitioned.join(F.broadcast(partition_offsets), "part").select(
        "document",
        "first_copy",
        "size",
        "text_crc32",
        (F.col("rows_before") + F.row_number().over(window) - 1).alias("position"),
        (F.col("bytes_before") + F.sum("size").over(window) - F.col("size")).alias(
            "byte_offset"
        ),
    )
    return layout, sum(total[2] for total in totals)

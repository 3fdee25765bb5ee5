"""Read CSV files with multiline quoted values in parallel, using multiple tasks per file.

A task that starts in the middle of such a file cannot tell whether its first line is inside
quotes, but it can compute each line's quote state transition: preserve the state, toggle it, or set
it unconditionally. These transitions compose, so the state is resolved with a prefix scan: first
within each split for both possible initial states, then across the per-split summaries. Only the
lines of multiline records are then shuffled and reassembled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from chartferry.operators.joins import join_aggregated
from chartferry.sources.csv_dialect import CsvDialect
from chartferry.sources.folders import materialize
from chartferry.sources.tables import create_literal_table

MAX_RECORD_BYTES = 64 << 20
# Maximum number of input lines per task when sorting records to number them.
LINES_PER_TASK = 300_000

_SPLIT_SCHEMA = """
    path string, block bigint, split int, entered_inside boolean, file_start bigint,
    split_start bigint, open_since bigint, file_name string"""
_RECORD_COLUMNS = ["file_name", "file_start", "position", "end_position", "text"]


@dataclass(frozen=True)
class CsvRecords:
    """The raw records of one or more CSV files. Only a line feed terminates a line.

    A carriage return before a record's final line feed is dropped. A quote that is never closed,
    or is closed mid-field on a later line, is treated as a stray quote: each line it would have
    enclosed becomes a separate record, so valid records after it are not lost.
    """

    dialect: CsvDialect
    split_count: int
    line_count: int
    _single: DataFrame
    _spanning: DataFrame | None

    @classmethod
    def scan(
        cls,
        spark: SparkSession,
        path: str,
        dialect: CsvDialect,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ) -> CsvRecords:
        """Read a file, folder or glob pattern once. Files are ordered by path length, then path.

        Args:
            max_record_bytes: Larger multiline records are not assembled, and their text is null.
        """
        # Input splits depend on the available executors, so materialize to keep them stable.
        lines = materialize(_scan_lines(spark, path, dialect), "csv-lines")
        summaries = _collect_split_summaries(lines)
        splits = list(_resolve_split_states(summaries))
        split_states = create_literal_table(spark, splits, _SPLIT_SCHEMA)
        resolved = lines.join(F.broadcast(split_states), ["path", "block"]).selectExpr(
            "*",
            "split_start + line AS position",
            "coalesce(anchor, entered_inside) != flipped AS starts_inside",
            "IF(starts_inside, stays_open, opens) AS ends_inside",
        )
        is_multiline = F.col("starts_inside") | F.col("ends_inside")
        multiline = None
        if any(split["spanning"] for split in splits):
            multiline = _assemble_multiline_records(
                resolved.where(is_multiline), dialect, max_record_bytes
            )
            multiline = materialize(multiline, "csv-records")
        single_line = resolved.where(~is_multiline).withColumn(
            "end_position", F.col("position")
        )
        return cls(
            dialect,
            len(splits),
            sum(split.lines for split in summaries),
            single_line,
            multiline,
        )

    def header(self) -> list[str]:
        """Return the column names in the first record, which all non-empty files must share."""
        first_records = self._rows(self._single.where("block = 0 AND line = 1")).where(
            "first_line = 1"
        )
        headers = (
            self.dialect.names(first_records, "record_text")
            .distinct()
            .limit(2)
            .collect()
        )
        if len(headers) != 1 or headers[0][0] is None:
            raise ValueError(
                f"expected one readable header, found {[row[0] for row in headers]}"
            )
        return headers[0][0]

    def rows(self) -> DataFrame:
        """Return the records after each file's header.

        Returns:
            ``file_name``, ``first_line`` and ``last_line`` within that file, ``record_text``, and
            ``position``, which increases in file order but may have gaps.
        """
        return self._rows(self._single).where(
            F.col("first_line") > self.dialect.header_lines
        )

    def numbered_rows(self) -> DataFrame:
        """Return :meth:`rows` with a consecutive, 1-based ``record_no`` instead of ``position``."""
        num_partitions = int(
            self._single.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Preserve the read parallelism for inputs with few but long lines.
        min_tasks = max(min(self.split_count, num_partitions), 1)
        num_tasks = max(math.ceil(self.line_count / LINES_PER_TASK), min_tasks)
        lines_per_task = self.line_count // num_tasks + 1
        body = self.rows().withColumn(
            "task", F.expr(f"int(position DIV {lines_per_task})")
        )
        task_sizes = Counter(dict(body.groupBy("task").count().collect()))
        offsets = accumulate((task_sizes[task] for task in range(num_tasks)), initial=0)
        offset_rows = [
            {"task": task, "before": offset} for task, offset in enumerate(offsets)
        ]
        offsets_df = create_literal_table(
            body.sparkSession, offset_rows, "task int, before bigint"
        )
        row_in_task = F.row_number().over(
            Window.partitionBy("task").orderBy("position")
        )
        numbered = body.repartitionById(num_tasks, "task").join(
            F.broadcast(offsets_df), "task"
        )
        numbered = numbered.withColumn("record_no", F.col("before") + row_in_task)
        return numbered.drop("task", "before", "position")

    def _rows(self, single_line: DataFrame) -> DataFrame:
        records = single_line.select(*_RECORD_COLUMNS)
        if self._spanning is not None:
            records = records.unionByName(self._spanning)
        return records.selectExpr(
            "file_name",
            "position - file_start AS first_line",
            "end_position - file_start AS last_line",
            r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS record_text",
            "position",
        )


def _scan_lines(spark: SparkSession, path: str, dialect: CsvDialect) -> DataFrame:
    """Read lines with their 1-based ``line`` number and starting quote state within each split.

    That state is ``anchor``, or the split's initial state if no earlier line has set one, inverted
    if ``flipped``. Lines are scanned as they are read, so no shuffle or sort is needed.
    """
    text = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        text.alias("text"),
        dialect.ends_inside_quotes(text, starts_inside=False).alias("opens"),
        dialect.ends_inside_quotes(text, starts_inside=True).alias("stays_open"),
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_key, unset = None, -1
        for batch in batches:
            run_ends = (
                pc.run_end_encode(batch[name]).run_ends for name in ("path", "block")
            )
            for start, end in pairwise([0, *np.union1d(*run_ends).tolist()]):
                chunk = batch[start:end]
                if (
                    chunk_key := (chunk["path"][0].as_py(), chunk["block"][0].as_py())
                ) != split_key:
                    split_key = chunk_key
                    line_no = 0
                    flipped = False
                    anchor = unset
                opens = np.asarray(chunk["opens"])
                stays_open = np.asarray(chunk["stays_open"])
                # flips and anchors hold the state before each line, then the next chunk's state.
                flips = np.logical_xor.accumulate(
                    np.append(flipped, opens & ~stays_open)
                )
                resets = np.append(
                    anchor, np.where(opens == stays_open, opens != flips[:-1], unset)
                )
                anchors = resets[
                    np.maximum.accumulate(np.arange(len(resets)) * (resets != unset))
                ]
                yield (
                    chunk.append_column(
                        "line", pa.array(np.arange(len(chunk)) + line_no + 1, "int64")
                    )
                    .append_column("flipped", pa.array(flips[:-1]))
                    .append_column(
                        "anchor", pa.array(anchors == 1, mask=anchors == unset)[:-1]
                    )
                )
                line_no = line_no + len(chunk)
                flipped = flips[-1]
                anchor = anchors[-1]

    state_ddl = "line bigint, flipped boolean, anchor boolean"
    return lines.mapInArrow(
        scan_batches, f"{lines.schema.toNullable().toDDL()}, {state_ddl}"
    )


def _collect_split_summaries(lines: DataFrame) -> list[Row]:
    """Collect one summary row per split, in file order.

    Each row holds the split's outcome for both initial quote states, ``outside`` and ``inside``.
    """

    def build_outcome_sql(initial_state: str) -> str:
        starts_inside = f"(coalesce(anchor, {initial_state}) != flipped)"
        ends_inside = f"IF({starts_inside}, stays_open, opens)"
        return f"""struct(
            max_by({ends_inside}, line) AS ends_inside,
            max(IF({starts_inside}, NULL, line)) AS last_start,
            bool_or({ends_inside}) AS spanning)"""

    summaries = lines.groupBy("path", "block").agg(
        F.count("*").alias("lines"),
        F.expr(build_outcome_sql("false")).alias("outside"),
        F.expr(build_outcome_sql("true")).alias("inside"),
    )
    return sorted(
        summaries.collect(), key=lambda row: (len(row.path), row.path, row.block)
    )


def _resolve_split_states(summaries: list[Row]) -> Iterator[dict]:
    """Yield each split's initial quote state and offsets. Positions count lines across files."""
    path, position = None, 0
    for split_id, split in enumerate(summaries):
        if split.path != path:
            path = split.path
            file_start = position
            in_quotes = False
            open_since = None
        outcome = split.inside if in_quotes else split.outside
        yield {
            "path": path,
            "file_name": unquote(path.rpartition("/")[2]),
            "block": split.block,
            "split": split_id,
            "entered_inside": in_quotes,
            "file_start": file_start,
            "split_start": position,
            "open_since": open_since,
            "spanning": outcome.spanning,
        }
        if outcome.last_start is not None:
            open_since = position + outcome.last_start
        position = position + split.lines
        in_quotes = outcome.ends_inside


def _assemble_multiline_records(
    lines: DataFrame, dialect: CsvDialect, max_record_bytes: int
) -> DataFrame:
    """Merge lines that start or end inside quotes into records, after checking size and quoting."""
    window = (
        Window.partitionBy("split")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_start = F.max(F.when(~F.col("starts_inside"), F.col("position"))).over(window)
    lines = _repartition_round_robin(lines, "split").withColumn(
        "record", F.coalesce(last_start, "open_since")
    )
    closes_mid_field = F.col("starts_inside") & dialect.closes_within_field(
        F.col("text")
    )
    record_checks = lines.groupBy("record").agg(
        (F.bool_and("ends_inside") | F.bool_or(closes_mid_field)).alias("is_slip"),
        (F.sum(F.octet_length("text") + 1) <= max_record_bytes + 1).alias("fits"),
    )
    validated = join_aggregated(lines, record_checks, "record", "inner")
    text_sql = r"listagg(IF(fits OR is_slip, text, NULL), '\n') WITHIN GROUP (ORDER BY position)"
    by_record = validated.groupBy(
        "file_name", "file_start", F.expr("IF(is_slip, position, record)")
    )
    records = by_record.agg(
        F.min("position").alias("first_position"),
        F.max("position").alias("end_position"),
        F.expr(text_sql).alias("text"),
    )
    return records.withColumnRenamed("first_position", "position").select(
        *_RECORD_COLUMNS
    )


def _repartition_round_robin(rows: DataFrame, number: str) -> DataFrame:
    """Assign numbered splits to partitions round-robin, avoiding the skew of hash partitioning."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(num_partitions, number)

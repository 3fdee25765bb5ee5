"""Crash-safe Parquet tables that support incremental appends and upserts.

Each batch is written to its own folder and becomes visible once it is in the table's commit log.
Committed folders are immutable, so a DataFrame read from a table stays valid while later batches
are written. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from chartferry.operators.grouping import repartition_by_keys
from chartferry.operators.joins import filter_by_batch_range
from chartferry.operators.ranking import first_per_key
from chartferry.operators.semi_joins import KeySet
from chartferry.sources.folders import CommitLog, materialize, safe_overwrite_writer
from chartferry.sources.tables import create_literal_table

_SNAPSHOT = "snapshot"
_DELTA = "delta"
_DELTA_FIELDS = [
    StructField("_version", IntegerType()),
    StructField("_deleted", BooleanType()),
]


class BatchLog:
    """An append-only table of numbered batches, optimized for lookups on one column.

    Each batch is first written to its own folder. Before the next append, ``fan_in`` folders with
    the same number of batches are compacted into one, sorted by the search column. The number of
    folders to read therefore grows logarithmically with the batch count, and readers can skip
    irrelevant files.

    Args:
        search_by: A numeric or timestamp column that generally increases from batch to batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        search_by: str,
        fan_in: int = 8,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.search_by = search_by
        self.fan_in = fan_in
        self._ledger = CommitLog(spark, f"{path}/_finished", sole_writer=True)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those preceding ``before``.

        If given, ``before`` must be the ID of the latest batch or the next one.
        """
        return self._rows(self._live_runs(before))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self._rows([_BatchRange(batch_id, batch_id, 0)])

    def near(self, df: DataFrame, before: int) -> DataFrame:
        """Return rows from earlier batches that may match ``df`` on the search column."""
        if not self._live_runs(before):
            return self._rows([])
        return filter_by_batch_range(self.read(before), df, self.search_by)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the next batch, unless ``batch_id`` is already committed."""
        if str(batch_id) not in self._ledger.names():
            self._compact()
            self._write(df, _BatchRange(batch_id, batch_id, 0))

    def append_unseen(self, df: DataFrame, batch_id: int, keys: Sequence[str]) -> None:
        """Deduplicate the batch and append the rows whose key is not yet in the table.

        Keys must be non-null and include the search column. Rows with the same key must be exact
        duplicates.
        """
        deduplicated_df = repartition_by_keys(df, keys, df.count()).distinct()
        self.append(
            deduplicated_df.join(self.near(df, batch_id), list(keys), "left_anti"),
            batch_id,
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders replaced by compaction, for the site's retention policy."""
        live_names = {batch_range.name for batch_range in self._live_runs()}
        return [
            self._folder(name)
            for name in self._ledger.names()
            if name not in live_names
        ]

    def _live_runs(self, before: int | None = None) -> list[_BatchRange]:
        live_ranges: list[_BatchRange] = []
        ranges = map(_BatchRange.parse, self._ledger.names())
        for batch_range in sorted(ranges, key=lambda r: (r.first, -r.last)):
            if (not live_ranges or batch_range.first > live_ranges[-1].last) and (
                before is None or batch_range.last < before
            ):
                live_ranges.append(batch_range)
        return live_ranges

    def _compact(self) -> None:
        while True:
            ranges = self._live_runs()[-self.fan_in :]
            if len(ranges) < self.fan_in or ranges[0].merges != ranges[-1].merges:
                return
            sorted_df = self._rows(ranges).orderBy(self.search_by)
            self._write(
                sorted_df,
                _BatchRange(ranges[0].first, ranges[-1].last, ranges[0].merges + 1),
            )

    def _write(self, df: DataFrame, batch_range: _BatchRange) -> None:
        folder = self._folder(batch_range.name)
        safe_overwrite_writer(df.select(*self.schema.names), folder).parquet(folder)
        self._ledger.record(batch_range.name)

    def _rows(self, ranges: Sequence[_BatchRange]) -> DataFrame:
        return _read_parquet(
            self.spark, [self._folder(r.name) for r in ranges], self.schema
        )

    def _folder(self, name: str) -> str:
        return f"{self.path}/batch={name}"


class _BatchRange(NamedTuple):
    """The range of consecutive batches stored in one log folder, and its compaction level."""

    first: int
    last: int
    merges: int

    @classmethod
    def parse(cls, name: str) -> _BatchRange:
        return (
            cls(*map(int, name.split("-")))
            if "-" in name
            else cls(int(name), int(name), 0)
        )

    @property
    def name(self) -> str:
        return (
            f"{self.first}-{self.last}-{self.merges}"
            if self.merges
            else str(self.first)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus deltas.

    An upsert writes only the incoming rows, regardless of table size. After ``max_deltas`` deltas,
    the next upsert writes a new snapshot to keep reads cheap. Key comparison is null-safe.

    Args:
        search_by: A key column to sort compacted snapshots by, so filters on it can skip files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_deltas: int = 32,
        search_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.max_deltas = max_deltas
        self.search_by = search_by
        self._ledger = CommitLog(spark, f"{path}/_finished", sole_writer=True)

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table does not exist yet."""
        return len(self._ledger.names())

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        folders = self._live_folders()
        snapshot_df = _read_parquet(self.spark, folders[:1], self.schema)
        return (
            self._apply(snapshot_df, self._read_deltas(folders[1:]))
            if folders[1:]
            else snapshot_df
        )

    def upsert(self, df: DataFrame, delete_where: Column | None = None) -> None:
        """Upsert rows, deleting the keys of input rows that match ``delete_where``.

        The input must have at most one row per key.
        """
        version = self.version() + 1
        folders = self._live_folders()
        changes_df = df.select(
            *self.schema.names,
            F.lit(version).alias("_version"),
            (F.lit(False) if delete_where is None else delete_where).alias("_deleted"),
        )
        if not folders:
            commit_type = _SNAPSHOT
            output_df = self._surviving(changes_df)
        elif len(folders) <= self.max_deltas:
            commit_type, output_df = _DELTA, changes_df
        else:
            snapshot_df = _read_parquet(self.spark, folders[:1], self.schema)
            deltas_df = self._read_deltas(folders[1:]).unionByName(changes_df)
            commit_type = _SNAPSHOT
            output_df = self._apply(snapshot_df, deltas_df)
            output_df = (
                output_df.orderBy(self.search_by) if self.search_by else output_df
            )
        name = f"{version:010d}-{commit_type}"
        safe_overwrite_writer(output_df, f"{self.path}/{name}").parquet(
            f"{self.path}/{name}"
        )
        self._ledger.record(name)

    def keep_first(self, df: DataFrame, order_by: Sequence[Column]) -> None:
        """Merge rows, keeping the first row per key by ``order_by`` across all batches.

        The merge is idempotent and does not depend on how the input is batched or ordered.
        """
        candidates_df = df.select(*self.schema.names, F.lit(True).alias("_offered"))
        if self.version():
            existing_df = filter_by_batch_keys(self.read(), df, self.keys)
            candidates_df = candidates_df.unionByName(
                existing_df.withColumn("_offered", F.lit(False))
            )
        self.upsert(
            first_per_key(candidates_df, self.keys, [*order_by, "_offered"]).where(
                "_offered"
            )
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders replaced by the latest snapshot, for the site's retention policy."""
        live_folders = set(self._live_folders())
        return [folder for folder in self._folders() if folder not in live_folders]

    def _folders(self) -> list[str]:
        return [f"{self.path}/{name}" for name in self._ledger.names()]

    def _live_folders(self) -> list[str]:
        """Return the latest snapshot folder, followed by its delta folders."""
        folders = self._folders()
        snapshot_indices = [
            i for i, folder in enumerate(folders) if folder.endswith(_SNAPSHOT)
        ]
        return folders[snapshot_indices[-1] :] if snapshot_indices else []

    def _read_deltas(self, folders: Sequence[str]) -> DataFrame:
        return _read_parquet(
            self.spark, folders, StructType([*self.schema, *_DELTA_FIELDS])
        )

    def _apply(self, snapshot_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        unchanged_df = KeySet(deltas_df.select(*self.keys)).others(snapshot_df)
        latest_df = first_per_key(deltas_df, self.keys, [F.desc("_version")])
        return unchanged_df.unionByName(self._surviving(latest_df))

    def _surviving(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.where("_deleted IS NOT TRUE").select(*self.schema.names)


def filter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose key appears in the batch (a semi join).

    The table is filtered without being shuffled, regardless of how many keys the batch has.
    """
    return KeySet(
        materialize(batch_df.select(*keys).distinct(), "batch-keys")
    ).matching(table_df)


def _read_parquet(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    if not folders:
        return create_literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)

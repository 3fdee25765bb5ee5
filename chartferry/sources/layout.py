"""A copy of the three large tables, optimized for running many conversions over one snapshot.

A migration involves repeated trial runs with different maps, rules and lookback windows. Building
the copy costs one shuffle per table. After that, patients and visits are joined without being
shuffled, and a conversion skips irrelevant event files. Every job returns the same rows from the
copy as from the original tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.times import timestamp_literal
from chartferry.operators.clustering import z_value
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import Folder, output_folder
from chartferry.sources.publications import Publication
from chartferry.sources.schemas import SCHEMAS
from chartferry.sources.tables import Source, read_table

# Spark's Parquet reader supports predicate pushdown on dates, but not on timestamp_ntz columns.
DAY_COLUMNS = {"event_end_dt_tm": "care_day", "valid_until_dt_tm": "expiry_day"}
BUCKET_KEYS = {"person": "person_id", "encntr_alias": "encntr_id"}


def prepare_warehouse(
    spark: SparkSession,
    source: Source,
    *,
    buckets: int | None = None,
    event_files: int | None = None,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Write clustered events and bucketed patients and visits for repeated conversions.

    The three tables are published atomically to ``out_dir``; read them with ``PreparedWarehouse``.

    Args:
        buckets, event_files: Both default to the number of shuffle partitions.
        settings: Event versions that expired before its as-of date are clustered into separate
            files. Conversions can still use any as-of time.

    Returns:
        ``output_name``, ``format``, ``row_count`` and ``column_count`` of each table.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    events_df = read_table(spark, source, "clinical_event")
    publication = Publication(spark, output_folder(spark, out_dir, "prepared"))
    with publication.draft(as_of=settings.as_of) as draft:
        clustered_df = cluster_events(
            events_df, event_files or num_partitions, settings.today
        )
        draft.write_table("clinical_event", clustered_df)
        for table, bucket_key in BUCKET_KEYS.items():
            df = read_table(spark, source, table)
            draft.write_bucketed(table, df, bucket_key, buckets or num_partitions)
    return draft.manifest()


class PreparedWarehouse(Mapping):
    """A source for any job that reads the current prepared tables and falls back to ``rest``."""

    def __init__(self, spark: SparkSession, folder: Folder, rest: Source) -> None:
        self._edition = Publication(spark, folder).edition()
        self._rest = rest

    def __getitem__(self, table: str) -> DataFrame:
        if table in self._edition.outputs:
            return self._edition.read(table)
        if table not in SCHEMAS:
            raise KeyError(table)
        return read_table(self._edition.spark, self._rest, table)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def cluster_events(events_df: DataFrame, num_files: int, today: datetime) -> DataFrame:
    """Add date columns to the events and cluster them by care date and parent event ID.

    Forms are looked up by time and child events by parent ID, and a child can have any date.
    Sorting by either column would lose locality on the other, so rows are Z-ordered on both.
    """
    dated_df = events_df.withColumns(
        {date_col: F.to_date(time_col) for time_col, date_col in DAY_COLUMNS.items()}
    )
    sort_keys = {
        "_open": F.coalesce(F.col("expiry_day") >= today.date(), F.lit(False)),
        "_place": z_value(
            dated_df, [F.unix_date("care_day"), F.col("parent_event_id")]
        ),
    }
    partitioned_df = dated_df.withColumns(sort_keys).repartitionByRange(
        num_files, *sort_keys, "clinical_event_id"
    )
    return partitioned_df.sortWithinPartitions(*sort_keys).drop(*sort_keys)


def filter_events_since(
    events_df: DataFrame, time_col: str, start: datetime
) -> DataFrame:
    """Return events with ``time_col`` at or after ``start``, with data skipping if clustered."""
    if DAY_COLUMNS[time_col] in events_df.columns:
        events_df = events_df.where(F.col(DAY_COLUMNS[time_col]) >= start.date())
    return events_df.where(F.col(time_col) >= timestamp_literal(start))

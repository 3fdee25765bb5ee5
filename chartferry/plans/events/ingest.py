"""Ingest event extracts into stored tables, handling duplicate and late-arriving rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.times import timestamp_literal, month_start
from chartferry.operators.joins import join_null_safe, filter_by_batch_range
from chartferry.sources.folders import Folder, is_folder, materialize, output_folder
from chartferry.sources.stored import KeyedTable
from chartferry.sources.tables import Source, check_table, read_table

ACCEPTED = "accepted"


def event_ingest_validate(
    spark: SparkSession, source: Source, *, out_dir: Folder | None = None
) -> DataFrame:
    """Validate, deduplicate and store the event versions in the extract.

    Valid rows go to ``out_dir/events``, partitioned by ``load`` and ``event_month``; invalid rows
    go to ``out_dir/quarantine`` with the reason in ``outcome``. The load is idempotent: versions
    already in either table are skipped, so a rerun or a retry adds only the missing rows.

    Returns:
        Each version in the extract with its stored outcome and its row count as ``deliveries``.

    Raises:
        SchemaError: If the extract does not have the declared columns.
    """
    check_table(spark, source, "clinical_event")
    folder = output_folder(spark, out_dir, "ingest")
    extract = read_table(spark, source, "clinical_event")
    validated = _with_outcome(extract, read_table(spark, source, "person"))
    if (stored := _read_stored_outcomes(spark, folder)) is not None:
        existing = filter_by_batch_range(stored, extract, "clinical_event_id")
        validated = validated.join(existing, "clinical_event_id", "left_anti")

    # Use a new partition per load: appending would also publish a killed run's uncommitted files.
    load_partition = f"load={uuid.uuid4()}"
    rejected = validated.where(F.col("outcome") != ACCEPTED).distinct()
    rejected.write.parquet(f"{folder}/quarantine/{load_partition}")
    accepted = validated.where(F.col("outcome") == ACCEPTED).drop("outcome").distinct()
    # Rebalancing gives each month well-sized files and splits skewed months across several tasks.
    writer = accepted.hint("rebalance", "event_month").write.partitionBy("event_month")
    writer.parquet(f"{folder}/events/{load_partition}")

    deliveries = extract.groupBy("clinical_event_id").agg(
        F.count("*").alias("deliveries")
    )
    return _read_stored_outcomes(spark, folder).join(deliveries, "clinical_event_id")


def event_merge_latest(
    spark: SparkSession,
    source: Source,
    *,
    batch_ends: Sequence[datetime] = (datetime(2025, 6, 1), datetime(2025, 6, 24)),
    out_dir: Folder | None = None,
) -> DataFrame:
    """Upsert events into ``out_dir/latest`` in batches, keeping each event's latest version.

    ``batch_ends`` splits the rows by arrival time; the remaining rows form the final batch. A
    late-arriving older version never replaces a newer one, so batches can be replayed or applied
    in any order.
    """
    events = read_table(spark, source, "clinical_event")
    folder = output_folder(spark, out_dir, "latest-events")
    table = KeyedTable(spark, f"{folder}/latest", events.schema, ["event_id"])
    latest_first = [F.desc_nulls_last("valid_from_dt_tm"), F.desc("clinical_event_id")]
    arrival_time = F.col("ods_update_dt_tm")
    pending = events
    for end in sorted(batch_ends):
        table.keep_first(
            pending.where(arrival_time < timestamp_literal(end)), latest_first
        )
        pending = events.where(
            arrival_time.isNull() | (arrival_time >= timestamp_literal(end))
        )
    table.keep_first(pending, latest_first)
    return table.read()


def _with_outcome(extract: DataFrame, people: DataFrame) -> DataFrame:
    # Unknown patients are usually few, so Spark can broadcast them and avoid shuffling the events.
    person_ids = extract.select("person_id").distinct()
    unknown_ids = materialize(
        person_ids.join(people, "person_id", "left_anti"), "unknown-patients"
    )
    unknown_ids = unknown_ids.withColumn("unknown", F.lit(True))
    return join_null_safe(extract, unknown_ids, ["person_id"], "left").select(
        *extract.columns,
        _validation_outcome().alias("outcome"),
        month_start("event_end_dt_tm").alias("event_month"),
    )


def _validation_outcome() -> Column:
    return (
        F.when(F.col("unknown"), "unknown_person")
        .when(F.isnull("encntr_id"), "no_encounter")
        .when(F.isnull("event_cd") | F.isnull("result_status_cd"), "no_code")
        .when(F.isnull("event_end_dt_tm"), "no_time")
        .when(F.col("valid_from_dt_tm") <= F.col("valid_until_dt_tm"), ACCEPTED)
        .otherwise("bad_validity")
    )


def _read_stored_outcomes(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the outcome and month of every stored version, or ``None`` before the first write."""
    reader = spark.read.schema(
        "clinical_event_id bigint, outcome string, event_month date"
    )
    stored = None
    for path in (f"{folder}/quarantine", f"{folder}/events"):
        if is_folder(spark, path):
            df = reader.parquet(path).drop("load").fillna({"outcome": ACCEPTED})
            stored = df if stored is None else stored.unionByName(df)
    return stored

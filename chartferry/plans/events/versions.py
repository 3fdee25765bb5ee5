"""Audit event version history and report changes between consecutive versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.times import timestamp_literal
from chartferry.operators.running import OrderedRows, running_last
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.tables import Source, read_table

VERSION_ORDER = ["valid_from_dt_tm", "clinical_event_id"]


def with_previous_version(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct versions with ``columns`` and a ``previous`` struct of their prior values."""
    versions = events.select("event_id", *VERSION_ORDER, *columns)
    ordered_versions = OrderedRows.of(
        versions, ["event_id"], VERSION_ORDER, distinct=True
    )
    return ordered_versions.with_preceding(
        previous=running_last(F.struct(*columns))
    ).rows()


def event_version_audit(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find events whose versions overlap, have gaps, or do not include exactly one open version."""
    events = read_table(spark, source, "clinical_event")
    return (
        with_previous_version(events, ["valid_until_dt_tm"])
        .groupBy("event_id")
        .agg(
            F.count("*").alias("version_count"),
            F.count_if(
                F.col("valid_until_dt_tm") > timestamp_literal(settings.today)
            ).alias("open_count"),
            F.expr(
                "count_if(previous.valid_until_dt_tm < valid_from_dt_tm) AS gap_count"
            ),
            F.expr(
                "count_if(previous.valid_until_dt_tm > valid_from_dt_tm) AS overlap_count"
            ),
        )
        .where("open_count != 1 OR gap_count > 0 OR overlap_count > 0")
    )


def result_amendments(spark: SparkSession, source: Source) -> DataFrame:
    """Return every correction or withdrawal of a result, with its old and new values."""
    events = read_table(spark, source, "clinical_event")
    return (
        with_previous_version(events, ["result_val", "result_status_cd"])
        .where("previous != struct(result_val, result_status_cd)")
        .selectExpr(
            "clinical_event_id",
            "event_id",
            "valid_from_dt_tm AS changed_at",
            "previous.result_val AS old_val",
            "result_val AS new_val",
            "previous.result_status_cd AS old_status",
            "result_status_cd AS new_status",
        )
    )

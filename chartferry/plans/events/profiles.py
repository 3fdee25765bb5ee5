"""Profile the event table to help size a conversion and write its concept map and rules."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.packed import (
    PACKED_PREFIX,
    format_timestamp,
    packed_date_sql,
    packed_time_sql,
    parse_packed_timestamp,
)
from chartferry.functions.sketches import distinct_sketch
from chartferry.functions.text import normalize_text
from chartferry.functions.times import month_start, seconds_between
from chartferry.operators.reshape import distinct_cells, distinct_keys_in_order
from chartferry.plans.catalog import read_code_labels
from chartferry.sources.tables import Source, read_table

CONTENT_COLUMNS = (
    "person_id",
    "encntr_id",
    "event_cd",
    "event_title_text",
    "result_val",
    "result_status_cd",
)


def unique_key_values(
    spark: SparkSession, source: Source, *, columns: Sequence[str] = CONTENT_COLUMNS
) -> DataFrame:
    """Return the distinct (column, value) pairs in the events, in order of first appearance."""
    return distinct_cells(
        _read_events_with_ordinal(spark, source), columns, "first_row_id", "pair_no"
    )


def distinct_first_seen(
    spark: SparkSession,
    source: Source,
    *,
    keys: Sequence[str] = ("person_id", "encntr_id", "verified_dt_tm"),
) -> DataFrame:
    """Number the distinct (patient, encounter, signing time) groups by first appearance."""
    return distinct_keys_in_order(
        _read_events_with_ordinal(spark, source), keys, "first_row_id", "group_no"
    )


def packed_datetime(spark: SparkSession, source: Source) -> DataFrame:
    """Parse packed datetimes into the conversion's date/time strings and validated timestamps."""
    return (
        read_table(spark, source, "clinical_event")
        .where(F.col("result_val").startswith(PACKED_PREFIX))
        .select("clinical_event_id", "result_val")
        .distinct()
        .select(
            "clinical_event_id",
            F.expr(packed_date_sql("result_val")).alias("date_text"),
            F.expr(packed_time_sql("result_val")).alias("time_text"),
            parse_packed_timestamp("result_val").alias("decoded"),
        )
        .withColumn("display_text", format_timestamp("decoded"))
    )


def code_display_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each event title with its code's label, since value rules need the exact title."""
    titles = (
        read_table(spark, source, "clinical_event")
        .groupBy("event_cd", "event_title_text")
        .agg(F.count_distinct("clinical_event_id").alias("row_count"))
    )
    match_status = (
        F.when(F.isnull("code_display"), "no_label")
        .when(F.isnull("event_title_text"), "no_title")
        .when(F.col("event_title_text") == F.col("code_display"), "same")
        .when(
            normalize_text("event_title_text") == normalize_text("code_display"),
            "spelling",
        )
        .otherwise("different")
    )
    return titles.join(read_code_labels(spark, source), "event_cd", "left").select(
        "event_cd",
        "event_title_text",
        "code_display",
        match_status.alias("verdict"),
        "row_count",
    )


def approx_patients_per_code(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct patients and encounters per event code, shuffling only HLL sketches."""
    return (
        read_table(spark, source, "clinical_event")
        .groupBy("event_cd")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(distinct_sketch("person_id")).alias("patients"),
            F.hll_sketch_estimate(distinct_sketch("encntr_id")).alias("visits"),
        )
    )


def approx_arrival_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly percentiles of warehouse arrival delay, to choose a safe lookback window.

    The percentiles have a rank error of at most 0.01% of the month's row count.
    """
    delay = seconds_between("valid_from_dt_tm", "ods_update_dt_tm").cast("double")
    return (
        read_table(spark, source, "clinical_event")
        .where("valid_from_dt_tm IS NOT NULL AND ods_update_dt_tm IS NOT NULL")
        .groupBy(month_start("ods_update_dt_tm").alias("arrival_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy=10_000).alias(
                "delays"
            ),
        )
        .selectExpr(
            "arrival_month",
            "row_count",
            "delays[0] AS p50_seconds",
            "delays[1] AS p90_seconds",
            "delays[2] AS p99_seconds",
        )
    )


def approx_frequent_values(
    spark: SparkSession,
    source: Source,
    *,
    min_share: float = 0.05,
    error: float = 0.005,
) -> DataFrame:
    """Find each code's most frequent values, as candidates for normal phrases and pick lists.

    A frequent-items sketch estimates each value's share of the code's rows to within ``error``.
    The result includes every value with a share of at least ``min_share``, and none below
    ``min_share - 2 * error``.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("error must be positive and less than half of min_share")
    top_k = math.ceil(1 / (min_share - 2 * error))
    # The sketch's error is below 3 / max_items_tracked, as a fraction of its input rows.
    max_items_tracked = math.ceil(3 / error)
    return (
        read_table(spark, source, "clinical_event")
        .where("event_cd IS NOT NULL AND result_val IS NOT NULL")
        .groupBy("event_cd")
        .agg(
            F.expr(f"approx_top_k(result_val, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
            F.count("*").alias("code_rows"),
        )
        .select(
            "event_cd",
            F.inline("top").alias("result_val", "estimated_count"),
            "code_rows",
        )
        .where(F.col("estimated_count") >= F.col("code_rows") * (min_share - error))
    )


def _read_events_with_ordinal(spark: SparkSession, source: Source) -> DataFrame:
    events = read_table(spark, source, "clinical_event")
    return events.withColumn("first_row_id", F.col("clinical_event_id"))

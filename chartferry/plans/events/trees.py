"""Validate and traverse the parent-child hierarchy of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.operators.graphs import ROOTED, trace_roots
from chartferry.operators.joins import join_null_safe, join_aggregated
from chartferry.plans.conversion.forms import is_current
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import materialize
from chartferry.sources.tables import Source, read_table

# Conversions read results two levels below the root form.
RESULT_DEPTH = 2

# Issues in priority order, each with the join keys on which at least one parent row must match.
_ISSUES = {
    "missing_parent": ["parent_event_id"],
    "parent_not_current": ["parent_event_id", "current"],
    "other_person": ["parent_event_id", "current", "person_id"],
    "other_encounter": ["parent_event_id", "current", "encntr_id"],
}


def event_tree_audit(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find current events whose parent is missing, withdrawn or for another patient/encounter."""
    events = read_table(spark, source, "clinical_event").withColumn(
        "current", is_current(settings)
    )
    parents = events.selectExpr(
        "event_id AS parent_event_id", "current", "person_id", "encntr_id"
    )
    children = events.where("current AND parent_event_id != event_id").select(
        "clinical_event_id", "event_id", *parents.columns
    )
    # Most events match their parent on every key, so one anti join filters them out up front.
    current_parents = parents.where("current").distinct()
    unmatched = join_null_safe(children, current_parents, parents.columns, "left_anti")
    unmatched = materialize(unmatched.distinct(), "suspect-events")
    parent_ids = unmatched.select("parent_event_id").distinct()
    referenced_parents = join_null_safe(
        parents, parent_ids, ["parent_event_id"], "left_semi"
    )
    referenced_parents = materialize(referenced_parents.distinct(), "suspect-parents")

    for issue, keys in _ISSUES.items():
        matches = (
            referenced_parents.select(*keys)
            .distinct()
            .withColumn(f"not_{issue}", F.lit(True))
        )
        unmatched = join_null_safe(unmatched, matches, keys, "left")
    first_issue = F.coalesce(
        *(F.when(F.isnull(f"not_{issue}"), issue) for issue in _ISSUES)
    )
    return unmatched.select(
        "clinical_event_id", "event_id", "parent_event_id", first_issue.alias("issue")
    ).dropna(subset="issue")


def event_tree_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Trace every event to its root form, including grids and addenda nested beyond three levels.

    Each event's parent is taken from its last-written version.
    """
    edges = (
        read_table(spark, source, "clinical_event")
        .groupBy(F.col("event_id").alias("node"))
        .agg(F.max_by("parent_event_id", "clinical_event_id").alias("parent"))
    )
    return trace_roots(edges).withColumnsRenamed(
        {"node": "event_id", "top": "top_event_id"}
    )


def deep_results_missed(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count current results nested deeper than conversions read, per form and title.

    These are grid cells and addenda, which no concept map line for their form can convert.
    """
    events = read_table(spark, source, "clinical_event")
    deep_events = event_tree_roots(spark, source).where(
        (F.col("outcome") == ROOTED) & (F.col("depth") > RESULT_DEPTH)
    )
    results = events.where(is_current(settings) & F.isnotnull("result_val")).selectExpr(
        "event_id", "event_title_text AS result_text"
    )
    forms = (
        events.where("nullif(parent_event_id, event_id) IS NULL")
        .groupBy(F.col("event_id").alias("top_event_id"))
        .agg(F.max_by("event_title_text", "clinical_event_id").alias("form_name"))
    )
    return (
        join_aggregated(
            results.join(deep_events, "event_id"), forms, "top_event_id", "inner"
        )
        .groupBy("form_name", "result_text")
        .agg(
            F.count_distinct("event_id").alias("result_count"),
            F.max("depth").alias("max_depth"),
        )
    )

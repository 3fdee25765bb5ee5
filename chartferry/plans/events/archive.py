"""Archive each signed form as a readable document, preserving data that conversions omit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.operators.graphs import ROOTED, trace_roots
from chartferry.operators.grouping import repartition_by_keys
from chartferry.operators.joins import join_aggregated
from chartferry.operators.ranking import first_per_key
from chartferry.operators.semi_joins import KeySet, ParentIndex, children_of
from chartferry.plans.conversion.forms import FormTree, is_current
from chartferry.plans.conversion.identifiers import get_live_csns, live_mrn_list
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import (
    Folder,
    materialize,
    output_folder,
    scratch_scope,
    write_table,
)
from chartferry.sources.tables import Source, read_table


def chart_archive(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Write one indented outline per form to ``out_dir/archive`` and return the table.

    Events are deduplicated to their last-written current version and listed depth-first, with
    siblings ordered by ID. Events with no root form (orphans or cycles) are written to
    ``out_dir/quarantine``. Both tables are overwritten.

    Returns:
        The form's columns, its minimum active ``mrn`` and ``csn``, ``event_count`` and
        ``document``.
    """
    folder = output_folder(spark, out_dir, "archive")
    current_versions = read_table(spark, source, "clinical_event").where(
        is_current(settings)
    )
    people = read_table(spark, source, "person")
    mrns = people.select("person_id", F.array_min(live_mrn_list(settings)).alias("mrn"))
    csns = get_live_csns(read_table(spark, source, "encntr_alias"), settings)
    csns = csns.groupBy("encntr_id").agg(F.min("csn").alias("csn"))
    with scratch_scope():
        events = materialize(_get_latest_versions(current_versions), "standing-events")
        edges = events.selectExpr("event_id AS node", "parent_event_id AS parent")
        paths = materialize(trace_roots(edges, with_paths=True), "event-paths")
        paths, is_rooted = (
            paths.withColumnRenamed("node", "event_id"),
            F.col("outcome") == ROOTED,
        )
        reasons = paths.where(~is_rooted).selectExpr("event_id", "outcome AS reason")
        unrooted = ParentIndex.store(reasons, "event_id")
        quarantined = children_of(events, unrooted).join(unrooted.rows, "event_id")
        write_table(
            quarantined.select(*events.columns, "reason"), f"{folder}/quarantine"
        )

        forms = FormTree.of(
            events.where("nullif(parent_event_id, event_id) IS NULL")
        ).forms
        enriched_forms = join_aggregated(
            forms.join(mrns, "person_id", "left"), csns, "encntr_id"
        )
        rooted = events.join(paths.where(is_rooted), "event_id")
        archive = enriched_forms.join(
            _build_outlines(rooted, events.count()), "form_event_id"
        )
        columns = [*forms.columns, "mrn", "csn", "event_count", "document"]
        return write_table(archive.select(*columns), f"{folder}/archive")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each event, shuffling only duplicated events for ranking."""
    duplicate_ids = (
        versions.groupBy("event_id").count().where("count > 1").select("event_id")
    )
    duplicate_keys = KeySet(materialize(duplicate_ids, "contested-events"))
    order = [F.desc("clinical_event_id")]
    latest_versions = first_per_key(
        duplicate_keys.matching(versions), ["event_id"], order
    )
    return duplicate_keys.others(versions).unionByName(latest_versions)


def _build_outlines(events: DataFrame, row_count: int) -> DataFrame:
    """Build an indented outline per form, sorting nodes by path to get depth-first pre-order."""
    value = F.concat(F.lit(": "), "result_val")
    entry = F.concat_ws(
        "", F.repeat(F.lit("  "), F.col("depth")), "event_title_text", value
    )
    lines = repartition_by_keys(
        events.select("top", "path", entry.alias("entry")), ["top"], row_count
    )
    entries = F.sort_array(F.collect_list(F.struct("path", "entry")))
    return lines.groupBy(F.col("top").alias("form_event_id")).agg(
        F.count("*").alias("event_count"),
        F.array_join(entries["entry"], "\n").alias("document"),
    )

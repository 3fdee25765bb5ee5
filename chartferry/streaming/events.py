"""Streaming jobs for clinical events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.plans.conversion.concept_map import ConceptMap
from chartferry.plans.conversion.convert import (
    OPTICAL_RX_MAP,
    VALUE,
    VALUE_KEY,
    Conversion,
    merge_values,
)
from chartferry.plans.conversion.forms import FormTree
from chartferry.plans.conversion.rule_sets import PRESCRIPTION_RULES
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import Folder, output_folder
from chartferry.sources.stored import BatchLog, KeyedTable, filter_by_batch_keys
from chartferry.sources.tables import read_table
from chartferry.streaming.feeds import FeedConfig


def stream_event_ingest(
    spark: SparkSession,
    source: Folder,
    *,
    feed: FeedConfig = FeedConfig(),
    out_dir: Folder | None = None,
) -> DataFrame:
    """Ingest events into ``out_dir/events``, deduplicating by version with no lateness limit."""
    folder = output_folder(spark, out_dir, "event-feed")
    events = feed.read(spark, source, "clinical_event")
    events_log = BatchLog(spark, f"{folder}/events", events.schema, "clinical_event_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_log.append_unseen(batch_df, batch_id, ["clinical_event_id"])

    feed.run(events, process_batch, folder)
    return events_log.read()


def stream_conversion(
    spark: SparkSession,
    source: Folder,
    *,
    map_file: str = OPTICAL_RX_MAP,
    days: int = 30,
    settings: Settings = DEFAULTS,
    feed: FeedConfig = FeedConfig(),
    out_dir: Folder | None = None,
) -> DataFrame:
    """Upsert converted prescriptions into ``out_dir/converted`` as events arrive.

    A form, its sections and its results may arrive in any order. Events relevant to the concept
    map are stored per hierarchy level. A result is extracted in the batch that completes its
    form-section-result join, and only the affected values are merged again.
    """
    folder = output_folder(spark, out_dir, "conversion-feed")
    conversion = Conversion(
        events=feed.read(spark, source, "clinical_event"),
        people=read_table(spark, source, "person"),
        visit_aliases=read_table(spark, source, "encntr_alias"),
        concept_map=ConceptMap.load(spark, source, map_file, settings=settings),
        rules=PRESCRIPTION_RULES,
        since=settings.days_from_today(-days),
        settings=settings,
    )
    conversion.concept_map.report_problems(f"{folder}/map_problems")
    tree = conversion.tree()
    identified_forms = conversion.identify(tree.forms)
    value_parts = conversion.translate(tree.with_forms(identified_forms).flatten())
    value_parts = value_parts.select(*VALUE_KEY, "result_text", VALUE)

    def make_batch_log(name: str, template_df: DataFrame, search_by: str) -> BatchLog:
        return BatchLog(spark, f"{folder}/{name}", template_df.schema, search_by)

    forms_log = make_batch_log("forms", identified_forms, "form_event_id")
    sections_log = make_batch_log("sections", tree.sections, "form_event_id")
    results_log = make_batch_log("results", tree.results, "section_event_id")
    form_sections = identified_forms.join(tree.sections, "form_event_id")
    form_sections_log = make_batch_log(
        "form_sections", form_sections, "section_event_id"
    )
    extracted_log = make_batch_log("extracted", value_parts, "result_datetime")
    converted_table = KeyedTable(
        spark, f"{folder}/converted", merge_values(value_parts).schema, VALUE_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            forms_log.append(
                conversion.identify(_unpack_level(batch_df, "forms")), batch_id
            )
            sections_log.append(_unpack_level(batch_df, "sections"), batch_id)
            results_log.append(_unpack_level(batch_df, "results"), batch_id)
        finally:
            batch_df.unpersist()
        form_sections_log.append(
            _join_incrementally(forms_log, sections_log, batch_id), batch_id
        )
        extracted_log.append(
            conversion.translate(
                _join_incrementally(form_sections_log, results_log, batch_id)
            ),
            batch_id,
        )
        affected_parts = extracted_log.read_batch(batch_id)
        if batch_id:
            existing_parts = filter_by_batch_keys(
                extracted_log.near(affected_parts, batch_id), affected_parts, VALUE_KEY
            )
            affected_parts = affected_parts.unionByName(existing_parts)
        converted_table.upsert(merge_values(affected_parts))

    feed.run(_pack_levels(tree), process_batch, folder)
    return converted_table.read()


def _pack_levels(tree: FormTree) -> DataFrame:
    """Union the three levels into one stream, so each is still filtered in its own file scan."""
    levels = (
        df.select(F.struct("*").alias(name)) for name, df in tree._asdict().items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels)


def _unpack_level(packed_df: DataFrame, level: str) -> DataFrame:
    return packed_df.where(F.isnotnull(level)).select(f"{level}.*")


def _join_incrementally(left: BatchLog, right: BatchLog, batch_id: int) -> DataFrame:
    """Return the rows that a batch adds to the join of two logs on their ``search_by`` column.

    One side of each join holds only the current batch, and reads of the other side are pruned
    using that batch's join keys.
    """
    new_left = left.read_batch(batch_id)
    new_right = right.read_batch(batch_id)
    matches = new_left.join(
        right.near(new_left, batch_id).unionByName(new_right), left.search_by
    )
    return matches.unionByName(
        left.near(new_right, batch_id).join(new_right, left.search_by)
    )

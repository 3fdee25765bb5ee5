"""Validate a concept map for internal consistency and against the form catalog and results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.operators.joins import join_null_safe
from chartferry.operators.rules import first_match
from chartferry.plans.catalog import read_active_fields
from chartferry.plans.conversion.concept_map import (
    CONCEPT,
    FIELD,
    GENERAL_MAP,
    REVISED_MAP,
    ConceptMap,
)
from chartferry.plans.conversion.convert import (
    RECORD_HASH,
    VALUE,
    VALUE_KEY,
    Conversion,
)
from chartferry.plans.conversion.forms import read_current_forms
from chartferry.plans.conversion.rule_sets import PRESCRIPTION_RULES
from chartferry.plans.conversion.wide import wide_column_name
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import materialize
from chartferry.sources.tables import Source


def concept_map_audit(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Audit usable map entries for invalid codes, duplicates, name collisions and usage.

    Two entries collide if their concepts differ but produce the same wide column name.
    """
    concept_map = ConceptMap.load(spark, source, map_file, settings=settings)
    entries = concept_map.entries.withColumn("pivot_column", wide_column_name())
    mapping_keys = ["file_name", *FIELD, *CONCEPT]
    first_lines = entries.groupBy(*mapping_keys).agg(
        F.min("line_no").alias("first_line")
    )
    concept_counts = entries.groupBy("file_name", "pivot_column").agg(
        F.count_distinct(*CONCEPT).alias("concepts")
    )
    results = concept_map.narrow(read_current_forms(spark, source, settings)).flatten()
    usage_counts = results.groupBy(*FIELD).count()
    return (
        join_null_safe(entries, first_lines, mapping_keys)
        .join(concept_counts, ["file_name", "pivot_column"], "left")
        .join(usage_counts, FIELD, "left")
        .selectExpr(
            "file_name",
            "line_no",
            "event_cd IS NULL AS bad_code",
            "line_no > first_line AS duplicate_line",
            "(concepts > 1) IS TRUE AS name_clash",
            "coalesce(count, 0) AS matched_results",
        )
    )


def code_usage_profile(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the mapping worksheet: most common title, usage and mapping status per event code."""
    results = read_current_forms(spark, source, settings).flatten()
    # Count by title and by patient in one pass, so a hot code's rows never all land in one task.
    counts = results.groupingSets(
        [["event_cd", "result_text"], ["event_cd", "person_id"]],
        "event_cd",
        "result_text",
        "person_id",
    ).agg(F.count("*").alias("uses"), (F.grouping("person_id") == 1).alias("by_title"))
    title_rank = F.expr("IF(result_text IS NULL, NULL, struct(-uses, result_text))")
    code_stats = counts.groupBy("event_cd").agg(
        F.min_by("result_text", title_rank).alias("event_name"),
        F.expr("sum(uses) FILTER (WHERE by_title)").alias("usage_count"),
        F.count("person_id").alias("patients"),
    )
    code_stats = materialize(code_stats, "code-usage")
    total_usage = code_stats.select(F.sum("usage_count")).scalar()
    entries = ConceptMap.load(spark, source, map_file, settings=settings).entries
    mapped_codes = entries.select("event_cd", "usable")
    return code_stats.join(mapped_codes.distinct(), "event_cd", "left").select(
        "event_cd",
        "event_name",
        "usage_count",
        (F.col("usage_count") * 100 / total_usage).alias("usage_percent"),
        "patients",
        F.isnotnull("usable").alias("in_scope"),
    )


def unmapped_results(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the charted fields that a conversion drops because they have no map entry.

    The reason is ``other_section`` or ``other_form`` if the event code is mapped elsewhere.
    """
    concept_map = ConceptMap.load(spark, source, map_file, settings=settings)
    recent_forms = read_current_forms(spark, source, settings).since(
        settings.days_from_today(-days)
    )
    unmapped = (
        recent_forms.flatten()
        .join(concept_map.targets(), FIELD, "left_anti")
        .groupBy(*FIELD)
        .agg(
            F.count("*").alias("result_count"),
            F.count_distinct("person_id").alias("patients"),
            F.max("result_datetime").alias("last_result"),
        )
    )
    entries = concept_map.entries
    form_codes = entries.selectExpr(
        "form_name", "event_cd", "'other_section' AS in_form"
    ).distinct()
    mapped_codes = entries.selectExpr("event_cd", "'other_form' AS in_map").distinct()
    reason_expr = "coalesce(in_form, in_map, 'unknown_code') AS reason"
    return (
        unmapped.join(concept_map.lookup(form_codes), ["form_name", "event_cd"], "left")
        .join(concept_map.lookup(mapped_codes), "event_cd", "left")
        .selectExpr(*FIELD, reason_expr, "result_count", "patients", "last_result")
    )


def catalog_map_coverage(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each field's result count and whether it is on an active form and in the map."""
    catalog = read_active_fields(spark, source, settings).withColumnRenamed(
        "section", "section_name"
    )
    entries = ConceptMap.load(spark, source, map_file, settings=settings).entries
    results = read_current_forms(spark, source, settings).flatten()
    return (
        catalog.selectExpr(*FIELD, "'catalog' AS origin")
        .unionByName(entries.selectExpr(*FIELD, "'map' AS origin"))
        .unionByName(results.selectExpr(*FIELD, "'chart' AS origin"))
        .dropna()
        .groupBy(*FIELD)
        .agg(
            F.expr("bool_or(origin = 'catalog')").alias("in_catalog"),
            F.expr("bool_or(origin = 'map')").alias("in_map"),
            F.expr("count_if(origin = 'chart')").alias("result_count"),
        )
    )


def map_revision_impact(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    revised_file: str = REVISED_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count, per concept, the converted values that a revised map would add, remove or change."""
    baseline = Conversion.open(spark, source, map_file, days, settings)
    combined_map = ConceptMap.load(
        spark, source, map_file, revised_file, settings=settings
    )
    revised_map = ConceptMap.load(spark, source, revised_file, settings=settings)
    map_versions = {False: baseline.concept_map, True: revised_map}
    old_targets, new_targets = (
        concept_map.entries.select(*FIELD, *CONCEPT, F.lit(is_revised).alias("revised"))
        for is_revised, concept_map in map_versions.items()
    )
    conversion = replace(baseline, concept_map=combined_map)

    def compare_versions(results: DataFrame) -> DataFrame:
        mapped = results.join(
            combined_map.lookup(old_targets.union(new_targets)), FIELD
        )
        extract = mapped.withColumn(
            VALUE, first_match(PRESCRIPTION_RULES, otherwise="result_val")
        )
        values = conversion.merge(extract, within=[RECORD_HASH, "revised"])
        return values.groupBy(RECORD_HASH, *VALUE_KEY).agg(
            F.max(F.when(~F.col("revised"), F.col(VALUE))).alias("old"),
            F.max(F.when(F.col("revised"), F.col(VALUE))).alias("new"),
        )

    old, new = F.col("old"), F.col("new")
    change_conditions = {"added": old.isNull(), "removed": new.isNull()}
    change_conditions |= {"changed": old != new, "unchanged": old == new}
    return (
        conversion.per_record(compare_versions)
        .groupBy(*CONCEPT)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            )
        )
    )

"""Catalog of the fields currently on each form, used as the starting point for a concept map."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.ordering import ascending
from chartferry.functions.text import matches_wildcard
from chartferry.functions.times import is_in_effect
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.tables import Source, read_setup_table

# Form input types that do not correspond to a charted field.
NON_FIELD_INPUT_TYPES = (0, 1, 21)


def read_code_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return one ``code_display`` per labelled ``event_cd``."""
    codes = read_setup_table(spark, source, "code_value")
    return codes.groupBy("code").agg(F.min("display")).toDF("event_cd", "code_display")


def read_active_fields(
    spark: SparkSession, source: Source, settings: Settings, pattern: str | None = None
) -> DataFrame:
    """Return one row per field occurrence on active forms, optionally filtered by ``pattern``."""
    read_setup = partial(read_setup_table, spark, source)
    is_active = F.col("active_ind") == 1
    is_current = is_active & is_in_effect(
        "beg_effective_dt_tm", "end_effective_dt_tm", settings.as_of
    )

    forms = read_setup("dcp_forms_ref").where(is_current)
    if pattern is not None:
        forms = forms.where(matches_wildcard("definition", pattern))
    forms = forms.selectExpr(
        "dcp_form_instance_id",
        "trim(description) AS form_name",
        "trim(definition) AS form_def",
    )
    layout = read_setup("dcp_forms_def").where(is_active)
    layout = layout.select("dcp_form_instance_id", "dcp_section_ref_id")
    sections = read_setup("dcp_section_ref").where(is_current)
    sections = sections.selectExpr(
        "dcp_section_ref_id",
        "dcp_section_instance_id",
        "trim(description) AS section",
        "trim(definition) AS section_def",
    )
    inputs = (
        read_setup("dcp_input_ref")
        .where(is_active & ~F.col("input_type").isin(*NON_FIELD_INPUT_TYPES))
        .select("dcp_section_instance_id", "dcp_input_ref_id")
    )
    # A preference row can link any two tables; keep only those that bind an input to a field.
    bindings = (
        read_setup("name_value_prefs")
        .where(
            "parent_entity_name = 'DCP_INPUT_REF' AND merge_name = 'DISCRETE_TASK_ASSAY'"
        )
        .where("merge_id > 0")
        .selectExpr("parent_entity_id AS dcp_input_ref_id", "merge_id AS task_assay_cd")
    )
    fields = read_setup("discrete_task_assay").select(
        "task_assay_cd", "event_cd", "mnemonic"
    )

    return (
        forms.join(layout, "dcp_form_instance_id")
        .join(sections, "dcp_section_ref_id")
        .join(inputs, "dcp_section_instance_id")
        .join(bindings, "dcp_input_ref_id")
        .join(fields, "task_assay_cd")
        .join(read_code_labels(spark, source), "event_cd", "left")
        .selectExpr(
            "form_name",
            "form_def",
            "section",
            "section_def",
            "code_display AS event_code_display",
            "event_cd",
            "task_assay_cd",
            "mnemonic AS dta_mnemonic",
        )
    )


def form_catalog(
    spark: SparkSession,
    source: Source,
    *,
    pattern: str = "Optical Rx*",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the fields and event codes of current forms, sorted by form, section and label.

    ``pattern`` is matched against the form definition, with ``*`` as a wildcard.
    """
    sort_cols = ascending(
        "form_name", "form_def", "section", "section_def", "event_code_display"
    )
    return read_active_fields(spark, source, settings, pattern).orderBy(*sort_cols)

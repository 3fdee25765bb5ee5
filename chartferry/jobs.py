"""Registry of built-in jobs. Each is called as ``job(spark, source, **options)``."""

from chartferry.models.accounts import account_dormancy_model, account_usage_segments
from chartferry.models.concepts import suggest_concept_targets
from chartferry.models.findings import finding_phrase_groups
from chartferry.models.no_shows import admission_no_show_model
from chartferry.plans.admissions import (
    preadmit_daily_load,
    preadmit_exclusions,
    preadmit_with_uninsured,
    preadmit_worklist,
)
from chartferry.plans.beds import (
    bed_attributes,
    bed_attributes_keep_ended,
    bed_capacity_rollup,
    unit_attribute_supply,
)
from chartferry.plans.catalog import form_catalog
from chartferry.plans.conversion.concept_map import (
    concept_map_insert_values,
    concept_map_load,
    concept_map_merge,
)
from chartferry.plans.conversion.convert import (
    conversion_extract,
    convert_exam,
    convert_forms_year,
    convert_optical_rx,
    exam_value_rules,
    prepared_conversions,
    prescription_value_rules,
)
from chartferry.plans.conversion.forms import (
    chart_as_of,
    form_results_flatten,
    late_form_results,
)
from chartferry.plans.conversion.loads import (
    conversion_backfill_restart,
    conversion_incremental_merge,
    latest_converted_values,
)
from chartferry.plans.conversion.losses import (
    conversion_reconciliation,
    identifier_audit,
    patient_identity_clusters,
    preadmit_chart_readiness,
)
from chartferry.plans.conversion.map_checks import (
    catalog_map_coverage,
    code_usage_profile,
    concept_map_audit,
    map_revision_impact,
    unmapped_results,
)
from chartferry.plans.conversion.prescriptions import prescription_register
from chartferry.plans.conversion.release import (
    conversion_release,
    release_control_totals,
    release_corrections,
)
from chartferry.plans.conversion.value_checks import (
    conversion_review_sample,
    exam_flag_rates,
    merge_conflicts,
    normal_flag_near_misses,
    target_format_validation,
    value_rule_usage,
)
from chartferry.plans.conversion.wide import (
    conversion_import_package,
    conversion_wide_export,
    convert_exam_prepivot,
    pivot_conditional,
    pivot_key_list,
    pivot_static,
)
from chartferry.plans.events.archive import chart_archive
from chartferry.plans.events.exports import (
    csv_write_read,
    pivot_column_directory,
    pivot_dynamic,
)
from chartferry.plans.events.ingest import event_ingest_validate, event_merge_latest
from chartferry.plans.events.profiles import (
    approx_arrival_delay,
    approx_frequent_values,
    approx_patients_per_code,
    code_display_drift,
    distinct_first_seen,
    packed_datetime,
    unique_key_values,
)
from chartferry.plans.events.trees import (
    deep_results_missed,
    event_tree_audit,
    event_tree_roots,
)
from chartferry.plans.events.versions import event_version_audit, result_amendments
from chartferry.plans.nightly import nightly_run
from chartferry.plans.staff.assignments import (
    assignment_overlaps,
    assignment_session_counts,
    position_coverage_gaps,
    position_holder_timeline,
    staff_claimed_roles,
)
from chartferry.plans.staff.directory import (
    history_start,
    shared_extensions,
    staff_by_extension,
    staff_crosswalk_audit,
    staff_current_role,
    staff_directory,
    staff_without_phone,
)
from chartferry.plans.staff.lookup import staff_lookup
from chartferry.plans.staff.reconciliation import account_reconciliation
from chartferry.plans.staff.roles import (
    role_history_intervals,
    role_transitions,
    sessions_by_role_held,
)
from chartferry.plans.staff.usage import (
    approx_active_accounts,
    role_adoption,
    staff_idle,
    staff_idle_as_written,
    staff_never_connected,
    staff_session_counts,
    staff_single_session,
)
from chartferry.sources.layout import prepare_warehouse
from chartferry.streaming.admissions import stream_preadmit_worklist
from chartferry.streaming.events import stream_conversion, stream_event_ingest
from chartferry.streaming.staff import (
    stream_account_last_seen,
    stream_current_role,
    stream_hourly_sessions,
    stream_sessions_on_assignment,
)

__all__ = sorted(name for name in globals() if not name.startswith("_"))

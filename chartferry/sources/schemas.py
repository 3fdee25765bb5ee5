"""Declared schemas of the warehouse tables. All timestamps are local, with no time zone."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StructType

_SYNC_FIELDS = """rpt_ssid string, rpt_extract_dttm timestamp_ntz,
    rpt_last_processed_dttm timestamp_ntz, rpt_version bigint"""

SCHEMAS = {
    # One row per version of a charted event. Events form a hierarchy: form, section, result.
    "clinical_event": """
        clinical_event_id bigint, event_id bigint, parent_event_id bigint,
        person_id bigint, encntr_id bigint,
        event_cd bigint, event_title_text string, result_val string, result_status_cd bigint,
        event_end_dt_tm timestamp_ntz, verified_dt_tm timestamp_ntz,
        valid_from_dt_tm timestamp_ntz, valid_until_dt_tm timestamp_ntz,
        ods_update_dt_tm timestamp_ntz""",
    # One row per patient, with identifiers from the legacy and target systems.
    "person": """
        person_id bigint, name_last_key string, pat_id string, pat_mrn_id string,
        aliases array<struct<alias string, person_alias_type_cd bigint, alias_pool_cd bigint,
                             active_ind int, end_effective_dt_tm timestamp_ntz>>""",
    # Visit (encounter) identifiers.
    "encntr_alias": """
        encntr_id bigint, alias string, encntr_alias_type_cd bigint,
        end_effective_dt_tm timestamp_ntz""",
    # Raw lines of the manually maintained concept map CSV files.
    "concept_map_line": "file_name string, line_no bigint, line_text string",
    # Union of eight setup tables; source_table identifies the table each row came from.
    "site_reference": """
        reference_row_id bigint, source_table string,
        dcp_form_instance_id bigint, dcp_section_ref_id bigint, dcp_section_instance_id bigint,
        dcp_input_ref_id bigint, description string, definition string, active_ind int,
        beg_effective_dt_tm timestamp_ntz, end_effective_dt_tm timestamp_ntz, input_type int,
        parent_entity_id bigint, parent_entity_name string, merge_name string, merge_id bigint,
        task_assay_cd bigint, event_cd bigint, mnemonic string, code bigint, display string""",
    # One row per staff member in the charting system.
    "prsnl": """
        person_id bigint, name_full_formatted string, username string, active_ind int,
        position_cd bigint, physician_ind int, contributor_system_cd bigint,
        create_dt_tm timestamp_ntz, active_status_dt_tm timestamp_ntz,
        ods_update_dt_tm timestamp_ntz""",
    # One row per staff member in the voice and messaging system.
    "personnel": f"""
        personnel_id string, delete_ind boolean,
        aliases array<struct<alias_id string, alias_context string, alias_issuer string>>,
        accounts array<struct<ccmp_id string, extension string, directory_entry_id string,
                              {_SYNC_FIELDS}>>""",
    # Role change log; the highest version is current.
    "personnel_role": f"personnel_id string, role_id string, role_name string, {_SYNC_FIELDS}",
    # Login sessions; user_id references an account's ccmp_id.
    "connect_session": """
        session_id string, user_id string, create_dttm timestamp_ntz,
        rpt_extract_dttm timestamp_ntz""",
    # Staff assignments to care positions; a null end time means the assignment is still open.
    "personnel_assignment": """
        personnel_id string, care_position_name string,
        assignment_start_dttm timestamp_ntz, assignment_end_dttm timestamp_ntz""",
    # One row per location, with display names for six hierarchy levels.
    "care_location": """
        location_id bigint, institution_display string, building_display string,
        floor_display string, unit_display string, room_display string, bed_display string,
        location_type string, active_ind int, delete_ind boolean,
        attribute_links array<struct<reference_attribute_id bigint, end_dttm timestamp_ntz>>""",
    # Planned admissions, with the coverage lines of their billing account.
    "pat_enc_hsp": """
        pat_enc_csn_id bigint, pat_id string, hsp_account_id bigint, adt_pat_class_c string,
        admit_conf_stat_c int, exp_admission_time timestamp_ntz, contact_date date,
        department_name string, hosp_admsn_time timestamp_ntz,
        coverages array<struct<line int, coverage_id bigint, term_date timestamp_ntz>>""",
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


@cache
def declared_schema(table: str) -> StructType:
    """Return the table's declared schema."""
    return StructType.fromDDL(SCHEMAS[table])


def check_schema(
    table: str, actual: StructType, columns: Iterable[str] | None = None
) -> None:
    """Raise :class:`SchemaError` unless ``actual`` is compatible with the declared schema.

    Validates ``columns``, or all declared columns by default. Extra columns and extra struct
    fields are harmless and are allowed.
    """
    declared = declared_schema(table)
    actual_types = _types_by_name(actual)
    errors = []
    for name in declared.names if columns is None else columns:
        expected = declared[name].dataType
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif not _is_compatible_type(actual_types[name], expected):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def _types_by_name(schema: StructType) -> dict[str, DataType]:
    return {field.name.lower(): field.dataType for field in schema}


def _is_compatible_type(actual: DataType | None, expected: DataType) -> bool:
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = _types_by_name(actual)
        return all(
            _is_compatible_type(actual_types.get(field.name), field.dataType)
            for field in expected
        )
    return actual == expected or (actual, expected) == (IntegerType(), LongType())

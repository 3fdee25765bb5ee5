"""Test event and conversion jobs on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from chartferry import jobs
from chartferry.sources.publications import Publication
from tests.awkward import FAR_FUTURE
from tests.records import (
    EVENT_TIME,
    june_time,
    make_event,
    make_form,
    make_map_lines,
    make_patient,
    make_records,
    make_visit_aliases,
)
from tests.support import to_multiset, rows_of, tables

FLAG_ELEMENT = "Right Eye Iris Normal"
IRIS, COLOUR = ("A", FLAG_ELEMENT, "C#12"), ("A", "Colour", "C#13")
GENERAL_MAP_OPTIONS = {"map_file": "general.csv"}


def make_exam(number, *results, **overrides):
    """Build an exam form whose person and encounter IDs both default to `number`."""
    results = results or [("Iris OD", 12, "Unremarkable")]
    return make_form(
        100 * number,
        *results,
        **{"person_id": number, "encntr_id": number, **overrides},
    )


@pytest.fixture(scope="module")
def sound_chart(spark):
    """Source tables for one patient with two visits and valid identifiers."""
    first_exam = make_exam(
        1, ("Iris OD", 12, "unremarkable. "), verified_dt_tm=june_time(0)
    )
    second_exam = make_exam(
        2, ("Iris OD", 12, "Unremarkable"), ("Iris Color OD", 13, "Blue"), person_id=1
    )
    revised_map = make_map_lines(
        (12, FLAG_ELEMENT), (12, FLAG_ELEMENT), (13, "Hue"), file_name="revised.csv"
    )
    return tables(
        spark,
        clinical_event=first_exam + second_exam,
        person=[make_patient(1, "M")],
        encntr_alias=make_visit_aliases((1, "V1"), (2, "V2")),
        concept_map_line=make_map_lines(
            (12, FLAG_ELEMENT), (13, "Colour"), ("TBD", "Lens")
        )
        + revised_map,
    )


LONG_ROWS = [
    ("M", "V1", june_time(0), "A_Right_Eye_Iris_Normal_C_12", "unremarkable. "),
    ("M", "V2", EVENT_TIME, "A_Right_Eye_Iris_Normal_C_12", "Unremarkable"),
    ("M", "V2", EVENT_TIME, "A_Colour_C_13", "Blue"),
]
VALID_CHART_CASES = [
    ("convert_exam_prepivot", GENERAL_MAP_OPTIONS, LONG_ROWS),
    (
        "pivot_conditional",
        {**GENERAL_MAP_OPTIONS, "pivot_column": "A_Colour_C_13"},
        [
            (*row, pivot_value)
            for row, pivot_value in zip(LONG_ROWS, [None, None, "Blue"])
        ],
    ),
    (
        "pivot_key_list",
        GENERAL_MAP_OPTIONS,
        [("'A_Colour_C_13', 'A_Right_Eye_Iris_Normal_C_12'", 2)],
    ),
    (
        "pivot_static",
        {**GENERAL_MAP_OPTIONS, "cuis": ["C#13", "C#99"]},
        [("M", "V1", june_time(0), "", ""), ("M", "V2", EVENT_TIME, "Blue", "")],
    ),
    (
        "exam_value_rules",
        {},
        [
            (102, "Exam", "Iris OD", FLAG_ELEMENT, "unremarkable. ", "0"),
            (202, "Exam", "Iris OD", FLAG_ELEMENT, "Unremarkable", "1"),
            (203, "Exam", "Iris Color OD", "Colour", "Blue", "Iris Color Right:Blue"),
        ],
    ),
    ("exam_flag_rates", {}, [(FLAG_ELEMENT, date(2025, 6, 1), 2, 1, 0.5)]),
    ("normal_flag_near_misses", {}, [("Iris OD", FLAG_ELEMENT, "unremarkable. ", 1)]),
    (
        "latest_converted_values",
        {},
        [
            ("M", *IRIS, "V2", EVENT_TIME, "Unremarkable", 2),
            ("M", *COLOUR, "V2", EVENT_TIME, "Blue", 1),
        ],
    ),
    (
        "map_revision_impact",
        {},
        [(*IRIS, 0, 0, 2, 0), (*COLOUR, 0, 1, 0, 0), ("A", "Hue", "C#13", 1, 0, 0, 0)],
    ),
    (
        "code_usage_profile",
        {},
        [
            (12, "Iris OD", 2, 200 / 3, 1, True),
            (13, "Iris Color OD", 1, 100 / 3, 1, True),
        ],
    ),
    (
        "concept_map_audit",
        {},
        [
            ("general.csv", 2, False, False, False, 2),
            ("general.csv", 3, False, False, False, 1),
            ("general.csv", 4, True, False, False, 0),
            ("revised.csv", 2, False, False, False, 2),
            ("revised.csv", 3, False, True, False, 2),
            ("revised.csv", 4, False, False, False, 1),
        ],
    ),
    (
        "form_results_flatten",
        {},
        [
            (
                100,
                1,
                1,
                "Exam",
                EVENT_TIME,
                "Lamp",
                102,
                june_time(0),
                "Iris OD",
                12,
                "unremarkable. ",
            ),
            (
                200,
                1,
                2,
                "Exam",
                EVENT_TIME,
                "Lamp",
                202,
                EVENT_TIME,
                "Iris OD",
                12,
                "Unremarkable",
            ),
            (
                200,
                1,
                2,
                "Exam",
                EVENT_TIME,
                "Lamp",
                203,
                EVENT_TIME,
                "Iris Color OD",
                13,
                "Blue",
            ),
        ],
    ),
    (
        "distinct_first_seen",
        {},
        [(1, 1, june_time(0), 100, 1), (1, 2, EVENT_TIME, 200, 2)],
    ),
]


@pytest.mark.parametrize("name, options, rows", VALID_CHART_CASES)
def test_job_output_for_valid_chart(spark, sound_chart, name, options, rows):
    assert to_multiset(
        getattr(jobs, name)(spark, sound_chart, **options)
    ) == to_multiset(rows)


@pytest.fixture(scope="module")
def faulty_chart(spark):
    """Source tables with one valid visit and one visit per data quality issue."""
    events = [row for number in (1, 2, 3, 4, 5, 6, 9) for row in make_exam(number)]
    events += make_exam(
        7, ("Iris OD", 12, "Scar"), ("Iris OD", 12, "Haze"), ("Pupil", 99, "Round")
    )
    events += [
        *make_exam(8)[:2],
        make_event(802, 801, "Iris OD", 12, "Scar", person_id=1, encntr_id=8),
    ]
    events += make_form(1000, ("Iris OD", 12, "Scar"), section="Fundus")
    events += make_form(1100, ("Iris OD", 12, "Scar"), name="Intake")
    patients = [make_patient(number, f"M{number}") for number in (1, 5, 7, 8)]
    patients += [
        make_patient(3, "M3", name_last_key="SYSTEMTEST"),
        make_patient(4),
        make_patient(9, ""),
    ]
    return tables(
        spark,
        clinical_event=events,
        person=[
            *patients,
            make_patient(6, "M6", "M60"),
            make_patient(60, "M60", "M61"),
            make_patient(61, "M61"),
        ],
        encntr_alias=make_visit_aliases(
            *((number, f"V{number}") for number in (1, 2, 3, 4, 6, 7, 8, 9))
        ),
        concept_map_line=make_map_lines((12, FLAG_ELEMENT)),
    )


FAULTY_CHART_EXPECTED = {
    "conversion_reconciliation": [
        ("Exam", "converted", 6, 7),
        ("Exam", "unmapped", 2, 0),
        ("Intake", "unmapped", 1, 0),
        *(
            ("Exam", outcome, 1, 0)
            for outcome in ("no_person", "test_patient", "no_mrn", "no_csn")
        ),
    ],
    "unmapped_results": [
        ("Exam", "Lamp", 99, "unknown_code", 1, 1, EVENT_TIME),
        ("Exam", "Fundus", 12, "other_section", 1, 1, EVENT_TIME),
        ("Intake", "Lamp", 12, "other_form", 1, 1, EVENT_TIME),
    ],
    "identifier_audit": [
        ("mrn", 2, 0, 0, False),
        ("mrn", 4, 0, 0, False),
        ("mrn", 6, 2, 2, True),
        ("csn", 5, 0, 0, False),
    ],
    "patient_identity_clusters": [
        *((person_id, person_id, 1) for person_id in (1, 3, 4, 5, 7, 8, 9)),
        *((person_id, 6, 3) for person_id in (6, 60, 61)),
    ],
    "merge_conflicts": [("M7", "V7", EVENT_TIME, *IRIS, 2, 2, True)],
}


@pytest.mark.parametrize("name", FAULTY_CHART_EXPECTED)
def test_job_output_for_faulty_chart(spark, faulty_chart, name):
    assert to_multiset(getattr(jobs, name)(spark, faulty_chart)) == to_multiset(
        FAULTY_CHART_EXPECTED[name]
    )


def test_release_delivers_only_valid_visits_and_writes_control_totals(
    spark, faulty_chart, tmp_path
):
    assert sorted(
        rows_of(jobs.conversion_release(spark, faulty_chart, out_dir=tmp_path))
    ) == [
        ("", "V9", "no_number", 1, 0),
        ("M1", "V1", "released", 1, 1),
        ("M6", "V6", "ambiguous_identity", 1, 0),
        ("M60", "V6", "ambiguous_identity", 1, 0),
        ("M7", "V7", "conflict", 1, 0),
        ("M8", "V8", "misfiled", 1, 0),
    ]
    release = Publication(spark, tmp_path).edition()
    outputs = {
        name: rows_of(spark.read.parquet(release.path(name)))
        for name in release.outputs
    }
    assert outputs["delivery"] == [("M1", "V1", EVENT_TIME, *IRIS, "Unremarkable")]
    assert ("M7", "V7", EVENT_TIME, *IRIS, "Haze; Scar", "conflict") in outputs[
        "quarantine"
    ]
    assert ("ambiguous_identity", 2, 2, 2) in outputs["control_totals"]
    assert len(outputs["quarantine"]) == len(outputs["control_totals"]) == 5


@pytest.fixture(scope="module")
def tangled_tree(spark):
    events = [
        make_event(1, 1, "Exam"),
        make_event(20, 1, "Lamp"),
        make_event(3, 20, "Iris", value="Scar", encntr_id=2),
        make_event(4, 3, "Addendum", value="line\nbreak", person_id=None),
        make_event(100, 1, value=""),
        make_event(6, 99),
        make_event(7, 8),
        make_event(8, 7),
        make_event(9, None, result_status_cd=31),
        make_event(10, 9),
    ]
    patients = [make_patient(1, "M2", "M10", name_last_key="SYSTEMTEST")]
    return tables(spark, clinical_event=events * 2, person=patients, encntr_alias=[])


MALFORMED_TREE_EXPECTED = {
    "event_tree_audit": [
        (3, 3, 20, "other_encounter"),
        (4, 4, 3, "other_person"),
        (6, 6, 99, "missing_parent"),
        (10, 10, 9, "parent_not_current"),
    ],
    "event_tree_roots": [
        *(
            (node, "rooted", 1, depth)
            for node, depth in {1: 0, 20: 1, 100: 1, 3: 2, 4: 3}.items()
        ),
        (6, "orphaned", 6, 0),
        (7, "cyclic", None, None),
        (8, "cyclic", None, None),
        (9, "rooted", 9, 0),
        (10, "rooted", 9, 1),
    ],
    "deep_results_missed": [("Exam", "Addendum", 1, 3)],
}


@pytest.mark.parametrize("name", MALFORMED_TREE_EXPECTED)
def test_job_output_for_malformed_tree(spark, tangled_tree, name):
    assert to_multiset(getattr(jobs, name)(spark, tangled_tree)) == to_multiset(
        MALFORMED_TREE_EXPECTED[name]
    )


def test_archive_outlines_forms_and_quarantines_remaining_events(
    spark, tangled_tree, tmp_path
):
    outline = "Exam\n  Lamp\n    Iris: Scar\n      Addendum: line\nbreak\n  : "
    archive_df = jobs.chart_archive(spark, tangled_tree, out_dir=tmp_path)
    assert rows_of(archive_df) == [
        (1, 1, 1, "Exam", EVENT_TIME, "M10", None, 5, outline)
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "event_id", "reason"
    )
    assert dict(rows_of(quarantine_df)) == {
        6: "orphaned",
        7: "cyclic",
        8: "cyclic",
        10: "orphaned",
    }


def test_audit_and_amendments_compare_consecutive_versions(spark):
    def make_version(row_id, event_id, value, start, end=None, status=25):
        row = make_event(
            event_id, value=value, clinical_event_id=row_id, result_status_cd=status
        )
        valid_until = june_time(end) if end else datetime(2100, 1, 1)
        return {
            **row,
            "valid_from_dt_tm": june_time(start),
            "valid_until_dt_tm": valid_until,
        }

    contiguous = [make_version(2, 1, "a", 1, 2), make_version(1, 1, "b", 2)]
    with_gap = [make_version(3, 2, "a", 1, 2), make_version(4, 2, "a", 3, status=31)]
    overlapping = [make_version(5, 3, None, 1), make_version(6, 3, None, 2)]
    source = tables(spark, clinical_event=(contiguous + with_gap + overlapping) * 2)
    assert to_multiset(jobs.event_version_audit(spark, source)) == to_multiset(
        [(2, 2, 1, 1, 0), (3, 2, 2, 0, 1)]
    )
    assert sorted(rows_of(jobs.result_amendments(spark, source))) == [
        (1, 1, june_time(2), "a", "b", 25, 25),
        (4, 2, june_time(3), "a", "a", 25, 31),
    ]


def test_display_drift_compares_event_titles_with_code_labels(spark):
    verdicts = {
        "Iris": "same",
        "IRIS ": "spelling",
        "Lens": "different",
        None: "no_title",
    }
    events = [
        make_event(event_id, None, title, 12) for event_id, title in enumerate(verdicts)
    ]
    labels = make_records("source_table code display", ("code_value", 12, "Iris"))
    source = tables(
        spark,
        clinical_event=[*events, make_event(9, None, "X", 13)],
        site_reference=labels,
    )
    drift_df = jobs.code_display_drift(spark, source).select(
        "event_title_text", "verdict"
    )
    assert dict(rows_of(drift_df)) == {**verdicts, "X": "no_label"}


def test_prescription_values_are_labelled_and_packed_datetimes_parsed(spark):
    results = [
        ("Vision Correction Type GL", 1, "Bifocal"),
        ("Vision Correction Expiration Date GL", 2, "0:2026023009300000"),
        ("Tonometry Time of Day", 3, "0:2025030902300000"),
    ]
    source = tables(
        spark,
        clinical_event=make_form(10, *results),
        person=[make_patient(1, "M")],
        encntr_alias=make_visit_aliases((1, "V")),
        concept_map_line=make_map_lines((1, "Type note"), (2, "Expiry"), (3, "Time")),
    )
    expected = to_multiset(
        [("Glass Type: Bifocal",), ("Expiration: 2026-02-30",), ("02:30:00",)]
    )
    for job in (jobs.prescription_value_rules, jobs.convert_optical_rx):
        assert (
            to_multiset(
                job(spark, source, **GENERAL_MAP_OPTIONS).select("target_data_val")
            )
            == expected
        )
    assert sorted(rows_of(jobs.packed_datetime(spark, source))) == [
        (13, "2026-02-30", "09:30:00", None, None),
        (
            14,
            "2025-03-09",
            "02:30:00",
            datetime(2025, 3, 9, 2, 30),
            "03/09/2025 02:30:00",
        ),
    ]


def test_prescription_register_parses_and_validates_values(spark):
    def make_prescription(form_event_id, *readings, **overrides):
        results = [
            (f"Vision Correction {field} GL", 1, text) for field, text in readings
        ]
        return make_form(form_event_id, *results, **overrides)

    sphere = "OD Sphere"
    axis = "OD Axis"
    expiry = "Expiration Date"
    events = [
        *make_prescription(
            10, (sphere, "+1.5"), (sphere, "1.50"), (expiry, "0:2026063000000000")
        ),
        *make_prescription(
            20, (sphere, "-1"), (sphere, "-2"), (axis, "085"), ("OS Axis", None)
        ),
        *make_prescription(30, (sphere, " 1.0"), event_end_dt_tm=None),
        *make_prescription(
            40, (axis, "5"), (expiry, "0:2026023000000000"), person_id=None
        ),
    ]
    register_df = jobs.prescription_register(
        spark, tables(spark, clinical_event=events)
    )
    actual_df = register_df.select(
        "form_event_id", "eye", "sphere", "axis", *register_df.columns[-3:]
    )
    assert sorted(rows_of(actual_df)) == [
        (10, "OD", 1.5, None, date(2026, 6, 30), "ok", False),
        (20, "OD", None, 85.0, None, "conflict", True),
        (20, "OS", None, None, None, "ok", True),
        (30, "OD", None, None, None, "unreadable", False),
        (40, "OD", None, 5.0, None, "unreadable", False),
    ]


def test_coverage_reconciles_fields_across_catalog_map_and_chart(spark):
    active_fields = {
        "active_ind": 1,
        "beg_effective_dt_tm": june_time(0),
        "end_effective_dt_tm": FAR_FUTURE,
    }
    ids = {
        "dcp_form_instance_id": 1,
        "dcp_section_ref_id": 2,
        "dcp_section_instance_id": 3,
    }
    binding = {
        "parent_entity_name": "DCP_INPUT_REF",
        "merge_name": "DISCRETE_TASK_ASSAY",
    }

    def make_reference_row(table, **columns):
        return {"source_table": table, **active_fields, **ids, **columns}

    reference_rows = [
        make_reference_row("dcp_forms_ref", description=" Exam "),
        make_reference_row(
            "dcp_forms_ref", description="Retired", end_effective_dt_tm=june_time(1)
        ),
        make_reference_row("dcp_forms_def"),
        make_reference_row("dcp_section_ref", description="Lamp"),
    ]
    for input_id, code in enumerate([12, 14, None], 1):
        reference_rows += [
            make_reference_row(
                "dcp_input_ref", dcp_input_ref_id=input_id, input_type=4
            ),
            make_reference_row(
                "name_value_prefs",
                parent_entity_id=input_id,
                merge_id=input_id,
                **binding,
            ),
            make_reference_row(
                "discrete_task_assay", task_assay_cd=input_id, event_cd=code
            ),
        ]
    events = make_exam(
        1, ("Iris OD", 12, "Scar"), ("Pupil", 99, "Round"), ("Note", None, "Seen")
    )
    source = tables(
        spark,
        site_reference=reference_rows,
        concept_map_line=make_map_lines(
            (12, FLAG_ELEMENT), (12, FLAG_ELEMENT), (13, "Colour"), ("TBD", "Lens")
        ),
        clinical_event=[*events, events[2], *make_exam(2, name="Exam ")],
    )
    assert to_multiset(jobs.catalog_map_coverage(spark, source)) == {
        ("Exam", "Lamp", 12, True, True, 2): 1,
        ("Exam", "Lamp", 13, False, True, 0): 1,
        ("Exam", "Lamp", 14, True, False, 0): 1,
        ("Exam", "Lamp", 99, False, False, 1): 1,
        ("Exam ", "Lamp", 12, False, False, 1): 1,
    }


def test_unique_key_values_are_numbered_in_row_major_order(spark):
    events = [
        make_event(9, None, "", 1, "null"),
        make_event(4, None, "Iris", 1),
        make_event(7, None, "iris", 1),
    ]
    source = tables(spark, clinical_event=[*events, events[1]])
    assert rows_of(jobs.unique_key_values(spark, source).orderBy("pair_no")) == [
        ("person_id", "1", 4, 1),
        ("encntr_id", "1", 4, 2),
        ("event_cd", "1", 4, 3),
        ("event_title_text", "Iris", 4, 4),
        ("result_val", None, 4, 5),
        ("result_status_cd", "25", 4, 6),
        ("event_title_text", "iris", 7, 7),
        ("event_title_text", "", 9, 8),
        ("result_val", "null", 9, 9),
    ]


def test_event_csv_round_trip_preserves_text(spark, tmp_path):
    values = [None, "", "NULL", "\\N", ' a, "b" \\', "one\r\ntwo\n", "né", "né"]
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 7)
    events = [
        make_event(5, None, "Note", 12, value, verified_dt_tm=dst_gap_time)
        for value in values
    ]
    result_df = jobs.csv_write_read(
        spark, tables(spark, clinical_event=events), out_dir=tmp_path
    )
    leading_fields = ("5", "5", "", "1", "1", "12", "Note")
    timestamps = ("2025-06-25 09:00:00.000000", "2025-03-09 02:30:00.000007")
    trailing_fields = ("25", *timestamps, "", "2100-12-31 00:00:00.000000", "")
    assert to_multiset(result_df) == to_multiset(
        [(*leading_fields, value or "", *trailing_fields) for value in values]
    )

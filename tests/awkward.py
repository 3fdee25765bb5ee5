"""Generate a small random warehouse of edge cases that still conform to the table schemas.

All names, numbers and notes are synthetic. Values have low cardinality, so ties and shared keys
are common. Timestamps cover every boundary, and any optional field may be null.
"""

import random
from datetime import datetime, timedelta

from chartferry.plans.conversion.rule_sets import DETAIL_LABELS, EYE_PARTS

FAR_FUTURE = datetime(2100, 12, 31)
TODAY = datetime(2025, 7, 1)
NOW = datetime(2025, 7, 1, 12)
ONE_MICROSECOND = timedelta(microseconds=1)
TIME_BOUNDARIES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1, 12),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1),
    datetime(2025, 6, 1),
    datetime(2025, 6, 15),
    datetime(2025, 6, 21),
    datetime(2025, 6, 24),
    TODAY,
    NOW,
]
EDGE_CASE_TIMESTAMPS = [
    boundary + offset * ONE_MICROSECOND
    for boundary in TIME_BOUNDARIES
    for offset in (-1, 0, 1)
]

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "NULL",
        "null",
        "\\N",
        "Absent",
        "absent",
        "1",
        "0",
        "a; b",
        " padded ",
        "#",
    ),
    *(
        'say "ah", please',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "é",
        "e\u0301",
        "\uffff",
        "😀",
    ),
    *(
        "0:2025030902300000:0.000000:0:0",
        "0:2024022923595900",
        "0:2025023012000000",
        "0:",
        "0:20",
    ),
    *(
        "0:0000010100000000",
        "0:0001010100000000",
        "0:2025010124000000",
        "0:2025010100006000",
    ),
]
FORMS = [
    "Eye Exam",
    "Optical Rx (Soft Contacts)",
    "Optical Rx (Specialty Contacts)",
    "Eye Exam ",
]
SECTIONS = ["Slit Lamp", "Rx"]
FIELDS = [
    ("Normal External Exam", "External", "External exam unremarkable"),
    ("Anterior Vitreous OD", "Right Eye Virteous Normal", "Clear"),
    ("Conjunctiva/Sclera OD", "Right Eye Conjunctiva", "White and quiet"),
    ("Iris Color OD", "Iris", "Blue"),
    ("Iris Color OS", "Iris", "Blue"),
    ("Nystagmus", "Type", "Absent"),
    ("Tonometry Time of Day", "Time", EDGE_CASE_STRINGS[20]),
    ("Vision Correction Expiration Date GP", "Left Eye Type", EDGE_CASE_STRINGS[20]),
    ("Vision Correction Expiration Date SCL", "Expiry", EDGE_CASE_STRINGS[21]),
    ("Vision Correction Expiration Date GL", "Comments", EDGE_CASE_STRINGS[22]),
    *((titles[-1], "Comments", "Yes") for titles in DETAIL_LABELS.values()),
    *(
        (f"{stem} OS", f"Left Eye {part} Normal", phrase)
        for stem, part, phrase in EYE_PARTS[:4]
    ),
]


class DirtyDataGenerator(random.Random):
    """Random generator that simulates the data quality issues found in real feeds."""

    def pick(self, *choices):
        return self.choice(choices)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives)

    def record(self, required=None, **optional):
        """Build a record, randomly omitting optional fields so that they become null."""
        populated_fields = {
            name: value for name, value in optional.items() if self.random() > 0.04
        }
        return {**(required or {}), **populated_fields}

    def entries(self, make_entry):
        """Generate a short list that may be null, empty, or contain nulls and duplicates."""
        if self.random() < 0.05:
            return None
        entries = [
            self.mostly(make_entry(), make_entry(), None)
            for _ in range(self.pick(0, 1, 1, 2, 2, 3))
        ]
        return entries + entries[: self.mostly(0, 1)]

    def delivered(self, records):
        """Return the records in random order, with some duplicated."""
        records = records + self.choices(records, k=len(records) // 8)
        self.shuffle(records)
        return records


def generate_edge_case_tables(seed):
    """Generate records for all twelve tables, keyed by table name."""
    rng = DirtyDataGenerator(seed)
    return {
        "clinical_event": rng.delivered(_generate_events(rng)),
        "person": _generate_people(rng),
        "encntr_alias": rng.delivered(_generate_visit_aliases(rng)),
        "concept_map_line": _generate_map_lines(rng),
        "site_reference": _generate_setup_rows(rng),
        "care_location": _generate_locations(rng),
        "pat_enc_hsp": rng.delivered(_generate_admissions(rng)),
        **_generate_staff_tables(rng),
    }


def _generate_events(rng):
    events = []
    for _ in range(70):
        visit_key = rng.pick(1, rng.randrange(45), rng.randrange(45)), rng.randrange(25)
        verified_at = rng.choice(EDGE_CASE_TIMESTAMPS)
        form_id = len(events)
        events.append(
            (
                rng.mostly(form_id, None),
                visit_key,
                1,
                rng.choice(FORMS),
                None,
                verified_at,
            )
        )
        for name in SECTIONS:
            section_id = len(events)
            events.append(
                (
                    rng.mostly(form_id, form_id, 10**6),
                    visit_key,
                    2,
                    name,
                    None,
                    verified_at,
                )
            )
            for code in rng.choices(range(len(FIELDS)), k=6):
                title, _, default = FIELDS[code]
                title = rng.mostly(
                    title, title.upper(), title + " ", "", "person_id", "a.`b`"
                )
                value = rng.pick(
                    default,
                    default,
                    default.upper() + ". ",
                    *rng.sample(EDGE_CASE_STRINGS, 3),
                )
                parent_id = rng.mostly(section_id, len(events) - 1, len(events) + 1, 1)
                result_visit_key = rng.mostly(
                    visit_key, (2, visit_key[1]), (visit_key[0], 2)
                )
                events.append(
                    (parent_id, result_visit_key, 100 + code, title, value, verified_at)
                )

    versions = [
        event for event in enumerate(events) for _ in range(rng.mostly(1, 2, 3))
    ]
    versions += [
        (len(events), (None, (1, 1), 3, "Note", text, NOW))
        for text in EDGE_CASE_STRINGS * 15
    ]
    rng.shuffle(versions)
    records = [
        rng.record(
            {"clinical_event_id": row_id, "event_id": event_id},
            parent_event_id=parent_id,
            person_id=visit_key[0],
            encntr_id=visit_key[1],
            event_cd=code,
            event_title_text=title,
            result_val=value,
            result_status_cd=rng.mostly(25, 31, 34, 35),
            event_end_dt_tm=rng.choice(
                EDGE_CASE_TIMESTAMPS + EDGE_CASE_TIMESTAMPS[-12:] * 2
            ),
            verified_dt_tm=verified_at,
            valid_from_dt_tm=rng.choice(EDGE_CASE_TIMESTAMPS),
            valid_until_dt_tm=rng.mostly(FAR_FUTURE, *EDGE_CASE_TIMESTAMPS[-15:]),
            ods_update_dt_tm=rng.choice(EDGE_CASE_TIMESTAMPS),
        )
        for row_id, (
            event_id,
            (parent_id, visit_key, code, title, value, verified_at),
        ) in enumerate(versions)
    ]
    return [
        _to_lens_measurement(row) if row["event_id"] % 9 == 0 else row
        for row in records
    ]


def _to_lens_measurement(row):
    """Convert a result to a lens measurement, which may be malformed or conflict with another."""
    if row.get("event_cd", 0) < 100:
        return row
    rng = DirtyDataGenerator(row["clinical_event_id"])
    measurement = rng.pick(
        "OD Sphere", "OD Sphere", "OD Axis", "OS Cylinder", "OS Base Curve"
    )
    title = f"Vision Correction {measurement} {rng.pick('GL', 'GP', 'GP', 'SCL')}"
    value = rng.pick(
        "+1.50", "1.5", "-0.00", "0", "085", "1.", " 2", "1.505", "1000", "2\n", None
    )
    return {**row, "event_title_text": title, "result_val": value}


def _generate_people(rng):
    def make_alias():
        return rng.record(
            alias=rng.mostly(f"{rng.randrange(45):03d}", "", "7", "007 "),
            person_alias_type_cd=rng.mostly(10, 10, 2),
            alias_pool_cd=rng.mostly(7001, 7001, 7002),
            active_ind=rng.mostly(1, 0),
            end_effective_dt_tm=rng.mostly(FAR_FUTURE, *EDGE_CASE_TIMESTAMPS[-9:]),
        )

    return [
        rng.record(
            {"person_id": person_id},
            name_last_key=rng.mostly("DOE", "SYSTEMTEST1", "systemtest", ""),
            pat_id=f"Z{rng.randrange(25)}",
            pat_mrn_id=f"M{person_id}",
            aliases=rng.entries(make_alias),
        )
        for person_id in range(40)
    ]


def _generate_visit_aliases(rng):
    return [
        rng.record(
            {"encntr_id": i % 23},
            alias=rng.mostly(f"V{rng.randrange(40)}", "", "😀", "\uffff"),
            encntr_alias_type_cd=rng.mostly(1077, 1),
            end_effective_dt_tm=rng.mostly(FAR_FUTURE, *EDGE_CASE_TIMESTAMPS[-9:]),
        )
        for i in range(34)
    ]


def _generate_map_lines(rng):
    def format_csv_field(value):
        if rng.random() < 0.02:
            return rng.pick(
                "", "NULL", '"null"', "\\N", '""', '"open', "x" * 41, "a,b", "\\NULL"
            )
        return rng.pick('"' + value.replace('"', '""') + '"', value.replace(",", "\\,"))

    def make_line(form, section, code):
        title, element, _ = FIELDS[code]
        raw_code = rng.mostly(
            f"{100 + code}", f" {100 + code}.00 ", "TBD", f"{100 + code}.5"
        )
        area = rng.mostly(
            "Slit Lamp/Fundus", "Slit Lamp Fundus", "slit lamp/fundus", '"a", b'
        )
        cui = rng.mostly(
            f"EYE#{104 if code == 2 else 100 + len(element)}", "EYE#101", "EYE_104"
        )
        data_type = rng.pick("0 or 1", "String")
        return ",".join(
            map(
                format_csv_field,
                [form, section, title, raw_code, area, element, cui, data_type, "é"],
            )
        )

    records = []
    for file_name in (
        "general.csv",
        "slit_fundus.csv",
        "optical_rx.csv",
        "revised.csv",
    ):
        lines = [
            make_line(f, s, c)
            for f in FORMS[:3]
            for s in SECTIONS
            for c in range(len(FIELDS) - 1)
        ]
        for line_no, text in enumerate(["header", *rng.delivered(lines), ""], 1):
            records.append(
                {"file_name": file_name, "line_no": line_no, "line_text": text}
            )
    return records


def _generate_setup_rows(rng):
    """Generate rows that populate every column, so jobs must rely on ``source_table`` alone."""
    source_tables = (
        """dcp_forms_ref dcp_forms_def dcp_section_ref dcp_input_ref name_value_prefs
        discrete_task_assay code_value reference_attribute""".split()
    )
    return [
        rng.record(
            {"reference_row_id": row_id, "source_table": source_table},
            dcp_form_instance_id=rng.randrange(8),
            dcp_section_ref_id=rng.randrange(8),
            dcp_section_instance_id=rng.randrange(8),
            dcp_input_ref_id=rng.randrange(8),
            description=rng.choice(
                SECTIONS if source_table == "dcp_section_ref" else FORMS
            ),
            definition=rng.mostly("Optical Rx\n1 ", " Optical Rx", "optical rx"),
            active_ind=rng.mostly(1, 0),
            beg_effective_dt_tm=rng.mostly(NOW - ONE_MICROSECOND, NOW),
            end_effective_dt_tm=rng.mostly(NOW + ONE_MICROSECOND, NOW),
            input_type=rng.mostly(4, 0, 1, 21),
            parent_entity_id=rng.randrange(8),
            parent_entity_name=rng.mostly("DCP_INPUT_REF", "OTHER"),
            merge_name=rng.mostly("DISCRETE_TASK_ASSAY", "OTHER"),
            merge_id=rng.randrange(8),
            task_assay_cd=rng.randrange(8),
            event_cd=rng.randrange(100, 112),
            mnemonic=rng.choice(EDGE_CASE_STRINGS),
            code=100 + row_id // 8 % 10,
            display=rng.mostly(FIELDS[row_id // 8 % 10][0], *EDGE_CASE_STRINGS),
        )
        for row_id, source_table in enumerate(source_tables * 16)
    ]


def _generate_locations(rng):
    def make_attribute_link():
        end = rng.pick(None, None, NOW, FAR_FUTURE)
        return rng.record(reference_attribute_id=rng.randrange(100, 112), end_dttm=end)

    return [
        rng.record(
            {"location_id": location_id},
            institution_display=rng.mostly("General", "general"),
            building_display=rng.mostly("Main", ""),
            floor_display=rng.mostly("1st Floor", "1st floor", "2nd Floor"),
            unit_display=rng.pick("North", "South"),
            room_display=rng.pick("1", "2", "10"),
            bed_display=rng.pick("A", "B"),
            location_type=rng.mostly("Bed", "bed", "Room"),
            active_ind=rng.mostly(1, 0),
            delete_ind=rng.mostly(False, True),
            attribute_links=rng.entries(make_attribute_link),
        )
        for location_id in range(120)
    ]


def _generate_admissions(rng):
    last_day = TODAY + timedelta(days=14)

    def make_admission(encounter_id):
        expected_at = rng.pick(
            TODAY,
            NOW,
            last_day,
            last_day + ONE_MICROSECOND,
            *rng.sample(EDGE_CASE_TIMESTAMPS, 3),
        )

        def make_coverage():
            end = rng.pick(None, expected_at, expected_at - ONE_MICROSECOND, FAR_FUTURE)
            return rng.record(
                line=rng.pick(1, 2, 3), coverage_id=rng.randrange(5), term_date=end
            )

        return rng.record(
            {"pat_enc_csn_id": encounter_id},
            pat_id=f"Z{rng.randrange(28)}",
            hsp_account_id=rng.randrange(50),
            adt_pat_class_c=rng.pick("2", "2", "4", "11", "02", "5"),
            admit_conf_stat_c=rng.mostly(1, 2),
            exp_admission_time=expected_at,
            contact_date=rng.choice(EDGE_CASE_TIMESTAMPS).date(),
            department_name=rng.pick("Eyes", "Bones"),
            hosp_admsn_time=rng.pick(expected_at, None),
            coverages=rng.entries(make_coverage),
        )

    return [make_admission(encounter_id) for encounter_id in range(150)]


def _generate_staff_tables(rng):
    def make_skewed_key(prefix, cardinality):
        return f"{prefix}{rng.pick(0, rng.randrange(cardinality), rng.randrange(cardinality))}"

    def make_sync_metadata():
        return {
            "rpt_ssid": rng.pick("a", "b"),
            "rpt_extract_dttm": rng.choice(EDGE_CASE_TIMESTAMPS),
            "rpt_last_processed_dttm": rng.pick(TODAY, NOW),
            "rpt_version": rng.pick(20, rng.randrange(20), rng.randrange(20)),
        }

    def make_alias():
        username = f"U{rng.randrange(70)}"
        return rng.record(
            alias_id=rng.mostly(username, username.lower(), f" {username}", "U0"),
            alias_context=rng.mostly("USERNAME", "USERNAME", "BADGE"),
            alias_issuer=rng.mostly("CHART", "CHART", "NETWORK"),
        )

    def make_account():
        return rng.record(
            ccmp_id=rng.mostly(f"A{rng.randrange(110)}", "A0"),
            extension=rng.pick(
                f"555{rng.randrange(30)}", f"7{rng.randrange(30)}", "", " 555"
            ),
            directory_entry_id=rng.pick("d1", "d2"),
            **make_sync_metadata(),
        )

    def make_role():
        return rng.record(
            {"personnel_id": make_skewed_key("P", 125)},
            role_id=rng.pick("r1", "r1", "r2"),
            role_name=rng.pick(
                "CONNECT Nurse", "CONNECT 😀", "CONNECT \uffff", "connect", "Clerk"
            ),
            **make_sync_metadata(),
        )

    def make_shift_timestamp():
        return rng.choice(EDGE_CASE_TIMESTAMPS) + timedelta(hours=rng.pick(0, 0, 1, 2))

    def make_session():
        return rng.record(
            session_id=rng.mostly(f"s{rng.randrange(200)}", None),
            user_id=make_skewed_key("A", 70),
            create_dttm=make_shift_timestamp(),
            rpt_extract_dttm=rng.choice(EDGE_CASE_TIMESTAMPS),
        )

    def make_assignment():
        start = make_shift_timestamp()
        return rng.record(
            {
                "personnel_id": rng.pick(
                    make_skewed_key("P", 125), make_skewed_key("P", 4)
                )
            },
            care_position_name=make_skewed_key("Post ", 12),
            assignment_start_dttm=start,
            assignment_end_dttm=start + timedelta(hours=rng.pick(-1, 0, 1, 1, 2, 500)),
        )

    users = [
        rng.record(
            {"person_id": person_id},
            name_full_formatted=f"Name {rng.randrange(70)}",
            username=f"U{rng.randrange(80)}",
            active_ind=rng.mostly(1, 0),
            position_cd=rng.randrange(3),
            physician_ind=rng.randrange(2),
            contributor_system_cd=1,
            create_dt_tm=rng.choice(EDGE_CASE_TIMESTAMPS),
            active_status_dt_tm=rng.choice(EDGE_CASE_TIMESTAMPS[:9]),
            ods_update_dt_tm=rng.choice(EDGE_CASE_TIMESTAMPS),
        )
        for person_id in range(120)
    ]
    members = [
        rng.record(
            {"personnel_id": f"P{i}"},
            delete_ind=rng.mostly(False, True),
            aliases=rng.entries(make_alias),
            accounts=rng.entries(make_account),
        )
        for i in range(120)
    ]
    one_off_sessions = [
        {"session_id": "s", "user_id": f"A{n}", "create_dttm": NOW}
        for n in range(70, 90)
    ]
    return {
        "prsnl": users,
        "personnel": members,
        "personnel_role": rng.delivered([make_role() for _ in range(450)]),
        "connect_session": rng.delivered(
            [make_session() for _ in range(350)] + one_off_sessions
        ),
        "personnel_assignment": rng.delivered([make_assignment() for _ in range(400)]),
    }

"""Factories for the synthetic records used in manually verified test cases."""

from datetime import datetime

from tests.awkward import FAR_FUTURE

EVENT_TIME = datetime(2025, 6, 25, 9)


def june_time(hour, day=1):
    """Return a datetime in June 2025."""
    return datetime(2025, 6, day, hour)


def make_records(columns, *rows):
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row)) for row in rows]


def make_event(event_id, parent=None, title=None, code=None, value=None, **overrides):
    """Build a signed, current event for patient 1 and visit 1, then apply ``overrides``."""
    return {
        "clinical_event_id": event_id,
        "event_id": event_id,
        "parent_event_id": parent,
        "event_title_text": title,
        "event_cd": code,
        "result_val": value,
        "person_id": 1,
        "encntr_id": 1,
        "result_status_cd": 25,
        "event_end_dt_tm": EVENT_TIME,
        "verified_dt_tm": EVENT_TIME,
        "valid_until_dt_tm": FAR_FUTURE,
        **overrides,
    }


def make_form(form_id, *results, name="Exam", section="Lamp", **overrides):
    """Build events with consecutive IDs for a form, one section and (title, code, value) results."""
    return [
        make_event(form_id, None, name, **overrides),
        make_event(form_id + 1, form_id, section, **overrides),
        *(
            make_event(n, form_id + 1, *row, **overrides)
            for n, row in enumerate(results, form_id + 2)
        ),
    ]


def make_patient(person_id, *mrns, **overrides):
    """Build a non-test patient record with active medical record numbers (MRNs)."""
    active_mrn_fields = {
        "active_ind": 1,
        "end_effective_dt_tm": FAR_FUTURE,
        "person_alias_type_cd": 10,
    }
    aliases = [
        {"alias": mrn, "alias_pool_cd": 7001, **active_mrn_fields} for mrn in mrns
    ]
    return {
        "person_id": person_id,
        "name_last_key": "DOE",
        "aliases": aliases,
        **overrides,
    }


def make_visit_aliases(*alias_pairs):
    """Build active visit aliases from (visit ID, visit number) pairs."""
    columns = "encntr_id alias encntr_alias_type_cd end_effective_dt_tm"
    return make_records(columns, *((*pair, 1077, FAR_FUTURE) for pair in alias_pairs))


def make_map_lines(*mappings, file_name="general.csv"):
    """Build mapping file lines that map codes in form Exam, section Lamp, to elements in area A."""
    lines = [
        "header",
        *(f"Exam,Lamp,,{code},A,{name},C#{code},," for code, name in mappings),
    ]
    numbered_lines = ((file_name, *line) for line in enumerate(lines, 1))
    return make_records("file_name line_no line_text", *numbered_lines)

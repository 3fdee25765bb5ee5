"""Test staff jobs on a small synthetic dataset against hand-computed expected rows."""

from datetime import date, datetime

import pytest

from chartferry import jobs
from chartferry.plans.staff.lookup import look_up_staff
from tests.records import june_time, make_records
from tests.support import to_multiset, tables

ROLE_COLUMNS = "personnel_id rpt_version role_id role_name rpt_extract_dttm"
SESSION_COLUMNS = "session_id user_id create_dttm"
CLAIM_COLUMNS = (
    "personnel_id care_position_name assignment_start_dttm assignment_end_dttm"
)
IDLE_SINCE = datetime(2024, 10, 1, 12)


def make_member(personnel_id, username, *accounts):
    alias = {"alias_id": username, "alias_context": "USERNAME", "alias_issuer": "CHART"}
    accounts = make_records("ccmp_id extension", *accounts)
    return {"personnel_id": personnel_id, "aliases": [alias], "accounts": accounts}


@pytest.fixture(scope="module")
def staff(spark):
    usernames = ["ann", "bob", "cy", "ann", None, "dee", "EVE ", "flo"]
    return tables(
        spark,
        prsnl=make_records(
            "person_id username name_full_formatted active_ind",
            *(
                (n, name, name and name.title(), 1)
                for n, name in enumerate(usernames, 1)
            ),
        ),
        personnel=[
            make_member("A", "ann", ("a", "100")),
            make_member("B", "bob", ("b1", "100"), ("b2", "100")),
            make_member("C", "cy"),
            make_member("D", "dee", ("d", "")),
            make_member("E", "eve"),
        ],
        personnel_role=make_records(
            ROLE_COLUMNS,
            ("A", 1, "n", "Nurse", june_time(0, day=1)),
            ("A", 2, "n", "Nurse", june_time(0, day=2)),
            ("A", 3, "l", "CONNECT Lead", june_time(12, day=3)),
            ("A", 3, "z", "Tied", june_time(12, day=3)),
            ("B", 1, "n", "Nurse", june_time(0, day=1)),
            ("C", None, "l", "CONNECT Lead", None),
        ),
        connect_session=make_records(
            SESSION_COLUMNS,
            ("s1", "a", IDLE_SINCE),
            ("s2", "a", june_time(12, day=3)),
            (None, "b1", june_time(9)),
            ("s3", "b2", june_time(8)),
            ("s3", "b2", june_time(8)),
            ("s4", "b2", june_time(12)),
            ("s5", "stranger", june_time(9)),
        ),
        personnel_assignment=make_records(
            CLAIM_COLUMNS,
            ("B", "Desk", june_time(8), june_time(12)),
            ("B", "Desk", june_time(8), june_time(12)),
            ("B", "Triage", june_time(11), None),
            ("A", "Desk", june_time(12), june_time(14)),
            ("A", "Desk", june_time(17), june_time(16)),
            ("C", "Desk", june_time(18), june_time(20)),
        ),
    )


EXPECTED = {
    "role_history_intervals": [
        ("A", 1, "n", "Nurse", 1, june_time(0), june_time(12, day=3), 2),
        ("A", 2, "l", "CONNECT Lead", 3, june_time(12, day=3), None, 1),
        ("B", 1, "n", "Nurse", 1, june_time(0), None, 1),
    ],
    "role_transitions": [("Nurse", "CONNECT Lead", 1, 1, 2.5)],
    "sessions_by_role_held": [
        (date(2024, 10, 1), None, 1, 1),
        (date(2025, 6, 1), "CONNECT Lead", 1, 1),
        (date(2025, 6, 1), "Nurse", 2, 1),
        (date(2025, 6, 1), None, 1, 1),
    ],
    "assignment_session_counts": [
        ("B", "Desk", june_time(8), june_time(12), 1),
        ("B", "Triage", june_time(11), None, 1),
        ("A", "Desk", june_time(12), june_time(14), 0),
        ("A", "Desk", june_time(17), june_time(16), 0),
        ("C", "Desk", june_time(18), june_time(20), 0),
    ],
    "assignment_overlaps": [("B", "Triage", june_time(11), None, june_time(12))],
    "position_coverage_gaps": [("Desk", june_time(14), june_time(18))],
    "shared_extensions": [("100", 2, "A, B")],
    "staff_crosswalk_audit": [
        (1, "ann", "listed", 1),
        (2, "bob", "listed", 1),
        (3, "cy", "listed", 1),
        (4, "ann", "outranked", 1),
        (5, None, "no_username", 0),
        (6, "dee", "no_role", 1),
        (7, "EVE ", "spelling", 0),
        (8, "flo", "no_alias", 0),
    ],
    "role_adoption": [("CONNECT Lead", 2, 1, 1, 1, 1.0), ("Nurse", 1, 1, 0, 0, 0.0)],
    "staff_idle": [("Bob", 0), ("Cy", 0)],
    "staff_idle_as_written": [("Bob", 0)],
    "staff_single_session": [("Ann", 1)],
    "staff_session_counts": [("Ann", "ann", "CONNECT Lead", "a", "100", 2)],
    "staff_without_phone": [("C", "Cy", "cy", "CONNECT Lead", "account")],
    "history_start": [
        ("accounts", None, None, 4, 4),
        ("roles", june_time(0), june_time(12, day=3), 6, 1),
        ("sessions", None, None, 7, 7),
    ],
    "account_reconciliation": [
        ("a", "reported", 1, 2, june_time(12, day=3), False),
        ("b1", "reported", 1, 0, None, False),
        ("b2", "other_account", 1, 3, june_time(12), True),
        ("d", "holder_unlisted", 1, 0, None, False),
        ("stranger", "unsynced", 0, 1, june_time(9), False),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, staff, name):
    assert to_multiset(getattr(jobs, name)(spark, staff)) == to_multiset(EXPECTED[name])


def test_persisted_lookup_finds_staff_by_any_identifier(spark, staff, tmp_path):
    jobs.staff_lookup(spark, staff, out_dir=tmp_path)
    assert to_multiset(look_up_staff(spark, tmp_path, ["100", "eve", "EVE", ""])) == {
        (
            "extension",
            "100",
            "A",
            "Ann",
            "CONNECT Lead",
            2,
            "Desk",
            june_time(17),
            june_time(16),
        ): 1,
        ("extension", "100", "B", "Bob", "Nurse", 2, "Triage", june_time(11), None): 1,
        ("username", "eve", "E", None, None, 0, None, None, None): 1,
    }

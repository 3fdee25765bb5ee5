"""Test report sort order and options."""

import pytest

from chartferry import jobs
from chartferry.definitions import load_sql_definition
from tests.support import to_multiset, rows_of, run_sql


def nulls_last_key(row):
    return [(value is None, value) for value in row]


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("bed_attributes", "organization building floor_level nurse_unit room bed"),
        ("form_catalog", "form_name form_def section section_def event_code_display"),
        ("staff_by_extension", "role_name"),
        ("staff_never_connected", "role_name"),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, name, order):
    report = getattr(jobs, name)(spark, awkward_dir).collect()
    sort_keys = [
        nulls_last_key(row[column] for column in order.split()) for row in report
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_claimed_roles_are_sorted_newest_first_per_user(spark, awkward_dir):
    report = rows_of(jobs.staff_claimed_roles(spark, awkward_dir))
    newest_first = sorted(
        report, key=lambda row: nulls_last_key(row[-2:]), reverse=True
    )
    assert report == sorted(newest_first, key=lambda row: row[0])


@pytest.mark.parametrize("name", ["staff_current_role", "staff_claimed_roles"])
def test_usernames_option_matches_filtered_full_report(spark, awkward_dir, name):
    usernames = [f"U{number}" for number in range(40, 70)]
    expected = run_sql(
        awkward_dir, f"FROM ({load_sql_definition(name)}) WHERE username IN {usernames}"
    )
    assert expected.num_rows > 0
    assert to_multiset(
        getattr(jobs, name)(spark, awkward_dir, usernames=usernames)
    ) == to_multiset(expected)

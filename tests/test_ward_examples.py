"""Test bed and admission jobs on a small synthetic dataset against hand-computed expected rows."""

from datetime import date, datetime

import pytest

from chartferry import jobs
from chartferry.plans.admissions import assemble_coverage
from tests.records import june_time, make_records
from tests.support import to_multiset, make_df, tables

UNIT = ("General", "North", "2nd Floor", "Eyes")
LAST_DUE = datetime(2025, 7, 15)
TOO_LATE = datetime(2025, 7, 15, 0, 0, 1)


def make_bed(location_id, *links, deleted=False):
    level_columns = [
        f"{level}_display"
        for level in "institution building floor unit room bed".split()
    ]
    return {
        **dict(zip(level_columns, [*UNIT, "Room", str(location_id)])),
        "location_id": location_id,
        "location_type": "Bed",
        "active_ind": 1,
        "delete_ind": deleted,
        "attribute_links": make_records("reference_attribute_id end_dttm", *links),
    }


def make_admission(csn_id, *coverages, pat_id="P", account=None, due=LAST_DUE):
    return {
        "pat_enc_csn_id": csn_id,
        "pat_id": pat_id,
        "hsp_account_id": account,
        "adt_pat_class_c": "2",
        "admit_conf_stat_c": 1,
        "exp_admission_time": due,
        "coverages": make_records("line coverage_id term_date", *coverages),
    }


@pytest.fixture(scope="module")
def ward(spark):
    return tables(
        spark,
        care_location=[
            make_bed(1, (7,), (7,), (99,)),
            make_bed(2, (7, june_time(0))),
            make_bed(3, (7,), deleted=True),
        ],
        site_reference=make_records(
            "source_table code display", ("reference_attribute", 7, "Oxygen")
        ),
        person=[{"person_id": 1, "pat_id": "P"}],
        pat_enc_hsp=[
            make_admission(1, (1, 10, LAST_DUE), (3, 11), account=5),
            make_admission(2, (1, 12, june_time(0))),
            make_admission(3, account=6),
            make_admission(4, (2, 13), pat_id="stranger", account=5),
            make_admission(5, (1, 14), account=5, due=TOO_LATE),
        ],
    )


EXPECTED = {
    "bed_attributes_keep_ended": [
        (*UNIT, "Room", "1", "Oxygen, Oxygen"),
        (*UNIT, "Room", "2", ""),
    ],
    "bed_capacity_rollup": [(n, *UNIT[:n], *[None] * (4 - n), 2, 1) for n in range(5)],
    "unit_attribute_supply": [(*UNIT, "Oxygen", 1, 0.5)],
    "preadmit_daily_load": [(date(2025, 7, 15), None, "2", 4, 2, 1, 1)],
    "preadmit_exclusions": [
        (2, "P", LAST_DUE, None, "lapsed"),
        (3, "P", LAST_DUE, None, "uninsured"),
        (4, "stranger", LAST_DUE, None, "unknown_patient"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, ward, name):
    assert to_multiset(getattr(jobs, name)(spark, ward)) == to_multiset(EXPECTED[name])


def test_worklist_includes_both_insured_and_uninsured_admissions(spark, ward):
    worklist_df = jobs.preadmit_with_uninsured(spark, ward).select(
        "pat_enc_csn_id", "coverage_id"
    )
    assert to_multiset(worklist_df) == to_multiset([(1, 10), (3, None)])


def test_assemble_coverage_joins_flat_tables_on_billing_account(spark, ward):
    lines = [(5, 1, 10), (5, 1, 10), (6, 1, 99), (6, 3, 10), (6, 2, 12), (None, 1, 10)]
    lines = make_df(spark, "hsp_account_id long, line int, coverage_id long", lines)
    plans_df = make_df(
        spark,
        "coverage_id long, term_date timestamp_ntz",
        [(10, LAST_DUE), (12, june_time(0))],
    )
    coverage_df = assemble_coverage(
        ward["pat_enc_hsp"], lines, plans_df, ward["person"]
    )
    assert to_multiset(
        coverage_df.select(
            "pat_enc_csn_id", "coverage_line", "link_state", "on_worklist"
        )
    ) == {
        (1, 1, "linked", True): 1,
        (2, None, "no_line", False): 1,
        (3, 1, "no_plan", False): 1,
        (3, 2, "linked", False): 1,
        (3, 3, "linked", False): 1,
        (4, 1, "linked", False): 1,
        (5, 1, "linked", False): 1,
    }

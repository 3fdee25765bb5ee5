"""Test the persisted outputs and option handling of conversion jobs. All records are synthetic."""

import csv
from collections import Counter
from datetime import date, datetime

import pytest

from chartferry import Settings, jobs
from chartferry.plans.conversion import concept_map
from chartferry.plans.conversion.rule_sets import EXAM_RULES, PRESCRIPTION_RULES
from chartferry.sources.tables import read_table
from tests.awkward import FAR_FUTURE
from tests.support import (
    to_multiset,
    rows_of,
    tables,
)

EVENT_TIME = datetime(2020, 5, 1)
SETTINGS = Settings(as_of=datetime(2020, 5, 11, 23), mrn_pool=42)
MAP_TEXT = """form,section,display,code,area,element,cui,format,comment
Exam,Lamp,Iris,12.00,Front,Right Eye Iris Normal,C#1,0 or 1,
Exam,Lamp,Iris,12,Front,Iris,C#2,String,
Exam,Lamp,Colour,13,Front,Iris,C#2,String,
Exam,Lamp,Lens,TBD,Front,Lens,C#3,String,
Exam,Lamp,too short
"""


@pytest.fixture
def one_exam(spark):
    """One self-parented form with one section and two results, for a patient in MRN pool 42."""
    common_fields = {
        "person_id": 1,
        "encntr_id": 2,
        "result_status_cd": 25,
        "valid_until_dt_tm": FAR_FUTURE,
    }
    common_fields |= {"event_end_dt_tm": EVENT_TIME, "verified_dt_tm": EVENT_TIME}
    columns = (
        "event_id",
        "parent_event_id",
        "event_title_text",
        "event_cd",
        "result_val",
    )
    events = [(1, 1, "Exam"), (2, 1, "Lamp")]
    events += [
        (3, 2, "Iris OD", 12, "Unremarkable"),
        (4, 2, "Iris Color OD", 13, "Blue"),
    ]
    active_fields = {"active_ind": 1, "end_effective_dt_tm": FAR_FUTURE}
    alias = {
        "alias": "007",
        "person_alias_type_cd": 10,
        "alias_pool_cd": 42,
        **active_fields,
    }
    return tables(
        spark,
        clinical_event=[dict(zip(columns, event), **common_fields) for event in events],
        person=[{"person_id": 1, "name_last_key": "DOE", "aliases": [alias]}],
        encntr_alias=[
            {
                "encntr_id": 2,
                "alias": "V",
                "encntr_alias_type_cd": 1077,
                **active_fields,
            }
        ],
    )


@pytest.fixture
def map_path(tmp_path):
    (tmp_path / "site.csv").write_text(MAP_TEXT)
    return str(tmp_path / "site.csv")


def read_parquet(spark, path):
    return spark.read.parquet(str(path))


def test_conversion_from_map_file_reports_invalid_lines(
    spark, one_exam, map_path, tmp_path
):
    converted_df = jobs.convert_exam(
        spark, one_exam, map_file=map_path, days=10, settings=SETTINGS, out_dir=tmp_path
    )
    assert sorted(rows_of(converted_df)) == [
        (
            "007",
            "V",
            EVENT_TIME,
            "Front",
            "Iris",
            "C#2",
            "Iris Color Right:Blue; Unremarkable",
        ),
        ("007", "V", EVENT_TIME, "Front", "Right Eye Iris Normal", "C#1", "1"),
    ]
    assert sorted(rows_of(read_parquet(spark, tmp_path / "map_problems"))) == [
        ("site.csv", 5, "non_numeric_code"),
        ("site.csv", 6, "malformed"),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"days": 9, "settings": SETTINGS},
        {"days": 10, "settings": Settings(SETTINGS.as_of)},
    ],
)
def test_shorter_lookback_or_different_mrn_pool_returns_no_rows(
    spark, one_exam, map_path, options
):
    assert jobs.convert_exam(spark, one_exam, map_file=map_path, **options).isEmpty()


@pytest.mark.parametrize(
    "name", ["convert_exam", "concept_map_load", "conversion_incremental_merge"]
)
def test_unknown_map_file_raises_before_any_write(spark, awkward_dir, tmp_path, name):
    with pytest.raises(ValueError, match="no file 'genral.csv'"):
        getattr(jobs, name)(spark, awkward_dir, map_file="genral.csv", out_dir=tmp_path)
    assert list(tmp_path.iterdir()) == []


def test_rule_usage_counts_each_row_under_its_first_matching_rule(spark, awkward_dir):
    extract_df = jobs.conversion_extract(spark, awkward_dir)
    expected = []
    for name, rules in (("exam", EXAM_RULES), ("prescription", PRESCRIPTION_RULES)):
        matches = rows_of(extract_df.selectExpr(*(rule.condition for rule in rules)))
        match_counts = Counter(row.index(True) for row in matches if True in row)
        expected += [
            (name, i + 1, rule.condition, match_counts[i])
            for i, rule in enumerate(rules)
        ]
    assert {count > 0 for *_, count in expected} == {True, False}
    assert to_multiset(jobs.value_rule_usage(spark, awkward_dir)) == to_multiset(
        expected
    )


def test_map_load_creates_table_and_quarantines_malformed_lines(
    spark, map_path, tmp_path
):
    jobs.concept_map_load(spark, {}, map_file=map_path, out_dir=tmp_path)
    assert sorted(rows_of(spark.sql("SELECT line_no FROM concept_map"))) == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert rows_of(read_parquet(spark, tmp_path / "quarantine")) == [
        ("site.csv", 6, "malformed", "Exam,Lamp,too short")
    ]


def test_insert_values_appends_rows_to_map_table(spark, map_path):
    jobs.concept_map_insert_values(
        spark, {}, rows=[{"target_cui": "C#9"}], map_file=map_path
    )
    inserted_df = spark.sql(
        "SELECT source_form FROM concept_map WHERE target_cui = 'C#9'"
    )
    assert (spark.table("concept_map").count(), rows_of(inserted_df)) == (5, [(None,)])


@pytest.mark.parametrize(
    ("row", "message"),
    [({"concept": "1"}, "no column"), ({"target_cui": "x" * 41}, "at most 40")],
)
def test_insert_values_rejects_schema_violations(spark, row, message):
    with pytest.raises(ValueError, match=message):
        jobs.concept_map_insert_values(spark, {}, rows=[row])


def test_map_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        jobs.concept_map_merge(spark, awkward_dir, out_dir=tmp_path) for _ in "12"
    )
    assert to_multiset(first_df.drop("change_type")) == to_multiset(
        second_df.drop("change_type")
    )
    assert set(to_multiset(second_df.select("change_type"))) == {
        ("unchanged",),
        ("retained",),
    }


def test_wide_export_csv_matches_returned_cells(spark, awkward_dir, tmp_path):
    cells_df = jobs.conversion_wide_export(spark, awkward_dir, out_dir=tmp_path)
    csv_cells = []
    for part_file in (tmp_path / "wide").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header[:3] == ["mrn", "csn", "result_datetime"]
        for position, name in enumerate(header[3:], 1):
            csv_cells += [
                (*record[:3], name, position, record[2 + position])
                for record in records
            ]
    assert to_multiset(csv_cells) == to_multiset(cells_df)


def test_review_sample_has_exact_size_and_is_deterministic_per_seed(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    table_names = "clinical_event", "person", "encntr_alias", "concept_map_line"
    repartitioned = {
        name: read_table(spark, input_dir, name).repartition(5) for name in table_names
    }
    population = rows_of(jobs.convert_forms_year(spark, input_dir))
    stratum_sizes = to_multiset([row[3:6] for row in population])

    sample = rows_of(jobs.conversion_review_sample(spark, input_dir))
    assert to_multiset([row[:7] for row in sample]) <= to_multiset(population)
    assert to_multiset([row[3:6] for row in sample]) == {
        key: min(size, 20) for key, size in stratum_sizes.items()
    }
    assert all(row[7] == stratum_sizes[row[3:6]] for row in sample)
    assert to_multiset(
        jobs.conversion_review_sample(spark, repartitioned)
    ) == to_multiset(sample)
    assert to_multiset(
        jobs.conversion_review_sample(spark, input_dir, seed=1)
    ) != to_multiset(sample)

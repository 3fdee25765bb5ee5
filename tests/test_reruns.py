"""Test reruns of persisted conversions with a later date, changed data or a bad concept map."""

from datetime import date, datetime

import pytest

from chartferry import Settings, jobs
from chartferry.plans.conversion import forms
from tests.records import (
    make_event,
    make_form,
    make_map_lines,
    make_patient,
    make_visit_aliases,
)
from tests.support import to_multiset, tables

OLDEST = datetime(2024, 7, 2)
SPRING = datetime(2025, 3, 3)
CHART = [
    *make_form(100, ("Iris", 12, "old"), event_end_dt_tm=OLDEST),
    *make_form(200, ("Iris", 12, "spring"), encntr_id=2, event_end_dt_tm=SPRING),
    *make_form(
        300,
        ("Iris", 12, "lapsing"),
        encntr_id=3,
        valid_until_dt_tm=datetime(2025, 7, 3),
    ),
]
LATE_RESULT = make_event(900, 201, "Iris", 12, "late")
NEXT_WEEK_SETTINGS = Settings(datetime(2025, 7, 8, 12))


def make_warehouse(spark, events=CHART, second_visit="V2", targets=((12, "Iris"),)):
    return tables(
        spark,
        clinical_event=events,
        person=[make_patient(1, "M1")],
        encntr_alias=make_visit_aliases((1, "V1"), (2, second_visit), (3, "V3")),
        concept_map_line=make_map_lines(*targets),
    )


def test_incremental_merge_applies_changes_and_keeps_rows_outside_lookback(
    spark, tmp_path
):
    def run_merge(source, settings=NEXT_WEEK_SETTINGS):
        df = jobs.conversion_incremental_merge(
            spark, source, settings=settings, out_dir=tmp_path
        )
        return {row.csn: (row.change_type, row.target_data_val) for row in df.collect()}

    assert {
        change_type
        for change_type, _ in run_merge(make_warehouse(spark), Settings()).values()
    } == {"inserted"}
    assert run_merge(make_warehouse(spark, [*CHART, LATE_RESULT])) == {
        "V1": ("unchanged", "old"),
        "V2": ("updated", "late; spring"),
        "V3": ("deleted", None),
    }
    with pytest.raises(ValueError, match="would withdraw every value"):
        run_merge(make_warehouse(spark, targets=()))
    assert run_merge(
        make_warehouse(spark, [*CHART, LATE_RESULT], second_visit="renumbered")
    ) == {
        "V1": ("unchanged", "old"),
        "V2": ("deleted", None),
        "renumbered": ("inserted", "late; spring"),
    }


def test_backfill_rewrites_only_changed_month_partitions(spark, tmp_path):
    def run_backfill(events, settings):
        source = make_warehouse(spark, events)
        df = jobs.conversion_backfill_restart(
            spark, source, settings=settings, out_dir=tmp_path
        )
        return {row.form_month: row.target_data_val for row in df.collect()}

    assert len(run_backfill(CHART, Settings())) == 3
    unchanged_files = set(tmp_path.glob("converted/form_month=2024-07-01/*"))
    expected = {date(2024, 7, 1): "old", date(2025, 3, 1): "late; spring"}
    assert run_backfill([*CHART, LATE_RESULT], NEXT_WEEK_SETTINGS) == expected
    assert set(tmp_path.glob("converted/form_month=2024-07-01/*")) == unchanged_files
    assert spark.read.parquet(str(tmp_path / "converted")).count() == 2


def test_short_lookback_excludes_old_forms_from_join_inputs(spark, monkeypatch):
    join_inputs = []
    original_children_of = forms.children_of

    def capture_children(*args):
        join_inputs.append(original_children_of(*args))
        return join_inputs[-1]

    monkeypatch.setattr(forms, "children_of", capture_children)
    old_events = [
        e
        for n in range(0, 900, 30)
        for e in make_form(n, ("Iris", 12, "x"), event_end_dt_tm=OLDEST)
    ]
    old_timestamps = {"event_end_dt_tm": OLDEST, "verified_dt_tm": OLDEST}
    backdated_event = make_event(5, 101, "Iris", 12, "backdated", **old_timestamps)
    recent_events = [
        *make_form(100),
        backdated_event,
        *make_form(700, ("Iris", 12, "new")),
    ]
    converted = jobs.convert_exam(
        spark, make_warehouse(spark, old_events + recent_events)
    )
    assert to_multiset(converted.select("target_data_val")) == to_multiset(
        [("backdated",), ("new",)]
    )
    assert [df.count() for df in join_inputs] == [2, 2]

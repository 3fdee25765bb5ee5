"""Test that outputs are published atomically and survive failed reruns. Charts are synthetic."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from chartferry import jobs
from chartferry.plans.conversion import release
from chartferry.sources.publications import Draft, Publication
from tests.records import make_form, make_map_lines, make_patient, make_visit_aliases
from tests.support import (
    SimulatedCrash,
    rows_of,
    session_settings,
    crash_before_commit,
    tables,
)


def make_chart(spark, *values):
    """Build source tables for a single patient with one visit per value."""
    visit_ids = range(1, len(values) + 1)
    forms = (
        make_form(10 * n, ("Iris", 12, value), encntr_id=n)
        for n, value in zip(visit_ids, values)
    )
    return tables(
        spark,
        clinical_event=[event for events in forms for event in events],
        person=[make_patient(1, "M1")],
        encntr_alias=make_visit_aliases(*((n, f"V{n}") for n in visit_ids)),
        concept_map_line=make_map_lines((12, "Iris")),
    )


def publish(publication, row_count):
    with publication.draft(size=row_count) as draft:
        draft.write_table("table", publication.spark.range(row_count))
        draft.write_csv("text", publication.spark.range(row_count))
    return draft


def test_outputs_commit_atomically_and_earlier_editions_stay_readable(spark, tmp_path):
    publication = Publication(spark, tmp_path / "a b")
    with pytest.raises(FileNotFoundError):
        publication.edition()
    first = publish(publication, 3)
    first_edition_df = publication.edition().read("table")
    with publication.draft() as draft:
        draft.write_table("table", spark.range(0))
        assert publication.edition().notes == {"size": 3}
        assert publication.superseded_folders() == []
    assert rows_of(publication.edition().manifest()) == [("table", "parquet", 0, 1)]
    assert first_edition_df.count() == publication.edition(1).read("text").count() == 3
    assert publication.superseded_folders() == [first.folder]


def test_second_commit_fails_for_concurrent_runs(spark, tmp_path):
    publication = Publication(spark, tmp_path)
    with pytest.raises(OSError, match="another run"):
        with publication.draft() as stale_draft:
            stale_draft.write_table("table", spark.range(5))
            publish(Publication(spark, tmp_path), 2)
    assert publication.edition().read("table").count() == 2
    assert publication.superseded_folders() == [stale_draft.folder]


def test_failed_reruns_preserve_current_release_and_control_totals(
    spark, tmp_path, monkeypatch
):
    def read_current_release():
        edition = Publication(spark, tmp_path).edition()
        delivered = sorted(
            row.target_data_val for row in edition.read("delivery").collect()
        )
        assert edition.outputs["delivery"].row_count == len(delivered)
        return edition.number, delivered, rows_of(edition.read("control_totals"))

    def rerun():
        jobs.conversion_release(
            spark, make_chart(spark, "Haze", "Scar"), out_dir=tmp_path
        )

    def write_with_missing_row(draft, name, df):
        return Draft.write_table(draft, name, df.where("csn != 'V2'"))

    jobs.conversion_release(
        spark, make_chart(spark, "Blue"), delivery_format="csv", out_dir=tmp_path
    )
    with crash_before_commit(lambda _: True), pytest.raises(SimulatedCrash):
        rerun()
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="control totals"
    ):
        patched.setitem(release._WRITERS, "parquet", write_with_missing_row)
        rerun()
    assert read_current_release() == (1, ["Blue"], [("released", 1, 1, 1)])
    rerun()
    assert read_current_release() == (2, ["Haze", "Scar"], [("released", 2, 2, 2)])
    assert len(Publication(spark, tmp_path).superseded_folders()) == 3


def test_package_manifest_matches_file_contents(spark, awkward_dir, tmp_path):
    with session_settings(spark, {"spark.sql.pivotMaxValues": "12"}):
        manifest = jobs.conversion_import_package(
            spark, awkward_dir, out_dir=tmp_path
        ).collect()
    package = Publication(spark, tmp_path).edition()
    headers = {}
    records = {}
    for name, _, row_count, column_count in manifest:
        for part_file in sorted(
            Path(package.path(name).removeprefix("file:")).glob("*.csv")
        ):
            with part_file.open(newline="", encoding="utf-8") as file:
                headers[name], *rows = csv.reader(file)
            records.setdefault(name, []).extend(rows)
        assert (len(records[name]), len(headers[name])) == (row_count, column_count)
    wide_outputs = [name for name in headers if name.startswith("wide-")]
    assert len(wide_outputs) > 1
    assert [key for name in wide_outputs for key in headers[name][3:]] == [
        r[0] for r in records["columns"]
    ]


def test_restore_rolls_back_unless_edition_is_corrupted(spark, tmp_path):
    publication = Publication(spark, tmp_path)
    first = publish(publication, 3)
    second = publish(publication, 5)
    publication.restore(1)
    current = publication.edition()
    assert (current.number, current.notes) == (3, {"size": 3, "restores": 1})
    assert (current.folder, current.read("text").count()) == (first.folder, 3)
    assert publication.superseded_folders() == [second.folder]

    spark.range(1).write.mode("append").parquet(second.path("table"))
    assert second.damaged_outputs() == {"table": 6}
    with pytest.raises(FileNotFoundError, match="damaged"):
        publication.restore(2)
    assert publication.edition_count() == 3
    assert replace(second, folder=f"{tmp_path}/gone").damaged_outputs() == {
        "table": 0,
        "text": 0,
    }


def test_corrections_contain_changes_since_previous_delivery(spark, tmp_path):
    jobs.conversion_release(
        spark, make_chart(spark, "Blue", "Haze", "Scar"), out_dir=tmp_path
    )
    amended_chart = make_chart(spark, "Blue", "Dense haze")
    jobs.release_corrections(
        spark, amended_chart, map_file="general.csv", out_dir=tmp_path
    )
    edition = Publication(spark, tmp_path).edition()
    assert (edition.number, edition.notes["corrects"]) == (2, 1)
    columns = ["csn", "change_type", "delivered_val", "target_data_val"]
    assert sorted(rows_of(edition.read("corrections").select(*columns))) == [
        ("V2", "updated", "Haze", "Dense haze"),
        ("V3", "deleted", "Scar", None),
    ]


def test_corrections_reject_csv_delivery(spark, tmp_path):
    publication = Publication(spark, tmp_path)
    with publication.draft() as draft:
        draft.write_csv("delivery", spark.range(1))
    with pytest.raises(ValueError, match="Parquet"):
        jobs.release_corrections(spark, {}, out_dir=tmp_path)
    assert publication.edition_count() == 1

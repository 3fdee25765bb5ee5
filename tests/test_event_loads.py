import shutil
from datetime import datetime

import pytest

from chartferry import jobs
from chartferry.sources.schemas import SchemaError
from chartferry.sources.tables import read_table
from tests.support import assert_matches_definition, to_multiset


@pytest.fixture
def source(spark, awkward_dir):
    return {
        name: read_table(spark, awkward_dir, name)
        for name in ("clinical_event", "person")
    }


def test_ingest_deduplicates_versions_across_overlapping_extracts(
    spark, source, awkward_dir, tmp_path
):
    events_df = source["clinical_event"]
    for extract_df in (
        events_df.where("clinical_event_id < 700"),
        events_df,
        events_df,
    ):
        result_df = jobs.event_ingest_validate(
            spark, {**source, "clinical_event": extract_df}, out_dir=tmp_path
        )
    assert_matches_definition(result_df, "event_ingest_validate", awkward_dir)
    valid_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("events", "quarantine")
    )
    stored_df = valid_df.select(*events_df.columns).union(
        quarantine_df.select(*events_df.columns)
    )
    assert to_multiset(stored_df) == to_multiset(events_df.distinct())
    assert len(list(tmp_path.glob("events/load=*/event_month=2025-06-01"))) == 2


def test_uncommitted_files_from_killed_run_are_not_published(
    spark, source, awkward_dir, tmp_path
):
    completed_dir = tmp_path / "finished"
    killed_dir = tmp_path / "killed"
    jobs.event_ingest_validate(spark, source, out_dir=completed_dir)
    # Simulate a run killed before job commit, which leaves completed task output in _temporary.
    for marker in completed_dir.rglob("_SUCCESS"):
        target_dir = killed_dir / marker.parent.relative_to(completed_dir)
        shutil.copytree(
            marker.parent, target_dir / "_temporary" / "0" / "task_1_0001_m_000000"
        )
    rerun_df = jobs.event_ingest_validate(spark, source, out_dir=killed_dir)
    assert_matches_definition(rerun_df, "event_ingest_validate", awkward_dir)


def test_ingest_rejects_extract_with_invalid_schema(spark, source, tmp_path):
    source["clinical_event"] = source["clinical_event"].drop("result_val")
    with pytest.raises(SchemaError, match="result_val is missing"):
        jobs.event_ingest_validate(spark, source, out_dir=tmp_path)
    assert list(tmp_path.iterdir()) == []


def test_batch_merge_is_order_independent_and_idempotent(
    spark, source, awkward_dir, tmp_path
):
    latest_batch = {
        "clinical_event": source["clinical_event"].where(
            "ods_update_dt_tm > '2025-06-20'"
        )
    }
    jobs.event_merge_latest(spark, latest_batch, batch_ends=[], out_dir=tmp_path)
    merged_df = jobs.event_merge_latest(
        spark, source, batch_ends=[datetime(2025, 1, 1)], out_dir=tmp_path
    )
    assert_matches_definition(merged_df, "event_merge_latest", awkward_dir)


def test_dynamic_pivot_creates_one_column_per_key_and_fills_nulls(
    spark, source, tmp_path
):
    options = {
        "group_by": ["encntr_id"],
        "key": "result_status_cd",
        "value": "event_cd",
    }
    jobs.pivot_dynamic(spark, source, **options, out_dir=tmp_path)
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert sorted(wide_df.columns) == ["25", "31", "34", "35", "encntr_id"]
    cells = {cell for row in wide_df.drop("encntr_id").collect() for cell in row}
    assert "" in cells and None not in cells

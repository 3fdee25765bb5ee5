"""Test shuffle volume and rows per task for the large jobs, using synthetic data."""

from contextlib import contextmanager
from typing import NamedTuple
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from chartferry import jobs
from chartferry.operators import grouping, running, semi_joins
from chartferry.operators.lists import concat_group_values
from chartferry.sources import csv_records
from chartferry.sources.csv_dialect import STANDARD
from chartferry.sources.csv_loads import load_csv
from chartferry.sources.stored import BatchLog, KeyedTable
from tests.records import (
    EVENT_TIME,
    june_time,
    make_event,
    make_form,
    make_map_lines,
    make_patient,
    make_visit_aliases,
)
from tests.support import (
    to_multiset,
    make_df,
    rows_of,
    session_settings,
    tables,
    written_plans,
)

VISIT_COUNT = 60
ROWS_PER_TASK = 10


class ShuffleMetrics(NamedTuple):
    columns: list[str]
    rows: int
    tasks: int


@pytest.fixture(autouse=True)
def small_bounds(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(semi_joins, "MAX_BROADCAST_KEYS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def chart(spark):
    """Build one result per visit, mapped to two concepts. Visit 1 has a conflict; visit 2 is misfiled."""
    visit_ids = range(1, VISIT_COUNT + 1)
    events = [
        row
        for n in visit_ids
        for row in make_form(10 * n, ("Iris", 12, "Blue"), encntr_id=n)
    ]
    events += [
        make_event(13, 11, "Iris", 12, "Green"),
        make_event(23, 21, "Iris", 12, "Blue"),
    ]
    revised_map_lines = make_map_lines(
        (12, "Iris"), (12, "Shade"), file_name="revised.csv"
    )
    return tables(
        spark,
        clinical_event=events,
        person=[make_patient(1, "M1")],
        encntr_alias=make_visit_aliases(*((n, f"V{n}") for n in visit_ids)),
        concept_map_line=make_map_lines((12, "Iris"), (12, "Colour"))
        + revised_map_lines,
    )


def collect_shuffle_metrics(df):
    """Execute the DataFrame and return metrics for each shuffle in its physical plan."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query = df.select("*")
        query.collect()
    shuffles = []
    stack = [query._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        children = node.children()
        stack += [children.apply(index) for index in range(children.size())]
        if node.nodeName() == "Exchange":
            row_count = node.longMetric("shuffleRecordsWritten").value()
            shuffles.append(
                ShuffleMetrics(
                    list(node.schema().fieldNames()), row_count, node.numPartitions()
                )
            )
    return shuffles


@contextmanager
def written_shuffles():
    """Capture shuffle metrics for every Parquet write inside the context."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        shuffles.extend(collect_shuffle_metrics(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", spy_write):
        yield shuffles


def count_shuffled_rows(shuffles, column):
    return sum(shuffle.rows for shuffle in shuffles if column in shuffle.columns)


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_key_set_is_exact_with_saturated_bloom_filter(spark, monkeypatch, key_type):
    monkeypatch.setattr(semi_joins, "MAX_FILTER_KEYS", 1)
    pairs = [(n or None, text) for n in range(200) for text in (None, "", "a")]
    matching_pairs = pairs[::4]
    key_set = semi_joins.KeySet(
        make_df(spark, f"k {key_type}, t string", matching_pairs * 2)
    )
    df = make_df(spark, "k bigint, t string", pairs * 2)
    assert to_multiset(key_set.matching(df)) == to_multiset(matching_pairs * 2)
    assert to_multiset(key_set.others(df)) == to_multiset(pairs * 2) - to_multiset(
        matching_pairs * 2
    )


def test_release_corrections_scans_events_as_often_as_single_release(spark, data_dir):
    def count_event_scans(job):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
            with written_plans() as plans:
                job(spark, data_dir / "sf0.001")
        return "\n".join(plans).count("clinical_event.parquet")

    with mock.patch.object(grouping, "ROWS_PER_TASK", 1000):
        assert (
            count_event_scans(jobs.release_corrections)
            == count_event_scans(jobs.conversion_release)
            > 0
        )


def test_merge_shuffles_only_affected_rows(spark, tmp_path):
    def make_versions(start, end, version):
        return spark.range(start, end).selectExpr("id", f"id + {version} AS version")

    table = KeyedTable(spark, str(tmp_path), make_versions(0, 0, 0).schema, ["id"])
    table.keep_first(make_versions(0, 5000, 1), [F.desc("version")])
    with written_shuffles() as shuffles:
        table.keep_first(make_versions(4990, 5010, 2), [F.desc("version")])
        table.keep_first(make_versions(4980, 5000, 0), [F.desc("version")])
    assert to_multiset(table.read()) == to_multiset(
        make_versions(0, 4990, 1)
    ) + to_multiset(make_versions(4990, 5010, 2))
    assert (
        count_shuffled_rows(shuffles + collect_shuffle_metrics(table.read()), "version")
        < 500
    )


RELEASE_TOTALS = [
    ("conflict", 1, 2, 2),
    ("misfiled", 1, 2, 2),
    ("released", 58, 116, 116),
]


def test_release_classifies_and_merges_values_without_shuffling_them(spark, chart):
    with written_shuffles() as shuffles:
        totals_df = jobs.release_control_totals(spark, chart)
    assert sorted(rows_of(totals_df)) == RELEASE_TOTALS
    assert count_shuffled_rows(shuffles, "target_cui") == 0


def test_hot_key_handling_does_not_change_release_totals(spark, chart, monkeypatch):
    hashes = spark.sql("SELECT xxhash64('M1', 'V' || id) FROM range(1, 4)").collect()
    hot_keys = running.HotKeys(["mrn", "csn"], [row[0] for row in hashes])
    original_of = running.HotKeys.of
    monkeypatch.setattr(
        running.HotKeys,
        "of",
        lambda df: hot_keys if df.columns == hot_keys.columns else original_of(df),
    )
    assert sorted(rows_of(jobs.release_control_totals(spark, chart))) == RELEASE_TOTALS


def test_concat_group_values_result_is_independent_of_gathered_option(spark):
    data = [
        (1, "b", "x", None),
        (1, None, "a", True),
        (1, "a", "z", False),
        (1, "a", "", False),
    ]
    data += [(1, "a", "z", False), (1, "a", None, False), (None, "a", None, None)]
    data = make_df(spark, "k int, title string, v string, flag boolean", data)
    for gathered in (False, True):
        options = {"order_by": ["title"], "flags": ["flag"], "gathered": gathered}
        result_df = concat_group_values(data, ["k"], "v", "; ", **options)
        assert to_multiset(result_df) == to_multiset(
            [(1, "; z; z; x; a", True), (None, "", None)]
        )


def test_csv_scan_shuffles_only_multiline_records(spark, tmp_path):
    record_texts = [
        f'{n},"a\n"",b\nc"' if n % 50 == 0 else f'{n},"a"' for n in range(200)
    ]
    (tmp_path / "extract.csv").write_text("\n".join(["id,note", *record_texts]))
    # With two lines per Arrow batch, every multiline record crosses a batch boundary.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        with written_shuffles() as shuffles:
            records = csv_records.CsvRecords.scan(spark, str(tmp_path), STANDARD)
    actual_df = records.numbered_rows().select("record_no", "record_text")
    assert sorted(rows_of(actual_df)) == list(enumerate(record_texts, 1))
    assert max(shuffle.rows for shuffle in shuffles) == 4 * 3


def test_version_audit_uses_one_shuffle_with_bounded_task_size(spark):
    events = [make_event(n, valid_from_dt_tm=june_time(1)) for n in range(100)]
    events.append(make_event(7, clinical_event_id=100, valid_from_dt_tm=june_time(2)))
    audit_df = jobs.event_version_audit(spark, tables(spark, clinical_event=events * 2))
    assert rows_of(audit_df) == [(7, 2, 2, 0, 1)]
    assert [
        shuffle.rows <= ROWS_PER_TASK * shuffle.tasks
        for shuffle in collect_shuffle_metrics(audit_df)
    ] == [True]


def test_records_from_one_input_split_are_numbered_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "LINES_PER_TASK", 20)
    (tmp_path / "extract.csv").write_text(
        "\n".join(["id", *map(str, range(1, 190)), "too,many"])
    )
    result = load_csv(spark, str(tmp_path))
    assert result.counts == {
        "loaded": 189,
        "malformed": 1,
        "too_long": 0,
        "bad_value": 0,
    }
    assert result.loaded.where("record_no = bigint(id)").count() == 189
    assert (
        max(
            count
            for _, count in result.loaded.groupBy(F.input_file_name()).count().collect()
        )
        <= 20
    )


def test_archive_shuffles_full_rows_only_for_conflicting_or_orphaned_events(
    spark, tmp_path
):
    events = [
        row for n in range(1, 101) for row in make_form(10 * n, ("Iris", 12, "Blue"))
    ]
    events += [
        make_event(12, 11, "Iris", 12, "Green", clinical_event_id=5000),
        make_event(5, 6),
    ]
    source = tables(spark, clinical_event=events, person=[], encntr_alias=[])
    with written_shuffles() as shuffles:
        archive_df = jobs.chart_archive(spark, source, out_dir=tmp_path)
    prefix = "Exam\n  Lamp\n    Iris: "
    assert to_multiset(archive_df.select("document")) == {
        (f"{prefix}Green",): 1,
        (f"{prefix}Blue",): 99,
    }
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1
    assert count_shuffled_rows(shuffles, "valid_until_dt_tm") < 30


def test_map_revision_impact_does_not_shuffle_mapped_values(spark, chart):
    impact_df = jobs.map_revision_impact(spark, chart)
    assert sorted(rows_of(impact_df)) == [
        ("A", "Colour", "C#12", 0, VISIT_COUNT, 0, 0),
        ("A", "Iris", "C#12", 0, 0, 0, VISIT_COUNT),
        ("A", "Shade", "C#12", VISIT_COUNT, 0, 0, 0),
    ]
    assert [
        s
        for s in collect_shuffle_metrics(impact_df)
        if {"csn", "target_cui"} <= set(s.columns)
    ] == []


def test_conflict_detection_uses_one_shuffle_with_bounded_task_size(spark, chart):
    conflicts_df = jobs.merge_conflicts(spark, chart)
    assert sorted(rows_of(conflicts_df)) == [
        ("M1", "V1", EVENT_TIME, "A", element, "C#12", 2, 2, True)
        for element in ("Colour", "Iris")
    ]
    record_shuffles = [
        s
        for s in collect_shuffle_metrics(conflicts_df)
        if {"csn", "result_datetime"} <= set(s.columns)
    ]
    assert [shuffle.rows for shuffle in record_shuffles] == [VISIT_COUNT + 2]
    assert record_shuffles[0].tasks * ROWS_PER_TASK >= chart["clinical_event"].count()


def test_large_batch_is_deduplicated_with_bounded_task_size(spark, tmp_path):
    batch_df = spark.range(400).selectExpr("id % 200 AS id")
    log = BatchLog(spark, str(tmp_path), batch_df.schema, "id")
    log.append_unseen(batch_df, 0, ["id"])
    assert sorted(rows_of(log.read())) == [(n,) for n in range(200)]
    rows_per_file = log.read().groupBy(F.input_file_name()).count().collect()
    assert max(count for _, count in rows_per_file) <= 2 * ROWS_PER_TASK

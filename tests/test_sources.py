from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chartferry import jobs
from chartferry.sources.flat import nest_children, union_setup_tables
from chartferry.sources.folders import (
    CommitLog,
    materialize,
    scratch_folder,
    scratch_scope,
)
from chartferry.sources.schemas import SchemaError
from chartferry.sources.stored import BatchLog, KeyedTable
from chartferry.sources.tables import check_table, read_setup_table, read_table
from tests.support import (
    SimulatedCrash,
    assert_matches_definition,
    to_multiset,
    make_df,
    rows_of,
    count_scanned_rows,
    session_settings,
    crash_before_commit,
)

KEY_VALUE_SCHEMA = "k int, v string"


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_commit_log_rejects_duplicate_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "ledger"))
    assert commit_log.names() == []
    commit_log.record("first", "done")
    with pytest.raises(OSError, match="another run"):
        commit_log.record("first", "again")
    assert commit_log.names() == ["first"]
    assert (tmp_path / "ledger" / "first").read_text() == "done"


def test_missing_column_fails_only_jobs_that_require_it(spark, awkward_dir, tmp_path):
    locations_df = read_table(spark, awkward_dir, "care_location")
    path = str(tmp_path / "care_location.parquet")
    locations_df.drop("bed_display").write.parquet(path)
    assert jobs.bed_capacity_rollup(spark, tmp_path).count() > 1
    locations_df.drop("active_ind").write.parquet(path, mode="overwrite")
    with pytest.raises(AnalysisException, match="active_ind"):
        jobs.bed_capacity_rollup(spark, tmp_path)


def test_schema_validation_reports_all_errors(spark):
    person_df = make_df(
        spark, "PERSON_ID int, pat_id int, aliases array<struct<alias string>>", []
    )
    check_table(spark, {"person": person_df}, "person", ["person_id"])
    with pytest.raises(
        SchemaError, match="name_last_key is missing; pat_id is int.*aliases is"
    ):
        check_table(spark, {"person": person_df}, "person")


def test_source_can_be_built_from_flat_tables_and_catalog_names(spark, awkward_dir):
    locations_df = read_table(spark, awkward_dir, "care_location")
    links_df = locations_df.select("location_id", F.inline("attribute_links"))
    attributes_df = read_setup_table(spark, awkward_dir, "reference_attribute").select(
        "code", "display"
    )
    union_setup_tables({"reference_attribute": attributes_df}).createOrReplaceTempView(
        "set_up"
    )
    source = {
        "care_location": nest_children(
            locations_df.drop("attribute_links"),
            links_df,
            "location_id",
            "attribute_links",
        ),
        "site_reference": "set_up",
    }
    assert_matches_definition(
        jobs.bed_attributes(spark, source), "bed_attributes", awkward_dir
    )


def test_batch_log_ignores_replays_duplicates_and_uncommitted_batches(spark, tmp_path):
    first_batch_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (1, "a"), (5, "e")])
    log = BatchLog(spark, str(tmp_path), first_batch_df.schema, "k")
    log.append_unseen(first_batch_df, 0, ["k"])
    with crash_before_commit(lambda _: True), pytest.raises(SimulatedCrash):
        log.append(make_df(spark, KEY_VALUE_SCHEMA, [(9, "half written")]), 1)
    assert sorted(rows_of(log.read())) == [(1, "a"), (5, "e")]
    for _ in range(2):
        log.append_unseen(
            make_df(spark, KEY_VALUE_SCHEMA, [(5, "e"), (6, "f")]), 1, ["k"]
        )
    assert sorted(rows_of(log.read())) == [(1, "a"), (5, "e"), (6, "f")]


def test_batch_log_compacts_folders_and_prunes_scan_for_late_rows(spark, tmp_path):
    schema, folder_counts = spark.range(0).schema, []
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        for batch_id in range(13):
            log = BatchLog(spark, str(tmp_path), schema, "id", fan_in=2)
            log.append(
                spark.range(100 * batch_id, 100 * batch_id + 100, numPartitions=1),
                batch_id,
            )
            folder_counts.append(
                len({Path(file).parent for file in log.read().inputFiles()})
            )
            if batch_id in (4, 12):
                recent_and_late = [(100 * batch_id - 1,), (3,)]
                history_df = log.near(
                    make_df(spark, "id long", recent_and_late), batch_id
                )
                assert (
                    to_multiset(history_df),
                    count_scanned_rows(spark, history_df),
                ) == (to_multiset(recent_and_late), 200)
    assert max(folder_counts) == 4
    assert sorted(rows_of(log.read())) == [(row_id,) for row_id in range(1300)]
    assert (
        len(log.superseded_folders())
        == len(list(tmp_path.glob("batch=*"))) - folder_counts[-1]
    )


def test_scratch_scope_deletes_intermediate_tables_and_retains_result(spark):
    with scratch_scope() as retain:
        intermediate_df = materialize(spark.range(3), "step")
        files = intermediate_df.inputFiles()
        result_df = retain(intermediate_df, "result")
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert result_df.count() == 3


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        make_df(spark, KEY_VALUE_SCHEMA, []).schema,
        ["k"],
        max_deltas=2,
    )
    batches = [
        {1: "a", 2: "b", None: "c", 8: "gone"},
        {1: "gone", None: "d"},
        {1: "back", 3: None},
        {2: "gone", 4: "e"},
        {None: "gone"},
    ]
    expected, versions = {}, []
    for batch in batches:
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, list(batch.items())),
            delete_where=F.col("v") == "gone",
        )
        expected = {
            key: value
            for key, value in {**expected, **batch}.items()
            if value != "gone"
        }
        versions.append((table.read(), list(expected.items())))
    assert all(
        to_multiset(actual_df) == to_multiset(expected_rows)
        for actual_df, expected_rows in versions
    )
    assert len(table.superseded_folders()) == 3


def test_uncommitted_upsert_has_no_effect(spark, tmp_path):
    initial_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    table = KeyedTable(spark, str(tmp_path), initial_df.schema, ["k"])
    table.upsert(initial_df)
    with crash_before_commit(lambda _: True), pytest.raises(SimulatedCrash):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, "lost"), (2, "lost")]))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(3, "c")]))
    assert sorted(rows_of(table.read())) == [(1, "a"), (3, "c")]

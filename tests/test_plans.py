"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from chartferry import jobs
from chartferry.operators import graphs
from chartferry.operators.joins import join_aggregated, filter_by_batch_range
from chartferry.plans.conversion import concept_map
from chartferry.sources.folders import materialize
from chartferry.sources.schemas import SCHEMAS
from chartferry.sources.tables import read_table
from tests.support import get_physical_plan, session_settings, written_plans

# AQE skew join thresholds, lowered so that test-sized data triggers them.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
}


@pytest.fixture(autouse=True)
def full_plans(spark, large):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        yield


def find_table_scans(table, plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize("name", ["convert_exam", "convert_forms_year"])
def test_conversion_event_scans_use_predicate_pushdown_and_column_pruning(
    spark, data_dir, name
):
    with written_plans() as plans:
        plans.append(
            get_physical_plan(getattr(jobs, name)(spark, data_dir / "sf0.001"))
        )
    scans = find_table_scans("clinical_event", "\n".join(plans))
    forms, sections, *_, results = (scan.split("PushedFilters")[1] for scan in scans)
    assert all(
        "GreaterThan(valid_until_dt_tm" in scan for scan in (forms, sections, results)
    )
    assert "GreaterThanOrEqual(event_end_dt_tm" in forms
    assert "In(event_title_text" in forms and "In(event_title_text" in sections
    assert "In(event_cd" in results
    assert (
        "result_val" not in forms + sections and "person_id" not in sections + results
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [("map_revision_impact", 3), ("nightly_run", 3), ("pivot_dynamic", 1)],
)
def test_each_event_level_is_scanned_once(spark, data_dir, name, scans):
    with written_plans() as plans:
        plans.append(
            get_physical_plan(getattr(jobs, name)(spark, data_dir / "sf0.001"))
        )
    assert len(find_table_scans("clinical_event", "\n".join(plans))) == scans


@pytest.mark.parametrize("name", ["staff_current_role", "staff_claimed_roles"])
def test_username_filter_is_applied_before_ranking(spark, awkward_dir, name):
    all_rows = getattr(jobs, name)(spark, awkward_dir).collect()
    usernames = sorted({row.username for row in all_rows})[::2]
    result = getattr(jobs, name)(spark, awkward_dir, usernames=usernames)
    ranking_subplan = get_physical_plan(result).rpartition(
        "WindowGroupLimit [personnel_id"
    )[2]
    assert re.search(r"Join \[.*personnel_id.*LeftSemi", ranking_subplan)
    expected = [row for row in all_rows if row.username in usernames]
    assert sorted(map(str, result.collect())) == sorted(map(str, expected))


@pytest.mark.parametrize(("most_lines", "broadcasts"), [(1000, 1), (10, 0)])
def test_only_small_concept_map_is_broadcast(
    spark, data_dir, monkeypatch, most_lines, broadcasts
):
    monkeypatch.setattr(concept_map, "MAX_BROADCAST_LINES", most_lines)
    plan = get_physical_plan(jobs.convert_forms_year(spark, data_dir / "sf0.001"))
    assert plan.count("BroadcastExchange") == broadcasts


@pytest.mark.parametrize("name", ["staff_directory", "staff_claimed_roles"])
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, name):
    plan = get_physical_plan(getattr(jobs, name)(spark, data_dir / "sf0.001"))
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == plan.count("Window [")
        > 0
    )


def test_skew_join_applies_between_two_aggregations_on_join_key(spark):
    key = F.when(F.col("id") < 200_000, -1).otherwise(F.col("id") % 100).alias("key")
    df = spark.range(300_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("ballast")
    )
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined = join_aggregated(df, df.groupBy("key").count(), "key").distinct()
        assert joined.toArrow().num_rows == 300_000
    assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize("name", ["convert_forms_year", "preadmit_chart_readiness"])
def test_hot_person_id_triggers_skew_join(spark, data_dir, name):
    source = {table: read_table(spark, data_dir / "sf0.01", table) for table in SCHEMAS}
    skewed_id = F.expr("IF(hash(encntr_id) > -1e9, 7, person_id)")
    skewed_events = (
        source["clinical_event"].withColumn("person_id", skewed_id).repartition(8)
    )
    source["clinical_event"] = materialize(skewed_events, "crowded")
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        result = getattr(jobs, name)(spark, source)
        result.collect()
    assert "SortMergeJoin(skew=true) [person_id" in get_physical_plan(result)


def test_hot_parent_triggers_skew_join_in_every_pointer_jump(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df, label):
        df.toArrow()
        plans.append(get_physical_plan(df).partition("== Initial Plan ==")[0])
        return materialize(df, label)

    monkeypatch.setattr(graphs, "materialize", capture_plan_and_materialize)
    edges = spark.range(90_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS node",
        "xxhash64(CASE WHEN id % 3 = 1 THEN 3 WHEN id % 3 = 2 THEN id - 1"
        " WHEN id IN (3, 6) THEN id + 3 ELSE id END) AS parent",
    )
    high_parallelism_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF | high_parallelism_conf):
        roots = capture_plan_and_materialize(graphs.trace_roots(edges), "roots")
    depth_counts = dict(roots.groupBy("depth").count().collect())
    assert depth_counts == {0: 29_998, 1: 1, 2: 1, 3: 30_000, 4: 30_000}
    skew_markers = re.findall(r"Join(\S*) \[coalesce\(next", "\n".join(plans))
    assert skew_markers == ["(skew=true)"] * 4


def test_files_outside_batch_range_are_skipped(spark, tmp_path):
    spark.range(10_000, numPartitions=10).write.parquet(str(tmp_path / "history"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        history = spark.read.parquet(str(tmp_path / "history"))
        filtered = filter_by_batch_range(history, spark.range(9_500, 9_600), "id")
        assert len(filtered.collect()) == 100
    scan = filtered._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.longMetric("numOutputRows").value() == 1_000

"""Test that semi-join filters prune unmatched rows before shuffles and never drop matching rows."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chartferry import jobs
from chartferry.operators import semi_joins
from chartferry.operators.semi_joins import BloomFilter, ParentIndex, children_of
from chartferry.plans.conversion import forms
from tests.records import make_form, make_map_lines, make_patient, make_visit_aliases
from tests.support import (
    to_multiset,
    make_df,
    get_physical_plan,
    count_scanned_rows,
    tables,
)


def make_keys_df(spark, keys):
    return make_df(spark, "id long", [(key,) for key in keys])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 60_000, 3).selectExpr("int(id) AS id")
    filtered_df = BloomFilter.of(keys_df, "id", 20_000).sift(spark.range(300_000), "id")
    assert filtered_df.where("id < 60000 AND id % 3 = 0").count() == 20_000
    assert filtered_df.count() < 20_000 + 0.003 * 280_000


def test_saturated_bloom_filter_has_bounded_size_and_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(semi_joins, "MAX_FILTER_KEYS", 320)
    names_df = spark.range(5_000).selectExpr("IF(id = 0, NULL, 'name ' || id) AS name")
    bloom = BloomFilter.of(names_df, "name", 5_000)
    assert bloom.blocks.count() == 11
    assert bloom.sift(names_df, "name").count() == 4_999


@pytest.mark.parametrize(
    "most_ids, most_keys", [(1000, 1000), (0, 1000), (0, 40), (0, 0)]
)
def test_matching_children_are_kept_regardless_of_size_limits(
    spark, monkeypatch, most_ids, most_keys
):
    monkeypatch.setattr(semi_joins, "MAX_FILTER_KEYS", most_keys)
    rng = random.Random(most_keys)
    keys = [
        None,
        -(2**63),
        2**63 - 1,
        7,
        7,
        *range(-50, 50),
        *rng.sample(range(10**6), 60),
    ]
    unmatched_keys = [
        key for key in rng.sample(range(-(10**6), 10**7), 500) if key not in keys
    ]
    parent_index = ParentIndex.store(make_keys_df(spark, keys), "id", most_ids)
    counts = to_multiset(
        children_of(make_keys_df(spark, keys * 2 + unmatched_keys), parent_index)
    )
    assert {key: counts[key,] for key in keys[1:]} == {
        key: 2 * keys.count(key) for key in keys[1:]
    }
    assert counts[None,] == 0 and sum(counts[key,] for key in unmatched_keys) < 60


@pytest.mark.parametrize("keys", [[], [None]])
def test_empty_or_null_parent_keys_match_no_children(spark, keys):
    parent_index = ParentIndex.store(make_keys_df(spark, keys), "id", 0)
    assert children_of(make_keys_df(spark, [None, 1]), parent_index).count() == 0


def test_undersized_bloom_filter_is_reserved_for_outlier_keys(
    spark, large, monkeypatch
):
    monkeypatch.setattr(semi_joins, "MAX_FILTER_KEYS", 2_000)
    recent_df = spark.range(950_000, 1_000_000)
    outliers_df = spark.range(0, 950_000, 1_000)
    filtered_df = children_of(
        spark.range(1_000_000), ParentIndex.store(recent_df.union(outliers_df), "id", 0)
    )
    assert 50_950 <= filtered_df.count() < 54_000
    probe_side = get_physical_plan(filtered_df).partition("BroadcastExchange")[0]
    assert "Range (0, 1000000" in probe_side and "Exchange" not in probe_side


def test_outlier_parent_keys_do_not_widen_scan_range(spark, tmp_path):
    spark.range(0, 10**8, 1000, numPartitions=20).write.parquet(
        str(tmp_path / "children")
    )
    keys = [3000, *range(96_000_000, 97_000_000, 1000), 2**62]
    parent_index = ParentIndex.store(make_keys_df(spark, keys), "id", 0)
    filtered_df = children_of(
        spark.read.parquet(str(tmp_path / "children")), parent_index
    )
    assert filtered_df.count() == 1_001
    assert count_scanned_rows(spark, filtered_df) == 10_000


def test_recent_form_with_old_id_does_not_shuffle_historical_events(
    spark, large, monkeypatch
):
    shuffle_inputs = []

    def spy_children_of(*args):
        shuffle_inputs.append(children_of(*args))
        return shuffle_inputs[-1]

    monkeypatch.setattr(forms, "children_of", spy_children_of)
    monkeypatch.setattr(semi_joins, "MAX_BROADCAST_IDS", 0)
    recent_ids = [*range(0, 3000, 90), 2991, 2994, 2997]
    events = []
    for form_id in range(0, 3000, 3):
        date_override = (
            {} if form_id in recent_ids else {"event_end_dt_tm": datetime(2020, 1, 1)}
        )
        events += make_form(
            form_id, ("Iris", 12, "old" if date_override else "new"), **date_override
        )
    source = tables(
        spark,
        clinical_event=events,
        person=[make_patient(1, "M1")],
        encntr_alias=make_visit_aliases((1, "V1")),
        concept_map_line=make_map_lines((12, "Iris")),
    )
    values_df = jobs.convert_exam(spark, source).select(
        F.split("target_data_val", "; ")
    )
    assert values_df.first()[0] == ["new"] * len(recent_ids)
    assert all("bit_or" in get_physical_plan(df) for df in shuffle_inputs)
    assert [df.count() <= len(recent_ids) + 2 for df in shuffle_inputs] == [True, True]

"""Test that the regular and hot-key paths of string aggregation produce the same text."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chartferry import jobs
from chartferry.operators.lists import concat_group_values
from chartferry.operators.running import HotKeys
from tests.support import make_df, get_physical_plan, rows_of


@pytest.mark.parametrize("hot_keys", [[], [None, 3], [None, *range(40)]])
def test_regular_and_hot_key_paths_match_reference(spark, hot_keys):
    rng, groups = random.Random(0), defaultdict(list)
    texts = [None, None, "", "a", "B", "; ", "😀", "\uffff"]
    rows = [
        (
            rng.choice([None, 3, rng.randrange(40)]),
            *rng.choices(texts, k=2),
            n % 31 == 0,
        )
        for n in range(250)
    ]
    for key, *entry in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or "", row[2] or "")
    ):
        groups[key].append(entry)
    hashes = make_df(spark, "k int", [(key,) for key in hot_keys]).select(
        F.xxhash64("k")
    )
    hot = HotKeys(["k"], [row[0] for row in hashes.collect()])
    df = make_df(
        spark, "k int, title string, v string, seen boolean", rows
    ).repartition(3)
    result = concat_group_values(
        df, ["k"], "v", "; ", order_by=["title"], flags=["seen"], hot=hot
    )
    assert {key: actual for key, *actual in rows_of(result)} == {
        key: [
            "; ".join(v for _, v, _ in group if v is not None),
            any(seen for *_, seen in group),
        ]
        for key, group in groups.items()
    }


def test_hot_key_is_detected_and_preaggregated_before_shuffle(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 3) AS k", "'x' AS v"
    )
    result = concat_group_values(df, ["k"], "v", "")
    assert get_physical_plan(result).count("Exchange") == 3
    length_counts = result.groupBy(F.length("v")).count()
    assert dict(rows_of(length_counts)) == {100_000: 1, 2: 100_000}


def test_conversion_without_skew_aggregates_in_one_shuffle(spark, data_dir):
    plan = get_physical_plan(jobs.convert_forms_year(spark, data_dir / "sf0.001"))
    assert (
        plan.count("Exchange hashpartitioning(mrn") == 1 and "partial_listagg" in plan
    )

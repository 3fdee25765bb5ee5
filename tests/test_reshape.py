import random

import pytest

from chartferry import jobs
from chartferry.operators.reshape import (
    Pivot,
    distinct_cells,
    pivot_last,
    deduplicate_column_names,
    unpivot_cells,
)
from tests.support import (
    to_multiset,
    make_df,
    get_physical_plan,
    rows_of,
    session_settings,
    written_plans,
)

LONG_SCHEMA = "n int, ward string, shift string, item string, amount int"
STOCK_ROWS = [
    (1, "West", "day", "swabs", 5),
    (2, "East", "day", "drops", 2),
    (3, "West", "day", "Drops", 9),
    (4, "West", "day", "swabs", 4),
    (5, "Wes", "tday", None, 1),
]
GROUP_COLUMNS = ["ward", "shift"]


def pivot(spark, rows=STOCK_ROWS, **options):
    return pivot_last(
        make_df(spark, LONG_SCHEMA, rows),
        GROUP_COLUMNS,
        "item",
        "amount",
        "n",
        **options,
    )


def test_pivot_preserves_first_seen_order_and_keeps_last_value(spark):
    wide_df = pivot(spark, keep_order=True)
    assert wide_df.columns == [*GROUP_COLUMNS, "swabs", "drops", "Drops", "null"]
    assert rows_of(wide_df) == [
        ("West", "day", "4", "", "9", ""),
        ("East", "day", "", "2", "", ""),
        ("Wes", "tday", "", "", "", "1"),
    ]


def test_pivot_with_explicit_keys_and_no_fill_preserves_groups_and_value_type(spark):
    assert rows_of(
        pivot(spark, keys=["gauze", "swabs"], fill=None, keep_order=True)
    ) == [
        ("West", "day", None, 4),
        ("East", "day", None, None),
        ("Wes", "tday", None, None),
    ]


def test_pivot_of_empty_input_has_no_rows_or_new_columns(spark):
    wide_df = pivot(spark, [])
    assert (wide_df.columns, wide_df.count()) == (GROUP_COLUMNS, 0)


def test_pivot_rejects_key_colliding_with_group_column(spark):
    with pytest.raises(ValueError, match="'ward'.* named like group columns"):
        pivot(spark, [(1, "West", "day", "ward", 1)])


def test_pivot_rejects_more_keys_than_pivot_max_values(spark):
    with session_settings(spark, {"spark.sql.pivotMaxValues": "3"}):
        with pytest.raises(ValueError, match="over 3 values"):
            pivot(spark)


def test_unpivot_round_trips_very_wide_table(spark):
    rows = [(n, f"ward {n % 3}", None, f"a.`{n}` b", n) for n in range(1, 201)]
    wide_df = pivot(spark, rows)
    cells_df = unpivot_cells(wide_df, GROUP_COLUMNS, wide_df.columns[2:])
    assert cells_df.count() == 3 * 200
    expected = [
        (ward, shift, item, n, str(amount)) for n, ward, shift, item, amount in rows
    ]
    assert to_multiset(cells_df.where("cell_value != ''")) == to_multiset(expected)


def test_deduplicate_column_names_is_case_insensitive():
    names = deduplicate_column_names(["a", "A", "a (2)", "id", ""], taken=["ID"])
    assert names == ["a", "A (2)", "a (2) (2)", "id (2)", " (2)"]


def test_distinct_cells_are_numbered_in_row_major_order(spark):
    df = make_df(
        spark, "n int, a string, b int", [(1, "7", 7), (2, "7", None), (3, "null", 7)]
    )
    assert rows_of(distinct_cells(df, ["a", "b"], "n", "number").orderBy("number")) == [
        ("a", "7", 1, 1),
        ("b", "7", 1, 2),
        ("b", None, 2, 3),
        ("a", "null", 3, 4),
    ]


@pytest.mark.parametrize("width", [7, 20, 100])
def test_split_pivot_matches_full_pivot_and_scans_source_once(spark, tmp_path, width):
    rng, groups = random.Random(width), {}
    group_keys = [(rng.choice("ABCDEFGH"), rng.choice(["x", None])) for _ in range(150)]
    rows = [
        (n, *group_key, f"k{rng.randrange(40)}", n % 9 or None)
        for n, group_key in enumerate(group_keys)
    ]
    for _, *group, item, amount in rows:
        groups.setdefault(tuple(group), {})[item] = str(amount or "")
    keys = list(dict.fromkeys(row[3] for row in rows))
    make_df(spark, LONG_SCHEMA, rows).repartition(3).write.parquet(
        str(tmp_path / "long")
    )

    with session_settings(spark, {"spark.sql.pivotMaxValues": str(width)}):
        with written_plans() as plans:
            long_df = spark.read.parquet(str(tmp_path / "long"))
            tables = list(
                Pivot.of(long_df, GROUP_COLUMNS, "item", "amount", "n").tables(
                    keep_order=True
                )
            )
    assert [table.keys for table in tables] == [
        keys[start : start + width] for start in range(0, len(keys), width)
    ]
    for table in tables:
        assert rows_of(table.rows) == [
            (*group, *(cells.get(key, "") for key in table.keys))
            for group, cells in groups.items()
        ]
        assert not set(table.rows.inputFiles()) & set(long_df.inputFiles())
    assert sum("amount#" in plan for plan in plans) == 1
    if len(tables) > 1:
        assert "PartitionFilters: [isnotnull(table_no" in get_physical_plan(
            tables[1].rows
        )


def test_wide_pivot_flattens_each_row_once(spark):
    keys = [f"key {number}" for number in range(3000)]
    rows = [(n, "West", "day", key, n) for n, key in enumerate(keys) if n % 3 == 1]
    wide_df = pivot(spark, rows, keys=keys, fill=None)
    assert get_physical_plan(wide_df).count("flatten(") == 1
    assert rows_of(wide_df) == [
        ("West", "day", *(n if n % 3 == 1 else None for n in range(3000)))
    ]


def test_name_collision_in_later_table_raises_before_first_table_is_yielded(spark):
    df = make_df(spark, LONG_SCHEMA, [*STOCK_ROWS, (9, "West", "day", "shift", 1)])
    with session_settings(spark, {"spark.sql.pivotMaxValues": "2"}):
        with pytest.raises(ValueError, match="'shift'.* named like group columns"):
            next(Pivot.of(df, GROUP_COLUMNS, "item", "amount", "n").tables())

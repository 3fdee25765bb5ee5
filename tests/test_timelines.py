"""Test timelines against brute-force evaluation at each point in time, on synthetic assignments."""

import random
from datetime import timedelta
from itertools import groupby

from chartferry import jobs
from chartferry.operators.timelines import max_value_per_slot, build_leader_timeline
from chartferry.plans.staff.assignments import position_holders_at
from tests.records import june_time, make_records
from tests.support import to_multiset, make_df, rows_of, tables


def test_each_slot_gets_max_value_of_covering_ranges(spark):
    rng, expected = random.Random(0), {}
    lows = [0, 16, 256, 4096, *(rng.randrange(20_000) for _ in range(120))]
    lengths = [
        4096,
        240,
        256,
        17,
        *(int(2 ** rng.uniform(0, 12.5)) for _ in range(120)),
    ]
    ranges = [
        (low, low + n, rng.randrange(10**6) // n) for low, n in zip(lows, lengths)
    ]
    for low, high, value in sorted(ranges, key=lambda row: row[2]):
        expected |= dict.fromkeys(range(low, high), value)
    slots_df = max_value_per_slot(
        make_df(spark, "low long, high long, value long", ranges)
    )
    assert to_multiset(slots_df) == to_multiset(list(expected.items()))


def test_leader_timeline_matches_brute_force_for_overlapping_assignments(spark, large):
    def to_timestamp(minute):
        return None if minute >= 900 else june_time(0) + timedelta(minutes=minute)

    def get_state_at(position, minute):
        active = [
            row
            for row in assignments
            if row[0] == position and row[2] <= minute < row[3]
        ]
        leader = min(
            active, key=lambda row: (-row[2], -row[3], row[1]), default=[0, None]
        )
        return len({row[1] for row in active}), leader[1]

    rng, assignments, expected = (
        random.Random(1),
        [("a", "p1", 700, 900), ("a", "p2", 700, 900)],
        [],
    )
    for start in rng.choices(range(0, 600, 2), k=400):
        end = start + rng.choice([-2, 0, 2, 2, 3, 4, 4, 9, 30, rng.randrange(250)])
        assignment = rng.choice("aaaaaabc"), f"p{rng.randrange(9)}", start, end
        assignments += [assignment] * rng.randint(1, 2)
    for position in "abc":
        for (count, leader), run in groupby(
            range(900), lambda minute: get_state_at(position, minute)
        ):
            minutes = list(run)
            expected.append(
                (
                    position,
                    to_timestamp(minutes[0]),
                    to_timestamp(minutes[-1] + 1),
                    count,
                    leader,
                )
            )
    rows = [
        (*assignment[:2], to_timestamp(assignment[2]), to_timestamp(assignment[3]))
        for assignment in assignments
    ]
    rows += [(None, "p1", june_time(1), june_time(2)), ("a", "p1", None, june_time(2))]
    df = make_df(
        spark, "post string, who string, since timestamp_ntz, till timestamp_ntz", rows
    )
    timeline_df = build_leader_timeline(
        df, "post", holder="who", start="since", end="till"
    )
    assert to_multiset(timeline_df) == to_multiset(
        [period for period in expected if period[3]]
    )


def test_persisted_timeline_supports_point_in_time_holder_lookup(spark, tmp_path):
    assignments = make_records(
        "personnel_id care_position_name assignment_start_dttm assignment_end_dttm",
        ("early", "Desk", june_time(6), june_time(14)),
        ("relief", "Desk", june_time(9), june_time(10)),
        ("night", "Desk", june_time(20), None),
    )
    source = tables(
        spark,
        personnel_assignment=assignments,
        prsnl=[],
        personnel=[],
        personnel_role=[],
    )
    assert jobs.position_holder_timeline(spark, source, out_dir=tmp_path).count() == 4
    expected = {
        ("Desk", june_time(5)): (0, None),
        ("Desk", june_time(9)): (2, "relief"),
        ("Desk", june_time(10)): (1, "early"),
        ("Desk", june_time(14)): (0, None),
        ("Desk", june_time(3, day=30)): (1, "night"),
        ("Desk", None): (0, None),
        ("desk", june_time(9)): (0, None),
        (None, june_time(9)): (0, None),
    }
    lookups_df = make_df(
        spark, "care_position_name string, moment timestamp_ntz", expected
    )
    actual = position_holders_at(lookups_df, tmp_path)
    actual = rows_of(actual.select(*lookups_df.columns, "holder_count", "personnel_id"))
    assert {row[:2]: row[2:] for row in actual} == expected

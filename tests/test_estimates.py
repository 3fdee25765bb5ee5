"""Test that approximate aggregates stay within their stated error bounds of the exact results."""

import math
from collections import Counter

import pytest

from chartferry import jobs
from chartferry.definitions import load_sql_definition
from tests.support import rows_of, run_sql, tables


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, data_dir, awkward_dir, empty_dir):
    return {"sample": data_dir / "sf0.1", "awkward": awkward_dir, "empty": empty_dir}[
        request.param
    ]


def collect_by_key(df):
    rows = rows_of(df)
    values_by_key = {key: values for key, *values in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def near(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_patients_and_visits_per_code_within_tolerance(spark, folder):
    exact_sql = """SELECT event_cd, count(*), count(DISTINCT person_id), count(DISTINCT encntr_id)
               FROM clinical_event GROUP BY ALL"""
    assert collect_by_key(jobs.approx_patients_per_code(spark, folder)) == {
        code: [row_count, near(patient_count), near(visit_count)]
        for code, row_count, patient_count, visit_count in rows_of(
            run_sql(folder, exact_sql)
        )
    }


def test_approx_daily_and_trailing_active_accounts_within_tolerance(spark, folder):
    exact_sql = f"""
        WITH used AS (
            SELECT DISTINCT user_id, create_dttm::DATE AS d FROM ({load_sql_definition("sign_ins")}))
        SELECT today, count(*) FILTER (d = today), count(DISTINCT user_id)
        FROM (SELECT DISTINCT d AS today FROM used)
        JOIN used ON d <= today AND d > today - INTERVAL 9 MONTH
        GROUP BY ALL"""
    assert collect_by_key(jobs.approx_active_accounts(spark, folder)) == {
        day: [near(daily_count), near(trailing_count)]
        for day, daily_count, trailing_count in rows_of(run_sql(folder, exact_sql))
    }


def test_approx_arrival_delay_percentiles_within_rank_error(spark, folder):
    exact_sql = """
        SELECT date_trunc('month', ods_update_dt_tm)::DATE, list(delay ORDER BY delay)
        FROM (SELECT *, (epoch_us(ods_update_dt_tm) - epoch_us(valid_from_dt_tm)) / 1e6 AS delay
              FROM clinical_event)
        WHERE delay IS NOT NULL GROUP BY ALL"""
    delays_by_month = dict(rows_of(run_sql(folder, exact_sql)))
    estimates = collect_by_key(jobs.approx_arrival_delay(spark, folder))
    assert estimates.keys() == delays_by_month.keys()
    for month, (count, *percentiles) in estimates.items():
        delays = delays_by_month[month]
        assert count == len(delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count), count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def assert_frequent_values(result_df, pairs):
    pair_counts = Counter(pairs)
    code_counts = Counter(code for code, _ in pairs)
    estimates = {(code, value): metrics for code, value, *metrics in rows_of(result_df)}
    assert {
        pair for pair, n in pair_counts.items() if n * 20 >= code_counts[pair[0]]
    } <= estimates.keys()
    for pair, (estimate, code_rows) in estimates.items():
        assert code_rows == code_counts[pair[0]]
        assert pair_counts[pair] * 25 >= code_rows
        assert abs(estimate - pair_counts[pair]) * 100 <= code_rows


def test_approx_frequent_values_within_tolerance(spark, folder):
    pairs_sql = "SELECT event_cd, result_val FROM clinical_event WHERE event_cd || result_val NOT NULL"
    result_df = jobs.approx_frequent_values(spark, folder)
    assert_frequent_values(result_df, rows_of(run_sql(folder, pairs_sql)))


def test_approx_frequent_values_at_threshold_followed_by_long_tail(spark):
    values = ["just in"] * 5000 + ["just out"] * 3999 + [str(n) for n in range(91_001)]
    source = tables(
        spark, clinical_event=[{"event_cd": 1, "result_val": v} for v in values]
    )
    assert_frequent_values(
        jobs.approx_frequent_values(spark, source), [(1, v) for v in values]
    )

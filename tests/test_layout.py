"""Test that a prepared warehouse returns the same rows with fewer shuffles and files scanned."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chartferry import Settings, jobs
from chartferry.cli import main
from chartferry.operators.clustering import z_value
from chartferry.plans.conversion.convert import Conversion
from chartferry.sources.layout import (
    PreparedWarehouse,
    cluster_events,
    filter_events_since,
)
from tests.support import (
    assert_matches_definition,
    to_multiset,
    count_scanned_files,
    rows_of,
    count_scanned_rows,
)

TODAY = Settings().today


@pytest.fixture(scope="module")
def prepared_dir(spark, data_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("prepared") / "a b"
    jobs.prepare_warehouse(
        spark, data_dir / "sf0.01", buckets=4, event_files=12, out_dir=out_dir
    )
    return out_dir


@pytest.fixture(scope="module")
def unrelated_times(spark, tmp_path_factory):
    """Return raw and clustered synthetic events with uncorrelated event times and parent IDs."""
    events = spark.range(40_000, numPartitions=4).selectExpr(
        "id AS clinical_event_id",
        "nullif(pmod(xxhash64(id, 1), 5000), 0) AS parent_event_id",
        "TIMESTAMP_NTZ '2025-07-01' - make_dt_interval(0, nullif(pmod(hash(id), 13000), 0))"
        " AS event_end_dt_tm",
        "TIMESTAMP_NTZ '2025-07-01' + make_dt_interval(array(-9, NULL, 0, 999)[least(id % 8, 3)])"
        " AS valid_until_dt_tm",
    )
    path = str(tmp_path_factory.mktemp("clustered") / "events")
    cluster_events(events, 32, TODAY).write.parquet(path)
    return events, spark.read.parquet(path)


def test_z_value_interleaves_bits_regardless_of_column_scale(spark):
    grid = spark.range(64).selectExpr("id DIV 8 AS x", "id % 8 AS y")
    z_col = z_value(grid, [F.col("x"), F.pow(10, "y").cast("long")], bits=3)
    for x, y, actual in rows_of(grid.select("x", "y", z_col)):
        assert f"{actual:06b}" == "".join(map("".join, zip(f"{x:03b}", f"{y:03b}")))


@pytest.mark.parametrize(
    ("narrow", "most_files"),
    [
        (
            lambda events: filter_events_since(
                events, "event_end_dt_tm", datetime(2025, 6, 1, 7)
            ),
            14,
        ),
        (lambda events: events.where("parent_event_id BETWEEN 4700 AND 4999"), 16),
        (lambda events: filter_events_since(events, "valid_until_dt_tm", TODAY), 26),
    ],
    ids=["care time", "parent", "current version"],
)
def test_filters_skip_files_without_losing_rows(
    spark, unrelated_times, narrow, most_files
):
    events, clustered = unrelated_times
    assert len(clustered.inputFiles()) == 32
    assert to_multiset(narrow(clustered).select(events.columns)) == to_multiset(
        narrow(events)
    )
    assert 0 < count_scanned_files(spark, clustered, narrow) <= most_files


def test_short_lookback_scans_fewer_events_in_prepared_warehouse(
    spark, data_dir, prepared_dir
):
    raw_dir = data_dir / "sf0.01"
    scanned_row_counts = [
        count_scanned_rows(
            spark, Conversion.open(spark, source, None, 10, Settings()).tree().forms
        )
        for source in (raw_dir, PreparedWarehouse(spark, prepared_dir, raw_dir))
    ]
    assert scanned_row_counts[1] < scanned_row_counts[0] / 2


def test_prepared_warehouse_works_across_jobs_and_as_of_times(
    spark, data_dir, prepared_dir, tmp_path
):
    raw_dir = data_dir / "sf0.01"
    earlier_settings = Settings(datetime(2025, 3, 9, 2, 30))
    path_args = [
        "--input",
        str(raw_dir),
        "--prepared",
        str(prepared_dir),
        "--output",
        str(tmp_path),
    ]
    main(
        [
            "run",
            "convert_exam",
            *path_args,
            "--as-of",
            earlier_settings.as_of.isoformat(),
        ]
    )
    expected = to_multiset(jobs.convert_exam(spark, raw_dir, settings=earlier_settings))
    assert (
        expected
        and to_multiset(spark.read.parquet(f"{tmp_path}/convert_exam/rows")) == expected
    )
    exported = jobs.csv_write_read(
        spark, PreparedWarehouse(spark, prepared_dir, raw_dir)
    )
    assert_matches_definition(exported, "csv_write_read", raw_dir)

"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartferry.definitions import load_sql_definition
from chartferry.operators import running
from chartferry.sources.folders import CommitLog
from chartferry.sources.schemas import SCHEMAS, declared_schema
from chartferry.sources.tables import create_literal_table


def make_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema)
    return create_literal_table(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def tables(spark, **records_by_table):
    """Build source DataFrames keyed by table name. Columns omitted from a record are null."""
    return {
        name: create_literal_table(spark, rows, SCHEMAS[name])
        for name, rows in records_by_table.items()
    }


def write_tables(warehouse_dir, records_by_table, files=1):
    """Write every warehouse table, distributing its records round-robin across files."""
    for table_name in SCHEMAS:
        for file_index in range(files):
            add_parquet_file(
                warehouse_dir,
                table_name,
                records_by_table.get(table_name, [])[file_index::files],
            )
    return str(warehouse_dir)


def add_parquet_file(warehouse_dir, table_name, records):
    """Add one Parquet file to a table's directory."""
    table_dir = Path(warehouse_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        records, to_arrow_schema(declared_schema(table_name))
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def rows_of(result):
    """Return the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows):
    """Return the rows as a multiset, with floats rounded to ten significant digits."""
    rows = rows if isinstance(rows, list) else rows_of(rows)
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_sql(warehouse_dir, sql):
    """Run a DuckDB query against a warehouse directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(warehouse_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_definition(result, job_name, warehouse_dir):
    """Check a job's columns and rows against its SQL definition, and return the row count."""
    expected = run_sql(warehouse_dir, load_sql_definition(job_name))
    assert result.columns == expected.column_names
    actual_rows = to_multiset(result)
    expected_rows = to_multiset(expected)
    assert list(actual_rows - expected_rows)[:3] == [], "unexpected rows"
    assert list(expected_rows - actual_rows)[:3] == [], "missing rows"
    return expected.num_rows


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def as_if_large(spark):
    """Force large-table code paths on small inputs: shuffle joins and hot-key splitting."""
    broadcast_disabled = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, mock.patch.object(running, "MIN_SLICE_ROWS", 1):
        yield


class SimulatedCrash(Exception):
    """Raised to simulate a crash during a run."""


def crash_before_commit(should_crash):
    """Simulate a crash between writing and committing an output if ``should_crash(path)`` is true."""
    original_record = CommitLog.record

    def record_or_crash(commit_log, name, content=""):
        if should_crash(f"{commit_log.path}/{name}"):
            raise SimulatedCrash(name)
        original_record(commit_log, name, content)

    return mock.patch.object(CommitLog, "record", record_or_crash)


def get_physical_plan(result):
    """Return the physical plan as a string. After an action, this is the final adaptive plan."""
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write inside the ``with`` block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def count_scanned_rows(spark, result):
    """Count the rows output by a single-table query's scan, after Parquet data skipping."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        query_df = result.select("*")
        query_df.collect()
    scan = query_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.longMetric("numOutputRows").value()


def count_scanned_files(spark, df, query_fn):
    """Count the Parquet files from which the scan of ``query_fn(df)`` returns at least one row."""
    file_dfs = (spark.read.schema(df.schema).parquet(path) for path in df.inputFiles())
    return sum(count_scanned_rows(spark, query_fn(file_df)) > 0 for file_df in file_dfs)

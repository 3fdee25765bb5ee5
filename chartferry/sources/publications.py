"""Atomic publishing of multiple outputs.

A run stages its outputs in a new folder, where it can read them back and validate them. A single
small commit record, written atomically, then makes them all current. Readers start from the latest
commit, so a run that fails at any point has no visible effect. Nothing is overwritten or deleted,
so an edition stays valid while it is being read.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartferry.functions.text import to_sql_literals
from chartferry.sources.csv_text import LINE_END, ROWS_PER_FILE, read_csv, write_csv
from chartferry.sources.folders import (
    Folder,
    CommitLog,
    qualify_path,
    is_folder,
    list_names,
    write_with_metrics,
)
from chartferry.sources.tables import create_literal_table

_EDITION_PREFIX = "edition-"
_MANIFEST_SCHEMA = (
    "output_name string, format string, row_count bigint, column_count int"
)


@dataclass(frozen=True)
class Output:
    """Metadata for one output, as stored in a commit record.

    Attributes:
        schema: The output schema in Spark's JSON format.
        bucket_by: The column by which the files are bucketed and sorted, if any.
    """

    format: str
    schema: dict
    row_count: int
    bucket_by: str | None = None
    buckets: int = 0


@dataclass
class Edition:
    """A versioned set of outputs that are published together.

    Attributes:
        notes: JSON-serializable run metadata, such as the as-of time.
    """

    spark: SparkSession
    number: int
    folder: str
    notes: dict[str, object]
    outputs: dict[str, Output] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the folder containing an output's files, for readers outside Spark."""
        return f"{self.folder}/output_name={name}"

    def read(self, name: str) -> DataFrame:
        """Read the named output. CSV columns are read as strings."""
        output = self.outputs[name]
        schema = StructType.fromJson(output.schema)
        if output.format == "csv":
            return read_csv(
                self.spark, self.path(name), columns=schema.names, line_end=LINE_END
            )
        if not output.row_count:
            return create_literal_table(self.spark, [], schema)
        if output.bucket_by is None:
            return self.spark.read.schema(schema).parquet(self.path(name))
        # Spark only gets bucketing metadata from the catalog, and the table may not be registered
        # yet in a new session.
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table(name)} ({schema.toNullable().toDDL()})
                USING parquet CLUSTERED BY (`{output.bucket_by}`) SORTED BY (`{output.bucket_by}`)
                INTO {output.buckets} BUCKETS LOCATION {to_sql_literals(self.path(name))}"""
        )
        return self.spark.table(self._table(name))

    def manifest(self) -> DataFrame:
        """Return ``output_name``, ``format``, ``row_count`` and ``column_count`` per output."""
        records = [
            {
                "output_name": name,
                "column_count": len(output.schema["fields"]),
                **vars(output),
            }
            for name, output in self.outputs.items()
        ]
        return create_literal_table(self.spark, records, _MANIFEST_SCHEMA)

    def damaged_outputs(self) -> dict[str, int]:
        """Return the actual row count of each output that no longer matches its recorded count."""
        actual_counts = {name: self._stored_rows(name) for name in self.outputs}
        return {
            name: count
            for name, count in actual_counts.items()
            if count != self.outputs[name].row_count
        }

    def _stored_rows(self, name: str) -> int:
        if not is_folder(self.spark, self.path(name)):
            return 0
        if self.outputs[name].format == "csv":
            return self.read(name).count()
        # The catalog caches a bucketed table's file listing, so read by path to get a fresh one.
        schema = StructType.fromJson(self.outputs[name].schema)
        return self.spark.read.schema(schema).parquet(self.path(name)).count()

    def _table(self, name: str) -> str:
        return f"chartferry_{name}_{uuid.uuid5(uuid.NAMESPACE_URL, self.folder).hex}"


class Draft(Edition):
    """An uncommitted edition. Rows are counted during each write to avoid a second scan."""

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write an output as a Parquet table and read it back."""
        return self._write(
            name,
            df,
            "parquet",
            lambda observed_df, path: observed_df.write.parquet(path),
        )

    def write_csv(
        self, name: str, df: DataFrame, rows_per_file: int = ROWS_PER_FILE
    ) -> DataFrame:
        """Write an output as a folder of CSV files with a header and read it back."""
        return self._write(
            name, df, "csv", lambda *args: write_csv(*args, rows_per_file)
        )

    def write_bucketed(
        self, name: str, df: DataFrame, bucket_key: str, num_buckets: int
    ) -> DataFrame:
        """Write an output as a bucketed Parquet table and read it back.

        Each bucket is one sorted file, and joins on ``bucket_key`` do not shuffle the table.
        """

        def save_table(observed_df: DataFrame, path: str) -> None:
            writer = observed_df.write.bucketBy(num_buckets, bucket_key).sortBy(
                bucket_key
            )
            writer.saveAsTable(self._table(name), "parquet", path=path)

        return self._write(
            name,
            df.repartition(num_buckets, bucket_key),
            "parquet",
            save_table,
            bucket_key,
            num_buckets,
        )

    def write_split(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        metrics: Mapping[str, Column],
    ) -> dict[str, object]:
        """Partition rows into several Parquet tables in one pass and return the metric values.

        Args:
            target_table: Expression giving the name of each row's target table.
            columns_by_table: The columns that each table exposes.
        """
        count_exprs = {
            f"_{name}": F.count_if(F.col("output_name") == name)
            for name in columns_by_table
        }
        metric_values = write_with_metrics(
            df.withColumn("output_name", target_table),
            lambda observed_df: observed_df.write.partitionBy("output_name")
            .mode("append")
            .parquet(self.folder),
            {**metrics, **count_exprs},
        )[1]
        for name, columns in columns_by_table.items():
            schema = StructType([df.schema[column] for column in columns])
            self.outputs[name] = Output(
                "parquet", schema.jsonValue(), metric_values.pop(f"_{name}")
            )
        return metric_values

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        write_fn: Callable,
        *bucket_spec: str | int,
    ) -> DataFrame:
        if name in self.outputs:
            raise ValueError(f"the edition already has an output {name!r}")
        _, metric_values = write_with_metrics(
            df,
            lambda observed_df: write_fn(observed_df, self.path(name)),
            {"rows": F.count("*")},
        )
        self.outputs[name] = Output(
            file_format, df.schema.jsonValue(), metric_values["rows"], *bucket_spec
        )
        return self.read(name)


class Publication:
    """A folder of numbered editions, where the latest committed edition is current."""

    def __init__(self, spark: SparkSession, path: Folder) -> None:
        self.spark = spark
        self.path = qualify_path(spark, os.fspath(path))
        self._commits = CommitLog(spark, f"{self.path}/_commits")

    def edition_count(self) -> int:
        """Return the number of committed editions, which is also the current edition number."""
        return len(self._commits.names())

    def edition(self, number: int | None = None) -> Edition:
        """Return the edition with the given 1-based number, or the current edition by default.

        Raises:
            FileNotFoundError: If no such edition was committed.
        """
        latest_number = self.edition_count()
        number = latest_number if number is None else number
        if not 1 <= number <= latest_number:
            raise FileNotFoundError(
                f"{self.path} has {latest_number} published editions"
            )
        record = json.loads(self._commits.content(_commit_file_name(number)))
        outputs = {name: Output(**output) for name, output in record["outputs"].items()}
        folder = f"{self.path}/{record['folder']}"
        return Edition(self.spark, number, folder, record["notes"], outputs)

    @contextmanager
    def draft(self, **notes: object) -> Iterator[Draft]:
        """Yield a draft of the next edition and commit it if the block exits without an error.

        Raises:
            OSError: If a concurrent run committed first. That run's edition stays current.
        """
        number = self.edition_count() + 1
        folder_name = f"{_EDITION_PREFIX}{number:06d}-{uuid.uuid4().hex[:12]}"
        draft = Draft(self.spark, number, f"{self.path}/{folder_name}", notes)
        yield draft
        self._commit(draft)

    def restore(self, number: int) -> Edition:
        """Roll back to an earlier edition by adding a commit record, without copying data.

        Raises:
            FileNotFoundError: If the edition was never committed or its row counts have changed.
        """
        next_number = self.edition_count() + 1
        target = self.edition(number)
        if mismatched_counts := target.damaged_outputs():
            raise FileNotFoundError(
                f"edition {number} is damaged; the rows found are {mismatched_counts}"
            )
        restored = replace(
            target, number=next_number, notes={**target.notes, "restores": number}
        )
        self._commit(restored)
        return restored

    def superseded_folders(self) -> list[str]:
        """Return folders of earlier editions and unpublishable drafts, for the retention policy."""
        if not self._commits.names():
            return []
        current = self.edition()
        names = (
            n
            for n in list_names(self.spark, self.path)
            if n.startswith(_EDITION_PREFIX)
        )
        folders = (
            f"{self.path}/{n}" for n in names if int(n.split("-")[1]) <= current.number
        )
        return [folder for folder in folders if folder != current.folder]

    def _commit(self, edition: Edition) -> None:
        outputs = {name: asdict(output) for name, output in edition.outputs.items()}
        folder_name = edition.folder.rpartition("/")[2]
        record = {"folder": folder_name, "notes": edition.notes, "outputs": outputs}
        self._commits.record(
            _commit_file_name(edition.number), json.dumps(record, default=str)
        )


def _commit_file_name(number: int) -> str:
    return f"{number:06d}.json"

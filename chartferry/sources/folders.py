"""File system utilities for the shared scratch folder and commit logs.

Paths are resolved through the Hadoop FileSystem API, so any storage Spark can write to is supported.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from itertools import chain, count
from typing import TypeVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Prefixes of the data files, checksums and markers that Spark's output committers write.
_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    "__magic",
)

Folder = str | os.PathLike
Part = TypeVar("Part")
Written = TypeVar("Written")

# Folders created by ``materialize`` in the innermost active ``scratch_scope``, if any.
_scope: ContextVar[list | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which every executor can reach.

    Raises:
        RuntimeError: If the setting is missing on a cluster. A ``local`` session, which has only
            one machine, then uses a temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/chartferry/{label}-{uuid.uuid4().hex}"


def scratch_file(spark: SparkSession, label: str, suffix: str, content: bytes) -> str:
    """Write a new scratch file that is deleted on application exit, and return its URI."""
    file_system, hadoop_path = _create_file(
        spark, scratch_folder(spark, label) + suffix, content
    )
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def output_folder(spark: SparkSession, out_dir: Folder | None, label: str) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch folder path."""
    return (
        scratch_folder(spark, label)
        if out_dir is None
        else os.fspath(out_dir).rstrip("/")
    )


def numbered_folders(
    spark: SparkSession, path: str, parts: Iterable[Part], empty_part: Part
) -> Iterator[tuple[str, Part]]:
    """Pair the parts of an output with the folders ``path``, ``path-continued-2`` and so on.

    Stale folders from a previous output are paired with ``empty_part`` so the caller clears them.
    """
    folders = chain([path], (f"{path}-continued-{number}" for number in count(2)))
    for part in parts:
        yield next(folders), part
    while is_folder(spark, stale_folder := next(folders)):
        yield stale_folder, empty_part


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer for a path that is new or contains only Spark output.

    Raises:
        FileExistsError: If the path contains anything else. This prevents data loss from a
            mistyped path.
    """
    names = list_names(rows.sparkSession, path)
    if unexpected := [
        name for name in names if not name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]:
        raise FileExistsError(
            f"will not replace {path}: {unexpected[0]} is not from an earlier write"
        )
    return rows.write.mode("overwrite")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as a Parquet table, overwriting any previous output, and read it back."""
    safe_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows to a new scratch folder and read them back, so they are computed only once.

    Unlike caching, this survives executor loss, truncates the lineage and gives Spark accurate
    size statistics for join planning. The files are deleted when the enclosing
    :func:`scratch_scope` exits, or on application exit if there is no scope.

    Args:
        partition_by: Columns to partition the output by, so each partition can be read separately.
    """
    return _materialize(_scope.get(), rows, label, partition_by)


def write_with_metrics(
    rows: DataFrame,
    write_fn: Callable[[DataFrame], Written],
    metrics: Mapping[str, Column],
) -> tuple[Written, dict]:
    """Write the rows and collect aggregate metrics in the same pass, avoiding a second scan.

    Metrics are observed in the write tasks, which Spark counts once each even if they are retried.
    """
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return write_fn(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_metrics(
    rows: DataFrame, label: str, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics for the rows."""
    return write_with_metrics(rows, partial(materialize, label=label), metrics)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete the folders that :func:`materialize` wrote inside the block.

    Yields:
        A variant of :func:`materialize` for results that must outlive the block.
    """
    materialize_in_parent = partial(_materialize, _scope.get())
    scratch_paths = []
    token = _scope.set(scratch_paths)
    try:
        yield materialize_in_parent
    finally:
        _scope.reset(token)
        for file_system, hadoop_path in scratch_paths:
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that a catalog resolves it the same way as Spark."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> int:
    """Return the path's modification time in epoch milliseconds, or 0 if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    return file_system.getFileStatus(hadoop_path).getModificationTime()


class CommitLog:
    """A log of completed work, stored as a folder with one small file per commit.

    Commits are atomic and are recorded only after their output is complete. Output without a
    commit is therefore left over from an interrupted run, and is rewritten.

    Args:
        sole_writer: Whether this instance is the only writer after its first commit, which allows
            it to cache the folder listing.
    """

    def __init__(
        self, spark: SparkSession, path: str, sole_writer: bool = False
    ) -> None:
        self.spark = spark
        self.path = path
        self._sole_writer = sole_writer
        self._known: list[str] | None = None

    def names(self) -> list[str]:
        """Return the sorted names of all commits."""
        if self._known is not None:
            return list(self._known)
        return [
            name
            for name in list_names(self.spark, self.path)
            if not name.startswith(".")
        ]

    def content(self, name: str) -> str:
        """Return the content of the named commit."""
        file_system, hadoop_path = _get_fs_and_path(self.spark, f"{self.path}/{name}")
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def record(self, name: str, content: str = "") -> None:
        """Record a commit by writing a temporary file and renaming it."""
        file_system, commit_path = _get_fs_and_path(self.spark, f"{self.path}/{name}")
        _, temp_path = _create_file(
            self.spark, f"{self.path}/.{name}-{uuid.uuid4().hex}", content.encode()
        )
        if file_system.exists(commit_path) or not file_system.rename(
            temp_path, commit_path
        ):
            raise OSError(
                f"cannot record {self.path}/{name}; is another run using this folder?"
            )
        if self._sole_writer:
            self._known = (
                self.names() if self._known is None else sorted([*self._known, name])
            )


def _materialize(
    scope: list | None, rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    scratch_path = scratch_folder(spark, label)
    rows.write.mode("errorifexists").parquet(
        scratch_path, partitionBy=list(partition_by) or None
    )
    file_system, hadoop_path = _get_fs_and_path(spark, scratch_path)
    file_system.deleteOnExit(hadoop_path)
    if scope is not None:
        scope.append((file_system, hadoop_path))
    return spark.read.schema(rows.schema).parquet(scratch_path)


@cache
def _local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='chartferry-')}"


def _create_file(spark: SparkSession, path: str, content: bytes):
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file_system, hadoop_path


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

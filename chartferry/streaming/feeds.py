"""Read warehouse tables as file streams and process them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chartferry.sources.folders import Folder, is_folder, scratch_scope
from chartferry.sources.schemas import SCHEMAS
from chartferry.sources.tables import table_path


@dataclass(frozen=True)
class FeedConfig:
    """File source and trigger settings for a streaming job.

    Attributes:
        files_per_batch: Maximum number of new files per table in one micro-batch.
        interval: Trigger interval, such as ``"5 minutes"``. If set, the job runs until it is
            stopped. If ``None``, it processes the available files and returns.
    """

    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, source: Folder, table: str) -> DataFrame:
        """Read the table's files as a stream, using its declared schema."""
        path = table_path(source, table)
        if not is_folder(spark, path):
            # A file stream requires a directory or a glob, so express a single file as a glob.
            parent, _, name = path.rpartition("/")
            path = f"{parent}/{{{name}}}"
        # By default Spark skips new files with a timestamp over a week older than the latest file.
        reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(path)

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        folder: str,
    ) -> None:
        """Run the streaming query, passing each micro-batch and its ID to ``process_batch``.

        The last batch can be replayed after a restart, so ``process_batch`` must be idempotent.
        Scratch files written by a batch are deleted when it ends.
        """

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.foreachBatch(process_batch_with_cleanup)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

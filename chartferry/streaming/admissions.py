"""Streaming job for booked admissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.operators.joins import join_aggregated
from chartferry.plans.admissions import (
    DAYS_AHEAD,
    PATIENT_CLASSES,
    filter_covered_admissions,
)
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import Folder, output_folder
from chartferry.sources.stored import BatchLog
from chartferry.sources.tables import read_table
from chartferry.streaming.feeds import FeedConfig


def stream_preadmit_worklist(
    spark: SparkSession,
    source: Folder,
    *,
    days: int = DAYS_AHEAD,
    classes: Sequence[str] = PATIENT_CLASSES,
    settings: Settings = DEFAULTS,
    feed: FeedConfig = FeedConfig(),
    out_dir: Folder | None = None,
) -> DataFrame:
    """Append known patients' upcoming covered admissions to ``out_dir/worklist``, deduplicated."""
    folder = output_folder(spark, out_dir, "admission-feed")
    admissions = filter_covered_admissions(
        feed.read(spark, source, "pat_enc_hsp"), settings, days, classes
    )
    patients = read_table(spark, source, "person").groupBy("pat_id")
    patients = patients.agg(F.min("pat_mrn_id").alias("pat_mrn_id"))

    def build_worklist_entries(admissions_df: DataFrame) -> DataFrame:
        return join_aggregated(admissions_df, patients, "pat_id", "inner").select(
            "pat_enc_csn_id",
            "pat_mrn_id",
            "exp_admission_time",
            "adt_pat_class_c",
            "coverage_count",
        )

    worklist = BatchLog(
        spark,
        f"{folder}/worklist",
        build_worklist_entries(admissions).schema,
        "pat_enc_csn_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        worklist.append_unseen(
            build_worklist_entries(batch_df), batch_id, ["pat_enc_csn_id"]
        )

    feed.run(admissions, process_batch, folder)
    return worklist.read()

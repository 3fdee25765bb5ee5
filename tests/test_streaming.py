"""Test that streaming jobs match their batch results despite restarts, replays and late data."""

import os
import time
from pathlib import Path

import pytest

from chartferry import jobs
from chartferry.sources.stored import BatchLog
from chartferry.streaming.feeds import FeedConfig
from tests.records import make_event
from tests.support import (
    add_parquet_file,
    count_scanned_rows,
    session_settings,
    write_tables,
)

# Maps each job to its streaming source tables and the table written last in each micro-batch.
STREAMS = {
    "stream_event_ingest": (["clinical_event"], "events"),
    "stream_conversion": (["clinical_event"], "converted"),
    "stream_current_role": (["personnel_role"], "current_role"),
    "stream_account_last_seen": (["connect_session"], "last_seen"),
    "stream_hourly_sessions": (["connect_session"], "hourly"),
    "stream_sessions_on_assignment": (
        ["connect_session", "personnel_assignment"],
        "answers",
    ),
    "stream_preadmit_worklist": (["pat_enc_hsp"], "worklist"),
}


def test_restored_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", {"personnel_role": [{"personnel_id": "early"}]}
    )
    jobs.stream_current_role(spark, source, out_dir=tmp_path / "out")
    add_parquet_file(source, "personnel_role", [{"personnel_id": "restored"}])
    last_year = time.time() - 365 * 24 * 3600
    os.utime(f"{source}/personnel_role.parquet/part-1.parquet", (last_year, last_year))
    assert (
        jobs.stream_current_role(spark, source, out_dir=tmp_path / "out").count() == 2
    )


def test_micro_batches_clean_up_scratch_data(spark, awkward_dir, tmp_path):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(scratch_dir.glob("chartferry/*"))
    jobs.stream_current_role(
        spark, awkward_dir, feed=FeedConfig(files_per_batch=1), out_dir=tmp_path
    )
    assert set(scratch_dir.glob("chartferry/*")) == initial_paths


def test_history_scan_per_micro_batch_stays_bounded(spark, tmp_path, monkeypatch):
    num_batches = 18
    batch_size = 100
    original_near = BatchLog.near
    for batch_id in range(num_batches):
        # Each file also redelivers the stream's first event and the previous file's last event.
        ids = {
            0,
            *range(max(batch_id * batch_size - 1, 0), (batch_id + 1) * batch_size),
        }
        add_parquet_file(
            tmp_path / "in",
            "clinical_event",
            [make_event(event_id) for event_id in ids],
        )
        mtime = time.time() - 60 * (num_batches - batch_id)
        os.utime(
            tmp_path / f"in/clinical_event.parquet/part-{batch_id}.parquet",
            (mtime, mtime),
        )
    history_dfs = []

    def spy_near(log, rows, before):
        history_dfs.append(original_near(log, rows, before))
        return history_dfs[-1]

    monkeypatch.setattr(BatchLog, "near", spy_near)
    # Disable partition coalescing so a compacted folder has several files, as at production scale.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ingested_df = jobs.stream_event_ingest(
            spark,
            tmp_path / "in",
            feed=FeedConfig(files_per_batch=1),
            out_dir=tmp_path / "out",
        )
    assert ingested_df.count() == num_batches * batch_size
    assert len(history_dfs) == num_batches
    for history_df in history_dfs[1:]:
        assert len({Path(file).parent for file in history_df.inputFiles()}) <= 9
        assert count_scanned_rows(spark, history_df) <= 2.5 * batch_size

"""Run the nightly conversions and reports as a resumable batch with a shared as-of timestamp."""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from functools import cache
from threading import Lock
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chartferry.invocation import call_job
from chartferry.plans.admissions import ADMISSION_COLUMNS, preadmit_worklist
from chartferry.plans.beds import LEVELS, bed_attributes
from chartferry.plans.catalog import form_catalog
from chartferry.plans.conversion.convert import (
    Conversion,
    convert_exam,
    convert_forms_year,
    convert_optical_rx,
)
from chartferry.plans.conversion.wide import convert_exam_prepivot
from chartferry.plans.staff.directory import staff_by_extension
from chartferry.plans.staff.usage import staff_never_connected
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import (
    Folder,
    CommitLog,
    materialize,
    output_folder,
    write_table,
)
from chartferry.sources.tables import Source, check_table

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "job_name string, as_of timestamp_ntz, row_count bigint"

# The longest lookback window among the nightly conversions.
_SHARED_DAYS = 365


class NightlyJob(NamedTuple):
    """A job function and its required columns, as a space-separated string per input table."""

    run: Callable[..., DataFrame]
    needs: Mapping[str, str]


_CONVERSION_INPUTS = {
    "clinical_event": """event_id parent_event_id person_id encntr_id event_cd event_title_text
        result_val result_status_cd event_end_dt_tm verified_dt_tm valid_until_dt_tm""",
    "person": "person_id name_last_key aliases",
    "encntr_alias": "encntr_id alias encntr_alias_type_cd end_effective_dt_tm",
    "concept_map_line": "file_name line_no line_text",
}
_STAFF_INPUTS = {
    "prsnl": "person_id name_full_formatted username active_ind active_status_dt_tm",
    "personnel": "personnel_id delete_ind aliases accounts",
    "personnel_role": """personnel_id role_id role_name rpt_ssid rpt_extract_dttm
        rpt_last_processed_dttm rpt_version""",
}
_BED_INPUTS = {
    "care_location": f"""{" ".join(LEVELS.values())} location_type active_ind delete_ind
        attribute_links""",
    "site_reference": "source_table code display",
}
_ADMISSION_INPUTS = {
    "pat_enc_hsp": f"{' '.join(ADMISSION_COLUMNS)} coverages",
    "person": "pat_id pat_mrn_id",
}
_CATALOG_INPUTS = {
    "site_reference": """source_table dcp_form_instance_id dcp_section_ref_id
        dcp_section_instance_id dcp_input_ref_id description definition active_ind
        beg_effective_dt_tm end_effective_dt_tm input_type parent_entity_id parent_entity_name
        merge_name merge_id task_assay_cd event_cd mnemonic code display"""
}

NIGHTLY_JOBS = {
    "convert_forms_year": NightlyJob(convert_forms_year, _CONVERSION_INPUTS),
    "convert_exam": NightlyJob(convert_exam, _CONVERSION_INPUTS),
    "convert_exam_prepivot": NightlyJob(convert_exam_prepivot, _CONVERSION_INPUTS),
    "convert_optical_rx": NightlyJob(convert_optical_rx, _CONVERSION_INPUTS),
    "staff_by_extension": NightlyJob(staff_by_extension, _STAFF_INPUTS),
    "staff_never_connected": NightlyJob(
        staff_never_connected,
        {**_STAFF_INPUTS, "connect_session": "session_id user_id"},
    ),
    "bed_attributes": NightlyJob(bed_attributes, _BED_INPUTS),
    "preadmit_worklist": NightlyJob(preadmit_worklist, _ADMISSION_INPUTS),
    "form_catalog": NightlyJob(form_catalog, _CATALOG_INPUTS),
}


def nightly_run(
    spark: SparkSession,
    source: Source,
    *,
    jobs: Sequence[str] = tuple(NIGHTLY_JOBS),
    concurrency: int = 4,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Run the nightly jobs with a shared as-of timestamp and return a manifest of row counts.

    Each job writes to ``out_dir/<as_of>/<job>/rows`` and is then recorded in
    ``out_dir/<as_of>/manifest``. A rerun with the same folder and timestamp skips completed jobs
    and overwrites any partial output of the others. If the settings or input folder differ from
    the last run's, it starts a new manifest and reruns every job. The conversions share one scan
    of the events. A failed job does not block the others; its error is raised once they have
    finished.

    Args:
        concurrency: Maximum number of jobs to run on the cluster at once.

    Raises:
        SchemaError: Before any job starts, if a table lacks a column that a pending job needs.
    """
    jobs = list(dict.fromkeys(jobs))
    if not jobs or set(jobs) - set(NIGHTLY_JOBS):
        raise ValueError(
            f"cannot run {jobs}; choose one or more of {list(NIGHTLY_JOBS)}"
        )
    as_of = settings.as_of.isoformat()
    folder = f"{output_folder(spark, out_dir, 'nightly')}/{as_of.replace(':', '')}"
    config_log = CommitLog(spark, f"{folder}/setups")
    config = _describe_run_config(source, settings)
    prior_attempts = config_log.names()
    can_resume = (
        bool(prior_attempts) and config_log.content(prior_attempts[-1]) == config
    )
    attempt = prior_attempts[-1] if can_resume else f"{len(prior_attempts) + 1:04d}"
    manifest = CommitLog(spark, f"{folder}/manifest/{attempt}")
    completed = manifest.names()
    pending = [name for name in jobs if f"{name}.json" not in completed]
    _check_inputs(spark, source, [NIGHTLY_JOBS[name] for name in pending])
    if not can_resume:
        config_log.record(attempt, config)

    conversions = [
        name for name in pending if NIGHTLY_JOBS[name].needs is _CONVERSION_INPUTS
    ]
    results_lock = Lock()

    @cache
    def get_shared_results() -> DataFrame:
        shared_conversion = Conversion.open(spark, source, None, _SHARED_DAYS, settings)
        return materialize(shared_conversion.results(), "nightly-results")

    def run_job(name: str) -> None:
        job_dir, options = f"{folder}/{name}", {}
        if name in conversions and len(conversions) > 1:
            with results_lock:
                options["results"] = get_shared_results()
        df = call_job(
            NIGHTLY_JOBS[name].run, spark, source, settings, job_dir, **options
        )
        row_count = write_table(df, f"{job_dir}/rows").count()
        entry = {"job_name": name, "as_of": as_of, "row_count": row_count}
        manifest.record(f"{name}.json", json.dumps(entry))
        log.info("%s wrote %d rows to %s/rows", name, row_count, job_dir)

    with ThreadPoolExecutor(concurrency) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in pending
        ]
    for future in futures:
        future.result()
    return spark.read.json(
        [f"{manifest.path}/{name}.json" for name in jobs], MANIFEST_SCHEMA
    )


def _describe_run_config(source: Source, settings: Settings) -> str:
    """Serialize the source paths and settings, which along with the data determine job output."""
    if isinstance(source, Mapping):
        source = {
            name: table for name, table in source.items() if isinstance(table, str)
        }
    else:
        source = os.fspath(source).rstrip("/")
    return json.dumps(
        {"source": source, **asdict(settings)}, default=str, sort_keys=True
    )


def _check_inputs(
    spark: SparkSession, source: Source, jobs: Sequence[NightlyJob]
) -> None:
    required_columns: dict[str, set[str]] = {}
    for job in jobs:
        for table, columns in job.needs.items():
            required_columns.setdefault(table, set()).update(columns.split())
    for table, columns in required_columns.items():
        check_table(spark, source, table, sorted(columns))

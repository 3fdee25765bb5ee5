"""Load jobs for converted values: the backfill, the weekly incremental merge, the go-live seed."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.ordering import sort_key
from chartferry.functions.times import timestamp_literal, month_start
from chartferry.operators.joins import (
    DELETED,
    UNCHANGED,
    compare_tables,
    join_null_safe,
)
from chartferry.plans.conversion.concept_map import CONCEPT, GENERAL_MAP
from chartferry.plans.conversion.convert import (
    VALUE,
    VALUE_KEY,
    Conversion,
    merge_values,
)
from chartferry.plans.conversion.footprints import InputFingerprint
from chartferry.plans.conversion.rule_sets import PRESCRIPTION_RULES
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import (
    Folder,
    CommitLog,
    list_names,
    materialize,
    output_folder,
    write_table,
)
from chartferry.sources.stored import KeyedTable
from chartferry.sources.tables import Source, create_literal_table

_VISIT_KEY = ["mrn", "csn"]


class Backfill:
    """A resumable backfill of converted values into a table partitioned by ``form_month``.

    A month is committed once its partition is complete. Each run first invalidates the months whose
    input has changed since the previous run, due to late-arriving rows, a different as-of time or
    a different map. It then skips the committed months and overwrites the remaining partitions.
    """

    def __init__(self, conversion: Conversion, path: str) -> None:
        self.conversion = conversion
        self.path = path
        self._spark = conversion.events.sparkSession
        self._sittings = CommitLog(self._spark, f"{path}/_sittings")
        self._ledger = CommitLog(self._spark, f"{path}/_finished")
        tree = conversion.tree()
        self._tree = tree.with_forms(_with_month(tree.forms))

    def finished_months(self) -> list[date]:
        """Return the months whose partitions are complete and not invalidated by a later run."""
        last_invalidation = {
            month: run_id
            for run_id in self._sittings.names()
            for month in self._sittings.content(run_id).split()
        }
        commits = (name.rpartition("_")[::2] for name in self._ledger.names())
        valid_months = {
            month
            for run_id, month in commits
            if run_id >= last_invalidation.get(month, "0")
        }
        return sorted(map(date.fromisoformat, valid_months))

    def pending_months(self) -> list[date]:
        """Return the unfinished months that have forms or an existing partition, oldest first."""
        partition_specs = (
            name.partition("=") for name in list_names(self._spark, self.path)
        )
        written_months = {
            date.fromisoformat(month)
            for key, _, month in partition_specs
            if key == "form_month"
        }
        return sorted(
            (_collect_months(self._tree.forms) | written_months)
            - set(self.finished_months())
        )

    def run(self, months_per_step: int = 12, stop_after: int | None = None) -> None:
        """Convert the pending months, or only the first ``stop_after`` of them.

        Larger batches are cheaper overall; smaller ones lose less work if the run is interrupted.
        """
        run_id = self._open_sitting()
        pending = self.pending_months()[:stop_after]
        for offset in range(0, len(pending), months_per_step):
            months = pending[offset : offset + months_per_step]
            self._write(months)
            for month in months:
                self._ledger.record(f"{run_id}_{month}")

    def read(self) -> DataFrame:
        """Read the rows of all finished months."""
        empty_df = self._no_rows()
        if not (finished := self.finished_months()):
            return empty_df
        stored = self._spark.read.schema(empty_df.schema).parquet(self.path)
        return stored.where(F.col("form_month").isin(finished)).select(
            *empty_df.columns
        )

    def _open_sitting(self) -> str:
        previous_runs = self._sittings.names()
        run_id = f"{len(previous_runs) + 1:06d}"
        invalidated_months = set()
        fingerprint = InputFingerprint.take(
            self.conversion, f"{self.path}/_footprints/{run_id}"
        )
        if previous_runs:
            previous_path = f"{self.path}/_footprints/{previous_runs[-1]}"
            changed_forms = fingerprint.forms_changed_since(
                previous_path, self._tree.sections
            )
            invalidated_months = _collect_months(_with_month(changed_forms))
        self._sittings.record(run_id, " ".join(map(str, sorted(invalidated_months))))
        return run_id

    def _write(self, months: list[date]) -> None:
        tree = self._tree.since(datetime.combine(months[0], time()))
        tree = tree.with_forms(tree.forms.where(F.col("form_month").isin(months)))
        partition_dirs = [f"{self.path}/form_month={month}" for month in months]
        files_before = {
            folder: list_names(self._spark, folder) for folder in partition_dirs
        }
        values = self._values(tree.flatten_few(self.conversion.identify))
        writer = values.write.partitionBy("form_month").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        # Dynamic partition overwrite skips months that no longer have rows, so clear them here.
        for folder, files in files_before.items():
            if files and files == list_names(self._spark, folder):
                write_table(self._no_rows().drop("form_month"), folder)

    def _no_rows(self) -> DataFrame:
        results = self._tree.with_forms(
            self.conversion.identify(self._tree.forms)
        ).flatten()
        return create_literal_table(self._spark, [], self._values(results).schema)

    def _values(self, results: DataFrame) -> DataFrame:
        return self.conversion.merge(
            self.conversion.translate(results), within=["form_month"]
        )


def conversion_backfill_restart(
    spark: SparkSession,
    source: Source,
    *,
    pause_after: int = 6,
    months_per_step: int = 24,
    map_file: str = GENERAL_MAP,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Backfill the full history, by month, into ``out_dir/converted`` and return that table.

    The work is split into two runs. The first stops after ``pause_after`` months, to surface a bad
    map or a full disk early. The second resumes from the persisted state alone, like any restart.
    """
    conversion = Conversion.open(
        spark, source, map_file, None, settings, PRESCRIPTION_RULES
    )
    backfill = Backfill(
        conversion, f"{output_folder(spark, out_dir, 'backfill')}/converted"
    )
    backfill.run(months_per_step, stop_after=pause_after)
    backfill.run(months_per_step)
    return backfill.read()


def conversion_incremental_merge(
    spark: SparkSession,
    source: Source,
    *,
    days_since_last_run: int = 7,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Incrementally update the table at ``out_dir/converted`` and report the changes.

    If the table does not exist yet, it is first initialized as of the last run. The ``days``
    lookback cutoff is computed on that first call and persisted, so values never age out. Only
    visits whose input has changed are reconverted. Inserts, updates and deletes are written to
    ``out_dir/delta/version=N`` for the target system before the upsert, so a failure between the
    two steps loses no data.

    Returns:
        Every value of the old or the new table, with ``previous_val`` and ``change_type``.

    Raises:
        ValueError: Before any write, if the map is unknown, or is empty while the table is not.
    """
    folder = output_folder(spark, out_dir, "incremental")
    conversion = Conversion.open(
        spark, source, map_file, days, settings, PRESCRIPTION_RULES
    )
    schema = replace(conversion, since=None).values().schema
    table = KeyedTable(spark, f"{folder}/converted", schema, VALUE_KEY)
    if conversion.concept_map.entries.isEmpty() and not table.read().isEmpty():
        raise ValueError(
            f"{map_file} has no usable line; merging it would withdraw every value"
        )
    conversion = replace(
        conversion, since=_get_or_create_cutoff(spark, folder, conversion.since)
    )

    fingerprint_log = CommitLog(spark, f"{folder}/footprints/_finished")
    if not table.version():
        last_run = settings.days_from_today(-days_since_last_run)
        initial_events = conversion.events.where(
            F.col("ods_update_dt_tm") < timestamp_literal(last_run)
        )
        baseline = replace(
            conversion,
            events=initial_events,
            settings=replace(settings, as_of=last_run),
        )
        InputFingerprint.take(baseline, f"{folder}/footprints/1")
        table.upsert(baseline.values())
        fingerprint_log.record("1")

    stored, version = table.read(), table.version()
    fingerprint = InputFingerprint.take(
        conversion, f"{folder}/footprints/{version + 1}"
    )
    if str(version) in fingerprint_log.names():
        old, new = _get_changed_visit_values(
            conversion, stored, fingerprint, f"{folder}/footprints/{version}"
        )
    else:
        old, new = stored, conversion.values()
    changes = (
        compare_tables(old, new, VALUE_KEY)
        .where(F.col("change_type") != UNCHANGED)
        .selectExpr(
            *VALUE_KEY, f"new.{VALUE}", f"old.{VALUE} AS previous_val", "change_type"
        )
    )
    delta = write_table(changes, f"{folder}/delta/version={version + 1}")
    table.upsert(delta, delete_where=F.col("change_type") == DELETED)
    fingerprint_log.record(str(version + 1))

    unchanged = join_null_safe(stored, delta, VALUE_KEY, "left_anti").withColumns(
        {"previous_val": F.col(VALUE), "change_type": F.lit(UNCHANGED)}
    )
    return delta.unionByName(unchanged)


def latest_converted_values(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the latest converted value per patient and concept, to seed the new chart at go-live.

    Null timestamps rank as oldest, and ties are broken by the lowest CSN.
    """
    values = Conversion.open(
        spark, source, map_file, days, settings, PRESCRIPTION_RULES
    ).values()
    latest_value = F.min_by(
        F.struct("csn", "result_datetime", VALUE), sort_key("age", "csn")
    )
    return (
        values.dropna(subset="mrn")
        .withColumn("age", timestamp_literal(settings.as_of) - F.col("result_datetime"))
        .groupBy("mrn", *CONCEPT)
        .agg(latest_value.alias("newest"), F.count("*").alias("value_count"))
        .select("mrn", *CONCEPT, "newest.*", "value_count")
    )


def _with_month(forms: DataFrame) -> DataFrame:
    dated_forms = forms.dropna(subset="form_datetime")
    return dated_forms.withColumn("form_month", month_start("form_datetime"))


def _collect_months(forms: DataFrame) -> set[date]:
    return {row.form_month for row in forms.select("form_month").distinct().collect()}


def _get_or_create_cutoff(
    spark: SparkSession, folder: str, default: datetime
) -> datetime:
    """Return the table's lookback cutoff, persisting ``default`` if none is stored yet."""
    scope_log = CommitLog(spark, f"{folder}/scope")
    if "since" not in scope_log.names():
        scope_log.record("since", default.isoformat())
    return datetime.fromisoformat(scope_log.content("since"))


def _get_changed_visit_values(
    conversion: Conversion,
    stored: DataFrame,
    fingerprint: InputFingerprint,
    previous_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the stored and the recomputed values for visits that have a changed form."""
    tree = conversion.tree()
    changed_forms = fingerprint.forms_changed_since(previous_path, tree.sections)
    changed_visits = materialize(
        changed_forms.select(*_VISIT_KEY).distinct(), "changed-visits"
    )
    forms = join_null_safe(fingerprint.forms, changed_visits, _VISIT_KEY, "left_semi")
    results = tree.with_forms(forms).flatten_few(lambda df: df.drop("recipe"))
    recomputed = merge_values(conversion.translate(results))
    return join_null_safe(stored, changed_visits, _VISIT_KEY, "left_semi"), recomputed

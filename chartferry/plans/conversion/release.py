"""Releasing converted values visit by visit, with control totals for the receiving system."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartferry.operators.grouping import repartition_by_keys
from chartferry.operators.joins import (
    UNCHANGED,
    compare_tables,
    join_null_safe,
    join_aggregated,
)
from chartferry.operators.running import HotKeys
from chartferry.operators.semi_joins import KeySet
from chartferry.plans.conversion.concept_map import (
    CONCEPT,
    GENERAL_MAP,
    REVISED_MAP,
    ConceptMap,
)
from chartferry.plans.conversion.convert import (
    VALUE,
    VALUE_KEY,
    Conversion,
    merge_values,
)
from chartferry.plans.conversion.losses import identifier_audit
from chartferry.plans.conversion.rule_sets import PRESCRIPTION_RULES
from chartferry.plans.events.trees import event_tree_audit
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import Folder, materialize, output_folder
from chartferry.sources.publications import Draft, Publication
from chartferry.sources.tables import Source

RELEASED = "released"

_VISIT_KEY = ["mrn", "csn"]
_VISIT_HASH = "_visit_hash"
_OUTCOME_COLUMNS = ["outcome", "value_count"]
_WRITERS = {"parquet": Draft.write_table, "csv": Draft.write_csv}


def conversion_release(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    delivery_format: str = "parquet",
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Publish the converted values of valid visits, and quarantine all values of invalid visits.

    A visit is quarantined with the first reason that applies: ``no_number``, ``ambiguous_identity``
    (a patient or visit with multiple or shared identifiers), ``misfiled`` (a result under another
    patient's or visit's section) and ``conflict`` (different values for one field).

    The outputs ``delivery``, ``quarantine`` and ``control_totals`` are written, read back and
    reconciled, then committed atomically as the next edition of the ``Publication`` in
    ``out_dir``. A failed run leaves the previous release in place.

    Args:
        delivery_format: ``parquet`` or ``csv``.

    Returns:
        Per ``mrn`` and ``csn``: ``outcome``, ``value_count`` and ``delivered_count``.

    Raises:
        RuntimeError: If the written row counts do not match the control totals.
    """
    if delivery_format not in _WRITERS:
        raise ValueError(f"delivery_format must be one of {list(_WRITERS)}")
    publication = Publication(spark, output_folder(spark, out_dir, "release"))
    chart = _AuditedChart(spark, source, [map_file], days, settings)
    with publication.draft() as draft:
        visits = _write_release(draft, chart, map_file, delivery_format)
    delivered = (
        draft.read("delivery")
        .groupBy(*_VISIT_KEY)
        .agg(F.count("*").alias("delivered_count"))
    )
    return join_null_safe(visits, delivered, _VISIT_KEY, "left").fillna(
        0, "delivered_count"
    )


def release_control_totals(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Publish a release with a CSV delivery, and return its published control totals.

    Returns:
        Per ``outcome``: ``visit_count``, ``value_count`` and ``written_count``.
    """
    folder = output_folder(spark, out_dir, "release")
    options = {"map_file": map_file, "days": days, "settings": settings}
    conversion_release(spark, source, delivery_format="csv", out_dir=folder, **options)
    return Publication(spark, folder).edition().read("control_totals")


def release_corrections(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = REVISED_MAP,
    first_map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Publish a new release along with a change set against the previous delivery.

    The output ``corrections`` is published in the same commit as the new release, and the note
    ``corrects`` identifies the edition it applies to. If a visit is now quarantined or outside the
    lookback window, all its values are deleted; if it is no longer quarantined, all are inserted.

    Args:
        first_map_file: The map used to publish an initial release if ``out_dir`` has none yet.

    Returns:
        Per changed value: its key, ``change_type`` (inserted, updated or deleted),
        ``delivered_val`` (null if inserted) and ``target_data_val`` (null if deleted).

    Raises:
        ValueError: If the previous delivery is CSV, which cannot distinguish null and empty keys.
    """
    publication = Publication(spark, output_folder(spark, out_dir, "release"))
    is_first_release = not publication.edition_count()
    map_files = [first_map_file, map_file] if is_first_release else [map_file]
    chart = _AuditedChart(spark, source, map_files, days, settings)
    if is_first_release:
        with publication.draft() as initial_draft:
            _write_release(initial_draft, chart, first_map_file, "parquet")
    with publication.draft() as draft:
        previous = publication.edition(draft.number - 1)
        if previous.outputs["delivery"].format != "parquet":
            raise ValueError(
                f"edition {previous.number} has no Parquet delivery to correct"
            )
        _write_release(draft, chart, map_file, "parquet")
        diff = compare_tables(
            previous.read("delivery"), draft.read("delivery"), VALUE_KEY
        )
        corrections = diff.where(F.col("change_type") != UNCHANGED).selectExpr(
            *VALUE_KEY, "change_type", f"old.{VALUE} AS delivered_val", f"new.{VALUE}"
        )
        draft.notes["corrects"] = previous.number
        return draft.write_table("corrections", corrections)


class _AuditedChart:
    """Results for a set of concept maps, flattened and audited once and reused across releases."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        map_files: Sequence[str],
        days: int,
        settings: Settings,
    ) -> None:
        self.spark = spark
        self.source = source
        self.map_files = map_files
        self.days = days
        self.settings = settings

    def judged_values(self, map_file: str) -> DataFrame:
        """Return one map's converted values with their visit's ``outcome`` and ``value_count``."""
        conversion = self._conversion(map_file)
        results, hot_keys, row_count = self._results
        non_skewed = results.where(~hot_keys.test()).withColumn(
            _VISIT_HASH, F.xxhash64(*_VISIT_KEY)
        )
        values = _validate_colocated_visits(
            conversion.translate(
                repartition_by_keys(non_skewed, [_VISIT_HASH], row_count)
            )
        )
        if not hot_keys.hashes:
            return values
        skewed = materialize(
            conversion.translate(results.where(hot_keys.test())), "hot-visits"
        )
        return values.unionByName(_validate_skewed_visits(skewed))

    def _conversion(self, *map_files: str) -> Conversion:
        if map_files == (self.map_files[0],):
            return self._first_conversion
        concept_map = ConceptMap.load(
            self.spark, self.source, *map_files, settings=self.settings
        )
        return replace(self._first_conversion, concept_map=concept_map)

    @cached_property
    def _first_conversion(self) -> Conversion:
        return Conversion.open(
            self.spark,
            self.source,
            self.map_files[0],
            self.days,
            self.settings,
            PRESCRIPTION_RULES,
        )

    @cached_property
    def _results(self) -> tuple[DataFrame, HotKeys, int]:
        """The results with ``ambiguous`` and ``misfiled`` flags, hot visit keys, and row count."""
        conversion = self._conversion(*self.map_files)
        tree = conversion.tree()
        results = conversion.results(tree.with_forms(self._with_ambiguity(tree.forms)))
        results = materialize(
            results.drop("person_id", "encntr_id", "form_event_id"), "results"
        )
        tree_audit = event_tree_audit(self.spark, self.source, settings=self.settings)
        misfiled = tree_audit.where(
            "issue IN ('other_person', 'other_encounter')"
        ).select("event_id")
        misfiled = KeySet(materialize(misfiled, "misfiled-events"))
        flagged = misfiled.matching(results).withColumn("misfiled", F.lit(True))
        flagged = flagged.union(
            misfiled.others(results).withColumn("misfiled", F.lit(False))
        )
        return flagged, HotKeys.of(results.select(*_VISIT_KEY)), results.count()

    def _with_ambiguity(self, forms: DataFrame) -> DataFrame:
        id_audit = identifier_audit(self.spark, self.source, settings=self.settings)
        ambiguous = id_audit.where("is_shared OR distinct_numbers > 1")
        ambiguous = materialize(ambiguous, "doubtful-numbers")
        flagged = forms
        for id_kind, key in {"mrn": "person_id", "csn": "encntr_id"}.items():
            ids = ambiguous.where(F.col("id_kind") == id_kind).select(
                F.col("entity_id").alias(key)
            )
            flagged = join_aggregated(
                flagged, ids.withColumn(f"doubtful_{id_kind}", F.lit(True)), key
            )
        return flagged.selectExpr(
            *forms.columns, "doubtful_mrn OR doubtful_csn AS ambiguous"
        )


def _write_release(
    draft: Draft, chart: _AuditedChart, map_file: str, delivery_format: str
) -> DataFrame:
    """Write and reconcile the three outputs of a release, and return the outcome of each visit."""
    validated = materialize(chart.judged_values(map_file), "judged-values")
    visits = materialize(
        validated.select(*_VISIT_KEY, *_OUTCOME_COLUMNS).distinct(), "visits"
    )
    values = validated.select(*VALUE_KEY, VALUE, "outcome")
    is_released = F.col("outcome") == RELEASED
    released = values.where(is_released).drop("outcome")
    delivery = _WRITERS[delivery_format](draft, "delivery", released)
    quarantine = draft.write_table("quarantine", values.where(~is_released))
    totals = draft.write_table(
        "control_totals", _compute_control_totals(visits, delivery, quarantine)
    )
    if mismatches := totals.where(
        "value_count IS DISTINCT FROM written_count"
    ).collect():
        raise RuntimeError(
            f"the written rows do not match the control totals: {mismatches}"
        )
    draft.notes.update(as_of=chart.settings.as_of, map_file=map_file, days=chart.days)
    return visits


def _validate_colocated_visits(extract: DataFrame) -> DataFrame:
    """Validate and merge rows already partitioned by visit, without another shuffle.

    All windows share one sort. Values are counted before they are merged, so that the control
    totals also verify the merge.
    """
    visit_keys = [_VISIT_HASH, *_VISIT_KEY]
    value_keys = ["result_datetime", *CONCEPT]
    visit_window = Window.partitionBy(*visit_keys)
    field_window = Window.partitionBy(*visit_keys, *value_keys, "event_cd").orderBy(
        "result_val"
    )
    flagged = extract.sortWithinPartitions(
        *visit_keys, *value_keys, "event_cd", "result_val"
    ).withColumns(
        {
            "conflict": F.col("result_val") != F.lag("result_val").over(field_window),
            "value_no": F.dense_rank()
            .over(visit_window.orderBy(*value_keys))
            .cast("long"),
        }
    )
    issues = (
        F.bool_or(name).over(visit_window)
        for name in ("ambiguous", "misfiled", "conflict")
    )
    validated = flagged.withColumns(
        {
            "outcome": _classify_visit(*issues),
            "value_count": F.max("value_no").over(visit_window),
        }
    )
    values = merge_values(
        validated,
        [_VISIT_HASH, *_OUTCOME_COLUMNS],
        hot=HotKeys(_VISIT_KEY, []),
        gathered=True,
    )
    return values.drop(_VISIT_HASH)


def _validate_skewed_visits(extract: DataFrame) -> DataFrame:
    """Validate and merge the few visits too large for a single task (at most one per partition)."""
    field_issues = extract.groupBy(*VALUE_KEY, "event_cd").agg(
        F.bool_or("ambiguous").alias("ambiguous"),
        F.bool_or("misfiled").alias("misfiled"),
        (F.min("result_val") != F.max("result_val")).alias("conflict"),
    )
    visits = field_issues.groupBy(*_VISIT_KEY).agg(
        _classify_visit(*map(F.bool_or, ("ambiguous", "misfiled", "conflict"))).alias(
            "outcome"
        ),
        F.count_distinct(F.struct(*VALUE_KEY)).alias("value_count"),
    )
    return join_null_safe(merge_values(extract), F.broadcast(visits), _VISIT_KEY)


def _classify_visit(
    is_ambiguous: Column, is_misfiled: Column, has_conflict: Column
) -> Column:
    return (
        F.when(F.expr("coalesce(mrn, '') = '' OR coalesce(csn, '') = ''"), "no_number")
        .when(is_ambiguous, "ambiguous_identity")
        .when(is_misfiled, "misfiled")
        .when(has_conflict, "conflict")
        .otherwise(RELEASED)
    )


def _compute_control_totals(
    visits: DataFrame, delivery: DataFrame, quarantine: DataFrame
) -> DataFrame:
    expected_counts = visits.groupBy("outcome").agg(
        F.count("*").alias("visit_count"), F.sum("value_count").alias("value_count")
    )
    outcomes = quarantine.select("outcome").union(delivery.select(F.lit(RELEASED)))
    written_counts = outcomes.groupBy("outcome").agg(
        F.count("*").alias("written_count")
    )
    return expected_counts.join(written_counts, "outcome", "full")

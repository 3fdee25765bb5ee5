"""The form, section and result tree, flattened to one row per charted result."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.times import timestamp_literal
from chartferry.operators.ranking import first_per_key
from chartferry.operators.semi_joins import ParentIndex, children_of
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import materialize
from chartferry.sources.tables import Source, read_table

# The result statuses that count as charted: signed, and two kinds of amended.
ACCEPTED_STATUSES = (25, 34, 35)

RESULT_COLUMNS = (
    "event_id",
    "result_datetime",
    "result_text",
    "event_cd",
    "result_val",
)


class FormTree(NamedTuple):
    """Events projected as forms, sections and results. Any event may appear at every level.

    Filter or enrich a level before flattening, so a form row is joined once, not once per result.
    """

    forms: DataFrame
    sections: DataFrame
    results: DataFrame

    @classmethod
    def of(cls, events: DataFrame) -> FormTree:
        """Build the three levels from the given events."""
        forms = events.selectExpr(
            "event_id AS form_event_id",
            "person_id",
            "encntr_id",
            "event_title_text AS form_name",
            "event_end_dt_tm AS form_datetime",
        )
        # A form may be its own parent; exclude self-references so it is not also its own section.
        sections = events.where("event_id != parent_event_id").selectExpr(
            "parent_event_id AS form_event_id",
            "event_id AS section_event_id",
            "event_title_text AS section_name",
        )
        results = events.selectExpr(
            "parent_event_id AS section_event_id",
            "event_id",
            "verified_dt_tm AS result_datetime",
            "event_title_text AS result_text",
            "event_cd",
            "result_val",
        )
        return cls(forms, sections, results)

    def with_forms(self, forms: DataFrame) -> FormTree:
        """Return a copy with the given forms and the same sections and results."""
        return self._replace(forms=forms)

    def since(self, start: datetime) -> FormTree:
        """Keep forms dated at or after ``start``. Sections and results are not filtered by date."""
        return self.with_forms(
            self.forms.where(F.col("form_datetime") >= timestamp_literal(start))
        )

    def flatten(self) -> DataFrame:
        """Join the levels into one row per form, section and result. Duplicate rows fan out."""
        return self._with_results(
            self.forms.join(self.sections, "form_event_id"), self.results
        )

    def flatten_few(
        self,
        enrich: Callable[[DataFrame], DataFrame],
        max_broadcast_ids: int | None = None,
    ) -> DataFrame:
        """Flatten ``enrich(forms)`` when the forms are a small subset of the history.

        The forms and their sections are materialized eagerly. Each level is filtered by its parent
        ids, regardless of its own dates, so the rest of the history is never shuffled.

        Args:
            max_broadcast_ids: The most parent ids to broadcast; above this, a Bloom filter is used.
        """
        form_index = ParentIndex.store(
            enrich(self.forms), "form_event_id", max_broadcast_ids
        )
        form_sections = form_index.rows.join(
            children_of(self.sections, form_index), "form_event_id"
        )
        section_index = ParentIndex.store(
            form_sections, "section_event_id", max_broadcast_ids
        )
        results = children_of(self.results, section_index)
        return self.with_forms(form_index.rows)._with_results(
            section_index.rows, results
        )

    def _with_results(self, form_sections: DataFrame, results: DataFrame) -> DataFrame:
        joined = form_sections.join(results, "section_event_id")
        return joined.select(*self.forms.columns, "section_name", *RESULT_COLUMNS)


def is_accepted() -> Column:
    """Whether an event row is signed or amended, as opposed to in error or unfinished."""
    return F.col("result_status_cd").isin(*ACCEPTED_STATUSES)


def is_current(settings: Settings) -> Column:
    """Whether an event row is accepted and had not expired by the start of today."""
    return is_accepted() & (
        F.col("valid_until_dt_tm") > timestamp_literal(settings.today)
    )


def read_current_forms(
    spark: SparkSession, source: Source, settings: Settings
) -> FormTree:
    """Read all current events as a form tree."""
    return FormTree.of(
        read_table(spark, source, "clinical_event").where(is_current(settings))
    )


def form_results_flatten(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each current result with its section and form; the first stage of every conversion.

    The patient, visit and time of care come from the form; the signing time comes from the result.
    """
    return read_current_forms(spark, source, settings).flatten()


def late_form_results(
    spark: SparkSession,
    source: Source,
    *,
    delay_days: int = 2,
    max_broadcast_ids: int = 0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the results of late-arriving forms, which a conversion may have missed.

    Late forms are spread across the whole history, so an id range cannot select their sections and
    results. A Bloom filter on their ids drops unrelated rows before the shuffle.

    Args:
        delay_days: A form is late if it arrived more than this many days after the time of care.
    """
    events = read_table(spark, source, "clinical_event").where(is_current(settings))
    late_events = events.where(
        f"ods_update_dt_tm - event_end_dt_tm > INTERVAL {delay_days:d} DAYS"
    )
    tree = FormTree.of(events).with_forms(FormTree.of(late_events).forms)
    return tree.flatten_few(lambda forms: forms, max_broadcast_ids)


def chart_as_of(
    spark: SparkSession, source: Source, *, at: datetime = datetime(2025, 6, 15)
) -> DataFrame:
    """Return a point-in-time snapshot of the charted results, to explain an earlier conversion.

    Events are deduplicated to the last-written version that was valid at that time.
    """
    valid_versions = read_table(spark, source, "clinical_event").where(
        (F.col("valid_from_dt_tm") <= timestamp_literal(at))
        & (F.col("valid_until_dt_tm") > timestamp_literal(at))
    )
    snapshot = (
        first_per_key(valid_versions, ["event_id"], [F.desc("clinical_event_id")])
        .where(is_accepted())
        .drop(
            "clinical_event_id",
            "valid_from_dt_tm",
            "valid_until_dt_tm",
            "ods_update_dt_tm",
        )
    )
    return FormTree.of(materialize(snapshot, "chart")).flatten()

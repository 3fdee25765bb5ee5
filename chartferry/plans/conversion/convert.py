"""The conversion: map results to concepts, identify the patient, rewrite and merge values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.times import timestamp_literal
from chartferry.operators.grouping import repartition_by_keys
from chartferry.operators.lists import concat_group_values
from chartferry.operators.rules import Rule, first_match
from chartferry.operators.running import HotKeys
from chartferry.plans.conversion.concept_map import (
    CONCEPT,
    FIELD,
    GENERAL_MAP,
    ConceptMap,
)
from chartferry.plans.conversion.forms import RESULT_COLUMNS, FormTree, is_current
from chartferry.plans.conversion.identifiers import (
    is_real_patient,
    get_live_csns,
    get_live_mrns,
)
from chartferry.plans.conversion.rule_sets import EXAM_RULES, PRESCRIPTION_RULES
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import Folder, output_folder
from chartferry.sources.layout import (
    DAY_COLUMNS,
    PreparedWarehouse,
    filter_events_since,
    prepare_warehouse,
)
from chartferry.sources.tables import Source, read_table

OPTICAL_RX_MAP = "optical_rx.csv"

# The target system stores one value per record and concept.
RECORD = ["mrn", "csn", "result_datetime"]
VALUE_KEY = [*RECORD, *CONCEPT]
VALUE = "target_data_val"
VALUE_SEPARATOR = "; "
RECORD_HASH = "_record_hash"

# For lookback windows up to this size, materializing the forms' sections first is worth the cost.
SHORT_LOOK_BACK = timedelta(days=180)

_RULE_TRACE_COLUMNS = [
    "event_id",
    "form_name",
    "result_text",
    "target_data_element",
    "result_val",
    VALUE,
]


@dataclass(frozen=True)
class Conversion:
    """The inputs of one conversion. Each method returns a pipeline stage as a DataFrame.

    Use ``dataclasses.replace`` to derive variants, such as another map or an earlier as-of time.

    Attributes:
        rules: Value rewrite rules; a value that matches no rule passes through unchanged.
        since: The earliest time of care of the forms to convert; ``None`` converts all forms.
    """

    events: DataFrame
    people: DataFrame
    visit_aliases: DataFrame
    concept_map: ConceptMap
    rules: Sequence[Rule] = ()
    since: datetime | None = None
    settings: Settings = DEFAULTS

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        map_file: str | None,
        days: int | None,
        settings: Settings,
        rules: Sequence[Rule] = (),
    ) -> Conversion:
        """Create a conversion for the forms of the last ``days`` days, or all forms if ``None``."""
        return cls(
            events=read_table(
                spark, source, "clinical_event", also=DAY_COLUMNS.values()
            ),
            people=read_table(spark, source, "person"),
            visit_aliases=read_table(spark, source, "encntr_alias"),
            concept_map=ConceptMap.load(spark, source, map_file, settings=settings),
            rules=rules,
            since=None if days is None else settings.days_from_today(-days),
            settings=settings,
        )

    def tree(self) -> FormTree:
        """Return the current events the map can use. All filters are applied in the table scans."""
        tree = FormTree.of(self._current_events)
        return self.concept_map.narrow(
            tree.with_forms(FormTree.of(self._recent_events).forms)
        )

    def identify(self, forms: DataFrame) -> DataFrame:
        """Join forms to each live ``mrn`` and live ``csn``, excluding test patients."""
        mrns = get_live_mrns(self.people.where(is_real_patient()), self.settings)
        csns = get_live_csns(self.visit_aliases, self.settings)
        return forms.join(mrns, "person_id").join(csns, "encntr_id")

    def translate(self, results: DataFrame) -> DataFrame:
        """Join flattened results to their map lines, adding the concept and the rewritten value."""
        mapped = results.join(self.concept_map.targets(), FIELD)
        return mapped.withColumn(VALUE, first_match(self.rules, otherwise="result_val"))

    def results(self, tree: FormTree | None = None) -> DataFrame:
        """Return flattened results with their MRN and CSN, for ``tree`` or else the full tree."""
        tree = self.tree() if tree is None else tree
        if (
            self.since is not None
            and self.settings.today - self.since <= SHORT_LOOK_BACK
        ):
            return tree.flatten_few(self.identify)
        return tree.with_forms(self.identify(tree.forms)).flatten()

    def extract(self, tree: FormTree | None = None) -> DataFrame:
        """Return one row per result, map line, live MRN and live CSN.

        Uses the full tree by default. Drops results of test patients and results with no map line,
        MRN or CSN.
        """
        return self.translate(self.results(tree))

    def merge(
        self, extract: DataFrame, within: Sequence[str] = (), flags: Sequence[str] = ()
    ) -> DataFrame:
        """Run :func:`merge_values` without computing the extract twice to detect hot keys."""
        return merge_values(extract, within, flags, self._hot_records)

    def per_record(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to :meth:`results`. It must not combine rows of different records.

        Results are repartitioned by record before the map join adds columns and rows, so a
        transform whose grouping keys include :data:`RECORD_HASH` needs no further shuffle. Hot keys
        are transformed separately, without repartitioning, so that partial aggregation reduces
        them before the shuffle.
        """
        results = self.results().withColumn(RECORD_HASH, F.xxhash64(*RECORD))
        hot_keys = self._hot_records
        unskewed = transform(
            repartition_by_keys(
                results.where(~hot_keys.test()), [RECORD_HASH], self.events.count()
            )
        )
        return (
            unskewed.unionByName(transform(results.where(hot_keys.test())))
            if hot_keys.hashes
            else unskewed
        )

    def values(self) -> DataFrame:
        """Return the converted table, with one merged value per record and concept."""
        with_session = inheritable_thread_target(self.events.sparkSession)
        with ThreadPoolExecutor(1) as pool:
            hot_keys_future = pool.submit(with_session(lambda: self._hot_records))
            return merge_values(self.extract(), hot=hot_keys_future.result())

    @cached_property
    def _hot_records(self) -> HotKeys:
        """Hot keys, detected by frequent signing times since a form is signed with its results."""
        return HotKeys.of(
            self._recent_events.selectExpr("verified_dt_tm AS result_datetime")
        )

    @cached_property
    def _current_events(self) -> DataFrame:
        unexpired = filter_events_since(
            self.events, "valid_until_dt_tm", self.settings.today
        )
        return unexpired.where(is_current(self.settings))

    @cached_property
    def _recent_events(self) -> DataFrame:
        events = self._current_events
        return (
            events
            if self.since is None
            else filter_events_since(events, "event_end_dt_tm", self.since)
        )


def merge_values(
    extract: DataFrame,
    within: Sequence[str] = (),
    flags: Sequence[str] = (),
    hot: HotKeys | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Concatenate the values for each record and concept, ordered by result title.

    Args:
        within: Additional grouping columns.
        flags: Boolean columns to keep, each true if it is true for any merged value.
        hot: Hot keys (records with very many values), if known; see ``concat_group_values``.
        gathered: Whether the rows without a hot key are already partitioned by record.
    """
    keys = [*within, *VALUE_KEY]
    order_by = ["result_text"]
    options = {"order_by": order_by, "flags": flags, "hot": hot, "gathered": gathered}
    return concat_group_values(extract, keys, VALUE, VALUE_SEPARATOR, **options)


def run_conversion(
    conversion: Conversion, out_dir: Folder | None, results: DataFrame | None = None
) -> DataFrame:
    """Write invalid map lines to ``out_dir/map_problems`` and return the converted table.

    Args:
        results: The :meth:`Conversion.results` of a conversion with the same settings, whose map
            and lookback window cover this one's. Lets conversions share one scan of the events.
    """
    folder = output_folder(conversion.events.sparkSession, out_dir, "conversion")
    conversion.concept_map.report_problems(f"{folder}/map_problems")
    if results is None:
        return conversion.values()
    recent_results = results.where(
        F.col("form_datetime") >= timestamp_literal(conversion.since)
    )
    return merge_values(conversion.translate(recent_results))


def convert_exam(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 30,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
    results: DataFrame | None = None,
) -> DataFrame:
    """Convert recent eye exams, turning normal findings into flags and merging repeated results."""
    conversion = Conversion.open(spark, source, map_file, days, settings, EXAM_RULES)
    return run_conversion(conversion, out_dir, results)


def convert_optical_rx(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = OPTICAL_RX_MAP,
    days: int = 30,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
    results: DataFrame | None = None,
) -> DataFrame:
    """Convert recent prescriptions, decoding dates and merging labelled details into comments."""
    conversion = Conversion.open(
        spark, source, map_file, days, settings, PRESCRIPTION_RULES
    )
    return run_conversion(conversion, out_dir, results)


def convert_forms_year(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
    results: DataFrame | None = None,
) -> DataFrame:
    """Run the main migration: convert a year of all mapped forms with the prescription rules."""
    conversion = Conversion.open(
        spark, source, map_file, days, settings, PRESCRIPTION_RULES
    )
    return run_conversion(conversion, out_dir, results)


def prepared_conversions(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Prepare the warehouse once in ``out_dir/prepared`` and run three conversions on that copy.

    Returns:
        The converted values, with the job name in the ``conversion`` column.
    """
    folder = output_folder(spark, out_dir, "conversions")
    prepare_warehouse(spark, source, settings=settings, out_dir=f"{folder}/prepared")
    prepared = PreparedWarehouse(spark, f"{folder}/prepared", rest=source)
    converted_dfs = []
    for job in (convert_exam, convert_optical_rx, convert_forms_year):
        values = job(
            spark, prepared, settings=settings, out_dir=f"{folder}/{job.__name__}"
        )
        converted_dfs.append(
            values.select(F.lit(job.__name__).alias("conversion"), "*")
        )
    return reduce(DataFrame.union, converted_dfs)


def conversion_extract(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a conversion's lineage: each charted result with its target record and concept."""
    extract = Conversion.open(spark, source, map_file, days, settings).extract()
    source_columns = [
        "person_id",
        "encntr_id",
        "form_name",
        "section_name",
        *RESULT_COLUMNS,
    ]
    return extract.select("mrn", "csn", *CONCEPT, "target_format", *source_columns)


def exam_value_rules(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each mapped result before and after the exam rules, to validate them on real data."""
    conversion = Conversion.open(spark, source, map_file, days, settings, EXAM_RULES)
    return conversion.extract().select(*_RULE_TRACE_COLUMNS)


def prescription_value_rules(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each mapped result before and after the prescription rules."""
    conversion = Conversion.open(
        spark, source, map_file, days, settings, PRESCRIPTION_RULES
    )
    return conversion.extract().select(*_RULE_TRACE_COLUMNS)

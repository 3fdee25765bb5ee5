"""Reports on upcoming admissions for pre-admission insurance verification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.times import is_not_expired, timestamp_literal
from chartferry.operators.joins import join_aggregated
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.tables import Source, read_table

# The status of a confirmed admission, the patient classes that need pre-admission work, and the
# coverage lines of the primary and secondary payer.
CONFIRMED = 1
PATIENT_CLASSES = ("2", "4", "11")
PAYER_LINES = (1, 2)
DAYS_AHEAD = 14

ADMISSION_COLUMNS = (
    "pat_enc_csn_id",
    "pat_id",
    "hsp_account_id",
    "adt_pat_class_c",
    "admit_conf_stat_c",
    "exp_admission_time",
    "contact_date",
    "department_name",
    "hosp_admsn_time",
)


def valid_coverages() -> Column:
    """Return the primary and secondary coverages not expired at the expected admission time."""
    return F.filter(
        "coverages",
        lambda coverage: coverage["line"].isin(*PAYER_LINES)
        & is_not_expired(coverage["term_date"], F.col("exp_admission_time")),
    )


def coverage_state() -> Column:
    """Classify as ``covered`` (any valid), ``lapsed`` (none valid) or ``uninsured`` (none)."""
    return (
        F.when(F.size(valid_coverages()) > 0, "covered")
        .when(F.size("coverages") > 0, "lapsed")
        .otherwise("uninsured")
    )


def filter_due_admissions(
    admissions: DataFrame,
    settings: Settings,
    days: int = DAYS_AHEAD,
    classes: Sequence[str] = PATIENT_CLASSES,
) -> DataFrame:
    """Keep confirmed admissions from the start of today to midnight ``days`` later, inclusive."""
    return admissions.where(_is_due(settings, days, classes))


def filter_covered_admissions(
    admissions: DataFrame,
    settings: Settings,
    days: int = DAYS_AHEAD,
    classes: Sequence[str] = PATIENT_CLASSES,
) -> DataFrame:
    """Keep due admissions with valid coverages, and count those in ``coverage_count``."""
    due = filter_due_admissions(admissions, settings, days, classes)
    return due.withColumn("coverage_count", F.size(valid_coverages())).where(
        "coverage_count > 0"
    )


def assemble_coverage(
    admissions: DataFrame,
    lines: DataFrame,
    plans: DataFrame,
    patients: DataFrame,
    *,
    days: int = DAYS_AHEAD,
    classes: Sequence[str] = PATIENT_CLASSES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join admissions to coverage stored in flat tables keyed by billing account.

    Admissions on the same account share its coverage lines. Duplicate input rows have no effect.

    Args:
        lines: Coverage lines with ``hsp_account_id``, ``line`` and ``coverage_id``.
        plans: Coverage plans with ``coverage_id`` and ``term_date``.
        patients: Known patients with ``pat_id``.

    Returns:
        One row per admission, line and plan. ``link_state`` is ``linked``, or ``no_line`` or
        ``no_plan`` if the corresponding join finds no match; ``on_worklist`` flags the rows that
        appear on the pre-admission worklist.
    """
    known_patients = (
        patients.select("pat_id").distinct().withColumn("is_known", F.lit(True))
    )
    lines = lines.select(
        "hsp_account_id", "line", "coverage_id", F.lit(True).alias("has_line")
    )
    plans = plans.select("coverage_id", "term_date", F.lit(True).alias("has_plan"))
    flagged_admissions = admissions.select(
        "pat_enc_csn_id",
        "pat_id",
        "hsp_account_id",
        "exp_admission_time",
        _is_due(settings, days, classes).alias("is_due"),
    )
    coverage = lines.distinct().join(plans.distinct(), "coverage_id", "left")
    patient_admissions = join_aggregated(
        flagged_admissions.distinct(), known_patients, "pat_id"
    )
    link_state = F.when(F.col("has_plan"), "linked").when(F.col("has_line"), "no_plan")
    not_expired = is_not_expired(F.col("term_date"), F.col("exp_admission_time"))
    on_worklist = (
        F.expr("is_due AND is_known AND has_plan")
        & F.col("line").isin(*PAYER_LINES)
        & not_expired
    )
    return patient_admissions.join(coverage, "hsp_account_id", "left").select(
        "pat_enc_csn_id",
        "hsp_account_id",
        "exp_admission_time",
        F.col("line").alias("coverage_line"),
        "coverage_id",
        "term_date",
        link_state.otherwise("no_line").alias("link_state"),
        on_worklist.eqNullSafe(True).alias("on_worklist"),
    )


def preadmit_worklist(
    spark: SparkSession,
    source: Source,
    *,
    days: int = DAYS_AHEAD,
    classes: Sequence[str] = PATIENT_CLASSES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return due admissions of known patients, with one row per coverage to verify."""
    due = filter_due_admissions(
        read_table(spark, source, "pat_enc_hsp"), settings, days, classes
    )
    return (
        due.withColumn("coverage", F.explode(valid_coverages()))
        .join(read_table(spark, source, "person"), "pat_id")
        .select("pat_mrn_id", *ADMISSION_COLUMNS)
    )


def preadmit_with_uninsured(
    spark: SparkSession,
    source: Source,
    *,
    days: int = DAYS_AHEAD,
    classes: Sequence[str] = PATIENT_CLASSES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the worklist with coverage line and ID, plus admissions with no coverage on file."""
    due = filter_due_admissions(
        read_table(spark, source, "pat_enc_hsp"), settings, days, classes
    )
    return (
        due.where(coverage_state() != "lapsed")
        .withColumn("coverage", F.explode_outer(valid_coverages()))
        .join(read_table(spark, source, "person"), "pat_id")
        .selectExpr(
            "pat_mrn_id",
            *ADMISSION_COLUMNS,
            "coverage.line AS coverage_line",
            "coverage.coverage_id",
        )
    )


def preadmit_daily_load(
    spark: SparkSession,
    source: Source,
    *,
    days: int = DAYS_AHEAD,
    classes: Sequence[str] = PATIENT_CLASSES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count due admissions per day, department and patient class, split by coverage state."""
    due = filter_due_admissions(
        read_table(spark, source, "pat_enc_hsp"), settings, days, classes
    )
    group_cols = ["admission_date", "department_name", "adt_pat_class_c"]
    states = ("covered", "lapsed", "uninsured")
    return (
        due.withColumn("admission_date", F.to_date("exp_admission_time"))
        .select("pat_enc_csn_id", *group_cols, coverage_state().alias("state"))
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("admissions"),
            *(F.count_if(F.col("state") == state).alias(state) for state in states),
        )
    )


def preadmit_exclusions(
    spark: SparkSession,
    source: Source,
    *,
    days: int = DAYS_AHEAD,
    classes: Sequence[str] = PATIENT_CLASSES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the due admissions excluded from the worklist, for manual follow-up.

    ``reason`` is ``unknown_patient`` where that applies, otherwise ``uninsured`` or ``lapsed``.
    """
    due = filter_due_admissions(
        read_table(spark, source, "pat_enc_hsp"), settings, days, classes
    )
    columns = ["pat_enc_csn_id", "pat_id", "exp_admission_time", "department_name"]
    admissions = due.select(*columns, coverage_state().alias("state")).distinct()
    patients = (
        read_table(spark, source, "person")
        .selectExpr("pat_id", "true AS known")
        .distinct()
    )
    return (
        join_aggregated(admissions, patients, "pat_id")
        .selectExpr(*columns, "IF(known, state, 'unknown_patient') AS reason")
        .where("reason != 'covered'")
    )


def _is_due(settings: Settings, days: int, classes: Sequence[str]) -> Column:
    time_range = timestamp_literal(settings.today), timestamp_literal(
        settings.days_from_today(days)
    )
    return (
        F.col("adt_pat_class_c").isin(*classes)
        & (F.col("admit_conf_stat_c") == CONFIRMED)
        & F.col("exp_admission_time").between(*time_range)
    )

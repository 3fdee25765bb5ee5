"""Parse charted prescription text into validated numeric measures per eye."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.packed import PACKED_PREFIX, parse_packed_timestamp
from chartferry.operators.joins import join_aggregated
from chartferry.plans.conversion.forms import read_current_forms
from chartferry.plans.conversion.rule_sets import EYES
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import materialize
from chartferry.sources.tables import Source

# Lens types (glasses, soft and gas-permeable contacts), and each measure's label in result titles.
LENS_TYPES = ("GL", "SCL", "GP")
MEASURES = {
    "sphere": "Sphere",
    "cylinder": "Cylinder",
    "axis": "Axis",
    "base_curve": "Base Curve",
}

_TITLE_PATTERN = r"\AVision Correction (?:(OD|OS) )?(.+) (\w+)\z"
_NUMBER_PATTERN = r"\A[-+]?[0-9]{1,3}(?:\.[0-9]{1,2})?\z"


def prescription_register(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per prescription form, lens type and eye, flagging each patient's latest.

    Each measure and ``expires_on`` is null unless it has exactly one distinct parsed value. The
    ``quality`` is ``conflict`` if any has several, ``unreadable`` if a number or date fails to
    parse, and otherwise ``ok``. ``is_latest`` orders by ``form_datetime``, then ``form_event_id``.
    """
    labels = [
        "Expiration Date",
        *(f"{eye} {label}" for eye in EYES for label in MEASURES.values()),
    ]
    titles = [
        f"Vision Correction {label} {lens}" for label in labels for lens in LENS_TYPES
    ]
    tree = read_current_forms(spark, source, settings)
    results = tree._replace(
        results=tree.results.where(F.col("result_text").isin(titles))
    ).flatten()
    text = F.col("result_val")
    form_cols = ["form_event_id", "person_id", "form_datetime"]
    regex_groups = enumerate(["eye", "measure", "lens_type"], 1)
    parsed_date = F.to_date(parse_packed_timestamp("result_val"))
    readings = results.select(
        *form_cols,
        *(
            F.regexp_extract("result_text", _TITLE_PATTERN, i).alias(name)
            for i, name in regex_groups
        ),
        text.isNotNull().alias("charted"),
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(5,2)"))
        .cast("double")
        .alias("number"),
        F.when(text.startswith(PACKED_PREFIX), parsed_date).alias("day"),
    )
    readings = materialize(readings, "prescription-readings")

    per_eye = readings.where("eye != ''").groupBy(*form_cols, "lens_type", "eye")
    records = per_eye.agg(
        *(
            _aggregate_readings("number", label).alias(name)
            for name, label in MEASURES.items()
        )
    )
    per_lens = readings.where("eye = ''").groupBy("form_event_id", "lens_type")
    expiry_dates = per_lens.agg(
        _aggregate_readings("day", "Expiration Date").alias("expires_on")
    )
    recency = F.struct("form_datetime", "form_event_id")
    group_keys = ["person_id", "lens_type", "eye"]
    latest_forms = readings.groupBy(*group_keys).agg(F.max(recency).alias("newest"))

    fields = [*MEASURES, "expires_on"]
    quality_issues = (
        F.when(F.greatest(*(f"{name}.{issue}" for name in fields)), issue)
        for issue in ("conflict", "unreadable")
    )
    with_expiry = join_aggregated(records, expiry_dates, ["form_event_id", "lens_type"])
    return join_aggregated(with_expiry, latest_forms, group_keys).select(
        *form_cols,
        "lens_type",
        "eye",
        *(F.col(f"{name}.value").alias(name) for name in fields),
        F.coalesce(*quality_issues, F.lit("ok")).alias("quality"),
        recency.eqNullSafe(F.col("newest")).alias("is_latest"),
    )


def _aggregate_readings(value_col: str, measure: str) -> Column:
    """Aggregate a measure's readings to a struct of ``value``, ``conflict`` and ``unreadable``."""
    is_measure = F.col("measure") == measure
    min_value, max_value = (
        agg(F.when(is_measure, F.col(value_col))) for agg in (F.min, F.max)
    )
    return F.struct(
        F.when(min_value == max_value, min_value).alias("value"),
        (min_value != max_value).alias("conflict"),
        F.bool_or(is_measure & F.col("charted") & F.isnull(value_col)).alias(
            "unreadable"
        ),
    )

"""Data quality checks on converted values before they are sent to the target system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.ordering import sort_key
from chartferry.functions.text import normalize_text
from chartferry.functions.times import month_start
from chartferry.operators.joins import join_null_safe
from chartferry.operators.ranking import RANK, top_n_per_key
from chartferry.operators.rules import Rule, first_match
from chartferry.plans.conversion.concept_map import CONCEPT, GENERAL_MAP
from chartferry.plans.conversion.convert import (
    RECORD,
    RECORD_HASH,
    VALUE,
    VALUE_KEY,
    Conversion,
)
from chartferry.plans.conversion.rule_sets import (
    EXAM_RULES,
    PRESCRIPTION_RULES,
    converts_to_flag,
    normal_phrase,
)
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import Folder, materialize, output_folder, write_table
from chartferry.sources.tables import Source, create_literal_table

# The format for which the target system accepts only a single flag value.
FLAG_FORMAT = "0 or 1"


def target_format_validation(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 30,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Quarantine converted exam values that violate their target format, such as ``1; 0``.

    Valid values go to ``out_dir/import`` and invalid ones to ``out_dir/quarantine``. Returns the
    counts per concept, with one invalid value as an example.
    """
    folder = output_folder(spark, out_dir, "format-check")
    conversion = Conversion.open(spark, source, map_file, days, settings, EXAM_RULES)
    is_flag = F.col("target_format").eqNullSafe(FLAG_FORMAT)
    flagged = conversion.extract().withColumn("checked", is_flag)
    values = materialize(conversion.merge(flagged, flags=["checked"]), "format-check")
    is_invalid = F.col("checked") & ~F.col(VALUE).isin("0", "1")
    write_table(values.where(~is_invalid).drop("checked"), f"{folder}/import")
    write_table(values.where(is_invalid).drop("checked"), f"{folder}/quarantine")
    return values.groupBy(*CONCEPT).agg(
        F.count("*").alias("row_count"),
        F.count_if("checked").alias("checked_count"),
        F.count_if(is_invalid).alias("invalid_count"),
        F.min(F.when(is_invalid, F.col(VALUE))).alias("example_value"),
    )


def merge_conflicts(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find converted values that would merge conflicting or duplicated results for a field."""
    conversion = Conversion.open(spark, source, map_file, days, settings)
    return conversion.per_record(
        lambda results: _find_conflicts(conversion.translate(results))
    )


def normal_flag_near_misses(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count findings flagged abnormal only because of letter case or extra spaces or periods."""
    findings = _get_flagged_findings(
        Conversion.open(spark, source, map_file, days, settings)
    )
    return (
        findings.where("result_val != phrase")
        .where(normalize_text("result_val", strip=" .") == normalize_text("phrase"))
        .groupBy("result_text", "target_data_element", "result_val")
        .agg(F.count_distinct("event_id").alias("result_count"))
    )


def exam_flag_rates(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the monthly share of findings flagged normal; a sudden drop signals a stale rule."""
    findings = _get_flagged_findings(
        Conversion.open(spark, source, map_file, days, settings)
    )
    group_keys = ["target_data_element", "result_month"]
    return (
        findings.withColumn("result_month", month_start("result_datetime"))
        .groupBy(*group_keys, "event_id")
        .agg(F.expr("bool_or(result_val <=> phrase)").alias("normal"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("result_count"),
            F.count_if("normal").alias("normal_count"),
        )
        .withColumn("normal_share", F.expr("normal_count / result_count"))
    )


def value_rule_usage(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the extract rows each value rule rewrites; 0 suggests a misspelled title or element."""
    rule_sets = {"exam": EXAM_RULES, "prescription": PRESCRIPTION_RULES}
    rule_rows = [
        {"rule_set": name, "rule_no": rule_no, "condition": rule.condition}
        for name, rules in rule_sets.items()
        for rule_no, rule in enumerate(rules, 1)
    ]
    matched_rule_cols = (
        first_match(
            Rule(rule.condition, str(n)) for n, rule in enumerate(rules, 1)
        ).alias(name)
        for name, rules in rule_sets.items()
    )
    match_counts = (
        Conversion.open(spark, source, map_file, days, settings)
        .extract()
        .select(*matched_rule_cols)
        .unpivot([], list(rule_sets), "rule_set", "rule_no")
        .groupBy("rule_set", "rule_no")
        .agg(F.count("*").alias("row_count"))
    )
    all_rules = create_literal_table(
        spark, rule_rows, "rule_set string, rule_no int, condition string"
    )
    return all_rules.join(match_counts, ["rule_set", "rule_no"], "left").fillna(
        {"row_count": 0}
    )


def conversion_review_sample(
    spark: SparkSession,
    source: Source,
    *,
    per_concept: int = 20,
    seed: int = 0,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a reproducible sample of converted values, stratified by concept, for clinical review.

    Values are sampled by a seeded hash of their key, independent of input order and partitioning.
    """
    conversion = Conversion.open(
        spark, source, map_file, days, settings, PRESCRIPTION_RULES
    )
    values = materialize(conversion.values(), "sample-frame")
    sample_hash = F.xxhash64(F.lit(seed), sort_key(*VALUE_KEY))
    sample = top_n_per_key(values, CONCEPT, [sample_hash, *RECORD], per_concept).drop(
        RANK
    )
    stratum_sizes = values.groupBy(*CONCEPT).agg(F.count("*").alias("stratum_rows"))
    return join_null_safe(sample, stratum_sizes, CONCEPT)


def _find_conflicts(extract: DataFrame) -> DataFrame:
    keys = [RECORD_HASH, *VALUE_KEY]
    # Grouping sets could also count each row by event and by code, but always require a shuffle.
    stack_expr = "stack(2, event_id, NULL, NULL, event_cd) AS (event_id, event_cd)"
    group_stats = (
        extract.selectExpr(*keys, "result_val", stack_expr)
        .groupBy(*keys, "event_id", "event_cd")
        .agg(
            F.count("*").alias("rows"),
            F.expr("min(result_val) != max(result_val) AS differs"),
        )
    )
    # Every extract row has an event_id, so a null event_id identifies the rows grouped by code.
    return (
        group_stats.groupBy(*keys)
        .agg(
            F.expr("sum(rows) FILTER (WHERE event_id IS NOT NULL)").alias(
                "source_rows"
            ),
            F.count("event_id").alias("source_events"),
            F.expr("bool_or(event_id IS NULL AND differs IS TRUE)").alias(
                "has_conflict"
            ),
        )
        .where("has_conflict OR source_rows > source_events")
        .drop(RECORD_HASH)
    )


def _get_flagged_findings(conversion: Conversion) -> DataFrame:
    """Return the extract rows that match a flag rule, each with that rule's normal ``phrase``."""
    return (
        conversion.extract()
        .where(converts_to_flag())
        .withColumn("phrase", normal_phrase())
    )

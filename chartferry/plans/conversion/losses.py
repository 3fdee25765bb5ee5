"""Reconciliation and audit reports on charted results dropped or duplicated during conversion."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.operators.graphs import connected_components
from chartferry.operators.joins import join_aggregated
from chartferry.plans.admissions import filter_covered_admissions
from chartferry.plans.conversion.concept_map import FIELD, GENERAL_MAP
from chartferry.plans.conversion.convert import Conversion
from chartferry.plans.conversion.forms import read_current_forms
from chartferry.plans.conversion.identifiers import (
    is_real_patient,
    get_live_csns,
    live_mrn_list,
    get_live_mrns,
    mrn_entries,
)
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.tables import Source, read_table


def conversion_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count charted results by form and outcome: converted, or the stage that dropped them.

    ``extract_rows`` is the row count after fan-out from multiple map lines, MRNs and CSNs. It is
    computed as a product of counts, without materializing those rows.
    """
    conversion = Conversion.open(spark, source, map_file, days, settings)
    concept_map = conversion.concept_map
    map_line_counts = concept_map.entries.groupBy(*FIELD).agg(
        F.count("*").alias("map_lines")
    )
    patients = conversion.people.select(
        "person_id",
        F.coalesce(is_real_patient(), F.lit(False)).alias("is_real"),
        F.zeroifnull(F.array_size(live_mrn_list(settings))).alias("mrns"),
    )
    csns = get_live_csns(conversion.visit_aliases, settings)
    csn_counts = csns.groupBy("encntr_id").agg(F.count("*").alias("csns"))

    result_counts = (
        read_current_forms(spark, source, settings)
        .since(conversion.since)
        .flatten()
        .join(concept_map.lookup(map_line_counts), FIELD, "left")
        .groupBy("form_name", "person_id", "encntr_id", "map_lines")
        .agg(F.count("*").alias("results"))
    )
    outcome = (
        F.when(F.isnull("map_lines"), "unmapped")
        .when(F.isnull("is_real"), "no_person")
        .when(~F.col("is_real"), "test_patient")
        .when(F.col("mrns") == 0, "no_mrn")
        .when(F.isnull("csns"), "no_csn")
        .otherwise("converted")
    )
    extract_rows = F.expr(
        "IF(outcome = 'converted', results * map_lines * mrns * csns, 0)"
    )
    return (
        join_aggregated(
            result_counts.join(patients, "person_id", "left"), csn_counts, "encntr_id"
        )
        .withColumn("outcome", outcome)
        .groupBy("form_name", "outcome")
        .agg(
            F.sum("results").alias("result_count"),
            F.sum(extract_rows).alias("extract_rows"),
        )
    )


def preadmit_chart_readiness(
    spark: SparkSession,
    source: Source,
    *,
    map_file: str = GENERAL_MAP,
    days: int = 365,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count charted and converted results for each patient on the pre-admission worklist."""
    conversion = Conversion.open(spark, source, map_file, days, settings)
    admissions = filter_covered_admissions(
        read_table(spark, source, "pat_enc_hsp"), settings
    )
    patient_ids = admissions.select("pat_id").distinct()
    preadmit_patients = join_aggregated(
        conversion.people, patient_ids, "pat_id", "left_semi"
    )

    tree = read_current_forms(spark, source, settings).since(conversion.since)
    tree = tree.with_forms(tree.forms.join(preadmit_patients, "person_id", "left_semi"))
    results = tree.flatten().selectExpr("person_id", "event_id")
    extract = replace(conversion, people=preadmit_patients).extract()
    converted = extract.selectExpr(
        "person_id", "event_id", "result_datetime", "true AS converted"
    )
    patient_stats = (
        results.unionByName(converted, allowMissingColumns=True)
        .groupBy("person_id", "event_id")
        .agg(
            F.max("converted").alias("converted"),
            F.max("result_datetime").alias("signed"),
        )
        .groupBy("person_id")
        .agg(
            F.count("*").alias("charted_results"),
            F.count("converted").alias("converted_results"),
            F.max("signed").alias("last_converted"),
        )
    )
    worklist = (
        admissions.select("pat_enc_csn_id", "pat_id", "exp_admission_time")
        .distinct()
        .join(conversion.people, "pat_id")
    )
    count_columns = ["charted_results", "converted_results"]
    return (
        join_aggregated(worklist, patient_stats, "person_id")
        .select(
            "pat_enc_csn_id",
            "person_id",
            "exp_admission_time",
            *count_columns,
            "last_converted",
        )
        .fillna(0, subset=count_columns)
    )


def identifier_audit(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return charted patients and visits with missing, multiple or shared MRNs or CSNs."""
    events = read_table(spark, source, "clinical_event")
    mrns = get_live_mrns(read_table(spark, source, "person"), settings)
    csns = get_live_csns(read_table(spark, source, "encntr_alias"), settings)
    return _find_identifier_problems(
        "mrn", events.select("person_id"), mrns
    ).unionByName(_find_identifier_problems("csn", events.select("encntr_id"), csns))


def patient_identity_clusters(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster patient records that share an MRN, directly or transitively through earlier merges.

    Retired MRNs are included, since a merge leaves them on the surviving record.
    """
    people = read_table(spark, source, "person")
    person_mrns = people.select(
        "person_id", F.explode(mrn_entries(settings)["alias"]).alias("mrn")
    )
    person_mrns = person_mrns.where("mrn != ''")
    # An edge from each person to the MRN's lowest person_id connects them without pairwise edges.
    shared_mrns = (
        person_mrns.groupBy("mrn")
        .agg(F.min("person_id").alias("a"), F.max("person_id").alias("other"))
        .where("a != other")
    )
    edges = join_aggregated(person_mrns, shared_mrns, "mrn", "inner").selectExpr(
        "a", "person_id AS b"
    )
    members = connected_components(edges).toDF("person_id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    cluster_assignments = join_aggregated(
        members, cluster_sizes, "cluster_id"
    ).unionByName(cluster_sizes.withColumn("person_id", F.col("cluster_id")))
    return people.join(cluster_assignments, "person_id", "left").selectExpr(
        "person_id",
        "coalesce(cluster_id, person_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def _find_identifier_problems(
    id_kind: str, charted_ids: DataFrame, live_identifiers: DataFrame
) -> DataFrame:
    """Return the charted entities that do not have exactly one live identifier, or share it."""
    entries = live_identifiers.toDF("entity_id", "number")
    shared_identifiers = (
        entries.groupBy("number")
        .agg(F.expr("min(entity_id) != max(entity_id)").alias("shared"))
        .where("shared")
    )
    entry_counts = entries.groupBy("entity_id", "number").count()
    entity_stats = (
        join_aggregated(entry_counts, shared_identifiers, "number")
        .groupBy("entity_id")
        .agg(
            F.sum("count").alias("live_entries"),
            F.count("number").alias("distinct_numbers"),
            F.max("shared").alias("is_shared"),
        )
    )
    return (
        charted_ids.toDF("entity_id")
        .dropna()
        .distinct()
        .join(entity_stats, "entity_id", "left")
        .fillna({"live_entries": 0, "distinct_numbers": 0, "is_shared": False})
        .where("live_entries != 1 OR distinct_numbers != 1 OR is_shared")
        .select(F.lit(id_kind).alias("id_kind"), "*")
    )

"""A persisted lookup table that maps any staff identifier to the staff members who hold it."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.ordering import ascending, descending
from chartferry.operators.ranking import first_per_key
from chartferry.plans.staff.assignments import END, START
from chartferry.plans.staff.directory import staff_current_role
from chartferry.plans.staff.records import chart_usernames
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import Folder, output_folder, write_table
from chartferry.sources.tables import Source, read_table

_ACCOUNT_IDS = ("ccmp_id", "extension", "directory_entry_id")


def staff_lookup(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Build the table for :func:`look_up_staff`, overwrite ``out_dir/lookup`` and return it.

    The table has one row per identifier (personnel ID, username, account, extension or directory
    entry) and staff member who holds it, with that member's name, current role, claim count and
    latest claimed position. Rows are sorted by ``id_value`` so that lookups can skip most files.
    """
    id_arrays = {
        "personnel_id": F.array("personnel_id"),
        "username": chart_usernames(settings),
    }
    id_arrays |= {kind: F.col(f"accounts.{kind}") for kind in _ACCOUNT_IDS}
    id_map = F.create_map(
        *(col for kind, ids in id_arrays.items() for col in (F.lit(kind), ids))
    )
    identifiers = (
        read_table(spark, source, "personnel")
        .select("personnel_id", F.explode(id_map).alias("id_kind", "held"))
        .select(
            "personnel_id",
            "id_kind",
            F.explode(F.array_distinct("held")).alias("id_value"),
        )
        .where("id_value != ''")
    )
    claims = read_table(spark, source, "personnel_assignment").distinct()
    counts = claims.groupBy("personnel_id").agg(F.count("*").alias("claim_count"))
    recency_order = [*descending(START, END), *ascending("care_position_name")]
    latest = first_per_key(claims, ["personnel_id"], recency_order).join(
        counts, "personnel_id"
    )
    staff = staff_current_role(spark, source, settings=settings)
    holders = identifiers.join(staff, "personnel_id", "left").join(
        latest, "personnel_id", "left"
    )
    lookup = holders.select(
        "id_kind",
        "id_value",
        "personnel_id",
        "name_full_formatted",
        "role_name",
        F.zeroifnull("claim_count").alias("claim_count"),
        "care_position_name",
        START,
        END,
    )
    folder = output_folder(spark, out_dir, "staff-lookup")
    return write_table(lookup.orderBy("id_value"), f"{folder}/lookup")


def look_up_staff(
    spark: SparkSession, out_dir: Folder, identifiers: Sequence[str]
) -> DataFrame:
    """Look up staff by identifiers of any kind in the table written by :func:`staff_lookup`."""
    lookup = spark.read.parquet(f"{os.fspath(out_dir)}/lookup")
    return lookup.where(F.col("id_value").isin(list(identifiers)))

"""Role history, derived from the change log that the messaging system sends at every sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.ordering import ascending, descending
from chartferry.functions.times import month_start, seconds_between
from chartferry.operators.intervals import join_as_of
from chartferry.operators.ranking import first_per_key
from chartferry.operators.running import OrderedRows, running_last, running_sum
from chartferry.plans.staff.records import get_account_holders, deduplicate_sessions
from chartferry.sources.folders import Folder, output_folder, write_table
from chartferry.sources.tables import Source, read_table

SECONDS_PER_DAY = 24 * 60 * 60


def build_role_intervals(role_log: DataFrame) -> DataFrame:
    """Collapse each staff member's consecutive versions with the same role into one interval.

    Each interval includes ``next_role_name``. Rows with a null version or timestamp are ignored.
    """
    # A sentinel row after each member's last version emits their final interval, as a change would.
    valid_log = role_log.dropna(subset=["rpt_version", "rpt_extract_dttm"])
    rows = valid_log.withColumn("closing", F.lit(False)).unionByName(
        valid_log.selectExpr("personnel_id", "true AS closing"),
        allowMissingColumns=True,
    )
    versions = first_per_key(
        rows,
        ["personnel_id", "rpt_version"],
        ascending("role_id", "role_name", "rpt_extract_dttm"),
    )
    interval_start = F.struct(
        "role_id", "role_name", "rpt_version", "rpt_extract_dttm", "position"
    )
    return (
        OrderedRows.of(
            versions, ["personnel_id"], ["closing", "rpt_version"], like=valid_log
        )
        .with_preceding(
            previous=running_last(F.struct("role_id")), position=running_sum(F.lit(1))
        )
        .where("closing OR NOT (previous <=> struct(role_id))")
        .with_preceding(
            spell=running_last(interval_start), spell_no=running_sum(F.lit(1))
        )
        .rows()
        .where("spell_no > 0")
        .selectExpr(
            "personnel_id",
            "int(spell_no) AS spell_no",
            "spell.role_id",
            "spell.role_name",
            "spell.rpt_version AS first_version",
            "spell.rpt_extract_dttm AS valid_from",
            "rpt_extract_dttm AS valid_until",
            "position - spell.position AS version_count",
            "role_name AS next_role_name",
        )
    )


def role_history_intervals(
    spark: SparkSession, source: Source, *, out_dir: Folder | None = None
) -> DataFrame:
    """Rebuild ``out_dir/role_history`` as SCD Type 2 intervals; the current role is open-ended."""
    intervals = build_role_intervals(read_table(spark, source, "personnel_role")).drop(
        "next_role_name"
    )
    return write_table(
        intervals, f"{output_folder(spark, out_dir, 'roles')}/role_history"
    )


def role_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between roles and compute the mean days spent in the previous role."""
    transitions = build_role_intervals(
        read_table(spark, source, "personnel_role")
    ).dropna(subset="valid_until")
    seconds_held = F.sum(seconds_between("valid_from", "valid_until")).cast("double")
    return (
        transitions.withColumnsRenamed(
            {"role_name": "from_role", "next_role_name": "to_role"}
        )
        .groupBy("from_role", "to_role")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("personnel_id").alias("staff_count"),
            (seconds_held / F.count("*") / SECONDS_PER_DAY).alias("mean_days_held"),
        )
    )


def sessions_by_role_held(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions and accounts by month and by the account owner's role at sign-in time.

    A shared account is attributed to the holder with the lowest ``personnel_id``.
    """
    owners = (
        get_account_holders(read_table(spark, source, "personnel"))
        .groupBy("user_id")
        .agg(F.min("personnel_id").alias("personnel_id"))
    )
    role_changes = first_per_key(
        read_table(spark, source, "personnel_role"),
        ["personnel_id", "rpt_extract_dttm"],
        [*descending("rpt_version"), *ascending("role_name")],
    )
    history = role_changes.join(owners, "personnel_id")
    history = history.select("user_id", "rpt_extract_dttm", "role_name")
    sessions = deduplicate_sessions(read_table(spark, source, "connect_session")).drop(
        "session_id"
    )
    return (
        join_as_of(
            sessions, history, "user_id", at="create_dttm", since="rpt_extract_dttm"
        )
        .groupBy(month_start("create_dttm").alias("session_month"), "role_name")
        .agg(
            F.count("*").alias("session_count"),
            F.count_distinct("user_id").alias("account_count"),
        )
    )

"""Reconcile the accounts in use against the accounts listed in the staff reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.operators.joins import join_aggregated
from chartferry.plans.staff.directory import staff_directory
from chartferry.plans.staff.records import get_account_holders
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import materialize
from chartferry.sources.tables import Source, read_table


def account_reconciliation(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify every assigned or used account, to avoid reclaiming a licence that is in use.

    The staff reports list one account per staff member. An account's ``outcome`` is ``unsynced``
    if it has no holder, ``reported`` if the reports list it, ``other_account`` if they list one of
    its holders with a different account, and ``holder_unlisted`` otherwise. ``hides_use`` flags a
    used account whose holder appears in the reports with no sign-ins.
    """
    usage = (
        read_table(spark, source, "connect_session")
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.count("session_id").alias("session_count"),
            F.expr("max(create_dttm) FILTER (WHERE session_id IS NOT NULL)").alias(
                "last_seen"
            ),
        )
    )
    usage = materialize(usage, "account-usage")
    session_counts = usage.selectExpr("user_id AS ccmp_id", "session_count")
    directory = staff_directory(spark, source, settings=settings)
    reported_staff = directory.join(session_counts, "ccmp_id", "left").selectExpr(
        "personnel_id", "ccmp_id", "coalesce(session_count, 0) = 0 AS seems_unused"
    )
    holders = get_account_holders(read_table(spark, source, "personnel"))
    assigned_accounts = (
        join_aggregated(holders, reported_staff, "personnel_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("holder_count"),
            F.bool_or(F.col("ccmp_id") == F.col("user_id")).alias("reported"),
            F.bool_or("seems_unused").alias("holder_seems_unused"),
        )
    )
    outcome = (
        F.when(F.isnull("holder_count"), "unsynced")
        .when(F.col("reported"), "reported")
        .when(F.isnotnull("holder_seems_unused"), "other_account")
        .otherwise("holder_unlisted")
    )
    return assigned_accounts.join(usage, "user_id", "full").select(
        F.col("user_id").alias("account_id"),
        outcome.alias("outcome"),
        F.zeroifnull("holder_count").alias("holder_count"),
        F.zeroifnull("session_count").alias("session_count"),
        "last_seen",
        F.expr("(session_count > 0 AND holder_seems_unused) IS TRUE").alias(
            "hides_use"
        ),
    )

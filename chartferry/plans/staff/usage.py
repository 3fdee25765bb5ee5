"""Voice account usage reports for identifying unused licences to reclaim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.ordering import ascending
from chartferry.functions.sketches import distinct_sketch
from chartferry.functions.times import timestamp_literal
from chartferry.operators.joins import join_aggregated
from chartferry.plans.staff.directory import CONTACT, CONTACT_ORDER, staff_directory
from chartferry.plans.staff.records import IDLE_MONTHS, SESSION_KEY, VOICE_ROLE_PREFIX
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import materialize
from chartferry.sources.tables import Source, read_table

_HAS_PHONE = "active_ind = 1 AND ccmp_id IS NOT NULL AND extension IS NOT NULL"


def staff_never_connected(
    spark: SparkSession,
    source: Source,
    *,
    months: int = IDLE_MONTHS,
    role_prefix: str = VOICE_ROLE_PREFIX,
    limit: int | None = 2000,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return staff who have been active for ``months`` and have a phone, but never signed in.

    The report is sorted by role and capped at ``limit`` rows. Pass ``None`` to return all rows.
    """
    staff = (
        staff_directory(spark, source, settings=settings)
        .where(_HAS_PHONE)
        .where(
            F.col("active_status_dt_tm")
            < timestamp_literal(settings.months_ago(months))
        )
        .where(F.col("role_name").startswith(role_prefix))
    )
    usage = _count_sign_ins(read_table(spark, source, "connect_session"))
    never_connected = _with_zero_sessions(
        join_aggregated(staff, usage, "ccmp_id", "left_anti"), CONTACT
    )
    report = never_connected.orderBy(*ascending(*CONTACT_ORDER))
    return report if limit is None else report.limit(limit)


def staff_idle(
    spark: SparkSession,
    source: Source,
    *,
    months: int = IDLE_MONTHS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the names of staff, active or not, with no sign-in in the last ``months``."""
    staff = staff_directory(spark, source, settings=settings)
    usage = _count_sign_ins(_read_recent_sessions(spark, source, months, settings))
    idle = join_aggregated(staff, usage, "ccmp_id", "left_anti")
    return _with_zero_sessions(idle, ["name_full_formatted"])


def staff_idle_as_written(
    spark: SparkSession,
    source: Source,
    *,
    months: int = IDLE_MONTHS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the legacy idle report: names of staff with a recent session row whose ID is null.

    This misses staff who have no session rows at all, so prefer :func:`staff_idle` unless the
    figures must match earlier reports.
    """
    staff = staff_directory(spark, source, settings=settings)
    null_id_sessions = _read_recent_sessions(spark, source, months, settings).where(
        "session_id IS NULL"
    )
    accounts = null_id_sessions.selectExpr("user_id AS ccmp_id").distinct()
    affected = join_aggregated(staff, accounts, "ccmp_id", "left_semi")
    return _with_zero_sessions(affected, ["name_full_formatted"])


def staff_session_counts(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the session rows of each active staff member whose phone has been used."""
    staff = staff_directory(spark, source, settings=settings).where(_HAS_PHONE)
    return _count_sessions_by_group(
        staff, CONTACT, read_table(spark, source, "connect_session")
    )


def staff_single_session(
    spark: SparkSession,
    source: Source,
    *,
    months: int = IDLE_MONTHS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the names with exactly one sign-in in the last ``months``.

    Sign-ins are summed across staff who share a name.
    """
    staff = staff_directory(spark, source, settings=settings)
    sessions = _read_recent_sessions(spark, source, months, settings)
    return _count_sessions_by_group(staff, ["name_full_formatted"], sessions).where(
        "session_number = 1"
    )


def role_adoption(
    spark: SparkSession,
    source: Source,
    *,
    months: int = IDLE_MONTHS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count active staff by current role who have an account, ever used it, and still use it."""
    staff = staff_directory(spark, source, settings=settings).where("active_ind = 1")
    usage = (
        read_table(spark, source, "connect_session")
        .where("session_id IS NOT NULL")
        .groupBy(F.col("user_id").alias("ccmp_id"))
        .agg(F.count_if(_is_recent(months, settings)).alias("recent_rows"))
    )
    return (
        join_aggregated(staff, usage, "ccmp_id")
        .groupBy("role_name")
        .agg(
            F.count("*").alias("staff_count"),
            F.count("ccmp_id").alias("with_account"),
            F.count("recent_rows").alias("ever_connected"),
            F.count_if(F.col("recent_rows") > 0).alias("recently_connected"),
        )
        .withColumn("recent_share", F.try_divide("recently_connected", "with_account"))
    )


def approx_active_accounts(
    spark: SparkSession, source: Source, *, months: int = IDLE_MONTHS
) -> DataFrame:
    """Estimate the distinct active accounts for each day and for its trailing ``months``.

    Sessions are aggregated into one HyperLogLog sketch per day. Each trailing window merges the
    monthly sketches of the full months it covers with the daily sketches at either end.
    """
    daily = (
        read_table(spark, source, "connect_session")
        .dropna(subset=SESSION_KEY)
        .groupBy(F.to_date("create_dttm").alias("day"))
        .agg(distinct_sketch("user_id").alias("sketch"))
    )
    daily = materialize(daily, "daily-accounts")
    monthly = daily.groupBy(F.trunc("day", "month").alias("day")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    sketches = daily.withColumn("whole_month", F.lit(False)).unionByName(
        monthly.withColumn("whole_month", F.lit(True))
    )
    periods = (
        daily.selectExpr(
            "day AS activity_date", f"add_months(day, -{months:d}) + 1 AS first_day"
        )
        .selectExpr("*", "explode(sequence(first_day, activity_date)) AS day")
        .selectExpr(
            "activity_date",
            "trunc(day, 'month') >= first_day AND last_day(day) < activity_date AS whole_month",
            "day",
        )
        .withColumn("day", F.expr("IF(whole_month, trunc(day, 'month'), day)"))
        .distinct()
    )
    daily_estimate = F.when(
        F.col("day") == F.col("activity_date"), F.hll_sketch_estimate("sketch")
    )
    return (
        periods.join(sketches, ["day", "whole_month"])
        .groupBy("activity_date")
        .agg(
            F.max(daily_estimate).alias("daily_accounts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trailing_accounts"),
        )
    )


def _is_recent(months: int, settings: Settings) -> Column:
    return F.col("create_dttm") > timestamp_literal(settings.months_ago(months))


def _read_recent_sessions(
    spark: SparkSession, source: Source, months: int, settings: Settings
) -> DataFrame:
    return read_table(spark, source, "connect_session").where(
        _is_recent(months, settings)
    )


def _count_sign_ins(sessions: DataFrame) -> DataFrame:
    """Count sign-ins per account, so that a busy shared account does not skew later joins."""
    return (
        sessions.where("session_id IS NOT NULL")
        .groupBy(F.col("user_id").alias("ccmp_id"))
        .agg(F.count("*").alias("sign_ins"))
    )


def _count_sessions_by_group(
    staff: DataFrame, group_cols: list[str], sessions: DataFrame
) -> DataFrame:
    staff_usage = join_aggregated(staff, _count_sign_ins(sessions), "ccmp_id", "inner")
    return staff_usage.groupBy(*group_cols).agg(
        F.sum("sign_ins").alias("session_number")
    )


def _with_zero_sessions(staff: DataFrame, columns: list[str]) -> DataFrame:
    return (
        staff.select(*columns)
        .distinct()
        .withColumn("session_number", F.lit(0).cast("bigint"))
    )

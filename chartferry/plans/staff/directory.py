"""Build and audit the staff directory, which matches chart users to messaging-system members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.ordering import ascending
from chartferry.functions.text import normalize_text
from chartferry.operators.joins import join_aggregated
from chartferry.operators.lists import concat_distinct_values
from chartferry.operators.ranking import first_per_key
from chartferry.plans.staff.records import (
    VOICE_ROLE_PREFIX,
    explode_chart_aliases,
    current_role_order,
)
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import materialize
from chartferry.sources.stored import filter_by_batch_keys
from chartferry.sources.tables import Source, read_table

# The columns that identify a staff member in the account reports, and the reports' sort order.
CONTACT = ["name_full_formatted", "username", "role_name", "ccmp_id", "extension"]
CONTACT_ORDER = ["role_name", "username", "ccmp_id", "extension", "name_full_formatted"]

_FIRST_ACCOUNT = """array_min(transform(accounts, account -> struct(
    account.ccmp_id IS NULL AS no_id, account.ccmp_id AS ccmp_id,
    account.extension IS NULL AS no_extension, account.extension AS extension)))"""


def resolve_staff(
    users: DataFrame, personnel: DataFrame, roles: DataFrame, settings: Settings
) -> DataFrame:
    """Inner join messaging-system members to their chart user and role, one row per member.

    Selects the user with the lowest username and person ID, and the current role. The two choices
    are independent, so each side is deduplicated before the join. This avoids fan-out between a
    long role history and a shared username.
    """
    unique_users = first_per_key(
        users.dropna(subset="username"), ["username"], ["person_id"]
    )
    matched = join_aggregated(
        explode_chart_aliases(personnel, settings), unique_users, "username", "inner"
    )
    members = first_per_key(matched, ["personnel_id"], ["username"])
    current_roles = first_per_key(roles, ["personnel_id"], current_role_order())
    return members.join(current_roles, "personnel_id")


def staff_directory(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each member with their chart user, first voice account and current role.

    The other staff reports filter this view, so they ignore older roles and additional accounts.
    """
    return (
        resolve_staff(*_read_staff_tables(spark, source), settings)
        .withColumn("account", F.expr(_FIRST_ACCOUNT))
        .select(
            "personnel_id",
            "person_id",
            "name_full_formatted",
            "username",
            "active_ind",
            "active_status_dt_tm",
            "delete_ind",
            "account.ccmp_id",
            "account.extension",
            "role_id",
            "role_name",
            "rpt_version",
        )
    )


def staff_current_role(
    spark: SparkSession,
    source: Source,
    *,
    usernames: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each user's full chart record and current role, optionally filtered by username."""
    users, personnel, roles = _read_staff_tables(spark, source)
    if usernames is not None:
        requested = explode_chart_aliases(personnel, settings).where(
            F.col("username").isin(list(usernames))
        )
        personnel = materialize(
            filter_by_batch_keys(personnel, requested, ["personnel_id"]), "members"
        )
        users = filter_by_batch_keys(
            users, explode_chart_aliases(personnel, settings), ["username"]
        )
        roles = roles.join(personnel, "personnel_id", "left_semi")
    staff = resolve_staff(users, personnel, roles, settings)
    if usernames is not None:
        staff = staff.where(F.col("username").isin(list(usernames)))
    return staff.select(
        "personnel_id",
        *users.columns,
        "delete_ind",
        *roles.drop("personnel_id").columns,
        F.lit(1).alias("current_rolenum"),
    )


def staff_by_extension(
    spark: SparkSession,
    source: Source,
    *,
    prefix: str = "555",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return active staff whose voice account extension starts with ``prefix``, sorted by role."""
    return (
        staff_directory(spark, source, settings=settings)
        .where("active_ind = 1 AND ccmp_id IS NOT NULL")
        .where(F.col("extension").startswith(prefix))
        .select(*CONTACT)
        .orderBy(*ascending(*CONTACT_ORDER))
    )


def staff_without_phone(
    spark: SparkSession,
    source: Source,
    *,
    role_prefix: str = VOICE_ROLE_PREFIX,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find active staff in a voice role who lack an account or extension and so cannot be called.

    The usage reports skip them, so a gap in the account feed would otherwise go unnoticed.
    """
    return (
        staff_directory(spark, source, settings=settings)
        .where("active_ind = 1 AND delete_ind IS NOT TRUE")
        .where(F.col("role_name").startswith(role_prefix))
        .where("ccmp_id IS NULL OR coalesce(extension, '') = ''")
        .selectExpr(
            "personnel_id",
            "name_full_formatted",
            "username",
            "role_name",
            "IF(ccmp_id IS NULL, 'account', 'extension') AS missing",
        )
    )


def staff_crosswalk_audit(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report why each chart user is included in or excluded from the staff directory.

    ``outranked`` means the matching member is listed under another username or person.
    ``spelling`` means an alias differs from the username only in case or leading/trailing spaces.
    """
    users, personnel, roles = _read_staff_tables(spark, source)
    listed = resolve_staff(users, personnel, roles, settings)
    listed = listed.selectExpr("person_id", "true AS listed").distinct()
    aliases = explode_chart_aliases(personnel, settings).select(
        "personnel_id", "username"
    )
    members_with_role = roles.selectExpr("personnel_id", "true AS has_role").distinct()
    alias_stats = (
        aliases.join(members_with_role, "personnel_id", "left")
        .groupBy("username")
        .agg(
            F.count_distinct("personnel_id").alias("members"),
            F.max("has_role").alias("has_role"),
        )
    )
    normalized = aliases.select(
        normalize_text("username").alias("spelling"), F.lit(True).alias("similar")
    )

    joined = users.withColumn("spelling", normalize_text("username")).join(
        listed, "person_id", "left"
    )
    joined = join_aggregated(
        join_aggregated(joined, alias_stats, "username"),
        normalized.distinct(),
        "spelling",
    )
    outcome = (
        F.when(F.col("listed"), "listed")
        .when(F.isnull("username"), "no_username")
        .when(F.col("has_role"), "outranked")
        .when(F.isnotnull("members"), "no_role")
        .when(F.col("similar"), "spelling")
        .otherwise("no_alias")
    )
    return joined.select(
        "person_id",
        "username",
        outcome.alias("outcome"),
        F.zeroifnull("members").alias("personnel_count"),
    )


def shared_extensions(spark: SparkSession, source: Source) -> DataFrame:
    """Find phone extensions allocated to more than one member and list their holders."""
    allocations = (
        read_table(spark, source, "personnel")
        .where("delete_ind IS NOT TRUE")
        .selectExpr(
            "explode(accounts.extension) AS extension", "personnel_id AS holders"
        )
        .where("extension != ''")
    )
    grouped = concat_distinct_values(
        allocations, ["extension"], "holders", ", ", count_as="holder_count"
    )
    return grouped.where("holder_count > 1")


def history_start(spark: SparkSession, source: Source) -> DataFrame:
    """Report the extract timestamp range of each synced staff feed, to detect missing history."""
    feeds = {
        "accounts": read_table(spark, source, "personnel").selectExpr(
            "explode(accounts.rpt_extract_dttm) AS rpt_extract_dttm"
        ),
        "roles": read_table(spark, source, "personnel_role"),
        "sessions": read_table(spark, source, "connect_session"),
    }
    accounts, roles, sessions = (
        df.selectExpr(
            f"'{feed}' AS feed",
            "min(rpt_extract_dttm) AS first_extract",
            "max(rpt_extract_dttm) AS last_extract",
            "count(*) AS row_count",
            "count_if(rpt_extract_dttm IS NULL) AS undated",
        )
        for feed, df in feeds.items()
    )
    return accounts.unionByName(roles).unionByName(sessions)


def _read_staff_tables(spark: SparkSession, source: Source) -> list[DataFrame]:
    return [
        read_table(spark, source, table)
        for table in ("prsnl", "personnel", "personnel_role")
    ]

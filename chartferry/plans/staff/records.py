"""Shared constants and transformations for the staff jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.functions.ordering import ascending, descending
from chartferry.settings import Settings

# An account is considered idle after this many months without a sign-in.
IDLE_MONTHS = 9

# Name prefix of the roles that include a voice account.
VOICE_ROLE_PREFIX = "CONNECT"

SESSION_KEY = ["session_id", "user_id", "create_dttm"]


def chart_usernames(settings: Settings) -> Column:
    """Extract the chart usernames from a messaging-system member's aliases, keeping duplicates."""
    chart_aliases = F.filter(
        "aliases",
        lambda alias: (alias["alias_context"] == "USERNAME")
        & (alias["alias_issuer"] == settings.username_issuer),
    )
    return chart_aliases["alias_id"]


def explode_chart_aliases(personnel: DataFrame, settings: Settings) -> DataFrame:
    """Explode messaging-system personnel into one row per chart ``username`` alias entry."""
    return personnel.withColumn("username", F.explode(chart_usernames(settings))).drop(
        "aliases"
    )


def get_account_holders(personnel: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``personnel_id`` and account ``user_id``."""
    user_ids = F.array_distinct(F.array_compact("accounts.ccmp_id"))
    return personnel.select("personnel_id", F.explode(user_ids).alias("user_id"))


def deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Return one row per sign-in, dropping rows with a null session ID, account or timestamp."""
    return sessions.select(*SESSION_KEY).dropna().distinct()


def current_role_order() -> list[Column]:
    """Return the sort order that ranks a staff member's current role first."""
    tiebreakers = (
        "role_id",
        "role_name",
        "rpt_ssid",
        "rpt_extract_dttm",
        "rpt_last_processed_dttm",
    )
    return [*descending("rpt_version"), *ascending(*tiebreakers)]

"""Reports on staff shift assignments to care positions (ward posts)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.ordering import ascending, descending
from chartferry.operators.intervals import (
    count_in_periods,
    join_as_of,
    find_overlapping_periods,
    find_period_gaps,
)
from chartferry.operators.joins import join_aggregated
from chartferry.operators.ranking import RANK, top_n_per_key
from chartferry.operators.timelines import build_leader_timeline
from chartferry.plans.staff.directory import staff_directory
from chartferry.plans.staff.records import (
    get_account_holders,
    explode_chart_aliases,
    deduplicate_sessions,
)
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import Folder, output_folder, scratch_scope, write_table
from chartferry.sources.stored import filter_by_batch_keys
from chartferry.sources.tables import Source, read_table

START = "assignment_start_dttm"
END = "assignment_end_dttm"
POSITION = "care_position_name"

_ACCOUNT_COLUMNS = (
    "ccmp_id",
    "extension",
    "directory_entry_id",
    "rpt_ssid",
    "rpt_extract_dttm",
    "rpt_last_processed_dttm",
    "rpt_version",
)


def staff_claimed_roles(
    spark: SparkSession,
    source: Source,
    *,
    usernames: Sequence[str] | None = None,
    per_user: int = 100,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each user's most recent assignments, newest first, repeated per voice account.

    If a username matches several chart records, each assignment is repeated once per record.
    """
    users = read_table(spark, source, "prsnl")
    history = read_table(spark, source, "personnel_assignment")
    accounts = explode_chart_aliases(
        read_table(spark, source, "personnel"), settings
    ).select("username", "personnel_id", F.inline("accounts"))
    if usernames is not None:
        is_requested = F.col("username").isin(list(usernames))
        users = users.where(is_requested)
        accounts = accounts.where(is_requested)
        history = filter_by_batch_keys(history, accounts, ["personnel_id"])
    detail_columns = ["personnel_id", *_ACCOUNT_COLUMNS, "care_position_name"]
    latest_first = descending(START, END)

    # Limit before joining: a user's top N assignments can only come from each member's own top N.
    recency_order = [*latest_first, *ascending("care_position_name")]
    recent = top_n_per_key(history, ["personnel_id"], recency_order, per_user)
    order = [*latest_first, *ascending(*detail_columns)]
    ranked = top_n_per_key(
        accounts.join(recent, "personnel_id"), ["username"], order, per_user
    )
    record_counts = users.groupBy("username").agg(F.count("*").alias("records"))
    remaining_limit = per_user - (F.col(RANK) - 1) * F.col("records")
    repeat_count = F.greatest(F.least("records", remaining_limit), F.lit(0)).cast("int")
    return (
        ranked.join(record_counts, "username")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), repeat_count)))
        .orderBy("username", RANK)
        .select("username", *detail_columns, START, END)
    )


def assignment_session_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the sign-ins during each assignment; 0 indicates assigned but unreachable staff."""
    assignments = (
        read_table(spark, source, "personnel_assignment")
        .dropna(subset=START)
        .distinct()
    )
    account_holders = get_account_holders(read_table(spark, source, "personnel"))
    return count_in_periods(
        assignments.join(account_holders, "personnel_id", "left"),
        deduplicate_sessions(read_table(spark, source, "connect_session")),
        "user_id",
        at="create_dttm",
        start=START,
        end=END,
        name="session_count",
    )


def position_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the unstaffed periods between each position's first and last assignment."""
    assignments = read_table(spark, source, "personnel_assignment")
    return find_period_gaps(assignments, "care_position_name", start=START, end=END)


def assignment_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find assignments that overlap an earlier one for the same member, often one never released.

    Calls for the earlier position are still routed to the member until ``overlap_end``.
    """
    assignments = read_table(spark, source, "personnel_assignment")
    return find_overlapping_periods(assignments, "personnel_id", start=START, end=END)


def position_holder_timeline(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    out_dir: Folder | None = None,
) -> DataFrame:
    """Write a timeline of each care position's most recent assignee and number of holders.

    Overwrites ``out_dir/timeline``; query it with :func:`position_holders_at`. An earlier
    assignment takes precedence again once later ones end. Staff missing from the directory are
    counted, but have a null name.

    Returns:
        The position, ``held_from``, ``held_until`` (exclusive; null if open-ended),
        ``holder_count``, and the assignee's ``personnel_id``, ``name_full_formatted`` and
        ``extension``.
    """
    path = f"{output_folder(spark, out_dir, 'positions')}/timeline"
    assignments = read_table(spark, source, "personnel_assignment")
    contact_columns = ["name_full_formatted", "extension"]
    staff = staff_directory(spark, source, settings=settings).select(
        "personnel_id", *contact_columns
    )
    with scratch_scope():
        periods = build_leader_timeline(
            assignments, POSITION, holder="personnel_id", start=START, end=END
        )
        enriched = join_aggregated(periods, staff, "personnel_id").select(
            *periods.columns, *contact_columns
        )
        return write_table(enriched, path)


def position_holders_at(
    lookups: DataFrame, out_dir: Folder, at: str = "moment"
) -> DataFrame:
    """Join each ``care_position_name`` and timestamp to its period, using only the stored timeline.

    If the position was unstaffed, ``holder_count`` is 0 and the other added columns are null.
    """
    spark = lookups.sparkSession
    timeline = spark.read.parquet(
        f"{output_folder(spark, out_dir, 'positions')}/timeline"
    )
    periods = filter_by_batch_keys(timeline, lookups, [POSITION]).select(
        POSITION,
        "held_from",
        F.struct(*timeline.drop(POSITION).columns).alias("_period"),
    )
    joined = join_as_of(lookups, periods, POSITION, at=at, since="held_from")
    has_ended = F.col("_period.held_until") <= F.col(at)
    result = joined.withColumn(
        "_period", F.when(has_ended, None).otherwise(F.col("_period"))
    )
    return result.select(*lookups.columns, "_period.*").fillna(0, "holder_count")

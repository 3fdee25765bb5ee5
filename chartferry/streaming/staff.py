"""Streaming jobs for the messaging system's roles, sign-ins and position assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.times import hour_start, timestamp_literal
from chartferry.operators.intervals import flag_covered
from chartferry.operators.joins import join_aggregated, filter_by_batch_overlap
from chartferry.plans.staff.assignments import END, START
from chartferry.plans.staff.records import (
    IDLE_MONTHS,
    SESSION_KEY,
    get_account_holders,
    current_role_order,
)
from chartferry.settings import DEFAULTS, Settings
from chartferry.sources.folders import Folder, materialize, output_folder
from chartferry.sources.stored import BatchLog, KeyedTable, filter_by_batch_keys
from chartferry.sources.tables import read_table
from chartferry.streaming.feeds import FeedConfig


def stream_current_role(
    spark: SparkSession,
    source: Folder,
    *,
    feed: FeedConfig = FeedConfig(),
    out_dir: Folder | None = None,
) -> DataFrame:
    """Upsert each member's current role into ``out_dir/current_role``, ignoring stale versions."""
    folder = output_folder(spark, out_dir, "role-feed")
    changes = feed.read(spark, source, "personnel_role")
    table = KeyedTable(
        spark, f"{folder}/current_role", changes.schema, ["personnel_id"]
    )
    feed.run(
        changes,
        lambda batch_df, _: table.keep_first(batch_df, current_role_order()),
        folder,
    )
    return table.read()


def stream_account_last_seen(
    spark: SparkSession,
    source: Folder,
    *,
    months: int = IDLE_MONTHS,
    settings: Settings = DEFAULTS,
    feed: FeedConfig = FeedConfig(),
    out_dir: Folder | None = None,
) -> DataFrame:
    """Maintain each account's first and last sign-in times in ``out_dir/last_seen``.

    Returns every account, including unused ones, classified as ``never``, ``idle`` or ``recent``.
    Each batch upserts only the accounts it contains.
    """
    folder = output_folder(spark, out_dir, "sign-in-feed")
    sign_ins = (
        feed.read(spark, source, "connect_session")
        .dropna(subset=["session_id", "user_id"])
        .selectExpr("user_id", "create_dttm AS first_seen", "create_dttm AS last_seen")
    )
    table = KeyedTable(spark, f"{folder}/last_seen", sign_ins.schema, ["user_id"])

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if table.version():
            batch_df = batch_df.unionByName(
                filter_by_batch_keys(table.read(), batch_df, table.keys)
            )
        agg_exprs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
            "last_seen"
        )
        table.upsert(batch_df.groupBy("user_id").agg(*agg_exprs))

    feed.run(sign_ins, process_batch, folder)
    accounts = (
        get_account_holders(read_table(spark, source, "personnel"))
        .select("user_id")
        .distinct()
    )
    usage_state = (
        F.when(F.isnull("used"), "never")
        .when(
            F.col("last_seen") > timestamp_literal(settings.months_ago(months)),
            "recent",
        )
        .otherwise("idle")
    )
    return accounts.join(
        table.read().withColumn("used", F.lit(True)), "user_id", "left"
    ).select(
        F.col("user_id").alias("ccmp_id"),
        "first_seen",
        "last_seen",
        usage_state.alias("usage_state"),
    )


def stream_hourly_sessions(
    spark: SparkSession,
    source: Folder,
    *,
    feed: FeedConfig = FeedConfig(),
    out_dir: Folder | None = None,
) -> DataFrame:
    """Maintain sign-in and active account counts per clock hour in ``out_dir/hourly``.

    Distinct counts are not additive, so the hours affected by a batch are recomputed.
    """
    folder = output_folder(spark, out_dir, "hourly-feed")
    sign_ins = feed.read(spark, source, "connect_session").select(*SESSION_KEY).dropna()
    sign_ins = sign_ins.withColumn("hour_start", hour_start("create_dttm"))
    sessions_log = BatchLog(spark, f"{folder}/sessions", sign_ins.schema, "hour_start")
    schema = _aggregate_by_hour(sessions_log.read(before=0)).schema
    hourly_table = KeyedTable(spark, f"{folder}/hourly", schema, ["hour_start"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions_log.append_unseen(batch_df, batch_id, ["hour_start", *SESSION_KEY])
        new_sessions = sessions_log.read_batch(batch_id)
        hours = new_sessions.select("hour_start").distinct()
        existing_sessions = join_aggregated(
            sessions_log.near(new_sessions, batch_id), hours, "hour_start", "left_semi"
        )
        affected_sessions = new_sessions.unionByName(existing_sessions)
        hourly_table.upsert(_aggregate_by_hour(affected_sessions))

    feed.run(sign_ins, process_batch, folder)
    return hourly_table.read()


def stream_sessions_on_assignment(
    spark: SparkSession,
    source: Folder,
    *,
    feed: FeedConfig = FeedConfig(),
    out_dir: Folder | None = None,
) -> DataFrame:
    """Record in ``out_dir/answers`` whether each sign-in fell within one of its user's assignments.

    New sessions are checked against assignments pruned by time range. A late-arriving assignment
    can only change the flag from false to true, so only that account's uncovered sessions around
    the assignment's interval are re-evaluated.
    """
    folder = output_folder(spark, out_dir, "assignment-feed")
    sessions = feed.read(spark, source, "connect_session").select(*SESSION_KEY).dropna()
    assignments = feed.read(spark, source, "personnel_assignment").drop(
        "care_position_name"
    )
    account_holders = get_account_holders(read_table(spark, source, "personnel"))

    def map_to_accounts(df: DataFrame) -> DataFrame:
        intervals = df.select("personnel_id", START, END).dropna(subset=START)
        return intervals.join(account_holders, "personnel_id").select(
            "user_id", START, END
        )

    assignments_log = BatchLog(
        spark, f"{folder}/claims", map_to_accounts(assignments).schema, END
    )
    schema = sessions.withColumn("on_assignment", F.lit(False)).schema
    flags_table = KeyedTable(
        spark, f"{folder}/answers", schema, SESSION_KEY, search_by="create_dttm"
    )
    session_bounds = ("create_dttm", "create_dttm")
    assignment_bounds = (START, END)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        assignments_log.append(map_to_accounts(batch_df).distinct(), batch_id)
        pending_sessions = batch_df.select(*SESSION_KEY).dropna()
        candidates = assignments_log.read()
        if flags_table.version():
            new_assignments = assignments_log.read_batch(batch_id)
            earliest_starts = new_assignments.groupBy("user_id").agg(
                F.min(START).alias(START)
            )
            uncovered = filter_by_batch_overlap(
                flags_table.read(), session_bounds, new_assignments, assignment_bounds
            )
            uncovered = uncovered.where("NOT on_assignment")
            to_recheck = join_aggregated(uncovered, earliest_starts, "user_id", "inner")
            pending_sessions = pending_sessions.union(
                to_recheck.where(f"create_dttm >= {START}").select(*SESSION_KEY)
            )
            pending_sessions = materialize(pending_sessions, "asked")
            accounts = pending_sessions.select("user_id").distinct()
            candidates = filter_by_batch_overlap(
                candidates, assignment_bounds, pending_sessions, session_bounds
            )
            candidates = join_aggregated(candidates, accounts, "user_id", "left_semi")
        time_columns = {"at": "create_dttm", "start": START, "end": END}
        flags_table.upsert(
            flag_covered(
                pending_sessions.distinct(),
                candidates,
                "user_id",
                **time_columns,
                name="on_assignment",
            )
        )

    feed.run(
        sessions.unionByName(assignments, allowMissingColumns=True),
        process_batch,
        folder,
    )
    return flags_table.read()


def _aggregate_by_hour(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("hour_start").agg(
        F.count("*").alias("session_count"),
        F.count_distinct("user_id").alias("account_count"),
    )

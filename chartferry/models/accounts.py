"""Usage segmentation and dormancy prediction for voice accounts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.times import timestamp_literal
from chartferry.models.training import (
    save_and_reload_model,
    fit_classifier,
    repartition_deterministically,
    with_probability,
)
from chartferry.plans.staff.records import deduplicate_sessions
from chartferry.settings import DEFAULTS, Settings, months_before
from chartferry.sources.folders import materialize, scratch_folder
from chartferry.sources.tables import Source, read_table

# Account history features used to predict dormancy.
_USAGE_FEATURES = ("days_silent", "days_known", "session_count", "recent_count")
_RECENT_DAYS = 60


def account_dormancy_model(
    spark: SparkSession,
    source: Source,
    *,
    horizon_months: int = 3,
    held_out_months: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score previously used accounts by the probability of no sign-in within ``horizon_months``.

    The forecast date is ``held_out_months`` before today to allow backtesting; pass 0 to forecast
    from today. The model is trained on the period before that date: features come from activity up
    to the start of the period, and the label is whether the account was inactive throughout it.
    Sessions from the forecast date onward are excluded.
    """
    forecast_cutoff = months_before(settings.today, held_out_months)
    training_cutoff = months_before(forecast_cutoff, horizon_months)
    sessions = deduplicate_sessions(read_table(spark, source, "connect_session"))
    accounts = (
        sessions.where(F.col("create_dttm") < timestamp_literal(forecast_cutoff))
        .groupBy("user_id")
        .agg(
            _aggregate_history_before(training_cutoff).alias("earlier"),
            _aggregate_history_before(forecast_cutoff).alias("now"),
        )
    )
    accounts = materialize(accounts, "account-histories")

    training_data = accounts.where("earlier.session_count > 0").selectExpr(
        "earlier AS history", "now.session_count = earlier.session_count AS dormant"
    )
    model = fit_classifier(
        _with_usage_features(training_data), _USAGE_FEATURES, "dormant"
    )
    model = save_and_reload_model(model, scratch_folder(spark, "dormancy-model"))
    scoring_data = _with_usage_features(
        accounts.selectExpr("user_id", "now AS history")
    )
    return with_probability(model, scoring_data, "dormant_probability").select(
        "user_id", "history.session_count", "history.last_seen", "dormant_probability"
    )


def account_usage_segments(
    spark: SparkSession, source: Source, *, segments: int = 3, attempts: int = 3
) -> DataFrame:
    """Segment accounts by the hours of day at which they sign in, to plan support per shift.

    An account's profile is the fraction of its sessions in each of the 24 hours. K-means runs with
    several seeds and the model with the lowest cost is kept. Segments are numbered in order of
    their peak hour.
    """
    hourly_shares_sql = ", ".join(
        f"count_if(hour = {hour}) / count(*)" for hour in range(24)
    )
    profiles = (
        deduplicate_sessions(read_table(spark, source, "connect_session"))
        .withColumn("hour", F.hour("create_dttm"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("session_count"),
            F.expr(f"array({hourly_shares_sql})").alias("profile"),
        )
    )
    profiles = materialize(profiles, "usage-profiles")
    # K-means requires at least two clusters, and at least as many distinct profiles as clusters.
    num_clusters = profiles.select("profile").distinct().limit(segments).count()
    if num_clusters < 2:
        return profiles.select("user_id", "session_count", F.lit(0).alias("segment"))

    profiles = profiles.withColumn("features", array_to_vector(F.col("profile")))
    training_data = repartition_deterministically(
        profiles, ["user_id"], min_partitions=8
    )
    candidates = (
        KMeans(k=num_clusters, seed=seed, tol=1e-3).fit(training_data)
        for seed in range(attempts)
    )
    model = min(
        candidates, key=lambda candidate: round(candidate.summary.trainingCost, 6)
    )
    peaks = [
        (centroid.argmax(), cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    segment_ids = [sorted(peaks).index(peak) for peak in peaks]
    segment = F.get(F.lit(segment_ids), "prediction")
    return model.transform(profiles).select(
        "user_id", "session_count", segment.alias("segment")
    )


def _aggregate_history_before(cutoff: datetime) -> Column:
    """Aggregate an account's sessions before ``cutoff`` into a struct of usage metrics."""
    sign_in_time = F.when(
        F.col("create_dttm") < timestamp_literal(cutoff), F.col("create_dttm")
    )
    return F.struct(
        F.count(sign_in_time).alias("session_count"),
        F.count_if(
            sign_in_time >= timestamp_literal(cutoff - timedelta(days=_RECENT_DAYS))
        ).alias("recent_count"),
        F.max(sign_in_time).alias("last_seen"),
        F.datediff(timestamp_literal(cutoff), F.max(sign_in_time)).alias("days_silent"),
        F.datediff(timestamp_literal(cutoff), F.min(sign_in_time)).alias("days_known"),
    )


def _with_usage_features(accounts: DataFrame) -> DataFrame:
    """Add log-scaled usage features from ``history``, rounded to the nearest 0.5."""
    return accounts.withColumns(
        {
            name: F.expr(f"round(2 * log1p(history.{name})) / 2")
            for name in _USAGE_FEATURES
        }
    )

"""Duration and step-count distributions of sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.buckets import (
    STEP_BUCKETS,
    VISIT_BUCKETS,
    bucket_count_columns,
    ratio_column_names,
    share_columns,
    step_column,
    step_count_columns,
    visit_column,
    visit_count_columns,
)

STATS_COLUMNS = ["session_count", *ratio_column_names()]


def _histogram(sessions: DataFrame, buckets, column_name, counters) -> DataFrame:
    labels = [label for label, _, _ in buckets]
    counts = sessions.agg(*counters).select(
        *[F.col(column_name(label)).alias(label) for label in labels]
    )
    return counts.unpivot([], labels, "bucket", "session_count")


def visit_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per duration bucket, all nine buckets present; 0 or NULL in none."""
    return _histogram(sessions, VISIT_BUCKETS, visit_column, visit_count_columns())


def step_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per step bucket, all six buckets present."""
    return _histogram(sessions, STEP_BUCKETS, step_column, step_count_columns())


def bucket_counts(sessions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Session count and the 15 bucket counts per group, in one aggregate."""
    return sessions.groupBy(*keys).agg(
        F.count("*").alias("session_count"), *bucket_count_columns()
    )


def shares_from_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Turn bucket counts into the rounded ``*_ratio`` shares of session_count."""
    return counts.select(
        *keys, F.col("session_count").cast("bigint").alias("session_count"), *share_columns()
    )


def session_stats(sessions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Session count and the share of sessions in every bucket, per group.

    With no keys the result is one row even for no sessions (count 0, shares
    0.0). The denominator is every session of the group, so duration shares
    can sum to less than 1.
    """
    return shares_from_counts(bucket_counts(sessions, keys), keys)


def daily_session_stats(sessions: DataFrame) -> DataFrame:
    """Session stats per calendar day of ``start_time`` (sessions with a start)."""
    started = sessions.where(F.col("start_time").isNotNull()).withColumn(
        "start_date", F.to_date("start_time")
    )
    return session_stats(started, ["start_date"])

"""Session roll-up of the action log and the user join.

A session is identified by its ``session_id`` column, never inferred from time
gaps. Every roll-up here is a single hash aggregate whose partial (map-side)
phase collapses a session's rows before the shuffle, so a crawler session that
holds a large share of all rows reaches the reducer as one partial row per map
task rather than as its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SESSION_COLUMNS = [
    "session_id",
    "user_id",
    "search_keywords",
    "click_category_ids",
    "start_time",
    "visit_length",
    "step_length",
]
USER_ATTRIBUTES = ["age", "professional", "city", "sex"]
ENRICHED_COLUMNS = SESSION_COLUMNS + USER_ATTRIBUTES


def session_rollup_columns() -> list:
    """Aggregate columns that define a session row (besides its key)."""
    return [
        F.min("user_id").alias("user_id"),
        F.array_sort(F.collect_set("search_keyword")).alias("search_keywords"),
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
        F.min("action_time").alias("start_time"),
        F.timestamp_diff("SECOND", F.min("action_time"), F.max("action_time")).alias(
            "visit_length"
        ),
        F.count("*").alias("step_length"),
    ]


def aggregate_sessions(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per session of a typed action log (per ``keys`` and session).

    ``user_id`` is the smallest non-null user id; keyword and clicked-category
    sets are exact and sorted (strings by code point); ``start_time`` and
    ``visit_length`` use valid times only (NULL when there are none); and
    ``step_length`` counts every row, copies and rows without a valid time too.
    Rows without a session id belong to no session.
    """
    keys = list(keys)
    return (
        actions.where(F.col("session_id").isNotNull())
        .groupBy(*keys, "session_id")
        .agg(*session_rollup_columns())
        .select(*keys, *SESSION_COLUMNS)
    )


def session_day_partials(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Partial session roll-ups per (keys, session, delivery day).

    ``merge_session_partials`` combines the partials of any set of days into
    the rows ``aggregate_sessions`` computes from the same actions, so a
    roll-up over many overlapping day ranges reuses one pass over the rows.
    """
    keys = list(keys)
    return (
        actions.where(F.col("session_id").isNotNull())
        .groupBy(*keys, "session_id", "date")
        .agg(
            F.min("user_id").alias("user_id"),
            F.collect_set("search_keyword").alias("search_keywords"),
            F.collect_set("click_category_id").alias("click_category_ids"),
            F.min("action_time").alias("first_time"),
            F.max("action_time").alias("last_time"),
            F.count("*").alias("steps"),
        )
    )


def merge_session_partials(
    partials: DataFrame, keys: Sequence[str] = (), more: Sequence[Column] = ()
) -> DataFrame:
    """Session rows from the day partials of ``session_day_partials``.

    ``more`` are further aggregates over a session's partials, put last.
    """
    keys = list(keys)

    def union_of(c: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)

    return (
        partials.groupBy(*keys, "session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            union_of("search_keywords"),
            union_of("click_category_ids"),
            F.min("first_time").alias("start_time"),
            F.timestamp_diff("SECOND", F.min("first_time"), F.max("last_time")).alias(
                "visit_length"
            ),
            F.sum("steps").cast("bigint").alias("step_length"),
            *more,
        )
    )


def _user_attributes(users: DataFrame) -> DataFrame:
    return users.select("user_id", *USER_ATTRIBUTES)


def enrich_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions of known users with the user's age, profession, city and sex.

    Inner join on ``user_id``: sessions of NULL or unknown users drop out.
    ``user_id`` identifies a user row. The join strategy is left to Spark:
    adaptive execution broadcasts the user table only when its measured size
    is under the broadcast threshold and splits skewed user keys otherwise.
    """
    extra = [c for c in sessions.columns if c not in ENRICHED_COLUMNS]
    joined = sessions.join(_user_attributes(users), "user_id", "inner")
    return joined.select(*extra, *ENRICHED_COLUMNS)


def sessions_without_known_user(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions that the user join drops, with reason ``no_user`` or ``unknown_user``."""
    missing = sessions.join(users.select("user_id"), "user_id", "left_anti")
    reason = F.when(F.col("user_id").isNull(), F.lit("no_user")).otherwise(
        F.lit("unknown_user")
    )
    return missing.select(*SESSION_COLUMNS, reason.alias("reason"))


def session_user_conflicts(actions: DataFrame) -> DataFrame:
    """Sessions whose rows name two or more users, with the user the roll-up keeps."""
    users = (
        actions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.array_sort(F.collect_set("user_id")).alias("user_ids"))
    )
    return users.where(F.size("user_ids") >= 2).select(
        "session_id", "user_ids", F.get("user_ids", 0).alias("assigned_user_id")
    )


def user_session_summary(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Per user with at least one session: sessions, steps, time on site, attributes.

    Sessions are summed per user before the join, so the user join sees one
    row per active user instead of one per session.
    """
    per_user = (
        sessions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("session_count"),
            F.sum("step_length").cast("bigint").alias("total_steps"),
            F.sum(F.coalesce("visit_length", F.lit(0))).cast("bigint").alias(
                "total_visit_seconds"
            ),
            F.min("start_time").alias("first_start"),
        )
    )
    return per_user.join(_user_attributes(users), "user_id", "inner").select(
        "user_id",
        "session_count",
        "total_steps",
        "total_visit_seconds",
        "first_start",
        *USER_ATTRIBUTES,
    )


def keyword_session_counts(sessions: DataFrame) -> DataFrame:
    """Per searched keyword: sessions whose set holds it and their distinct users."""
    per_keyword = sessions.select(
        "session_id", "user_id", F.explode("search_keywords").alias("search_keyword")
    )
    return per_keyword.groupBy("search_keyword").agg(
        F.count("*").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
    )

"""Traffic-proportional, seeded sampling of sessions.

The sample is drawn per start hour: each day gets ``n div days`` sessions and
shares them among its hours in proportion to their traffic, rounding down.
Within an hour, sessions are ordered by the MD5 of ``'<seed>:' + session_id``
(ties by id) and the first ``quota`` are kept, so the sample is reproducible
and independent of partitioning and row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_KEYS = ["start_date", "start_hour"]


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def with_start_hour(sessions: DataFrame) -> DataFrame:
    """Sessions with a start, with their start date and hour."""
    return sessions.where(F.col("start_time").isNotNull()).withColumns(
        {
            "start_date": F.to_date("start_time"),
            "start_hour": F.hour("start_time"),
        }
    )


def hourly_session_counts(sessions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sessions per start date and hour (hours with sessions only)."""
    return (
        with_start_hour(sessions)
        .groupBy(*keys, *HOUR_KEYS)
        .agg(F.count("*").alias("session_count"))
    )


def sample_quotas(
    hourly: DataFrame, n: int = 100, keys: Sequence[str] = ()
) -> DataFrame:
    """Sessions to sample per start hour, from hourly counts.

    ``per_day = n div days`` over the distinct start dates of a group;
    ``quota = min(hour_count, hour_count * per_day div day_count)``.
    Remainders are not redistributed, so with more than ``n`` days every quota
    is 0. The day total is a window over one day's at most 24 hours.
    """
    keys = list(keys)
    day = Window.partitionBy(*keys, "start_date")
    counted = hourly.select(
        *keys,
        *HOUR_KEYS,
        F.col("session_count").alias("hour_count"),
        F.sum("session_count").over(day).cast("bigint").alias("day_count"),
    )
    if keys:
        days = hourly.groupBy(*keys).agg(F.count_distinct("start_date").alias("days"))
        counted = counted.join(days, keys)
        n_days = F.col("days")
    else:
        n_days = hourly.select(F.count_distinct("start_date")).scalar()
    per_day = _int_div(F.lit(n), n_days)
    quota = F.least(
        F.col("hour_count"), _int_div(F.col("hour_count") * per_day, F.col("day_count"))
    )
    return counted.select(
        *keys,
        *HOUR_KEYS,
        "hour_count",
        "day_count",
        per_day.alias("per_day"),
        quota.alias("quota"),
    )


def sample_order(seed: int) -> Column:
    """Lower-case hex MD5 of the UTF-8 text ``'<seed>:' + session_id``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("session_id")))


def draw_sample(
    sessions: DataFrame,
    quotas: DataFrame,
    n: int = 100,
    seed: int = 42,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Keep the first ``quota`` sessions of each hour in seeded hash order.

    Only hours with a positive quota take part. Such hours exist only when a
    group has at most ``n`` start days, so the quota table holds at most
    ``24 * n`` rows per group and is broadcast. ``quota <= n`` always, and the
    literal bound ``n`` lets Spark cut each map partition to ``n`` rows per
    hour before the final per-hour ordering.
    """
    keys = list(keys)
    positive = quotas.where(F.col("quota") > 0).select(*keys, *HOUR_KEYS, "quota")
    started = with_start_hour(sessions)
    joined = started.join(F.broadcast(positive), [*keys, *HOUR_KEYS])
    w = Window.partitionBy(*keys, *HOUR_KEYS).orderBy(
        sample_order(seed), F.col("session_id")
    )
    ranked = joined.withColumn("_pick", F.row_number().over(w))
    kept = ranked.where((F.col("_pick") <= n) & (F.col("_pick") <= F.col("quota")))
    return kept.drop("_pick", "quota")


def sample_sessions(
    sessions: DataFrame, n: int = 100, seed: int = 42, keys: Sequence[str] = ()
) -> DataFrame:
    """Seeded sample of ``sessions``, drawn per start hour in proportion to traffic."""
    quotas = sample_quotas(hourly_session_counts(sessions, keys), n, keys)
    return draw_sample(sessions, quotas, n, seed, keys)

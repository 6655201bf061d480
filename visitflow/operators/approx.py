"""Approximate aggregates for dashboards over very large logs.

Each is a single aggregate with a fixed-size mergeable sketch per group
(GK quantile summaries, HyperLogLog++ registers, a frequent-items sketch), so
memory per group stays bounded however many rows it holds, and partial
sketches are merged after the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.sampling import with_start_hour

# Quantile summary size: rank error about 1/QUANTILE_ACCURACY of a group.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Counters that the frequent-items sketch keeps at least; the count error is at most
# about 3.5 / FREQUENT_ITEMS_TRACKED of all rows.
FREQUENT_ITEMS_TRACKED = 10_000


def approx_visit_length_quantiles(sessions: DataFrame) -> DataFrame:
    """Per start day: exact session count and approximate p50, p90, p99 of duration.

    Reported values are durations that occur that day, with rank error well
    under 1% of the day's sessions.
    """
    timed = with_start_hour(sessions.where(F.col("visit_length").isNotNull()))
    q = F.percentile_approx("visit_length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_day = timed.groupBy("start_date").agg(
        F.count("*").alias("session_count"), q.alias("_q")
    )
    return per_day.select(
        "start_date",
        "session_count",
        F.get("_q", 0).cast("bigint").alias("p50"),
        F.get("_q", 1).cast("bigint").alias("p90"),
        F.get("_q", 2).cast("bigint").alias("p99"),
    )


def approx_distinct_users_per_category(actions: DataFrame) -> DataFrame:
    """Estimated distinct non-null users clicking each category."""
    clicks = actions.where(
        F.col("session_id").isNotNull() & F.col("click_category_id").isNotNull()
    )
    return clicks.groupBy(F.col("click_category_id").alias("category_id")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("user_count")
    )


def approx_distinct_sessions_per_day(actions: DataFrame) -> DataFrame:
    """Estimated distinct sessions and users active on each valid delivery day."""
    dated = actions.where(F.col("session_id").isNotNull() & F.col("date").isNotNull())
    return dated.groupBy("date").agg(
        F.approx_count_distinct("session_id", DISTINCT_RSD).alias("session_count"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("user_count"),
    )


def approx_heavy_hitter_categories(
    actions: DataFrame, share: float = 0.01
) -> DataFrame:
    """Categories with at least ``share`` of all clicks, from one sketch pass.

    A frequent-items sketch per partition is merged into one. It tracks at
    least ``100 / share`` counters, so an estimate is off by less than a
    twentieth of ``share``, and items are reported from there on: no true heavy
    hitter is missed. The sketch returns as many items as can qualify.
    ``share`` is at least 0.0001, as a sketch has at most a million counters.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must be between 0.0001 and 1")
    tracked = max(FREQUENT_ITEMS_TRACKED, math.ceil(100 / share))
    most = math.ceil(1.2 / share)
    clicks = actions.where(
        F.col("session_id").isNotNull() & F.col("click_category_id").isNotNull()
    )
    sketch = clicks.agg(
        F.count("*").alias("n"),
        F.expr(
            f"approx_top_k(click_category_id, {most}, {tracked})"
        ).alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t"))
    threshold = F.col("n") * F.lit(share - share / 20)
    return items.where(F.col("t.count") >= threshold).select(
        F.col("t.item").alias("category_id"), F.col("t.count").alias("click_count")
    )

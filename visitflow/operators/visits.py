"""What happens in which order inside sessions, and how many are open at once.

A session can hold a large share of the log, so no task orders a whole
session's rows. They are first reduced to one row for each second or half hour
of the session, with map-side combining; only what one block of time hands on
to the next is put in order over the whole session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A pause of more seconds than this ends a visit.
IDLE_SECONDS = 1800
DAY_SECONDS = 86_400


def block_of(time: str, seconds: int) -> Column:
    """The number of the block of ``seconds`` that a time lies in, counted from 1970."""
    since = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))
    return F.floor(since / F.lit(seconds))


def _timed(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("session_id").isNotNull() & F.col("action_time").isNotNull())


def split_idle_sessions(actions: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Sessions split into visits wherever they pause for more than ``idle_seconds``.

    Rows without session or time take no part; copies count as steps. Rows in
    one block of ``idle_seconds`` are never further apart than that, so each
    block belongs to one visit and is reduced to one row before visits are
    told apart.
    """
    blocks = (
        _timed(actions)
        .groupBy("session_id", block_of("action_time", idle_seconds).alias("_block"))
        .agg(F.min("action_time").alias("start"), F.max("action_time").alias("end"), F.count("*").alias("steps"))
    )
    in_session = Window.partitionBy("session_id").orderBy("_block")
    pause = F.timestamp_diff("SECOND", F.lag("end").over(in_session), F.col("start"))
    numbered = blocks.withColumn("_new", F.when(pause <= idle_seconds, 0).otherwise(1)).withColumn(
        "visit_number", F.sum("_new").over(in_session)
    )
    return (
        numbered.groupBy("session_id", "visit_number")
        .agg(F.min("start").alias("start_time"), F.max("end").alias("end_time"), F.sum("steps").alias("step_length"))
        .select(
            "session_id",
            "visit_number",
            "start_time",
            "end_time",
            F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time")).alias("visit_length"),
            "step_length",
        )
    )


def peak_concurrent_sessions(visits: DataFrame) -> DataFrame:
    """Per day the most sessions open in one second, and the first such second.

    ``visits`` are those of ``split_idle_sessions``; a session is open from the
    first to the last second of a visit. Visits are cut at midnight, so each
    day is a sweep of its own over at most 86,401 seconds with changes.
    """
    first, last = F.to_date("start_time"), F.to_date("end_time")
    days = visits.withColumn("day", F.explode(F.sequence(first, last)))
    midnight = F.col("day").cast("timestamp_ntz")
    second = [F.timestamp_diff("SECOND", midnight, F.col(c)) for c in ("start_time", "end_time")]
    opened, closed = F.greatest(second[0], F.lit(0)), F.least(second[1] + 1, F.lit(DAY_SECONDS))
    changes = F.array(
        F.struct(opened.alias("second"), F.lit(1).alias("change")),
        F.struct(closed.alias("second"), F.lit(-1).alias("change")),
    )
    changed = days.select("day", F.inline(changes)).groupBy("day", "second").agg(F.sum("change").alias("change"))
    sweep = Window.partitionBy("day").orderBy("second")
    # The greatest pair has the most sessions, then the earliest second.
    level = F.struct(F.sum("change").over(sweep).alias("open"), (-F.col("second")).alias("before"))
    peaks = changed.select("day", level.alias("level")).groupBy("day").agg(F.max("level").alias("peak"))
    return peaks.select(
        "day",
        F.col("peak.open").alias("peak_sessions"),
        F.timestamp_add("SECOND", (-F.col("peak.before")).cast("int"), F.col("day").cast("timestamp_ntz")).alias("peak_time"),
    )


def search_attribution(actions: DataFrame) -> DataFrame:
    """Orders and payments credited to the latest keyword searched before them in their session.

    Per keyword: its search rows, and the orders and payments whose latest
    search, at or before their own second, was for it. Of several keywords in
    that second the first by code point counts. A row with a NULL keyword holds
    what no search precedes, if there is anything. Rows without session or time
    take no part; copies count.
    """

    def filled(column: str) -> Column:
        return F.count(column)

    rows = _timed(actions).groupBy("session_id", "action_time", "search_keyword").agg(
        F.count("*").alias("rows"),
        filled("order_category_ids").alias("orders"),
        filled("pay_category_ids").alias("payments"),
    )
    # One row for each second of a session; an hour of it has 3,600 at most.
    seconds = rows.groupBy("session_id", "action_time").agg(
        F.min("search_keyword").alias("searched"), F.sum("orders").alias("orders"), F.sum("payments").alias("payments")
    ).withColumn("_hour", block_of("action_time", 3600))
    in_hour = Window.partitionBy("session_id", "_hour").orderBy("action_time")
    hours = seconds.where("searched is not null").groupBy("session_id", "_hour").agg(
        F.max_by("searched", "action_time").alias("searched")
    )
    handed_on = Window.partitionBy("session_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    every_hour = seconds.select("session_id", "_hour").distinct().join(hours, ["session_id", "_hour"], "left")
    before = every_hour.withColumn("_before", F.last("searched", ignorenulls=True).over(handed_on)).drop("searched")
    credited = (
        seconds.withColumn("_latest", F.last("searched", ignorenulls=True).over(in_hour))
        .where("orders > 0 or payments > 0")
        .join(before, ["session_id", "_hour"])
        .select(F.coalesce("_latest", "_before").alias("search_keyword"), F.lit(0).alias("rows"), "orders", "payments")
    )
    searches = rows.where("search_keyword is not null").select(
        "search_keyword", "rows", F.lit(0).alias("orders"), F.lit(0).alias("payments")
    )
    return searches.unionByName(credited).groupBy("search_keyword").agg(
        F.sum("rows").alias("searches"), F.sum("orders").alias("orders"), F.sum("payments").alias("payments")
    )


def user_retention(actions: DataFrame) -> DataFrame:
    """Per first active day and days since: how many of that day's new users are active again.

    A user is active on the calendar day of each of their rows' action time.
    Rows without session, user or time take no part. A user's distinct days are
    gathered in one aggregate, which is as long as the calendar at most.
    """
    active = _timed(actions).where(F.col("user_id").isNotNull())
    users = active.groupBy("user_id").agg(F.collect_set(F.to_date("action_time")).alias("days"))
    first = F.array_min("days")
    counts = (
        users.select(first.alias("cohort_day"), F.explode("days").alias("day"))
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after"))
        .agg(F.count("*").alias("active_users"))
    )
    # All users of a cohort are active on its first day.
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_users", cohort).select(
        "cohort_day",
        "days_after",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )

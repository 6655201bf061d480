"""How visitors move between pages, and which pages that movement leads to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.visits import block_of
from visitflow.plans.storage import reuse

FOLLOW = 0.85
TOLERANCE, MAX_STEPS = 1e-13, 250


def page_transitions(actions: DataFrame) -> DataFrame:
    """(from_page, to_page, transitions) between neighbouring page views of a session.

    Views are ordered by time, then page. Views of one page in one second are
    counted first; then each hour of a session is put in order on its own, and
    its last view is followed by the first of the next hour.
    """
    viewed = actions.where("session_id is not null and page_id is not null and action_time is not null")
    views = viewed.groupBy("session_id", "action_time", "page_id").agg(F.count("*").alias("views"))
    views = views.withColumn("_hour", block_of("action_time", 3600))
    in_hour = Window.partitionBy("session_id", "_hour").orderBy("action_time", "page_id")
    within = views.select(F.col("page_id").alias("from_page"), F.lead("page_id").over(in_hour).alias("to_page"), F.lit(1).alias("n"))
    again = views.where("views > 1").select(F.col("page_id").alias("from_page"), F.col("page_id").alias("to_page"), (F.col("views") - 1).alias("n"))
    order = F.struct("action_time", "page_id")
    hours = views.groupBy("session_id", "_hour").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    by_hour = Window.partitionBy("session_id").orderBy("_hour")
    across = hours.select(
        F.col("last.page_id").alias("from_page"), F.lead("first.page_id").over(by_hour).alias("to_page"), F.lit(1).alias("n")
    )
    steps = within.unionByName(again).unionByName(across).where("to_page is not null")
    return steps.groupBy("from_page", "to_page").agg(F.sum("n").alias("transitions"))


def page_importance(actions: DataFrame, follow: float = FOLLOW) -> DataFrame:
    """The share of steps that an endless visitor spends on each page.

    The visitor follows a transition with probability ``follow`` and otherwise
    jumps to any viewed page; from a page without transitions they always jump.
    Shares are stepped on until they stand still, in joins of the transition
    table with the shares, so the site may have any number of pages. The result
    adds up to 1; without page views it is empty.
    """
    links = page_transitions(actions)
    out = links.groupBy("from_page").agg(F.sum("transitions").alias("all"))
    links = reuse(links.join(out, "from_page").select("from_page", "to_page", (F.col("transitions") / F.col("all")).alias("chance")))
    viewed = actions.where("session_id is not null and page_id is not null and action_time is not null")
    pages = reuse(viewed.select("page_id").distinct())
    count = pages.count()
    shares = pages.withColumn("importance", F.lit(1.0 / max(count, 1)))
    for _ in range(MAX_STEPS if count else 0):
        arrived = links.join(shares, F.col("from_page") == F.col("page_id")).groupBy(F.col("to_page").alias("page_id")).agg(
            (F.sum(F.col("chance") * F.col("importance")) * follow).alias("_arrived")
        )
        stepped = reuse(shares.join(arrived, "page_id", "left").withColumn("_arrived", F.coalesce("_arrived", F.lit(0.0))))
        total = stepped.agg(F.sum("_arrived")).first()[0]
        # Whoever didn't follow a transition has jumped.
        jumped = (1.0 - total) / count
        change = stepped.agg(F.sum(F.abs(F.col("_arrived") + jumped - F.col("importance")))).first()[0]
        shares = stepped.select("page_id", (F.col("_arrived") + jumped).alias("importance"))
        if change < TOLERANCE:
            break
    return shares

"""User accounts that belong together because sessions switch between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.plans.storage import reuse

# Rounds halve the distance to a group's smallest account; 60 would do for 2**60 accounts.
MAX_ROUNDS = 60


def _to_smallest(links: DataFrame, larger_side: bool) -> DataFrame:
    """Links (low < high) redrawn so that each account's neighbours meet its smallest one.

    With ``larger_side`` the neighbours above an account move, else those below
    it and the account itself. Both keep every group connected.
    """
    near = links.select(F.col("high").alias("account"), F.col("low").alias("other"))
    if larger_side:
        near = near.unionByName(links.select(F.col("low").alias("account"), F.col("high").alias("other")))
    smallest = near.groupBy("account").agg(F.min("other").alias("first"))
    smallest = smallest.withColumn("first", F.least("first", "account"))
    moved = near.where(F.col("other") > F.col("account")) if larger_side else near
    redrawn = moved.join(smallest, "account").select(F.col("other").alias("high"), F.col("first").alias("low"))
    if not larger_side:
        redrawn = redrawn.unionByName(smallest.select(F.col("account").alias("high"), F.col("first").alias("low")))
    return redrawn.where("low < high").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """(account, group_id) for each account of ``links`` (low, high) that isn't its group's smallest.

    Each round is a few aggregates and equi-joins over the links, so neither a
    long chain nor an account with very many links has to fit a task. Rounds
    are cut with checkpoints.
    """
    now, before = reuse(links.where("low < high").distinct()), None
    for _ in range(MAX_ROUNDS):
        now = reuse(_to_smallest(_to_smallest(now, larger_side=True), larger_side=False))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("high").alias("account"), F.col("low").alias("group_id"))
        before = state
    raise RuntimeError("account groups did not settle")


def link_user_accounts(actions: DataFrame) -> DataFrame:
    """Per user the group of accounts that sessions connect, over any number of steps.

    Two users are linked if rows of one session carry both. ``group_id`` is the
    group's smallest user id, ``session_count`` the distinct sessions of all its
    users. Rows without session or user take no part. A session with k users
    adds k - 1 links, all to its smallest user.
    """
    known = actions.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
    pairs = reuse(known.select("session_id", "user_id").distinct())
    first = pairs.groupBy("session_id").agg(F.min("user_id").alias("low"), F.max("user_id").alias("most"))
    mixed = first.where(F.col("low") < F.col("most")).select("session_id", "low")
    groups = connected_groups(pairs.join(mixed, "session_id").select("low", F.col("user_id").alias("high")))
    groups = groups.withColumnRenamed("account", "user_id")

    def grouped(users: DataFrame) -> DataFrame:
        return users.join(groups, "user_id", "left").withColumn("group_id", F.coalesce("group_id", "user_id"))

    sessions = first.groupBy(F.col("low").alias("user_id")).agg(F.count("*").alias("n"))
    users = grouped(pairs.select("user_id").distinct())
    sizes = users.groupBy("group_id").agg(F.count("*").alias("group_size"))
    counts = grouped(sessions).groupBy("group_id").agg(F.sum("n").cast("bigint").alias("session_count"))
    return users.join(sizes, "group_id").join(counts, "group_id").select(
        "user_id", "group_id", "group_size", "session_count"
    )

"""Stored layouts of the five result tables.

Times print as 'yyyy-MM-dd HH:mm:ss' through a cast to string, which does not
go through the session time zone. Sets and id lists print as comma lists;
an empty or missing list is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.operators.stats import STATS_COLUMNS
from visitflow.sources.schemas import LIST_COLUMNS


def comma_list(c: Column | str) -> Column:
    """Array to 'a,b,c' in array order; NULL for a NULL or empty array."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.array_join(c.cast("array<string>"), ","), F.lit(""))


def format_stats(stats: DataFrame) -> DataFrame:
    """``session_aggr_stat``: taskid, session_count and the 15 ratios."""
    return stats.select("taskid", *STATS_COLUMNS)


def format_sample(sample: DataFrame) -> DataFrame:
    """``session_random_extract``: one row per sampled session."""
    return sample.select(
        "taskid",
        F.col("session_id").alias("sessionid"),
        F.col("start_time").cast("string").alias("start_time"),
        comma_list("search_keywords").alias("search_keywords"),
        comma_list("click_category_ids").alias("click_category_ids"),
    )


def format_details(details: DataFrame) -> DataFrame:
    """``session_detail``: one row per reported action."""
    return details.select(
        "taskid",
        F.col("user_id").alias("userid"),
        F.col("session_id").alias("sessionid"),
        F.col("page_id").alias("pageid"),
        F.col("action_time").cast("string").alias("action_time"),
        "search_keyword",
        "click_category_id",
        "click_product_id",
        *[comma_list(c).alias(c) for c in LIST_COLUMNS],
    )


def format_top_categories(top: DataFrame) -> DataFrame:
    """``top10_category``: taskid, categoryid and the three counts."""
    return top.select(
        "taskid",
        F.col("category_id").alias("categoryid"),
        "click_count",
        "order_count",
        "pay_count",
    )


def format_category_stats(stats: DataFrame) -> DataFrame:
    return format_top_categories(stats)


def format_top_sessions(top: DataFrame) -> DataFrame:
    """``top10_session``: taskid, categoryid, sessionid and click_count."""
    return top.select(
        "taskid",
        F.col("category_id").alias("categoryid"),
        F.col("session_id").alias("sessionid"),
        "click_count",
    )

"""Ready-to-run reports over a folder of tables.

Each function takes a SparkSession and the folder holding
``user_visit_action.parquet``, ``user_info.parquet`` and
``analysis_task.parquet``, and returns its result as a DataFrame. Parameters
default to the standard report settings and can be overridden by keyword.
Reports that write (loads, task runs, streams) write to a new folder under
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import (
    accounts,
    approx,
    baskets,
    categories,
    navigation,
    pageflow,
    quality,
    recommendations,
    sampling,
    sessions,
    stats,
    trends,
    visits,
)
from visitflow.operators import filters as flt
from visitflow.operators.actions import actions_in_date_range as _in_range
from visitflow.operators.actions import normalize_actions as _normalize
from visitflow.operators.tasks import decode_task_params as _decode
from visitflow.plans import erasure, jobs
from visitflow.plans.storage import reuse, scratch_folder
from visitflow.plans.task_plan import TaskPlan, plan_task
from visitflow.sources import read_actions as _read_actions
from visitflow.sources import read_tasks, read_users
from visitflow.sources import loaders
from visitflow.sources.schemas import ACTION_COLUMNS
from visitflow.streaming import jobs as streams

# Task analysed by the single-task reports unless another is given.
DEFAULT_TASK = 3


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def actions(spark: SparkSession, folder: str) -> DataFrame:
    return _read_actions(spark, _path(folder, "user_visit_action"))


def users(spark: SparkSession, folder: str) -> DataFrame:
    return read_users(spark, _path(folder, "user_info"))


def tasks(spark: SparkSession, folder: str) -> DataFrame:
    return read_tasks(spark, _path(folder, "analysis_task"))


def typed_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed actions that belong to a session."""
    return _normalize(actions(spark, folder)).where(F.col("session_id").isNotNull())


def all_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.aggregate_sessions(typed_actions(spark, folder))


def known_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.enrich_sessions(all_sessions(spark, folder), users(spark, folder))


def action_stream_source(folder: str) -> str:
    """The action table as a stream source: its folder, or a one-file glob."""
    path = _path(folder, "user_visit_action")
    if os.path.isdir(path):
        return path
    parent, name = path.rsplit("/", 1)
    return f"{parent}/{{{name}}}"


def _plan(spark: SparkSession, folder: str, task_id: int) -> TaskPlan:
    return plan_task(actions(spark, folder), users(spark, folder), tasks(spark, folder), task_id)


# -- sources and typing -------------------------------------------------------------


def read_actions(spark: SparkSession, folder: str) -> DataFrame:
    return actions(spark, folder)


def actions_in_date_range(
    spark: SparkSession,
    folder: str,
    start: dt.date | str | None = "2024-03-10",
    end: dt.date | str | None = "2024-03-16",
) -> DataFrame:
    return _in_range(actions(spark, folder), start, end)


def normalize_actions(spark: SparkSession, folder: str) -> DataFrame:
    return _normalize(actions(spark, folder))


def quarantine_bad_actions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quarantine_bad_actions(actions(spark, folder))


def action_log_quality_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return quality.action_log_quality_by_date(actions(spark, folder))


def late_actions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_actions(actions(spark, folder))


def decode_task_params(spark: SparkSession, folder: str) -> DataFrame:
    return _decode(tasks(spark, folder))


def load_action_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    root = target or scratch_folder(spark, "action-log")
    result = loaders.load_action_log(
        actions(spark, folder), f"{root}/user_visit_action", f"{root}/quarantine"
    )
    return result.table


def load_user_info(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    root = target or scratch_folder(spark, "user-info")
    result = loaders.load_user_info(users(spark, folder), f"{root}/user_info", f"{root}/quarantine")
    return result.table


# -- sessions ---------------------------------------------------------------------------


def aggregate_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return all_sessions(spark, folder)


def enrich_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return known_sessions(spark, folder)


def sessions_without_known_user(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.sessions_without_known_user(all_sessions(spark, folder), users(spark, folder))


def session_user_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_user_conflicts(typed_actions(spark, folder))


def user_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.user_session_summary(all_sessions(spark, folder), users(spark, folder))


def keyword_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.keyword_session_counts(all_sessions(spark, folder))


def visit_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return stats.visit_length_histogram(known_sessions(spark, folder))


def step_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return stats.step_length_histogram(known_sessions(spark, folder))


def session_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.session_stats(known_sessions(spark, folder))


def daily_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.daily_session_stats(known_sessions(spark, folder))


def session_stats_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return stats.session_stats(known_sessions(spark, folder), ["city"])


def session_stats_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    return stats.session_stats(known_sessions(spark, folder), ["sex"])


def hourly_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.hourly_session_counts(known_sessions(spark, folder))


def sample_sessions(
    spark: SparkSession, folder: str, n: int = 1000, seed: int = 7
) -> DataFrame:
    sample = sampling.sample_sessions(known_sessions(spark, folder), n, seed)
    return sample.select("session_id", "start_date", "start_hour")


# -- filters ----------------------------------------------------------------------------


def filter_sessions_by_age(
    spark: SparkSession, folder: str, lo: int | None = 20, hi: int | None = 35
) -> DataFrame:
    return flt.filter_age(known_sessions(spark, folder), lo, hi)


def filter_sessions_by_profession(
    spark: SparkSession, folder: str, values=("teacher", "engineer")
) -> DataFrame:
    return flt.filter_professionals(known_sessions(spark, folder), list(values))


def filter_sessions_by_city(
    spark: SparkSession, folder: str, values=("Cormorport", "Velelzan", "Isros")
) -> DataFrame:
    return flt.filter_cities(known_sessions(spark, folder), list(values))


def filter_sessions_by_sex(spark: SparkSession, folder: str, value: str | None = "female") -> DataFrame:
    return flt.filter_sex(known_sessions(spark, folder), value)


def filter_sessions_by_keyword(
    spark: SparkSession, folder: str, values=("耳机", "wireless mouse")
) -> DataFrame:
    return flt.filter_keywords(known_sessions(spark, folder), list(values))


def filter_sessions_by_category(
    spark: SparkSession, folder: str, ids=(126, 272, 150)
) -> DataFrame:
    return flt.filter_categories(known_sessions(spark, folder), list(ids))


# -- categories and products --------------------------------------------------------


def visited_categories(spark: SparkSession, folder: str) -> DataFrame:
    return categories.visited_categories(typed_actions(spark, folder))


def category_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_click_counts(typed_actions(spark, folder))


def category_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_order_counts(typed_actions(spark, folder))


def category_pay_counts(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_pay_counts(typed_actions(spark, folder))


def category_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_action_counts(typed_actions(spark, folder))


def rank_categories(spark: SparkSession, folder: str) -> DataFrame:
    return categories.rank_categories(category_action_counts(spark, folder))


def top_categories(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return categories.top_categories(category_action_counts(spark, folder), n)


def session_category_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return categories.session_category_clicks(typed_actions(spark, folder))


def top_sessions_per_category(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return categories.top_sessions(session_category_clicks(spark, folder), n)


def top_category_session_clicks(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return categories.top_category_session_clicks(
        session_category_clicks(spark, folder), top_categories(spark, folder, n)
    )


def top_categories_per_day(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return categories.top_categories_per_day(typed_actions(spark, folder), n)


def top_categories_by_city(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return categories.top_categories_by_group(
        typed_actions(spark, folder), known_sessions(spark, folder), "city", n
    )


def product_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return categories.product_action_counts(typed_actions(spark, folder))


def top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return categories.top_products(typed_actions(spark, folder), n)


def category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_funnel(typed_actions(spark, folder))


def category_session_reach(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_session_reach(typed_actions(spark, folder))


def category_trend_breaks(
    spark: SparkSession, folder: str, start: dt.date | str = "2024-03-01", end: dt.date | str = "2024-03-31"
) -> DataFrame:
    return trends.category_trend_breaks(_normalize(_in_range(actions(spark, folder), start, end)), start, end)


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_ordered_together(typed_actions(spark, folder))


def recommend_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return recommendations.recommend_products(typed_actions(spark, folder), n)


# -- visitors over time -----------------------------------------------------------------


def link_user_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.link_user_accounts(typed_actions(spark, folder))


def search_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return visits.search_attribution(typed_actions(spark, folder))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    return visits.user_retention(typed_actions(spark, folder))


def split_idle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return visits.split_idle_sessions(typed_actions(spark, folder))


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return visits.peak_concurrent_sessions(split_idle_sessions(spark, folder))


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    return navigation.page_importance(typed_actions(spark, folder))


# -- approximate --------------------------------------------------------------------------


def approx_visit_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_visit_length_quantiles(known_sessions(spark, folder))


def approx_distinct_users_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_users_per_category(typed_actions(spark, folder))


def approx_distinct_sessions_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_sessions_per_day(typed_actions(spark, folder))


def approx_heavy_hitter_categories(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_heavy_hitter_categories(typed_actions(spark, folder))


# -- one analysis request -------------------------------------------------------------


def filter_sessions_for_task(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    return _plan(spark, folder, task_id).sessions.drop("taskid")


def task_session_actions(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    return _plan(spark, folder, task_id).session_actions.drop("taskid")


def sampled_session_actions(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    plan = _plan(spark, folder, task_id)
    return plan.actions_of(plan.sample, bounded=True).select(*ACTION_COLUMNS)


def top_session_actions(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    plan = jobs.materialize(_plan(spark, folder, task_id))
    ids = plan.top_sessions.select("taskid", "session_id").distinct()
    return plan.actions_of(ids, bounded=True).select(*ACTION_COLUMNS)


def sample_quotas(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    return _plan(spark, folder, task_id).quotas.drop("taskid")


def task_session_stats(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    return _plan(spark, folder, task_id).result_table("session_aggr_stat")


def task_session_sample(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    return _plan(spark, folder, task_id).result_table("session_random_extract")


def task_session_details(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    return jobs.materialize(_plan(spark, folder, task_id)).result_table("session_detail")


def task_top_categories(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    return _plan(spark, folder, task_id).result_table("top10_category")


def task_top_sessions(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    return _plan(spark, folder, task_id).result_table("top10_session")


def task_category_stats(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    return _plan(spark, folder, task_id).formatted_category_stats()


def run_session_task(
    spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK, target: str | None = None
) -> DataFrame:
    root = target or scratch_folder(spark, "results")
    return jobs.run_session_task(
        actions(spark, folder), users(spark, folder), tasks(spark, folder), task_id, root
    )


def run_all_tasks(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    root = target or scratch_folder(spark, "results")
    return jobs.run_all_tasks(actions(spark, folder), users(spark, folder), tasks(spark, folder), root)


def erase_user_data(
    spark: SparkSession, folder: str, user_ids=(77, 101), target: str | None = None
) -> DataFrame:
    """Load the log and the users, run one task, then remove users from all of it."""
    root = target or scratch_folder(spark, "erasure")
    load_action_log(spark, folder, f"{root}/log")
    load_user_info(spark, folder, f"{root}/users")
    run_session_task(spark, folder, target=f"{root}/results")
    stored = erasure.StoredTables(
        actions=f"{root}/log/user_visit_action",
        action_quarantine=f"{root}/log/quarantine",
        users=f"{root}/users/user_info",
        user_quarantine=f"{root}/users/quarantine",
        results=f"{root}/results",
        notes=f"{root}/notes",
    )
    return erasure.erase_user_data(spark, list(user_ids), stored)


def task_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The requests that a run of all tasks sets aside, each with its error."""
    root = target or scratch_folder(spark, "results")
    return jobs.write_task_quarantine(decode_task_params(spark, folder), root)


def multi_task_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.multi_task_top_categories(
        actions(spark, folder), users(spark, folder), tasks(spark, folder)
    )


def page_flow_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion along the flows of all page requests, from both request tables."""
    flows = read_tasks(spark, _path(folder, "page_flow_task"))
    raw_tasks = tasks(spark, folder).unionByName(flows)
    page = pageflow.page_tasks(raw_tasks)
    usable = page.where(F.col("error").isNull()).select(
        F.col("task_id").alias("taskid"), *[c for c in page.columns if c not in ("task_id", "error")]
    )
    plan = TaskPlan(actions(spark, folder), users(spark, folder), reuse(usable))
    return pageflow.page_flow_conversion(plan.shared_actions, raw_tasks)


# -- streaming ------------------------------------------------------------------------------


def _stream_work(spark: SparkSession, name: str, work: str | None) -> str:
    return work or scratch_folder(spark, name)


def stream_ingest_actions(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    root = _stream_work(spark, "stream-ingest", work)
    return streams.stream_ingest_actions(
        spark, action_stream_source(folder), f"{root}/user_visit_action", f"{root}/quarantine", root
    )


def stream_category_action_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    root = _stream_work(spark, "stream-categories", work)
    return streams.stream_category_action_counts(spark, action_stream_source(folder), root)


def stream_top_categories(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    root = _stream_work(spark, "stream-top", work)
    return streams.stream_top_categories(spark, action_stream_source(folder), root)


def stream_session_rollup(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    root = _stream_work(spark, "stream-sessions", work)
    return streams.stream_session_rollup(spark, action_stream_source(folder), root)


def stream_session_stats(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    root = _stream_work(spark, "stream-stats", work)
    return streams.stream_session_stats(
        spark, action_stream_source(folder), users(spark, folder), root
    )


def stream_hourly_session_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    root = _stream_work(spark, "stream-hourly", work)
    return streams.stream_hourly_session_counts(
        spark, action_stream_source(folder), users(spark, folder), root
    )


def stream_action_quality_by_date(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    root = _stream_work(spark, "stream-quality", work)
    return streams.stream_action_quality_by_date(spark, action_stream_source(folder), root)


def stream_order_payments(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    root = _stream_work(spark, "stream-orders", work)
    return streams.stream_order_payments(spark, action_stream_source(folder), root)

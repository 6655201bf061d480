"""Approximate aggregates within their stated bounds; page flow against brute force."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import table_folder
from tests.fixtures import tasks_df
from visitflow import reports
from visitflow.operators.pageflow import page_flow_conversion, page_transitions
from visitflow.plans.task_plan import TaskPlan, usable_task_table
from visitflow.operators.tasks import decode_task_params
from visitflow.sources.schemas import ACTION_SCHEMA, USER_SCHEMA

FOLDER = table_folder("sf0.01")


def close(estimate, exact):
    return abs(estimate - exact) <= (5 if exact < 100 else 0.05 * exact)


def test_distinct_estimates(spark):
    typed = reports.typed_actions(spark, FOLDER)
    est = {r[0]: r[1] for r in reports.approx_distinct_users_per_category(spark, FOLDER).collect()}
    exact = {r[0]: r[1] for r in reports.category_session_reach(spark, FOLDER).select("category_id", "user_count").collect()}
    assert est.keys() == exact.keys()
    assert all(close(est[k], exact[k]) for k in exact)
    per_day = reports.approx_distinct_sessions_per_day(spark, FOLDER).collect()
    truth = typed.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count_distinct("session_id").alias("s"), F.count_distinct("user_id").alias("u")
    )
    truth = {r["date"]: (r["s"], r["u"]) for r in truth.collect()}
    assert {r["date"] for r in per_day} == truth.keys()
    for r in per_day:
        assert close(r["session_count"], truth[r["date"]][0])
        assert close(r["user_count"], truth[r["date"]][1])


def test_quantiles_rank_error(spark):
    sessions = reports.known_sessions(spark, FOLDER).where(F.col("visit_length").isNotNull())
    by_day = {}
    for r in sessions.select(F.to_date("start_time").alias("d"), "visit_length").collect():
        by_day.setdefault(r["d"], []).append(r["visit_length"])
    for r in reports.approx_visit_length_quantiles(spark, FOLDER).collect():
        values = by_day[r["start_date"]]
        m = len(values)
        assert r["session_count"] == m
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            assert v in values
            assert sum(x <= v for x in values) >= math.floor((q - 0.01) * m)
            assert sum(x < v for x in values) <= math.ceil((q + 0.01) * m)


def test_heavy_hitters(spark):
    typed = reports.typed_actions(spark, FOLDER).where(F.col("click_category_id").isNotNull())
    counts = Counter(r[0] for r in typed.select("click_category_id").collect())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in reports.approx_heavy_hitter_categories(spark, FOLDER).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= got.keys()
    assert all(counts[c] >= 0.009 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def brute_transitions(rows):
    by_session = {}
    for r in rows:
        if r["session_id"] and r["action_time"] and r["page_id"] is not None:
            by_session.setdefault(r["session_id"], []).append((r["action_time"], r["page_id"]))
    pairs = Counter()
    for views in by_session.values():
        views.sort()
        pairs.update((a[1], b[1]) for a, b in zip(views, views[1:]))
    return pairs


def test_transitions_match_brute_force(spark):
    typed = reports.typed_actions(spark, FOLDER)
    got = Counter(
        (r["from_page"], r["to_page"]) for r in page_transitions(typed).collect()
    )
    assert got == brute_transitions(typed.collect())


def test_page_flow_named_steps(spark):
    # Made-up sessions walking pages 1 -> 2 -> 3 with some drop-outs.
    times = ["2024-01-01 10:00:0%d" % i for i in range(6)]
    walks = {"a": [1, 2, 3], "b": [1, 2], "c": [1, 5], "d": [2, 3], "e": [1, 2, 3]}
    rows = []
    for s, pages in walks.items():
        for i, p in enumerate(pages):
            rows.append(("2024-01-01", 1, s, p, times[i], None, None, None, None, None, None, None))
    actions = spark.createDataFrame(rows, ACTION_SCHEMA)
    users = spark.createDataFrame([(1, "u", "U", 30, "x", "c", "m")], USER_SCHEMA)
    tasks = tasks_df(spark, {1: {"startDate": ["2024-01-01"], "endDate": ["2024-01-01"], "targetPageFlow": ["1,2,3"]}})
    tasks = tasks.withColumn("task_type", F.lit("page"))
    plan = TaskPlan(actions, users, usable_task_table(decode_task_params(tasks)))
    out = {r["step"]: (r["from_views"], r["transitions"], r["conversion_rate"])
           for r in page_flow_conversion(plan.session_actions, tasks).collect()}
    assert out == {1: (4, 3, 0.75), 2: (4, 3, 0.75)}

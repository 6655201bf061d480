"""Requests that pick the same sessions share their rows until the results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import both_days, tasks_df, users_df
from visitflow.operators.pageflow import page_flow_conversion
from visitflow.operators.tasks import decode_task_params
from visitflow.plans.task_plan import TaskPlan, usable_task_table
from visitflow.sources.schemas import ACTION_SCHEMA

# Made-up views of one session over midnight: (delivery day, time, page). The third came a day late.
VIEWS = [
    ("2024-01-01", "2024-01-01 23:58:00", 1),
    ("2024-01-01", "2024-01-01 23:59:00", 2),
    ("2024-01-02", "2024-01-01 23:59:30", 3),
    ("2024-01-02", "2024-01-02 00:01:00", 2),
]


def plan_of(spark, params):
    rows = [(day, 1, "s", page, time, None, page, None, None, None, None, None) for day, time, page in VIEWS]
    tasks = tasks_df(spark, params).withColumn("task_type", F.lit("page"))
    return TaskPlan(spark.createDataFrame(rows, ACTION_SCHEMA), users_df(spark), usable_task_table(decode_task_params(tasks))), tasks


def test_page_rows_are_shuffled_once_for_all_requests(spark):
    plan, _ = plan_of(spark, {i: both_days() for i in range(30)})
    assert plan.shared_actions.count() == 4 and plan.session_actions.count() == 120


def test_each_request_sees_the_steps_of_its_own_days(spark):
    first, second = {"startDate": ["2024-01-01"], "endDate": ["2024-01-01"]}, {"startDate": ["2024-01-02"], "endDate": ["2024-01-02"]}
    plan, tasks = plan_of(spark, {1: both_days(), 2: first, 3: second, 4: both_days(sex="male"), 5: both_days(sex="female"), 6: {}})
    found = {}
    for r in page_flow_conversion(plan.shared_actions, tasks).collect():
        found.setdefault(r["taskid"], set()).add((r["from_page"], r["to_page"], r["from_views"], r["transitions"]))
    whole = {(1, 2, 1, 1), (2, 3, 2, 1), (3, 2, 1, 1)}
    assert found == {1: whole, 2: {(1, 2, 1, 1)}, 3: {(3, 2, 1, 1)}, 4: whole, 6: whole}
    assert sorted((r["taskid"], r["step_length"]) for r in plan.sessions.collect()) == [(1, 4), (2, 2), (3, 2), (4, 4), (6, 4)]

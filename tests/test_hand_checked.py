"""The hand-worked fixture: sessions, shares, categories, top sessions, sample."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import actions_df, both_days, tasks_df, users_df
from visitflow.plans.task_plan import TaskError, plan_task


def plan(spark, params=None, task_id=1):
    tasks = tasks_df(spark, {task_id: params if params is not None else both_days()})
    return plan_task(actions_df(spark), users_df(spark), tasks, task_id)


def test_sessions_durations_and_steps(spark):
    rows = {r["session_id"]: r for r in plan(spark).sessions.collect()}
    assert set(rows) == {"s1", "s2", "s3", "s5"}, "the unknown user's session drops out"
    got = {s: (r["visit_length"], r["step_length"]) for s, r in rows.items()}
    assert got == {"s1": (3, 4), "s2": (31, 4), "s3": (0, 1), "s5": (2410, 2)}
    assert rows["s1"]["search_keywords"] == ["hotpot", "hotpot fish"]
    assert rows["s1"]["click_category_ids"] == [1, 12]


def test_stats_shares(spark):
    row = plan(spark).result_table("session_aggr_stat").first().asDict()
    assert row["session_count"] == 4
    nonzero = {k: v for k, v in row.items() if k.endswith("_ratio") and v}
    assert nonzero == {
        "visit_length_1s_3s_ratio": 0.25,
        "visit_length_30s_60s_ratio": 0.25,
        "visit_length_30m_ratio": 0.25,
        "step_length_1_3_ratio": 0.5,
        "step_length_4_6_ratio": 0.5,
    }


def test_top_categories_in_order(spark):
    top = plan(spark).top_categories.orderBy("category_rank").collect()
    got = [(r["category_id"], r["click_count"], r["order_count"], r["pay_count"]) for r in top]
    assert got == [(1, 3, 1, 0), (12, 2, 0, 1), (0, 1, 0, 0), (7, 0, 2, 1)]


def test_top_sessions(spark):
    rows = plan(spark).top_sessions.orderBy("category_id", "session_rank").collect()
    got = [(r["category_id"], r["session_id"], r["click_count"]) for r in rows]
    assert got == [(0, "s3", 1), (1, "s2", 2), (1, "s1", 1), (12, "s1", 1), (12, "s5", 1)]


def test_everything_sampled_and_details_once(spark):
    p = plan(spark)
    assert sorted(r["sessionid"] for r in p.result_table("session_random_extract").collect()) == [
        "s1",
        "s2",
        "s3",
        "s5",
    ]
    details = p.result_table("session_detail")
    assert details.count() == 11
    times = {r["action_time"] for r in details.collect()}
    assert "2024-01-01 09:00:00" in times, "times print with a two-digit hour"


def test_end_bound_clips_a_session(spark):
    params = {"startDate": ["2024-01-01"], "endDate": ["2024-01-01"]}
    rows = {r["session_id"]: r for r in plan(spark, params).sessions.collect()}
    assert (rows["s5"]["visit_length"], rows["s5"]["step_length"]) == (0, 1)


@pytest.mark.parametrize(
    "extra, expected",
    [
        ({"startAge": "20", "endAge": "30"}, {"s1", "s2", "s3"}),
        ({"startAge": "20"}, {"s1", "s2", "s3", "s5"}),
        ({"keywords": "hotpot"}, {"s1"}),
        ({"keywords": "fish"}, set()),
        ({"categoryIds": "7"}, set()),
        ({"categoryIds": "1,x,,12"}, {"s1", "s2", "s5"}),
        ({"sex": "female"}, {"s2", "s5"}),
        ({"sex": "female,male"}, set()),
        ({"professionals": "teacher"}, {"s1", "s3"}),
    ],
)
def test_filters(spark, extra, expected):
    got = {r["session_id"] for r in plan(spark, both_days(**extra)).sessions.collect()}
    assert got == expected


def test_only_element_zero_counts(spark):
    params = both_days()
    params["cities"] = ["city1", "city2"]
    got = {r["session_id"] for r in plan(spark, params).sessions.collect()}
    assert got == {"s1", "s3", "s5"}


def test_reversed_range_selects_nothing_but_has_a_stats_row(spark):
    params = {"startDate": ["2024-01-02"], "endDate": ["2024-01-01"]}
    p = plan(spark, params)
    row = p.result_table("session_aggr_stat").first()
    assert row["session_count"] == 0 and row["step_length_1_3_ratio"] == 0.0
    assert p.result_table("top10_category").count() == 0
    assert p.result_table("session_random_extract").count() == 0


@pytest.mark.parametrize(
    "param, code",
    [(None, "no_param"), ("{broken", "bad_json"), ('["2024-01-01"]', "bad_json"),
     ({"startDate": ["2024-1-1"]}, "bad_date"), ({"startAge": ["abc"], "endAge": ["3"]}, "bad_age")],
)
def test_unusable_tasks_raise(spark, param, code):
    tasks = tasks_df(spark, {5: param})
    with pytest.raises(TaskError, match=code):
        plan_task(actions_df(spark), users_df(spark), tasks, 5)


def test_unknown_task_raises(spark):
    with pytest.raises(TaskError, match="unknown"):
        plan_task(actions_df(spark), users_df(spark), tasks_df(spark, {1: both_days()}), 2)


def test_results_do_not_depend_on_partitioning(spark):
    base = plan(spark).result_table("top10_session")
    shuffled_actions = actions_df(spark).repartition(7).orderBy(F.rand(3))
    tasks = tasks_df(spark, {1: both_days()})
    again = plan_task(shuffled_actions, users_df(spark), tasks, 1).result_table("top10_session")
    assert sorted(base.collect()) == sorted(again.collect())


def test_combined_filter_equals_task_selection(spark):
    from visitflow.operators.filters import filter_sessions
    from visitflow.operators.sessions import aggregate_sessions, enrich_sessions
    from visitflow.operators.actions import normalize_actions

    params = both_days(sex="female", categoryIds="12,1")
    via_task = {r["session_id"] for r in plan(spark, params).sessions.collect()}
    enriched = enrich_sessions(aggregate_sessions(normalize_actions(actions_df(spark))), users_df(spark))
    direct = filter_sessions(enriched, {"sex": "female", "category_ids": [12, 1]})
    assert via_task == {r["session_id"] for r in direct.collect()} == {"s2", "s5"}

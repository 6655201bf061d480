"""Reports on a small log whose results are worked out by hand.

All sessions, users and keywords are made up for the tests.
"""

from __future__ import annotations

import pytest

from tests.compare import plain
from tests.fixtures import ACTIONS, action_rows, actions_df, users_df
from visitflow.operators import categories, sessions, stats
from visitflow.operators.actions import normalize_actions

MORE = [
    ("s6", 2, "2024-01-01 12:00:00", "hotpot", None, None, None),
    ("s6", None, "2024-01-01 12:00:05", "hotpot", None, None, None),
    ("s7", 3, "2024-01-02 8:00:00", None, 7, None, None),
    ("s7", 2, "2024-01-02 8:00:10", None, 7, None, None),
    ("s8", None, "2024-01-02 9:00:00", None, None, None, None),
]


@pytest.fixture(scope="module")
def actions(spark):
    return normalize_actions(actions_df(spark, action_rows(ACTIONS + MORE))).cache()


@pytest.fixture(scope="module")
def rolled_up(actions):
    return sessions.aggregate_sessions(actions).cache()


def rows_of(df):
    return sorted((tuple(map(plain, r)) for r in df.collect()), key=repr)


def test_sessions_with_several_users(actions):
    assert rows_of(sessions.session_user_conflicts(actions)) == [("s7", (2, 3), 2)]


def test_sessions_that_the_user_join_drops(spark, rolled_up):
    found = sessions.sessions_without_known_user(rolled_up, users_df(spark))
    assert rows_of(found.select("session_id", "reason")) == [("s4", "unknown_user"), ("s8", "no_user")]


def test_what_each_user_did(spark, rolled_up):
    assert rows_of(sessions.user_session_summary(rolled_up, users_df(spark))) == [
        (1, 2, 5, 3, "2024-01-01 09:00:00", 20, "teacher", "city1", "male"),
        (2, 3, 8, 46, "2024-01-01 10:00:00", 30, "doctor", "city2", "female"),
        (3, 1, 2, 2410, "2024-01-01 23:59:50", 31, None, "city1", "female"),
    ]


def test_sessions_and_users_of_each_keyword(rolled_up):
    assert rows_of(sessions.keyword_session_counts(rolled_up)) == [("hotpot fish", 1, 1), ("hotpot", 2, 2)]


def test_products_by_clicks_orders_and_payments(actions):
    assert rows_of(categories.product_action_counts(actions)) == sorted(
        [(0, 1, 0, 0), (1, 0, 1, 0), (7, 0, 2, 1), (10, 3, 0, 0), (12, 0, 0, 1), (70, 2, 0, 0), (120, 3, 0, 0)], key=repr
    )
    top = categories.top_products(actions, 3)
    assert [r[0] for r in sorted(map(tuple, top.collect()), key=lambda r: r[-1])] == [10, 120, 70]


def test_hottest_categories_of_each_day(actions):
    assert rows_of(categories.top_categories_per_day(actions, 2)) == [
        ("2024-01-01", 1, 3, 1, 0, 1), ("2024-01-01", 12, 3, 0, 0, 2),
        ("2024-01-02", 12, 0, 0, 1, 2), ("2024-01-02", 7, 2, 0, 0, 1),
    ]


def test_orders_count_in_the_funnel_only_after_a_click(actions):
    assert rows_of(categories.category_funnel(actions)) == [
        (0, 1, 0, 0, 0.0, 0.0), (1, 2, 1, 0, 0.5, 0.0), (12, 3, 0, 0, 0.0, 0.0), (7, 1, 0, 0, 0.0, 0.0),
    ]


def test_shares_of_each_city(spark, rolled_up):
    known = sessions.enrich_sessions(rolled_up, users_df(spark))
    found = {r["city"]: {k: v for k, v in r.asDict().items() if v and k != "city"} for r in stats.session_stats(known, ["city"]).collect()}
    assert found == {
        "city1": {"session_count": 3, "visit_length_1s_3s_ratio": 0.33, "visit_length_30m_ratio": 0.33, "step_length_1_3_ratio": 0.67, "step_length_4_6_ratio": 0.33},
        "city2": {
            "session_count": 3, "visit_length_4s_6s_ratio": 0.33, "visit_length_10s_30s_ratio": 0.33, "visit_length_30s_60s_ratio": 0.33,
            "step_length_1_3_ratio": 0.67, "step_length_4_6_ratio": 0.33,
        },
    }

"""Small hand-made tables whose results are worked out by hand.

All ids, names, times and keywords are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from visitflow.sources.schemas import ACTION_SCHEMA, TASK_SCHEMA, USER_SCHEMA

# (session, user, action_time, keyword, click category, order ids, pay ids)
ACTIONS = [
    ("s1", 1, "2024-01-01 9:00:00", "hotpot fish", None, None, None),
    ("s1", 1, "2024-01-01 9:00:01", "hotpot", None, None, None),
    ("s1", 1, "2024-01-01 9:00:02", None, 12, None, None),
    ("s1", 1, "2024-01-01 9:00:03", None, 1, None, None),
    ("s2", 2, "2024-01-01 10:00:00", None, 1, None, None),
    ("s2", 2, "2024-01-01 10:00:10", None, 1, None, None),
    ("s2", 2, "2024-01-01 10:00:30", None, None, "1,7,7", None),
    ("s2", 2, "2024-01-01 10:00:31", None, None, None, "7"),
    ("s3", 1, "2024-01-01 10:15:00", None, 0, None, None),
    ("s4", 99, "2024-01-01 11:00:00", None, 12, None, None),
    ("s5", 3, "2024-01-01 23:59:50", None, 12, None, None),
    ("s5", 3, "2024-01-02 0:40:00", None, None, None, "12"),
]

USERS = [
    (1, "u1", "User One", 20, "teacher", "city1", "male"),
    (2, "u2", "User Two", 30, "doctor", "city2", "female"),
    (3, "u3", "User Three", 31, None, "city1", "female"),
]


def action_rows(rows=ACTIONS) -> list[tuple]:
    out = []
    for session, user, time, keyword, click, orders, pays in rows:
        date = time.split(" ")[0]
        out.append(
            (
                date,
                user,
                session,
                1,
                time,
                keyword,
                click,
                None if click is None else click * 10,
                orders,
                None if orders is None else orders,
                pays,
                None if pays is None else pays,
            )
        )
    return out


def actions_df(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else action_rows(), ACTION_SCHEMA)


def users_df(spark: SparkSession, rows=USERS) -> DataFrame:
    return spark.createDataFrame(rows, USER_SCHEMA)


def tasks_df(spark: SparkSession, params: dict[int, dict | str | None]) -> DataFrame:
    rows = []
    for task_id, p in params.items():
        text = p if isinstance(p, str) or p is None else json.dumps(p)
        rows.append((task_id, f"task {task_id}", "2024-01-01 00:00:00", None, None, "session", "created", text))
    return spark.createDataFrame(rows, TASK_SCHEMA)


def both_days(**extra) -> dict:
    params = {"startDate": ["2024-01-01"], "endDate": ["2024-01-02"]}
    params.update({k: [v] for k, v in extra.items()})
    return params

"""Visits, open sessions, credited searches and retention on rows worked out by hand.

All sessions, times and keywords are made up for the tests.
"""

from __future__ import annotations

import random

from tests.compare import plain
from visitflow.operators.visits import (
    peak_concurrent_sessions,
    search_attribution,
    split_idle_sessions,
    user_retention,
)

SCHEMA = (
    "session_id string, user_id long, time string, search_keyword string, "
    "order_category_ids array<long>, pay_category_ids array<long>"
)


def acts(spark, rows):
    padded = [(*r, *[None] * (6 - len(r))) for r in rows]
    df = spark.createDataFrame(padded, SCHEMA)
    return df.selectExpr("* except (time)", "cast(time as timestamp_ntz) as action_time")


def rows_of(df):
    return sorted((tuple(map(plain, r)) for r in df.collect()), key=repr)


def test_a_pause_of_more_than_half_an_hour_splits_a_session(spark):
    rows = [
        ("a", 1, "2024-01-01 23:50:00"), ("a", None, "2024-01-02 00:20:00"), ("a", 1, "2024-01-02 00:20:00"),
        ("a", 1, "2024-01-02 00:50:01"), ("b", 1, "1969-12-31 23:59:59"), ("b", 1, "1970-01-01 00:00:01"),
        ("c", 1, None), (None, 1, "2024-01-01 00:00:00"),
    ]
    visits = split_idle_sessions(acts(spark, rows))
    assert rows_of(visits) == [
        ("a", 1, "2024-01-01 23:50:00", "2024-01-02 00:20:00", 1800, 3),
        ("a", 2, "2024-01-02 00:50:01", "2024-01-02 00:50:01", 0, 1),
        ("b", 1, "1969-12-31 23:59:59", "1970-01-01 00:00:01", 2, 2),
    ]


def test_peak_counts_the_last_second_and_both_days_of_a_night(spark):
    rows = [
        ("a", 1, "2024-01-01 23:50:00"), ("a", 1, "2024-01-02 00:10:00"),
        ("b", 1, "2024-01-02 00:10:00"), ("b", 1, "2024-01-02 00:20:00"),
        ("c", 1, "2024-01-02 00:20:01"), ("d", 1, "2024-01-04 12:00:00"),
    ]
    peaks = peak_concurrent_sessions(split_idle_sessions(acts(spark, rows)))
    assert rows_of(peaks) == [
        ("2024-01-01", 1, "2024-01-01 23:50:00"),
        ("2024-01-02", 2, "2024-01-02 00:10:00"),
        ("2024-01-04", 1, "2024-01-04 12:00:00"),
    ]


def test_orders_are_credited_to_the_latest_search_of_their_session(spark):
    rows = [
        ("a", 1, "2024-01-01 08:00:00", None, [1], None),
        ("a", 1, "2024-01-01 09:00:00", "tea", None, None),
        ("a", 1, "2024-01-01 09:00:00", "Tea", None, None),
        ("a", 1, "2024-01-01 09:00:00", None, [], [1]),
        ("a", 1, "2024-01-03 07:00:00", None, [1], None),
        ("a", 1, "2024-01-03 07:00:00", None, [1], None),
        ("a", 1, "2024-01-03 07:00:01", "tea", [1], None),
        ("b", 1, "2024-01-01 09:30:00", None, None, [1]),
        ("b", 1, None, "lost", [1], None),
    ]
    assert rows_of(search_attribution(acts(spark, rows))) == [
        ("Tea", 1, 3, 1), ("tea", 2, 1, 0), (None, 0, 1, 1),
    ]


def test_credits_equal_a_walk_through_a_long_session(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(1500):
        time = f"2024-01-{rng.randint(1, 3):02d} {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:{rng.randint(0, 9):02d}"
        kind = rng.randrange(4)
        rows.append(("crawler", 1, time, rng.choice("xyz") if kind == 0 else None, [1] if kind == 1 else None, [2] if kind == 2 else None))
    expected, latest = {}, None
    for time in sorted({r[2] for r in rows}):
        now = [r for r in rows if r[2] == time]
        latest = min((r[3] for r in now if r[3]), default=latest)
        for r in now:
            for i, (keyword, hit) in enumerate([(r[3], r[3]), (latest, r[4]), (latest, r[5])]):
                if hit:
                    expected.setdefault(keyword, [0, 0, 0])[i] += 1
    assert rows_of(search_attribution(acts(spark, rows))) == sorted(((k, *v) for k, v in expected.items()), key=repr)


def test_retention_counts_each_user_once_a_day(spark):
    rows = [
        ("a", 1, "2024-01-01 10:00:00"), ("b", 1, "2024-01-01 11:00:00"), ("a", 1, "2024-01-03 10:00:00"),
        ("c", 2, "2024-01-01 23:00:00"), ("c", 3, "2024-01-02 00:00:01"), (None, 3, "2024-01-01 00:00:01"),
        ("d", None, "2024-01-01 10:00:00"),
    ]
    assert rows_of(user_retention(acts(spark, rows))) == [
        ("2024-01-01", 0, 2, 2, 1.0), ("2024-01-01", 2, 2, 1, 0.5), ("2024-01-02", 0, 1, 1, 1.0),
    ]

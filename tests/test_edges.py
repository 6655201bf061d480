"""Bucket edges, exact rounding, quota rounding, list and time parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import actions_df
from visitflow.functions.buckets import share
from visitflow.operators.actions import normalize_actions
from visitflow.operators.sampling import sample_quotas, sample_sessions
from visitflow.operators.stats import step_length_histogram, visit_length_histogram


def sessions_with(spark, visit=None, steps=None):
    n = len(visit or steps)
    rows = [
        (f"s{i}", (visit or [1] * n)[i], (steps or [1] * n)[i], dt.datetime(2024, 1, 1, 10))
        for i in range(n)
    ]
    schema = "session_id string, visit_length bigint, step_length bigint, start_time timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_duration_bucket_edges(spark):
    edges = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    hist = {r["bucket"]: r["session_count"] for r in visit_length_histogram(sessions_with(spark, visit=edges)).collect()}
    assert list(hist.values()) == [2, 2, 2, 2, 2, 2, 2, 2, 1]


def test_step_bucket_edges(spark):
    edges = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    hist = [r["session_count"] for r in step_length_histogram(sessions_with(spark, steps=edges)).collect()]
    assert hist == [2, 2, 2, 2, 2, 1]


def test_exact_half_up_rounding(spark):
    df = spark.createDataFrame([(29, 200), (1, 8), (0, 0), (2, 3)], "n bigint, t bigint")
    got = [r[0] for r in df.select(share(F.col("n"), F.col("t"))).collect()]
    assert got == [0.15, 0.13, 0.0, 0.67]


def test_quotas_round_down_exactly(spark):
    hourly = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 9, 29), (dt.date(2024, 1, 1), 10, 71)],
        "start_date date, start_hour int, session_count bigint",
    )
    got = sorted((r["start_hour"], r["quota"]) for r in sample_quotas(hourly, 100).collect())
    assert got == [(9, 29), (10, 71)]


def test_more_days_than_sample_size_gives_no_sample(spark):
    rows = [(f"s{d}", 1, 1, dt.datetime(2024, 1, 1, 10) + dt.timedelta(days=d)) for d in range(101)]
    sessions = spark.createDataFrame(
        rows, "session_id string, visit_length bigint, step_length bigint, start_time timestamp_ntz"
    )
    assert sample_sessions(sessions, 100).count() == 0


def test_sample_meets_quotas_without_repeats(spark):
    rows = [(f"s{i}", 1, 1, dt.datetime(2024, 1, 1 + i % 3, i % 24)) for i in range(3000)]
    sessions = spark.createDataFrame(
        rows, "session_id string, visit_length bigint, step_length bigint, start_time timestamp_ntz"
    )
    sample = sample_sessions(sessions, 100, seed=5)
    ids = [r["session_id"] for r in sample.collect()]
    # Each day holds 8 hours of 125 sessions; per_day = 100 div 3 = 33, so each
    # hour's quota is 125 * 33 div 1000 = 4.
    assert len(ids) == len(set(ids)) == 3 * 8 * (125 * 33 // 1000)
    again = sample_sessions(sessions.repartition(5), 100, seed=5)
    assert sorted(ids) == sorted(r["session_id"] for r in again.collect())


def test_list_tokens(spark):
    # Made-up dirty lists, one per row, including junk tokens.
    lists = ["1,,x,2,", " 12,12 ,+4", "", "3.0,-,null", "٣,99999999999999999999", None]
    rows = [("2024-01-01", 1, "s", 1, "2024-01-01 1:02:03", None, None, None, c, None, None, None) for c in lists]
    got = [r["order_category_ids"] for r in normalize_actions(actions_df(spark, rows)).collect()]
    assert got == [[1, 2], [12, 12, 4], [], [], [], None]


def test_times_and_dates(spark):
    # Made-up dirty time and date texts.
    times = ["2024-03-01 9:05:03", "2024-03-01 09:05:03", "2024-02-30 10:00:00", "2024-03-01 25:00:00",
             "2024-03-01 10:61:00", "2024/03/01 10:00:00", "01-03-2024 10:00:00", "n/a", "", None]
    rows = [("2024-02-30" if i == 0 else "2024-03-01", 1, "s", 1, t, "", None, None, None, None, None, None)
            for i, t in enumerate(times)]
    out = normalize_actions(actions_df(spark, rows)).collect()
    assert [r["action_time"] for r in out][:2] == [dt.datetime(2024, 3, 1, 9, 5, 3)] * 2
    assert all(r["action_time"] is None for r in out[2:])
    assert out[0]["date"] is None and out[1]["date"] == dt.date(2024, 3, 1)
    assert all(r["search_keyword"] is None for r in out)

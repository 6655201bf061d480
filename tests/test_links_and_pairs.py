"""Linked accounts, products in one order, page importance and trend breaks.

All ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from visitflow.operators.accounts import link_user_accounts
from visitflow.operators.baskets import products_ordered_together
from visitflow.operators.navigation import page_importance
from visitflow.operators.trends import category_trend_breaks


def test_accounts_are_linked_over_a_long_chain_and_a_crowded_session(spark):
    chain = [(f"s{i}", u) for i in range(39) for u in (i * 7 % 40, (i + 1) * 7 % 40)]
    crowd = [("crowd", u) for u in range(1000, 4000)]
    rows = chain * 2 + crowd + [("own", 500), ("own2", 500), (None, 501), ("x", None)]
    random.Random(1).shuffle(rows)
    found = {r["user_id"]: tuple(r)[1:] for r in link_user_accounts(spark.createDataFrame(rows, "session_id string, user_id long")).collect()}
    assert found == {u: (0, 40, 39) for u in range(40)} | {u: (1000, 3000, 1) for u in range(1000, 4000)} | {500: (500, 1, 2)}


def test_without_any_link_every_account_is_alone(spark):
    alone = spark.createDataFrame([("a", 2), ("b", 1)], "session_id string, user_id long")
    assert sorted(map(tuple, link_user_accounts(alone).collect())) == [(1, 1, 1, 1), (2, 2, 1, 1)]
    assert link_user_accounts(alone.limit(0)).collect() == []


def test_pairs_equal_a_count_over_all_orders(spark):
    rng = random.Random(2)
    orders = [[rng.randrange(12) for _ in range(rng.randrange(6))] for _ in range(300)] + [list(range(700)), [5], [5, 5], None]
    df = spark.createDataFrame([("s", o) for o in orders] + [(None, [1, 2])], "session_id string, order_product_ids array<long>")
    baskets = [sorted(set(o)) for o in orders if o]
    single = Counter(p for b in baskets for p in b)
    pairs = Counter(pair for b in baskets for pair in combinations(b, 2))
    expected = {(a, b): (n, single[a], single[b], pytest.approx(n * len(baskets) / (single[a] * single[b]))) for (a, b), n in pairs.items()}
    found = products_ordered_together(df).collect()
    assert len(found) == len(expected) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected


def test_importance_equals_the_solution_of_the_linear_system(spark):
    rng = random.Random(6)
    rows = [(f"s{rng.randrange(30)}", rng.randrange(9), f"2024-01-0{rng.randint(1, 2)} {rng.randrange(24):02d}:00:0{rng.randrange(3)}") for _ in range(400)]
    rows += [("end", 50, "2024-01-01 00:00:00"), ("jump", 3, "2024-01-01 00:00:00"), ("jump", 51, "2024-01-05 00:00:00")]
    sessions = {}
    for s, page, time in rows:
        sessions.setdefault(s, []).append((time, page))
    pages = sorted({r[1] for r in rows})
    moves = np.zeros((len(pages), len(pages)))
    for views in sessions.values():
        order = [pages.index(p) for _, p in sorted(views)]
        for a, b in zip(order, order[1:], strict=False):
            moves[b, a] += 1
    out = moves.sum(0)
    chance = np.where(out > 0, 0.85 * moves / np.where(out > 0, out, 1) + 0.15 / len(pages), 1 / len(pages))
    system = np.vstack([chance - np.eye(len(pages)), np.ones(len(pages))])
    expected = np.linalg.lstsq(system, np.append(np.zeros(len(pages)), 1), rcond=None)[0]
    df = spark.createDataFrame(rows, "session_id string, page_id long, time string").selectExpr("*", "cast(time as timestamp_ntz) action_time")
    found = {r["page_id"]: r["importance"] for r in page_importance(df).collect()}
    assert sum(found.values()) == pytest.approx(1, abs=1e-12)
    assert [found[p] for p in pages] == pytest.approx(expected.tolist(), rel=1e-9)
    assert page_importance(df.limit(0)).collect() == []


def test_trend_breaks_are_found_and_flat_series_have_none(spark):
    first = dt.date(2024, 1, 1)

    def clicks(category, per_day):
        return [("s", first + dt.timedelta(days=i), category) for i, n in enumerate(per_day) for _ in range(n)]

    rows = clicks(1, [2] * 6 + [9] * 4) + clicks(2, [3] * 10) + clicks(3, [0] * 9 + [1]) + clicks(4, [1] + [0] * 8 + [1])
    rows += [("s", None, 1), (None, first, 1), ("s", first - dt.timedelta(days=1), 2)]
    df = spark.createDataFrame(rows, "session_id string, date date, click_category_id long")
    found = sorted(map(tuple, category_trend_breaks(df, first, "2024-01-10").collect()))
    assert found == [
        (1, dt.date(2024, 1, 7), 2.0, 9.0, pytest.approx((12 * 4 - 36 * 6) ** 2 / (24 * 48))),
        (3, dt.date(2024, 1, 10), 0.0, 1.0, 9.0),
        # Equally strong on the second and the last day: the earlier one counts.
        (4, dt.date(2024, 1, 2), 1.0, pytest.approx(1 / 9), pytest.approx(64 / 18)),
    ]
    assert category_trend_breaks(df, first, first).collect() == []

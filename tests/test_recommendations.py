"""Suggested products on made-up orders with a known taste."""

from __future__ import annotations

import random

from visitflow.operators.recommendations import recommend_products

SCHEMA = "session_id string, user_id long, click_product_id long, order_product_ids array<long>, pay_product_ids array<long>"


def test_hidden_orders_are_found_from_what_users_with_the_same_taste_order(spark):
    """Each user buys from one of ten groups of twelve products; one ordered product is kept back."""
    rng = random.Random(3)
    rows, hidden = [], {}
    for user in range(300):
        group = [user % 10 * 12 + i for i in range(12)]
        wanted = rng.sample(group, 6)
        hidden[user] = wanted.pop()
        rows += [("s", user, None, wanted[:3], None), ("s", user, None, wanted[2:], wanted[2:3]), ("s", user, rng.randrange(120), None, None)]
    found: dict[int, list] = {}
    for r in sorted(recommend_products(spark.createDataFrame(rows, SCHEMA), n=7).collect()):
        found.setdefault(r["user_id"], []).append(r)
    assert all([r["rank"] for r in own] == list(range(1, 8)) for own in found.values()) and len(found) == 300
    assert sum(hidden[u] in [r["product_id"] for r in own] for u, own in found.items()) >= 270
    ordered = {(u, p) for _, u, _, o, _ in rows for p in o or []}
    assert not any((r["user_id"], r["product_id"]) in ordered for own in found.values() for r in own)


def test_a_user_without_orders_gets_the_most_ordered_products(spark):
    rows = [("s", 1, None, [5, 6], None), ("s", 1, None, [6], None), ("s", 2, 77, None, None), (None, 3, 5, None, None)]
    found = sorted(map(tuple, recommend_products(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == [(2, 1, 6, 0.0), (2, 2, 5, 0.0)]
    assert recommend_products(spark.createDataFrame([], SCHEMA)).collect() == []


def test_the_most_ordered_products_join_the_users_after_the_last_shuffle(spark):
    rows = [("s", 1, None, [5, 6], None), ("s", 2, 5, None, None)]
    plan = recommend_products(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Exchange") and "LeftAnti" not in plan

"""The prefix tree and the repair of conversations against plain searches.

All turns here are made up for the tests.
"""

from __future__ import annotations

import heapq
import random

import pytest

from visitflow.llm.conversation_repair import Turn, apply_repairs, cheapest_edits, plan_repairs
from visitflow.llm.prefix_trie import branch_totals, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def cheapest_first(turns):
    """The same repair from a search that looks at whole edit lists, cheapest first."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, i, before = heapq.heappop(queue)
        if i == len(turns) and before in ("", "a"):
            return cost, audit
        due = "a" if before == "u" else "u"
        heapq.heappush(queue, (cost + 2, audit + "I", i, due))
        if i < len(turns):
            role, must_go, cut = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, before))
            if not must_go:
                heapq.heappush(queue, (cost + 2 + cut, audit + "R", i + 1, due))
                if role == due or (role == "s" and not before):
                    heapq.heappush(queue, (cost + cut, audit + "K", i + 1, role))


def test_repairs_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for size in range(7):
        for _ in range(120):
            turns = [Turn(rng.choice(["u", "u", "a", "a", "s", "t", ""]), rng.random() < 0.15, rng.random() < 0.2) for _ in range(size)]
            assert cheapest_edits(turns) == cheapest_first(turns)


def test_a_very_long_conversation_is_repaired():
    cost, audit = cheapest_edits([Turn("u"), Turn("u")] * 10_000)
    assert cost == 20_000 and len(audit) == 20_000


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame(
        [
            (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Well"),
            (2, None, "system", "Be kind."), (2, 1, "assistant", " \t"), (2, 2, "user", "So?"),
            (3, None, None, None), (None, 1, "user", "Lost."),
        ],
        TURNS,
    )
    ids = spark.createDataFrame([(1,), (4,), (None,)], "conv_id long")
    plans = plan_repairs(turns, ids)
    assert sorted(map(tuple, plans.collect())) == [
        (1, 2, 0, 1, 1, 1, 4, "KDK"),
        (2, 0, 1, 0, 0, 1, 5, "KDKI"),
        (3, 0, 1, 0, 0, 0, 3, "D"),
        (4, 0, 0, 0, 0, 0, 0, ""),
    ]
    assert sorted(map(tuple, apply_repairs(turns, plans).collect())) == [
        (1, 0, "user", "Hi.", "K"), (1, 1, "assistant", "Well", "K"),
        (2, 0, "system", "Be kind.", "K"), (2, 1, "user", "So?", "K"), (2, 2, "assistant", "", "I"),
    ]
    assert plan_repairs(turns.limit(0)).collect() == []


def test_branch_totals_equal_sums_over_descendants():
    rng = random.Random(5)
    shapes = [lambda i: i - 1, lambda i: 0, lambda i: rng.randrange(-1, i), lambda i: max(i - 3, 0)]
    for shape in shapes:
        parents = [-1] + [shape(i) for i in range(1, 200)]
        values = [(rng.randrange(9), 1) for _ in parents]
        expected = [list(v) for v in values]
        for i in range(199, -1, -1):
            if parents[i] >= 0:
                expected[parents[i]] = [a + b for a, b in zip(expected[parents[i]], expected[i], strict=True)]
        assert branch_totals(parents, values) == expected


def nodes_of(conversations):
    """Every node with its figures, from comparing all beginnings with all conversations."""
    starts = {c[:d] for c in conversations.values() for d in range(len(c) + 1)}
    rows = []
    for s in starts:
        def members(x):
            return [k for k, c in conversations.items() if c[: len(x)] == x]

        below = [x for x in starts if x[: len(s)] == s]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in starts)]
        saved = sum((len(members(x)) - 1) * len(x[-1][1]) for x in below if x)
        children = sum(len(x) == len(s) + 1 for x in below)
        parent = min(members(s[:-1])) if s else None
        rows.append((min(members(s)), len(s), parent, len(members(s)), children, len(leaves), saved))
    return sorted(map(repr, rows))


@pytest.mark.parametrize("piece", [3, 40, 10_000])
def test_tree_equals_a_comparison_of_all_beginnings(spark, piece):
    rng = random.Random(piece)
    conversations = {i: tuple((rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "ü\U0001f600"])) for _ in range(rng.choice([1, 2, 3, 6]))) for i in range(40)}
    conversations |= {50 + i: (("user", "the same"),) * 12 for i in range(5)} | {60: ()}
    rows = [(k, i if i else None, *turn) for k, c in conversations.items() for i, turn in enumerate(c)]
    rng.shuffle(rows)
    tree, ends = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(k,) for k in conversations], "conv_id long"), piece)
    found = tree.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    assert sorted(repr(tuple(r)) for r in found.collect()) == nodes_of(conversations)
    joined = ends.join(tree.withColumnRenamed("conv_id", "first"), "node")
    assert {(r["conv_id"], r["depth"]) for r in joined.collect()} == {(k, len(c)) for k, c in conversations.items()}


def test_tree_without_conversations_is_empty(spark):
    tree, ends = prefix_trie(spark.createDataFrame([(None, 1, "user", "Lost.")], TURNS))
    assert tree.collect() == [] and ends.collect() == []

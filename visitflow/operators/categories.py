"""Category and product counts, rankings and top-k.

Clicks, orders and payments are counted in one pass: each action row is
exploded into ``(id, kind)`` pairs (its click plus every element of its order
and pay lists) and a single hash aggregate counts each kind. The aggregate
combines map-side, so a hot category or a crawler session never ships its raw
rows through the shuffle. Top-k per group uses ``row_number() <= n``, which
Spark plans as a partial ``WindowGroupLimit`` before the shuffle, so each group
reaches its final task already cut to ``n`` rows per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.buckets import share
from visitflow.operators.ranking import global_row_number

CLICK, ORDER, PAY = 0, 1, 2
COUNT_COLUMNS = ["click_count", "order_count", "pay_count"]


def _no_ids() -> Column:
    return F.array().cast("array<bigint>")


def _tagged_ids(click: str, orders: str, pays: str, id_name: str) -> Column:
    def tag(kind: int):
        return lambda x: F.struct(x.alias(id_name), F.lit(kind).alias("kind"))

    clicked = F.filter(F.array(F.col(click)), lambda x: x.isNotNull())
    return F.concat(
        F.transform(clicked, tag(CLICK)),
        F.transform(F.coalesce(F.col(orders), _no_ids()), tag(ORDER)),
        F.transform(F.coalesce(F.col(pays), _no_ids()), tag(PAY)),
    )


def category_events(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One ``(category_id, kind)`` row per click and per order or pay list element."""
    tagged = _tagged_ids(
        "click_category_id", "order_category_ids", "pay_category_ids", "category_id"
    )
    return actions.select(*keys, F.inline(tagged))


def product_events(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One ``(product_id, kind)`` row per clicked, ordered or paid product."""
    tagged = _tagged_ids(
        "click_product_id", "order_product_ids", "pay_product_ids", "product_id"
    )
    return actions.select(*keys, F.inline(tagged))


def kind_counts() -> list[Column]:
    kind = F.col("kind")
    return [
        F.count_if(kind == CLICK).alias("click_count"),
        F.count_if(kind == ORDER).alias("order_count"),
        F.count_if(kind == PAY).alias("pay_count"),
    ]


def category_action_counts(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Clicks, orders and payments per visited category (per group); 0 where absent.

    A repeat inside one list counts again; every row counts, copies too.
    """
    return category_events(actions, keys).groupBy(*keys, "category_id").agg(*kind_counts())


def product_action_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per product, each list counted on its own."""
    return product_events(actions).groupBy("product_id").agg(*kind_counts())


def top_products(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hottest products by clicks, then orders, then payments, lower id first."""
    counts = product_action_counts(actions)
    w = Window.orderBy(
        F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("product_id")
    )
    ranked = counts.withColumn("product_rank", F.row_number().over(w))
    return ranked.where(F.col("product_rank") <= n)


def visited_categories(actions: DataFrame) -> DataFrame:
    """Distinct categories that were clicked, ordered or paid for."""
    return category_events(actions).select("category_id").distinct()


def category_click_counts(actions: DataFrame) -> DataFrame:
    """Click rows per category; rows without a click category count nowhere."""
    clicks = actions.where(F.col("click_category_id").isNotNull())
    return clicks.groupBy(F.col("click_category_id").alias("category_id")).agg(
        F.count("*").alias("click_count")
    )


def _list_counts(actions: DataFrame, column: str, name: str) -> DataFrame:
    ids = actions.select(F.explode(column).alias("category_id"))
    return ids.groupBy("category_id").agg(F.count("*").alias(name))


def category_order_counts(actions: DataFrame) -> DataFrame:
    """Occurrences of each category in order lists, repeats counting again."""
    return _list_counts(actions, "order_category_ids", "order_count")


def category_pay_counts(actions: DataFrame) -> DataFrame:
    """Occurrences of each category in payment lists, repeats counting again."""
    return _list_counts(actions, "pay_category_ids", "pay_count")


def category_order() -> list[Column]:
    """Hottest first: clicks, then orders, then payments, then the lower id."""
    return [
        F.desc("click_count"),
        F.desc("order_count"),
        F.desc("pay_count"),
        F.asc("category_id"),
    ]


def rank_categories(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every category with its distinct rank 1..N in the hottest-first order.

    Within groups the rank is a window per group. Without group keys the whole
    table is ranked range by range (``global_row_number``).
    """
    if not keys:
        return global_row_number(counts, category_order(), "category_rank")
    w = Window.partitionBy(*keys).orderBy(*category_order())
    return counts.withColumn("category_rank", F.row_number().over(w))


def top_categories(counts: DataFrame, n: int = 10, keys: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` categories of each group in the hottest-first order.

    The constant bound lets Spark cut every map partition to ``n`` rows per
    group (``WindowGroupLimit``) before rows are brought together; without
    group keys this is a ``TakeOrderedAndProject`` of ``n`` rows.
    """
    w = Window.partitionBy(*keys).orderBy(*category_order())
    ranked = counts.withColumn("category_rank", F.row_number().over(w))
    return ranked.where(F.col("category_rank") <= n)


def session_category_counts(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Clicks, orders and payments per (session, category): the reusable pre-aggregate.

    Category results over a set of sessions are sums of this table, so a
    session filter can be applied to it instead of to the raw action rows.
    """
    return category_action_counts(actions, [*keys, "session_id"])


def session_category_clicks(actions: DataFrame) -> DataFrame:
    """Click rows per (category, session); non-clicks count nowhere."""
    clicks = actions.where(
        F.col("click_category_id").isNotNull() & F.col("session_id").isNotNull()
    )
    return clicks.groupBy(
        F.col("click_category_id").alias("category_id"), "session_id"
    ).agg(F.count("*").alias("click_count"))


def top_sessions(
    clicks: DataFrame, n: int = 10, keys: Sequence[str] = ()
) -> DataFrame:
    """The ``n`` sessions with most clicks per category (ties by session id)."""
    w = Window.partitionBy(*keys, "category_id").orderBy(
        F.desc("click_count"), F.asc("session_id")
    )
    ranked = clicks.withColumn("session_rank", F.row_number().over(w))
    return ranked.where(F.col("session_rank") <= n)


def top_category_session_clicks(clicks: DataFrame, top: DataFrame) -> DataFrame:
    """Per-session click rows restricted to the given (at most ``n``) top categories."""
    return clicks.join(F.broadcast(top.select("category_id")), "category_id", "left_semi")


def category_session_reach(actions: DataFrame) -> DataFrame:
    """Distinct sessions and distinct non-null users clicking each category."""
    clicks = actions.where(F.col("click_category_id").isNotNull())
    return clicks.groupBy(F.col("click_category_id").alias("category_id")).agg(
        F.count_distinct("session_id").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
    )


def top_categories_per_day(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hottest categories of each valid delivery day."""
    dated = actions.where(F.col("date").isNotNull())
    counts = category_action_counts(dated, ["date"])
    return top_categories(counts, n, ["date"]).select(
        "date", "category_id", *COUNT_COLUMNS, "category_rank"
    )


def top_categories_by_group(
    actions: DataFrame, sessions: DataFrame, group: str, n: int = 10
) -> DataFrame:
    """The ``n`` hottest categories per value of a session attribute (e.g. city).

    Actions are first reduced to (session, category) counts, then joined to the
    sessions' attribute and summed, so the join carries one row per session and
    category rather than one per action.
    """
    per_session = session_category_counts(actions)
    attributed = per_session.join(sessions.select("session_id", group), "session_id")
    counts = attributed.groupBy(group, "category_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    )
    return top_categories(counts, n, [group]).select(
        group, "category_id", *COUNT_COLUMNS, "category_rank"
    )


def category_funnel(actions: DataFrame) -> DataFrame:
    """Per category: sessions that clicked it, also ordered it, also paid for it.

    Built on the per-(session, category) counts, so each session counts once
    per category however many rows it has. ``order_rate`` is the share of
    clicking sessions that also ordered, ``pay_rate`` the share of those that
    also paid, both rounded half up to two decimals exactly.
    """
    per_session = session_category_counts(actions)
    clicked = F.col("click_count") > 0
    ordered = clicked & (F.col("order_count") > 0)
    paid = ordered & (F.col("pay_count") > 0)
    funnel = per_session.groupBy("category_id").agg(
        F.count_if(clicked).alias("click_sessions"),
        F.count_if(ordered).alias("order_sessions"),
        F.count_if(paid).alias("pay_sessions"),
    )
    return funnel.select(
        "category_id",
        "click_sessions",
        "order_sessions",
        "pay_sessions",
        share(F.col("order_sessions"), F.col("click_sessions")).alias("order_rate"),
        share(F.col("pay_sessions"), F.col("order_sessions")).alias("pay_rate"),
    )

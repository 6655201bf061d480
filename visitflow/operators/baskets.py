"""Products that customers put into one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_ordered_together(actions: DataFrame) -> DataFrame:
    """Every pair of products that occur in one order, with its lift over chance.

    An order is a row with at least one ordered product, copies included; a
    product repeated inside it counts once. ``lift`` is orders_together * all
    orders / (orders_a * orders_b). Equal baskets are counted before they are
    taken apart, and pairs are summed up before the shuffle. A basket is taken
    apart one product at a time, so its pairs never are in memory together.
    """
    products = F.array_sort(F.array_distinct("order_product_ids"))
    baskets = (
        actions.where(F.col("session_id").isNotNull() & (F.size("order_product_ids") > 0))
        .groupBy(products.alias("products"))
        .agg(F.count("*").alias("orders"))
    )
    all_orders = baskets.select(F.sum("orders")).scalar()
    counts = baskets.select(F.explode("products").alias("product"), "orders").groupBy("product").agg(
        F.sum("orders").alias("orders")
    )
    firsts = baskets.where(F.size("products") > 1).select("products", "orders", F.posexplode("products").alias("place", "product_a"))
    others = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = firsts.select("product_a", "orders", F.explode(others).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.sum("orders").alias("orders_together")
    )
    for side in ("a", "b"):
        own = counts.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(own, f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together").cast("double") * all_orders / chance).alias("lift"),
    )

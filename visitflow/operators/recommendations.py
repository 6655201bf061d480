"""Products that a user is likely to order next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.baskets import products_ordered_together

# How much one click, order or payment says about a user's interest in a product.
WEIGHTS = {"click_product_id": 1.0, "order_product_ids": 3.0, "pay_product_ids": 4.0}
# Orders that a product's shares are evened out with, so that one shared order isn't a rule.
SMOOTHING = 5
# Products that each product leads to.
RELATED = 50


def product_interest(actions: DataFrame) -> DataFrame:
    """(user_id, product_id, interest) from all clicks, orders and payments of known users."""
    touched = F.array_compact(
        F.concat(
            F.array(F.struct(F.col("click_product_id").alias("product_id"), F.lit(WEIGHTS["click_product_id"]).alias("weight"))),
            *[
                F.transform(F.coalesce(c, F.array().cast("array<long>")), lambda p, w=WEIGHTS[c]: F.struct(p.alias("product_id"), F.lit(w).alias("weight")))
                for c in ("order_product_ids", "pay_product_ids")
            ],
        )
    )
    rows = actions.where("session_id is not null and user_id is not null").select("user_id", F.inline(touched)).where("product_id is not null")
    # The hundredth click says less than the second.
    return rows.groupBy("user_id", "product_id").agg(F.log1p(F.sum("weight")).alias("interest"))


def recommend_products(actions: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, rank, product_id, score): for each user the ``n`` best products, best first.

    Products that are ordered together lead to each other, the more often the
    better; a user's score for a product adds up what leads to it from all
    products they clicked, ordered or paid for. Products that the user already
    ordered aren't suggested. Users with too few such products get the most
    ordered ones after them, with score 0. Ties go to the smaller product id.
    """
    interest = product_interest(actions)
    pairs = products_ordered_together(actions)
    both = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("next_id"), F.col("orders_a").alias("orders"), "orders_together"),
                F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("next_id"), F.col("orders_b").alias("orders"), "orders_together"),
            )
        )
    ).withColumn("leads", F.col("orders_together") / (F.col("orders") + SMOOTHING))
    best = Window.partitionBy("product_id").orderBy(F.desc("leads"), "next_id")
    related = both.withColumn("place", F.row_number().over(best)).where(F.col("place") <= RELATED)
    # Whole lists go to the users, as equal lists next to each other compress well.
    related = related.groupBy("product_id").agg(F.collect_list(F.struct(F.col("next_id").alias("product_id"), "leads")).alias("products"))
    scores = interest.join(related, "product_id").select("user_id", "interest", "products", F.lit(False).alias("ordered"))
    ordered = actions.where("session_id is not null and user_id is not null and size(order_product_ids) > 0").select(
        "user_id",
        F.lit(0.0).alias("interest"),
        F.transform("order_product_ids", lambda p: F.struct(p.alias("product_id"), F.lit(0.0).alias("leads"))).alias("products"),
        F.lit(True).alias("ordered"),
    )
    # Enough of the most ordered products that n are left for nearly every user.
    popular = actions.where("session_id is not null").select(F.explode("order_product_ids").alias("p")).groupBy("p").count()
    popular = [r["p"] for r in popular.orderBy(F.desc("count"), "p").limit(3 * n).collect()]
    # One row without products stands for them until each user's rows are together.
    users = interest.select("user_id").distinct().select(
        "user_id", F.lit(0.0).alias("interest"), F.lit(None).cast(scores.schema["products"].dataType).alias("products"), F.lit(False).alias("ordered")
    )
    together = scores.unionByName(ordered).unionByName(users).repartition("user_id")

    def candidate(product: Column, leads: Column, place: Column) -> Column:
        return F.struct(product.alias("product_id"), (F.col("interest") * leads).alias("score"), place.alias("place"))

    most_ordered = F.transform(F.array(*map(F.lit, popular)).cast("array<long>"), lambda p, place: candidate(p, F.lit(0.0), place))
    own = F.transform("products", lambda p: candidate(p["product_id"], p["leads"], F.lit(-1)))
    candidates = together.select("user_id", "ordered", F.inline(F.when(F.col("products").isNull(), most_ordered).otherwise(own)))
    candidates = candidates.groupBy("user_id", "product_id").agg(
        F.sum("score").alias("score"), F.max("place").alias("place"), F.max("ordered").alias("ordered")
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.when(F.col("score") == 0, F.col("place")), "product_id")
    ranked = candidates.where(~F.col("ordered")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("user_id", "rank", "product_id", "score")

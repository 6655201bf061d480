"""Whole-table positions: the single-task and the range-partitioned ways agree."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import table_folder
from visitflow import reports
from visitflow.operators.categories import category_order
from visitflow.operators.ranking import global_row_number


def test_range_partitioned_ranks_equal_single_task_ranks(spark):
    counts = reports.category_action_counts(spark, table_folder("sf0.01"))
    one_task = counts.withColumn("r", F.row_number().over(Window.orderBy(*category_order())))
    ranged = global_row_number(counts, category_order(), "r", ranges=5)
    assert sorted(one_task.collect()) == sorted(ranged.collect())
    assert sorted(r["r"] for r in ranged.collect()) == list(range(1, counts.count() + 1))


def test_many_rows_with_ties_on_the_leading_keys(spark):
    df = spark.range(5000).select(
        (F.col("id") % 7).alias("click_count"), (F.col("id") % 3).alias("order_count"),
        F.lit(0).alias("pay_count"), F.col("id").alias("category_id"),
    )
    ranked = global_row_number(df, category_order(), "r", ranges=8)
    rows = sorted(ranked.collect(), key=lambda r: r["r"])
    keys = [(-r["click_count"], -r["order_count"], r["category_id"]) for r in rows]
    assert keys == sorted(keys) and [r["r"] for r in rows] == list(range(1, 5001))

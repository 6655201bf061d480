"""Changes in the daily clicks of categories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def category_trend_breaks(actions: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per category the day from which on its daily clicks differ most from before.

    ``actions`` are typed; those delivered from ``start`` to ``end`` count, and
    days without clicks are 0. A break has c1 clicks on the n1 days before it and
    c2 on the n2 days from it on; its strength is
    (c1 * n2 - c2 * n1)^2 / (n1 * n2 * (c1 + c2)). Strengths are compared as
    exact fractions, and of equally strong breaks the earliest counts. A category
    with the same clicks on all days has none.
    """
    first, last = (dt.date.fromisoformat(str(d)) for d in (start, end))
    days = (last - first).days + 1
    clicks = actions.where(
        F.col("session_id").isNotNull() & F.col("click_category_id").isNotNull() & F.col("date").between(F.lit(first), F.lit(last))
    )
    daily = clicks.groupBy(F.col("click_category_id").alias("category_id"), F.date_diff("date", F.lit(first)).alias("day")).agg(
        F.count("*").alias("clicks")
    )
    series = daily.groupBy("category_id").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "clicks"))).alias("by_day"), F.sum("clicks").alias("total")
    )

    def exact(value: Column) -> Column:
        return value.cast(EXACT)

    def state(before: Column, day: Column, clicks_before: Column, above: Column, below: Column) -> Column:
        return F.struct(
            before.cast("bigint").alias("before"), day.cast("int").alias("day"), clicks_before.cast("bigint").alias("c1"),
            exact(above).alias("above"), exact(below).alias("below"),
        )

    def step(best: Column, n1: Column) -> Column:
        c1 = best["before"] + F.coalesce(F.try_element_at("by_day", n1 - 1), F.lit(0))
        n2 = F.lit(days) - n1
        apart = exact(c1 * n2 - (F.col("total") - c1) * n1)
        above, below = exact(apart * apart), exact(n1 * n2)
        better = exact(above * best["below"]) > exact(best["above"] * below)
        return F.when(better, state(c1, n1, c1, above, below)).otherwise(
            state(c1, best["day"], best["c1"], best["above"], best["below"])
        )

    none = state(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(1))
    breaks = F.sequence(F.lit(1), F.lit(days - 1)) if days > 1 else F.array().cast("array<int>")
    found = series.select("category_id", "total", F.aggregate(breaks, none, step).alias("best")).where("best.day > 0")
    n1 = F.col("best.day")
    return found.select(
        "category_id",
        F.date_add(F.lit(first), n1).alias("break_day"),
        (F.col("best.c1") / n1).alias("daily_before"),
        ((F.col("total") - F.col("best.c1")) / (F.lit(days) - n1)).alias("daily_after"),
        (F.col("best.above").cast("double") / (F.col("best.below").cast("double") * F.col("total"))).alias("strength"),
    )

"""Positions in a total order over a whole table.

Rows are range partitioned on the order, numbered within each range, and
shifted by the sizes of the ranges before them; only the per-range sizes (one
number per range) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.plans.storage import reuse


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    ranges: int | None = None,
) -> DataFrame:
    """``df`` with ``name`` = 1..N, the row's position in ``order`` (a total order).

    ``df`` is materialized once first, so choosing the ranges does not
    compute it a second time.
    """
    order = list(order)
    df = reuse(df)
    spark = df.sparkSession
    n_ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # An explicit partition count is kept by adaptive execution, so the
    # partition id is the range index; the checkpoint freezes it.
    ranged = reuse(
        df.repartitionByRange(n_ranges, *order).withColumn("_range", F.spark_partition_id())
    )
    sizes = sorted(
        (r["_range"], r["n"]) for r in ranged.groupBy("_range").agg(F.count("*").alias("n")).collect()
    )
    offsets, before = [], 0
    for index, size in sizes:
        offsets += [F.lit(index), F.lit(before)]
        before += size
    if not offsets:
        return df.withColumn(name, F.lit(0))
    offset = F.create_map(*offsets)[F.col("_range")]
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn(name, (offset + local).cast("int")).drop("_range")

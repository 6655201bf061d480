"""Ingestion of the raw tables into typed tables, with quarantine of bad rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.operators.actions import normalize_actions
from visitflow.session import PARTITIONED_WRITE, settings
from visitflow.sources.schemas import (
    ACTION_COLUMNS,
    ACTION_SCHEMA,
    NORMALIZED_ACTION_SCHEMA,
    USER_SCHEMA,
    check_schema,
)
from visitflow.sources.tables import read_written

log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    """What a load wrote: the table as read back and its quarantine."""

    table: DataFrame
    quarantine: DataFrame
    quarantined: int


def load_action_log(raw: DataFrame, target: str, quarantine_target: str) -> LoadResult:
    """Write the typed action log partitioned by its stored day.

    The declared raw schema is checked first. Rows without a session id go
    unchanged to ``quarantine_target`` with reason ``no_session``; every other
    row is typed as ``normalize_actions`` does (bad times become NULL, bad list
    tokens are dropped). Both tables are partitioned by the stored text of the
    date, ``day``, so different invalid dates stay apart. A rerun replaces
    every day that the input holds, in both tables, and no other.
    """
    raw = check_schema(raw, ACTION_SCHEMA, "action log")
    spark = raw.sparkSession
    bad = raw.where(F.col("session_id").isNull()).select(
        *ACTION_COLUMNS, F.lit("no_session").alias("reason")
    )
    good = raw.where(F.col("session_id").isNotNull()).withColumn("day", F.col("date"))
    typed = normalize_actions(good, keep=["day"])
    bad = bad.withColumn("day", F.col("date"))
    days = raw.select(F.col("date").alias("day"))
    table = replace_partitions(typed, days, target, "day").drop("day")
    quarantine = replace_partitions(bad, days, quarantine_target, "day").drop("day")
    return LoadResult(table, quarantine, quarantine.count())


def replace_partitions(
    rows: DataFrame, keys: DataFrame, folder: str, by: str, present: DataFrame | None = None
) -> DataFrame:
    """Write ``rows`` in place of all stored rows of the partitions ``keys``; returns the table.

    Spark replaces the partitions that receive rows. Those that are stored but
    have no row any more are emptied one by one, after that. ``rows`` may be
    read from the same table. ``present`` tells which partitions receive rows,
    if that is cheaper than to work out ``rows`` for it.
    """
    spark = rows.sparkSession
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    stored = read_written(spark, folder, schema)
    stale = []
    if not stored.isEmpty():
        at = F.regexp_extract("_metadata.file_path", r"^(.*)/[^/]*$", 1).alias("folder")
        emptied = keys.distinct().exceptAll((present or rows).select(by).distinct())
        same = F.col(f"e.{by}").eqNullSafe(F.col(f"s.{by}"))
        stale = stored.select(by, at).distinct().alias("s").join(emptied.alias("e"), same, "left_semi").collect()
    with settings(spark, PARTITIONED_WRITE):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(folder)
    for row in stale:
        spark.createDataFrame([], rows.drop(by).schema).write.mode("overwrite").parquet(row["folder"])
    return read_written(spark, folder, schema)


def read_action_table(spark: SparkSession, target: str) -> DataFrame:
    """The typed, day-partitioned action table that the streaming ingest writes."""
    return (
        spark.read.schema(NORMALIZED_ACTION_SCHEMA)
        .parquet(target)
        .select(*NORMALIZED_ACTION_SCHEMA.names)
    )


def load_user_info(users: DataFrame, target: str, quarantine_target: str) -> LoadResult:
    """Write the user dimension, keeping rows whose ``user_id`` identifies them.

    Rows with a NULL ``user_id`` or one shared with another row go to the
    quarantine with a reason; the rest are written unchanged, replacing the
    previous user table as a whole. The number quarantined is logged.
    """
    users = check_schema(users, USER_SCHEMA, "user table")
    spark = users.sparkSession
    keyed = users.where(F.col("user_id").isNotNull())
    shared = keyed.groupBy("user_id").agg(F.count("*").alias("_rows")).where(F.col("_rows") > 1)
    good = keyed.join(shared.select("user_id"), "user_id", "left_anti").select(*USER_SCHEMA.names)
    repeated = keyed.join(shared.select("user_id"), "user_id", "left_semi").select(
        *USER_SCHEMA.names, F.lit("repeated_user_id").alias("reason")
    )
    no_id = users.where(F.col("user_id").isNull()).select(
        *USER_SCHEMA.names, F.lit("no_user_id").alias("reason")
    )
    bad = repeated.unionByName(no_id)
    good.write.mode("overwrite").parquet(target)
    bad.write.mode("overwrite").parquet(quarantine_target)
    quarantine = spark.read.parquet(quarantine_target)
    n_bad = quarantine.count()
    log.info("user table: %d rows quarantined", n_bad)
    table = spark.read.schema(USER_SCHEMA).parquet(target)
    return LoadResult(table, quarantine, n_bad)

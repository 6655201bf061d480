"""Removal of users and their sessions from everything that jobs have stored."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.sources.loaders import replace_partitions
from visitflow.sources.schemas import ACTION_SCHEMA, NORMALIZED_ACTION_SCHEMA, USER_SCHEMA
from visitflow.sources.tables import read_written

# Result tables with rows about single sessions.
SESSION_RESULTS = ["session_detail", "session_random_extract", "top10_session"]
_REASON = T.StructField("reason", T.StringType())
_DAY = T.StructField("day", T.StringType())


@dataclass(frozen=True)
class StoredTables:
    """Where the loads and task runs of an installation keep their tables.

    ``notes`` is a folder for what an erasure has to remember until it is complete.
    """

    actions: str
    action_quarantine: str
    users: str
    user_quarantine: str
    results: str
    notes: str


def _erase_partitioned(table: DataFrame, folder: str, by: str, gone: DataFrame, key: str) -> None:
    """Remove the rows whose ``key`` is in ``gone``, rewriting only the partitions that have some.

    The names of those partitions go to every task, so the table's rows stay where they are read.
    """
    hit = F.broadcast(table.join(gone, key, "left_semi").select(by).distinct())
    if hit.isEmpty():
        return
    same = F.col(f"t.{by}").eqNullSafe(F.col(f"h.{by}"))
    touched = table.alias("t").join(hit.alias("h"), same, "left_semi")
    replace_partitions(touched.join(gone, key, "left_anti").select(*table.columns), hit, folder, by)


def _erase_whole(spark: SparkSession, folder: str, schema: T.StructType, keep: Column, copy: str) -> None:
    """Rewrite an unpartitioned table with the rows to ``keep``.

    They are written to ``copy`` first. A run that stopped while it replaced the
    table left its rows there, and the next run goes on from them.
    """
    rest = read_written(spark, copy, schema)
    if rest.isEmpty():
        table = read_written(spark, folder, schema)
        if table.where(~keep).isEmpty():
            return
        table.where(keep).write.mode("overwrite").parquet(copy)
        rest = read_written(spark, copy, schema)
    rest.where(keep).write.mode("overwrite").parquet(folder)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(copy)


def erase_user_data(spark: SparkSession, user_ids: Sequence[int], tables: StoredTables) -> DataFrame:
    """Remove users and all sessions they took part in; returns the stored actions left.

    A session goes as a whole if any of its stored rows has one of the ids. It
    also goes from the results about single sessions; the users go from the user
    table and both quarantines. Totals that name nobody stay. The sessions are
    noted before the first row goes, as a later run could no longer find them: a
    run after one that stopped ends with the same tables. Finish an erasure
    before the next load.
    """
    ids = spark.createDataFrame([(int(i),) for i in user_ids], "user_id long")
    named = F.coalesce(F.col("user_id").isin([int(i) for i in user_ids]), F.lit(False))
    notes = f"{tables.notes.rstrip('/')}/sessions"
    session = T.StructType([T.StructField("session_id", T.StringType())])
    actions = read_written(spark, tables.actions, T.StructType([*NORMALIZED_ACTION_SCHEMA.fields, _DAY]))
    actions.where(named).select("session_id").distinct().write.mode("append").parquet(notes)
    sessions = read_written(spark, notes, session).distinct()

    for name in SESSION_RESULTS:
        folder = f"{tables.results.rstrip('/')}/{name}"
        results = spark.read.parquet(folder) if not read_written(spark, folder, session).isEmpty() else None
        if results is not None:
            _erase_partitioned(results, folder, "taskid", sessions.withColumnRenamed("session_id", "sessionid"), "sessionid")
    _erase_whole(spark, tables.users, USER_SCHEMA, ~named, f"{tables.notes.rstrip('/')}/users")
    _erase_whole(spark, tables.user_quarantine, T.StructType([*USER_SCHEMA.fields, _REASON]), ~named, f"{tables.notes.rstrip('/')}/user_quarantine")
    quarantined = read_written(spark, tables.action_quarantine, T.StructType([*ACTION_SCHEMA.fields, _REASON, _DAY]))
    _erase_partitioned(quarantined, tables.action_quarantine, "day", ids, "user_id")
    _erase_partitioned(actions, tables.actions, "day", sessions, "session_id")
    spark.createDataFrame([], session).write.mode("overwrite").parquet(notes)
    return read_written(spark, tables.actions, NORMALIZED_ACTION_SCHEMA).select(*NORMALIZED_ACTION_SCHEMA.names)

"""Ingest of the raw tables: schema checks, quarantine, reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.fixtures import action_rows, actions_df, users_df
from visitflow.sources.loaders import load_action_log, load_user_info
from visitflow.sources.schemas import SchemaMismatch


def test_action_schema_is_checked_first(spark, scratch):
    wrong = actions_df(spark).withColumn("page_id", F.col("page_id").cast("string"))
    with pytest.raises(SchemaMismatch, match="page_id"):
        load_action_log(wrong, f"{scratch}/t", f"{scratch}/q")
    with pytest.raises(SchemaMismatch, match="missing column date"):
        load_action_log(actions_df(spark).drop("date"), f"{scratch}/t", f"{scratch}/q")


def test_action_log_load_and_rerun(spark, scratch):
    rows = action_rows()
    # A copy of one row, a row without a session and one with a late, dirty time.
    rows = rows + [rows[0], (None, 1, None, 1, "2024-01-01 1:00:00", None, None, None, None, None, None, None)]
    raw = actions_df(spark, rows)
    first = load_action_log(raw, f"{scratch}/t", f"{scratch}/q")
    assert first.table.count() == len(rows) - 1
    assert first.quarantined == 1
    again = load_action_log(raw, f"{scratch}/t", f"{scratch}/q")
    assert again.table.count() == len(rows) - 1, "a rerun replaces the days it writes"
    days = {r["date"].isoformat() for r in again.table.select("date").distinct().collect()}
    assert days == {"2024-01-01", "2024-01-02"}


def test_user_load_quarantines_shared_and_null_ids(spark, scratch):
    # Made-up users: one repeated id and one row without an id.
    users = users_df(spark).unionByName(
        spark.createDataFrame(
            [(1, "dup", "Dup", 40, "x", "y", "male"), (None, "nobody", "No One", 1, None, None, "")],
            users_df(spark).schema,
        )
    )
    result = load_user_info(users, f"{scratch}/u", f"{scratch}/q")
    assert sorted(r["user_id"] for r in result.table.collect()) == [2, 3]
    assert result.quarantined == 3
    with pytest.raises(SchemaMismatch):
        load_user_info(users.withColumn("age", F.col("age").cast("string")), f"{scratch}/u", f"{scratch}/q")


def test_action_log_days_are_replaced_one_by_one(spark, scratch):
    base = action_rows()[0]
    # Made-up rows: two different invalid dates, and a day whose rows lose their session.
    of = lambda day, session: actions_df(spark, [(day, base[1], session, *base[3:])])
    load = lambda raw: load_action_log(raw, f"{scratch}/t", f"{scratch}/q")
    first = load(of("2024-02-30", "a"))
    assert (first.table.count(), first.quarantined) == (1, 0)
    assert load(of("2024-02-31", "b")).table.count() == 2
    assert load(of("2024-01-05", "c")).table.count() == 3
    emptied = load(of("2024-01-05", None))
    assert sorted(r["session_id"] for r in emptied.table.collect()) == ["a", "b"]
    assert emptied.quarantined == 1
    # Whoever reads the files finds the same rows.
    assert sorted(r["session_id"] for r in spark.read.parquet(f"{scratch}/t").collect()) == ["a", "b"]
    assert load(of("2024-01-05", "c")).quarantined == 0
    assert spark.read.schema(emptied.quarantine.schema).parquet(f"{scratch}/q").count() == 0


def test_days_are_written_side_by_side(spark, scratch, monkeypatch):
    files, write = [], DataFrameWriter.parquet

    def noting(writer, path, *args, **options):
        files.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0"))
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    # Made-up rows on more days than files are open at once.
    first = action_rows()[0]
    days = [f"2024-{month:02}-{day:02}" for month in (1, 2, 3) for day in range(1, 30)]
    raw = actions_df(spark, [(day, *first[1:]) for day in days for _ in range(2)]).coalesce(1)
    table = load_action_log(raw, f"{scratch}/t", f"{scratch}/q").table
    assert int(files[0]) > 31, "a month's days need no sort"
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    counts = {r["date"].isoformat(): r["count"] for r in table.groupBy("date").count().collect()}
    assert counts == dict.fromkeys(days, 2)

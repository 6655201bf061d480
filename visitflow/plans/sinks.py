"""Writers and readers of the five result tables, keyed by task.

Each table lives under ``<root>/<table>/taskid=<id>``. Writing a task's rows
replaces that task's folder as a whole and leaves other tasks untouched, so a
rerun, also after a stop part-way, ends with exactly one copy of the task's
rows. Several tasks are written in one job per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.sources.loaders import replace_partitions
from visitflow.sources.tables import read_written

RESULT_TABLES = [
    "session_aggr_stat",
    "session_random_extract",
    "session_detail",
    "top10_category",
    "top10_session",
]


def task_folder(root: str, table: str, task_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/taskid={int(task_id)}"


def write_task_table(df: DataFrame, root: str, table: str, task_id: int) -> None:
    """Replace one task's rows of one result table."""
    rows = df.where(F.col("taskid") == F.lit(task_id)).drop("taskid")
    rows.write.mode("overwrite").parquet(task_folder(root, table, task_id))


def write_tasks_table(
    df: DataFrame, root: str, table: str, tasks: DataFrame, tasks_with_rows: DataFrame | None = None
) -> None:
    """Replace the rows of every task in ``tasks`` (taskid) in one result table.

    Which tasks have rows is taken from ``tasks_with_rows`` (any frame with a
    ``taskid`` column) when computing ``df`` again would be costly.
    """
    written = replace_partitions(df, tasks.select("taskid"), f"{root.rstrip('/')}/{table}", "taskid", tasks_with_rows)
    if written.isEmpty():
        # A file without rows still tells readers the columns.
        for row in tasks.select("taskid").limit(1).collect():
            write_task_table(df.limit(0), root, table, row["taskid"])


def read_result_table(
    spark: SparkSession, root: str, table: str, schema: T.StructType
) -> DataFrame:
    """Read a result table back with its schema; ``taskid`` comes from the folder."""
    return read_written(spark, f"{root.rstrip('/')}/{table}", schema)

"""Readers for the action, user and task tables.

A source is either a catalog table name (Hive or a temporary view) or a path
to Parquet files. Paths are read with the declared schema checked against the
file footers, so a table with a missing column or a changed type fails before
any row is processed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from visitflow.sources.schemas import (
    ACTION_SCHEMA,
    TASK_SCHEMA,
    USER_SCHEMA,
    check_schema,
)


def _is_path(source: str) -> bool:
    return "/" in source or source.endswith(".parquet") or ":" in source


def load_table(
    spark: SparkSession, source: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a table from the catalog, or from Parquet files when given a path."""
    df = spark.read.parquet(source) if _is_path(source) else spark.table(source)
    if schema is not None:
        df = check_schema(df, schema, source)
    return df


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet files that a job writes; empty if it has written none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_actions(spark: SparkSession, source: str) -> DataFrame:
    """The raw action log with its 12 declared columns, rows unchanged."""
    return load_table(spark, source, ACTION_SCHEMA)


def read_users(spark: SparkSession, source: str) -> DataFrame:
    """The user table with its 7 declared columns, rows unchanged."""
    return load_table(spark, source, USER_SCHEMA)


def read_tasks(spark: SparkSession, source: str) -> DataFrame:
    """The analysis-request table with its 8 declared columns."""
    return load_table(spark, source, TASK_SCHEMA)

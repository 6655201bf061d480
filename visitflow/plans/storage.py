"""Where jobs keep intermediate and result data, and how they reuse it.

Intermediate results that several outputs read are cut from their lineage
with ``DataFrame.checkpoint`` into the shared folder the cluster names in
``spark.checkpoint.dir``; a lost executor then costs a re-read, not a replay
of the whole plan. Without a checkpoint folder (a bare local session), the
data is persisted to memory and disk instead.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, if one is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or spark.sparkContext.getCheckpointDir()


def reuse(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once for several readers, surviving executor loss."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint or warehouse folder."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/visitflow-{name}-{uuid.uuid4().hex}"


def _literal(value, data_type: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, T.ArrayType):
        return F.array(*[F.lit(v) for v in value]).cast(data_type)
    return F.lit(value).cast(data_type)


def literal_table(spark: SparkSession, rows: list, schema: T.StructType) -> DataFrame:
    """A small table of checked rows, planned as constants on the JVM side.

    Used for the few rows a job has already brought to the driver (decoded
    tasks), so later plans scan them without a Python-backed RDD.
    """
    if not rows:
        return spark.range(0).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    structs = [
        F.struct(*[_literal(row[f.name], f.dataType).alias(f.name) for f in schema.fields])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))

"""A SparkSession configured for the analytics jobs.

Adaptive execution re-plans joins and shuffles from measured sizes: it
broadcasts a join side only once its actual size is known to be small,
coalesces small shuffle partitions and splits skewed ones (a crawler session
or a heavy user). Settings already given by the cluster are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}
# A task keeps a file open for each partition that it writes, up to so many, and
# sorts only the rows of further ones. Without this it sorts all its rows first.
PARTITIONED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "50"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run a block with ``values`` for those settings that the session leaves open."""
    added = [key for key in values if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def get_session(app_name: str = "visitflow", master: str | None = None, hive: bool = False) -> SparkSession:
    """The active session, or a new one with the defaults where unset.

    With ``hive`` a new session reads table names from the Hive metastore.
    """
    builder = SparkSession.builder.appName(app_name)
    if hive:
        builder = builder.enableHiveSupport()
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark

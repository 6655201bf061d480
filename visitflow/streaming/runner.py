"""Stream sources, triggers and sinks shared by the streaming jobs.

Two sink patterns give exactly-once results across restarts:

* Small key spaces (categories, days) run in ``complete`` mode and each
  micro-batch overwrites the whole result table, so replaying a batch after a
  restart rewrites the same content.
* Unbounded key spaces (sessions, distinct rows) run in ``update`` mode: each
  micro-batch writes only the keys it changed to ``<changes>/batch=<id>``,
  replacing that folder, so a replayed batch overwrites itself. The current
  value of a key is its row from the highest batch id. What a batch writes
  depends on what it changed, never on how much came before it.

State lives in the query's checkpoint; a restart resumes from it. For unbounded
key spaces the executors keep it on disk between batches, not on their heap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from visitflow.session import settings
from visitflow.sources.schemas import ACTION_SCHEMA
from visitflow.sources.tables import read_written

# RocksDB holds state on disk; its caches share a fixed part of an executor's memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_action_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The raw action log as a stream of appended Parquet files, declared schema.

    ``source`` is a folder that files are appended to, or a glob pattern.
    """
    reader = spark.readStream.schema(ACTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source makes."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def overwrite_each_batch(
    target: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that replaces ``target`` with the (complete) batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(target)

    return write


def versioned_changes(changes: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing changed keys to ``<changes>/batch=<id>``."""
    root = changes.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return write


def run_changes(keyed: DataFrame, changes: str, checkpoint: str) -> None:
    """Bring an aggregate over an unbounded key space up to date in ``changes``.

    A checkpoint that began with another state store goes on with that one.
    """
    with settings(keyed.sparkSession, STATE_ON_DISK):
        run_available(keyed.writeStream.outputMode("update").foreachBatch(versioned_changes(changes)), checkpoint)


def latest_versions(
    spark: SparkSession, changes: str, schema: T.StructType, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """The current row of every key: its version from the highest batch id.

    ``schema`` is that of the written batches; before the first one there is no row.
    """
    versions = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    latest = read_written(spark, changes, versions).groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in columns if c not in keys]), F.col("batch")).alias("_v")
    )
    return latest.select(*keys, "_v.*").select(*columns)

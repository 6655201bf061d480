"""Vectors of a table as arrays, and clustering of a bounded sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.common import stage


def usable(vector: str) -> Column:
    """Whether a vector is not null or zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def one_row_per_id(df: DataFrame, vector: str = "embedding", label: str | None = None) -> DataFrame:
    """(vec_id, label, vector, ok): rows that repeat an id count once, the usable and smallest one.

    ``ok`` says whether the vector can be compared; its components are doubles,
    and shorter vectors are filled up with zeros.
    """
    kind = F.col(label).cast("string") if label else F.lit("")
    values = F.col(vector).cast("array<double>")
    rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), kind.alias("label"), values.alias("vector"))
    rows = rows.withColumn("bad", ~usable("vector") | F.col("label").isNull() | F.col("vec_id").isNull())
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("bad", "label", "vector")).alias("r")).select("vec_id", "r.label", "r.vector", (~F.col("r.bad")).alias("ok"))
    rows = stage(rows, "vectors")
    sizes = rows.where("ok").agg(F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most")).first()
    if sizes["least"] != sizes["most"]:
        rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), sizes["most"] - F.size("vector"))))
    return rows


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column as a matrix; all rows have the same length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def sample_matrix(df: DataFrame, vector: str, rows: int) -> np.ndarray:
    """Up to about ``rows`` vectors, chosen by hash, for fitting an index."""
    total = df.count()
    share = min(1.0, rows / max(total, 1))
    chosen = df.where(F.pmod(F.xxhash64(vector), F.lit(1_000_003)) <= share * 1_000_003).select(vector).limit(2 * rows)
    found = chosen.toArrow()
    return matrix(found.column(vector)) if found.num_rows else np.empty((0, 0))


def centres(data: np.ndarray, count: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Means of up to ``count`` clusters (Lloyd's algorithm)."""
    rng = np.random.default_rng(seed)
    found = data[rng.choice(len(data), min(count, len(data)), replace=False)]
    for _ in range(rounds):
        own = nearest(data, found)
        sums = np.zeros_like(found)
        np.add.at(sums, own, data)
        size = np.bincount(own, minlength=len(found))
        found = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], found)
    return found


def nearest(data: np.ndarray, found: np.ndarray) -> np.ndarray:
    return np.argmin((found**2).sum(1) - 2 * data @ found.T, axis=1)

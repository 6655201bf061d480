"""Conversations as ordered runs of turns, read one after the other in a task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line breaks: what a blank text consists of.
BLANK = " \t\n\x0b\x0c\r"
_TURN_ORDER = ["turn", "role", "head", "digest"]


def turn_rows(turns: DataFrame, conversations: DataFrame | None = None, *more: Column) -> DataFrame:
    """Turns with what tells them apart, without their texts.

    Columns: conv_id, turn, role, head and digest of the text, chars (code
    points), last (the last character that isn't blank), any ``more`` columns
    of ``turns``, and present. Null roles and texts count as empty. Rows
    without conv_id belong to no conversation. Each id in ``conversations``
    adds a row with ``present`` false, so that conversations without turns
    aren't lost.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.substring(text, 1, 64).alias("head"),
        F.unhex(F.md5(text)).alias("digest"),
        F.length(text).alias("chars"),
        F.right(F.rtrim(text, F.lit(BLANK)), F.lit(1)).alias("last"),
        *more,
        F.lit(True).alias("present"),
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("present"))
        rows = rows.unionByName(ids.distinct(), allowMissingColumns=True)
    return rows


def in_order(rows: DataFrame) -> DataFrame:
    """Rows of ``turn_rows`` with whole conversations in a task, each turn by turn.

    Turns without a number come first; those with the same number are ordered
    by role, then text. Rows that aren't turns come before all turns.
    """
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "present", *_TURN_ORDER)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches as tuples."""
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def by_first(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Runs of neighbouring rows with the same first column."""
    return groupby(rows_of(batches), key=lambda row: row[0])


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096, chars: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Tuples gathered to batches of bounded length."""

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)

    found, held = [], 0
    for row in rows:
        found.append(row)
        held += sum(len(x) for x in row if isinstance(x, str))
        if len(found) >= size or held >= chars:
            yield batch()
            found, held = [], 0
    if found:
        yield batch()


def joined_digests(rows: DataFrame, key: str, order: str, text: str, between: str) -> DataFrame:
    """(key, sha256): the digest of each key's texts, joined in ``order`` with ``between``.

    Texts pass through one after the other, so a key may have any number.
    """
    kind = rows.schema[key].dataType
    schema = pa.schema([(key, pa.binary() if kind.typeName() == "binary" else pa.int64()), ("sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for value, own in by_first(batches):
            total = hashlib.sha256()
            for i, (_, _, part) in enumerate(own):
                total.update((between * (i > 0) + part).encode("utf-8", "surrogatepass"))
            yield value, total.hexdigest()

    ordered = rows.select(key, order, text).repartition(key).sortWithinPartitions(key, order)
    return ordered.mapInArrow(lambda b: in_batches(digest(b), schema), f"{key} {kind.simpleString()}, sha256 string")

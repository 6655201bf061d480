"""Packing token sequences into as few fixed-length training sequences as possible.

Pieces of equal length are interchangeable, so the packing is worked out on
the number of pieces of each length (``capacity`` numbers at most). Bin
completion goes from the longest length down: branch and bound looks for the
filling around the longest piece that wastes least. The best-fit filling is the
first incumbent. A branch ends where the lengths left can't waste less than the
incumbent, however they are combined, or where another branch with longer
pieces has come to the same room and lengths, which dominates it. The search
ends when no branch is left. A filling is used as often as its pieces last. Each piece then finds its place from its number among the pieces of its
length, which needs no order over the whole table.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.common import slices, stage
from visitflow.llm.tokens import text_encoder


def _completion(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """The filling of ``room`` from the available lengths (ascending) that wastes least."""

    def best_fit() -> list[int]:
        used: dict[int, int] = {}
        rest, found, i = room, [], bisect_right(lengths, room)
        while i:
            x = lengths[i - 1]
            if x <= rest and used.get(x, 0) < counts[x]:
                used[x] = used.get(x, 0) + 1
                found.append(x)
                rest -= x
            else:
                i -= 1
        return found

    best = best_fit()
    waste = room - sum(best)
    if not waste:
        return best
    end = bisect_right(lengths, room)
    reachable, seen = _reachable_sums(lengths[:end], counts, room), set()
    stack: list[tuple[int, int, tuple[int, ...]]] = [(room, end, ())]
    while stack:
        rest, end, chosen = stack.pop()
        if rest < waste:
            waste, best = rest, list(chosen)
        fullest = (reachable[end] & ((2 << rest) - 1)).bit_length() - 1
        if rest - fullest >= waste or (rest, end) in seen:
            continue
        seen.add((rest, end))
        x = lengths[end - 1]
        # More pieces of the longest length come first.
        stack += [(rest - n * x, end - 1, chosen + (x,) * n) for n in range(min(counts[x], rest // x) + 1)]
    return best


def _reachable_sums(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """For the first 0, 1, 2, ... lengths the sums up to ``room`` that their pieces can make, as bits."""
    sums, inside = [1], (2 << room) - 1
    for x in lengths:
        found, left, n = sums[-1], min(counts[x], room // x), 1
        while left:
            n = min(n, left)
            found |= found << n * x & inside
            left, n = left - n, 2 * n
        sums.append(found)
    return sums


def fillings(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of one sequence, number of such sequences), using up all counts."""
    counts = {x: n for x, n in counts.items() if n > 0}
    lengths, out = sorted(counts), []
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        filling = (longest, *_completion(lengths, counts, capacity - longest))
        counts[longest] += 1
        often = min(counts[x] // filling.count(x) for x in set(filling))
        out.append((filling, often))
        for x in filling:
            counts[x] -= often
        lengths = [x for x in lengths if counts[x]]
    return out


class Places:
    """Where the n-th piece of each length goes."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        self.runs: dict[int, tuple[list[int], list[tuple[int, int, list[int]]]]] = {}
        sequence = 0
        for filling, often in plan:
            offsets: dict[int, list[int]] = {}
            at = 0
            for x in filling:
                offsets.setdefault(x, []).append(at)
                at += x
            for x, own in offsets.items():
                begins, runs = self.runs.setdefault(x, ([0], []))
                runs.append((begins[-1], sequence, own))
                begins.append(begins[-1] + often * len(own))
            sequence += often

    def find(self, length: int, number: int) -> tuple[int, int]:
        begins, runs = self.runs[length]
        begin, sequence, offsets = runs[bisect_right(begins, number) - 1]
        again, slot = divmod(number - begin, len(offsets))
        return sequence + again, offsets[slot]


def _pieces(batches: Iterator[pa.RecordBatch], make_encoder: Callable, capacity: int, end_id: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    encode, task, numbers = make_encoder(), TaskContext.get().partitionId(), {}
    for part in slices(batches):
        rows: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "task", "number", *["ids"] * keep_ids)}
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
            ids = np.append(encode(text or ""), end_id).astype("<u4").tobytes()
            total, start, piece = len(ids) // 4, 0, 0
            while start < total:
                length = (total - start) % capacity or capacity
                own = ids[4 * start : 4 * (start + length)]
                number = numbers.get(length, 0)
                numbers[length] = number + 1
                for k, v in (("doc_id", doc_id), ("piece", piece), ("start", start), ("length", length), ("ids_crc32", zlib.crc32(own)), ("task", task), ("number", number)):
                    rows[k].append(v)
                if keep_ids:
                    rows["ids"].append(own)
                start, piece = start + length, piece + 1
        types = {"piece": pa.int32(), "task": pa.int32(), "ids": pa.binary()}
        yield pa.RecordBatch.from_arrays([pa.array(v, types.get(k, pa.int64())) for k, v in rows.items()], names=list(rows))


def _placed(batches: Iterator[pa.RecordBatch], places: Places) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [places.find(x, n) for x, n in zip(batch.column("length").to_pylist(), batch.column("number").to_pylist(), strict=True)]
        sequence, offset = zip(*found, strict=True) if found else ((), ())
        kept = [n for n in batch.schema.names if n != "number"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], names=[*kept, "sequence_id", "offset"])


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = True) -> DataFrame:
    """Pieces of all documents with their places in sequences of ``capacity`` tokens.

    A document is its token ids and ``end_id``. One of more than ``capacity``
    tokens is cut; its first piece may be shorter, all others are full. Null
    texts count as empty. Returns a row per piece: doc_id, piece, start,
    length, ids_crc32, then ids (32-bit little-endian) if ``keep_ids``, then
    sequence_id and offset. Rows that repeat an id are packed one by one.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long" + ", ids binary" * keep_ids
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoder = text_encoder(tokenizer_file)
    pieces = stage(rows.mapInArrow(lambda batches: _pieces(batches, encoder, capacity, end_id, keep_ids), schema), "pieces")
    # Numbers of a length go on from one task to the next.
    sizes = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stage(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(fillings(counts, capacity))
    numbered = pieces.join(sizes.select("length", "task", "before"), ["length", "task"])
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    numbered = numbered.select(*names, (F.col("number") + F.col("before")).alias("number"))
    out = schema.replace(", task int, number long", "") + ", sequence_id long, offset long"
    return numbered.mapInArrow(lambda batches: _placed(batches, places), out)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, doc_ids, ids): the tokens of each packed sequence, joined in order."""
    rows = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = packed.groupBy("sequence_id").agg(rows.alias("rows"))
    return joined.select("sequence_id", F.col("rows.doc_id").alias("doc_ids"), F.aggregate("rows.ids", F.lit(b""), lambda s, x: F.concat(s, x)).alias("ids"))

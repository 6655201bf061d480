"""Token sequences written to disk in the order in which training reads them.

All texts are cut into sequences of equal length. A keyed Feistel network
permutes their numbers; results beyond the last number go through it again
(cycle-walking), so each sequence gets a slot of its own between 0 and the
number of sequences. Tasks that own a range of slots write one file each, in
which a sequence's place follows from its slot. A reader streams files from
start to end, and resumes at any slot with one seek.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.common import slices, stage
from visitflow.llm.shingles import mix
from visitflow.llm.tokens import text_encoder

ROUNDS = 6
_INDEX = "slot long, shard int, position int, n_tokens int, doc_ids array<long>, tokens_crc32 long"


def feistel_slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A permutation of 0 to count - 1 that only ``key`` and ``count`` decide."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    bits, mask = np.uint64(half), np.uint64(2**half - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**63))
    slots = np.asarray(numbers, np.uint64).copy()
    walking = np.ones(len(slots), bool)
    while walking.any():
        left, right = slots[walking] >> bits, slots[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        slots[walking] = left << bits | right
        walking = slots >= count
    return slots.astype(np.int64)


def _tokens(part: pa.RecordBatch, encode: Callable, end_id: int) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, token ids and ``end_id``) of each text that isn't empty."""
    for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
        if text:
            yield doc_id, np.append(encode(text), end_id).astype("<u2")


def _counted(batches: Iterator[pa.RecordBatch], make_encoder: Callable, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """How many sequences this task's texts make."""
    encode = make_encoder()
    total = sum(len(ids) for part in slices(batches) for _, ids in _tokens(part, encode, end_id))
    yield pa.RecordBatch.from_pydict({"task": pa.array([TaskContext.get().partitionId()], pa.int32()), "n": pa.array([-(-total // length)], pa.int64())})


def _cut(batches: Iterator[pa.RecordBatch], make_encoder: Callable, before: dict[int, int], count: int, key: int, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Sequences of this task's texts with their slots; only the last sequence may be shorter."""
    encode, number, pack = make_encoder(), before.get(TaskContext.get().partitionId(), 0), zstandard.ZstdCompressor(level=3).compress
    rest, owners = np.empty(0, "<u2"), []

    def rows(last: bool):
        nonlocal rest, number, owners
        full = -(-len(rest) // length) if last else len(rest) // length
        starts = np.array([s for _, s in owners], np.int64)
        sizes, ids, packed = [], [], []
        for begin in range(0, full * length, length):
            first = max(0, np.searchsorted(starts, begin, "right") - 1)
            ids.append([d for d, _ in owners[first : np.searchsorted(starts, begin + length)]])
            part = rest[begin : begin + length]
            sizes.append(len(part))
            packed.append(pack(part.tobytes()))
        slots = feistel_slots(np.arange(number, number + full), count, key)
        number += full
        kept = full * length
        first = max(0, np.searchsorted(starts, kept, "right") - 1)
        rest, owners = rest[kept:], [(d, s - kept) for d, s in owners[first:]] if kept < len(rest) else []
        columns = [pa.array(slots), pa.array(sizes, pa.int32()), pa.array(ids, pa.list_(pa.int64())), pa.array(packed, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["slot", "n_tokens", "doc_ids", "tokens"])

    for part in slices(batches):
        found, at = [rest], len(rest)
        for doc_id, ids in _tokens(part, encode, end_id):
            found.append(ids)
            owners.append((doc_id, at))
            at += len(ids)
        rest = np.concatenate(found)
        yield rows(last=False)
    if len(rest):
        yield rows(last=True)


def _written(batches: Iterator[pa.RecordBatch], folder: str, length: int, per_shard: int, pad_id: int) -> Iterator[pa.RecordBatch]:
    """Writes one shard. It gets its name when it is complete, so a task that runs again does no harm."""
    store, root = fs.FileSystem.from_uri(folder)
    unpack, out, shard, partial = zstandard.ZstdDecompressor().decompress, None, 0, ""
    for batch in batches:
        if not batch.num_rows:
            continue
        slots = batch.column("slot").to_numpy()
        if out is None:
            shard = int(slots[0]) // per_shard
            partial = f"{root}/.shard-{shard:06d}-{uuid.uuid4().hex}"
            out = store.open_output_stream(partial)
        sums = []
        for tokens in batch.column("tokens").to_pylist():
            data = unpack(tokens)
            sums.append(zlib.crc32(data))
            out.write(data + np.full(length - len(data) // 2, pad_id, "<u2").tobytes())
        columns = [pa.array(slots), pa.array(np.full(len(slots), shard, np.int32)), pa.array((slots % per_shard).astype(np.int32)), batch.column("n_tokens"), batch.column("doc_ids"), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["slot", "shard", "position", "n_tokens", "doc_ids", "tokens_crc32"])
    if out is not None:
        out.close()
        store.move(partial, f"{root}/shard-{shard:06d}.bin")


def write_training_order(documents: DataFrame, folder: str, tokenizer_file: str, key: int, length: int = 1024, per_shard: int = 8192, end_id: int = 50256) -> DataFrame:
    """Writes all texts to ``folder`` as shuffled sequences; returns where each one is.

    A row per sequence: slot, shard, position in the shard, n_tokens, the
    doc_ids it has tokens of, and the tokens' CRC-32. ``shard-NNNNNN.bin``
    holds ``per_shard`` sequences of ``length`` 16-bit little-endian ids. Texts
    follow each other with ``end_id`` between them, so only the last sequence
    of a task is filled up with it. Null and empty texts have no tokens; rows
    that repeat a doc_id are written one by one.

    ``documents`` is a stored table, as it is read twice: to count every task's
    sequences, then to cut them. Tokenising twice costs less than storing all
    sequences in between.
    """
    encoder = text_encoder(tokenizer_file)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = rows.mapInArrow(lambda b: _counted(b, encoder, length, end_id), "task int, n long").collect()
    before, total = {}, 0
    for r in sorted(counts, key=lambda r: r["task"]):
        before[r["task"]] = total
        total += r["n"]
    schema = "slot long, n_tokens int, doc_ids array<long>, tokens binary"
    slotted = rows.mapInArrow(lambda b: _cut(b, encoder, before, total, key, length, end_id), schema)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    ranged = slotted.repartitionById(max(1, -(-total // per_shard)), F.floor(F.col("slot") / per_shard).cast("int")).sortWithinPartitions("slot")
    return stage(ranged.mapInArrow(lambda b: _written(b, folder, length, per_shard, end_id), _INDEX), "training-order")


def read_sequences(folder: str, slot: int, count: int, length: int = 1024, per_shard: int = 8192) -> Iterator[np.ndarray]:
    """Up to ``count`` sequences from ``slot`` on, read in order from the shards."""
    store, root = fs.FileSystem.from_uri(folder)
    while count > 0:
        path = f"{root}/shard-{slot // per_shard:06d}.bin"
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return
        with store.open_input_file(path) as f:
            f.seek(slot % per_shard * length * 2)
            for _ in range(min(count, per_shard - slot % per_shard)):
                data = f.read(length * 2)
                if not data:
                    return
                yield np.frombuffer(data, "<u2")
                slot, count = slot + 1, count - 1

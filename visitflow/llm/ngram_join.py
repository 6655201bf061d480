"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The overlap counts of all document pairs are the product of the sparse matrix
documents x n-grams with its transpose. Only the entries that can be links are
worked out:

1. Every row's columns are put into one order, those that many documents share
   last. Of two linked rows, the first quarter of either (``_first``) must have
   columns in common, and the rows' sizes say how many (``_least``). So the
   product of these columns alone has every link.
2. The entries left are completed over all columns, which gives the exact
   overlap and decides the link.

First columns that more than ``COMMON`` distinct documents share (a large group
of near copies) would make a number of joined rows that grows with the square
of the group. Documents that have such a column are "crowded": they meet in
blocks of bounded size whose products are dense; there, pairs that links
already connect are passed over and only links that connect something are
given out. Equal sets are one row throughout. No column, pair or document is
left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.common import slices, stage
from visitflow.llm.components import connected_components
from visitflow.llm.shingles import shingle_set

COMMON = 64
#: Documents, shingles and columns of a block of crowded documents.
_BLOCK_ROWS, _BLOCK_SHINGLES, _COLUMNS = 2048, 4_000_000, 2048
#: Characters whose shingles go to one part, so that parts don't grow with the table; the least and the most parts.
_PART_CHARS, _LEAST_PARTS, _MOST_PARTS = 4_000_000, 1024, 2**20
#: Bits for each part that mark common hashes, the most bits, and hashes that a task gathers before it deals them out.
_PART_MARKS, _MOST_MARKS, _GATHERED = 2**15, 2**28, 4_000_000
_ROW = "doc_id long, set_id long, n_shingles long, first binary"


def _set_id(shingles: np.ndarray) -> int | None:
    return int.from_bytes(hashlib.blake2b(np.sort(shingles).tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def _first(n, percent: int):
    """How many columns of a row of ``n`` can't all be missing in a linked row."""
    return n - -(-percent * n // 100) + 1


def _least(n, m, percent: int):
    """How many of their first columns two linked rows of ``n`` and ``m`` columns share at least."""
    overlap = -(-percent * (n + m) // (100 + percent))
    return np.maximum(1, overlap + 1 - -(-percent * np.maximum(n, m) // 100))


def _parts(documents: DataFrame) -> int:
    """How many parts the columns are dealt to: a power of two in proportion to the text."""
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    return min(_MOST_PARTS, max(_LEAST_PARTS, 2 ** (chars // _PART_CHARS).bit_length()))


def _dealt(hashes: list[np.ndarray], count: int) -> pa.RecordBatch:
    flat = np.sort(np.concatenate(hashes))
    # More repeats than it takes to be common say nothing new.
    needed = np.ones(len(flat), bool)
    needed[COMMON + 1 :] = flat[COMMON + 1 :] != flat[: -COMMON - 1]
    flat = flat[needed]
    ends = np.cumsum([0, *np.bincount(flat // (2**32 // count), minlength=count)])
    parts = np.flatnonzero(np.diff(ends))
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array([flat[ends[i] : ends[i + 1]].tobytes() for i in parts], pa.binary())], names=["part", "hashes"])


def _hashes(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The upper halves of all documents' shingles, by part."""
    held, size = [], 0
    for part in slices(batches):
        for text in part.column("text").to_pylist():
            held.append((shingle_set(text or "") >> np.uint64(32)).astype(np.uint32))
            size += len(held[-1])
        if size >= _GATHERED:
            yield _dealt(held, count)
            held, size = [], 0
    if size:
        yield _dealt(held, count)


def _part_marks(group: pa.Table, marks_count: int, parts: int) -> pa.Table:
    values, count = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in group.column("hashes")]), return_counts=True)
    marks = np.zeros(marks_count // parts, bool)
    marks[values[count > COMMON] // (2**32 // marks_count) % len(marks)] = True
    return pa.table({"part": group.column("part")[:1], "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})


def _common_marks(documents: DataFrame, parts: int) -> np.ndarray:
    """One bit for each range of hashes: whether it holds one that many documents share.

    A rare column in such a range is taken for a common one. That only changes
    the order of columns, which may be any as long as all rows have the same.
    """
    count = max(8 * parts, min(_MOST_MARKS, max(2**25, _PART_MARKS * parts)))
    dealt = documents.select("text").mapInArrow(lambda batches: _hashes(batches, parts), "part int, hashes binary")
    found = dealt.groupBy("part").applyInArrow(lambda group: _part_marks(group, count, parts), "part int, marks binary")
    marks = np.zeros((parts, count // parts // 8), np.uint8)
    for row in found.collect():
        marks[row["part"]] = np.frombuffer(row["marks"], np.uint8)
    return marks.ravel()


def _ordered(text: str | None, marks: np.ndarray) -> np.ndarray:
    """The text's shingles by their hashes, marked ones last."""
    shingles = shingle_set(text or "")
    place = (shingles // np.uint64(2**64 // (8 * len(marks)))).astype(np.int64)
    marked = (marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1
    return np.concatenate([shingles[marked == 0], shingles[marked == 1]])


def _rows(batches: Iterator[pa.RecordBatch], marks: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        sets = [_ordered(t, marks) for t in part.column("text").to_pylist()]
        first = [s[: _first(len(s), percent)].tobytes() for s in sets]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").cast(pa.int64()), pa.array(map(_set_id, sets), pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(first, pa.binary())],
            names=["doc_id", "set_id", "n_shingles", "first"],
        )


def _whole_sets(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        sets = [_ordered(t, marks) for t in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(map(_set_id, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["set_id", "shingles"])


def _columns(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The first columns of all rows with their owners and the owners' sizes, by part."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, once = np.unique(batch.column("set_id").to_numpy(), return_index=True)
        first = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("first").take(pa.array(once))]
        column, owner = np.concatenate(first), np.repeat(np.arange(len(ids)), [len(x) for x in first])
        part = (column // np.uint64(2**64 // count)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        ends = np.cumsum([0, *np.bincount(part, minlength=count)])
        column, owner = column[order], owner[order]
        values = column, ids[owner], batch.column("n_shingles").to_numpy()[once][owner].astype(np.int32)
        parts = np.flatnonzero(np.diff(ends))
        cut = [pa.array([v[ends[i] : ends[i + 1]].tobytes() for i in parts], pa.binary()) for v in values]
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *cut], names=["part", "columns", "owners", "sizes"])


def _met(group: pa.Table, percent: int) -> pa.Table:
    """Pairs of rows that share columns of one part, and how many; for a common column its owners, each without a partner."""
    column, owner, n = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in group.column(c)]) for c, kind in (("columns", np.uint64), ("owners", np.int64), ("sizes", np.int32)))
    order = np.lexsort((owner, column))
    column, owner, n = column[order], owner[order], n[order].astype(np.int64)
    new = np.ones(len(column), bool)
    new[1:] = (column[1:] != column[:-1]) | (owner[1:] != owner[:-1])
    column, owner, n = column[new], owner[new], n[new]
    count = np.unique(column, return_counts=True)[1]
    df = np.repeat(count, count)
    crowded = np.unique(owner[df > COMMON])
    column, owner, n = (x[(df > 1) & (df <= COMMON)] for x in (column, owner, n))
    found = [np.empty((4, 0), np.int64)]
    for step in range(1, min(COMMON, len(column))):
        x = np.flatnonzero(column[step:] == column[:-step])
        y = x + step
        fits = 100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y])
        found.append(np.stack([v[fits] for v in (owner[x], owner[y], n[x], n[y])]))
    a, b, n, m = np.concatenate(found, axis=1)
    order = np.lexsort((b, a))
    a, b, n, m = a[order], b[order], n[order], m[order]
    begins = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[: len(a)])
    shared, none = np.diff([*begins, len(a)]), np.zeros(len(crowded), np.int64)
    pairs = [np.concatenate([v[begins], none]) for v in (n, m)]
    partner = pa.array(np.concatenate([b[begins], none]), mask=np.arange(len(begins) + len(crowded)) >= len(begins))
    return pa.table({"a": np.concatenate([a[begins], crowded]), "b": partner, "n": pairs[0], "m": pairs[1], "shared": np.concatenate([shared, none]).astype(np.int64)})


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, m, shared = (batch.column(c).to_numpy() for c in ("n", "m", "shared"))
        crowded = batch.column("b").is_null().to_numpy(zero_copy_only=False)
        yield batch.select(["a", "b"]).filter(pa.array(crowded | (shared >= _least(n, m, percent))))


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            overlap = int((both[1:] == both[:-1]).sum())
            linked.append(100 * overlap >= percent * (len(x) + len(y) - overlap))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _crowd_links(group: pa.Table, percent: int) -> pa.Table:
    """Links that connect the similar documents of one block, or of two blocks with each other."""
    ids, side = (group.column(c).to_numpy() for c in ("set_id", "side"))
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
    n = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    begins = np.cumsum([0, *n])
    mine = np.zeros(len(flat), bool)
    owner = np.repeat(np.arange(len(ids)), _first(n, percent))
    column, count = np.unique(np.concatenate([s[: _first(len(s), percent)] for s in sets]), return_inverse=True, return_counts=True)[1:]
    # A column of one row alone adds nothing to any pair.
    owner, column = owner[count[column] > 1], np.unique(column[count[column] > 1], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    x, y = (np.arange(len(ids)),) * 2 if not side.any() else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
    overlap = np.zeros((len(x), len(y)), np.float32)
    for begin in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
        part = np.zeros((len(ids), _COLUMNS), np.float32)
        inside = slice(*np.searchsorted(column, [begin, begin + _COLUMNS]))
        part[owner[inside], column[inside] - begin] = 1
        overlap += part[x] @ part[y].T
    label, found = np.arange(len(ids)), []
    for k, i in enumerate(x):
        fits = (100 * np.minimum(n[i], n[y]) >= percent * np.maximum(n[i], n[y])) & (overlap[k] >= _least(n[i], n[y], percent))
        if not (fits & (label[y] != label[i])).any():
            continue
        row = flat[begins[i] : begins[i + 1]]
        mine[row] = True
        shared = np.add.reduceat(mine[flat], begins[:-1], dtype=np.int64)[y]
        mine[row] = False
        js = y[fits & (label[y] != label[i]) & (100 * shared >= percent * (n[i] + n[y] - shared))]
        if len(js):
            _, once = np.unique(label[js], return_index=True)
            found += [(ids[i], ids[j]) for j in js[once]]
            label[np.isin(label, label[js])] = label[i]
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _in_blocks(crowd: DataFrame) -> DataFrame:
    """Each crowded document once for each pair of blocks that it is part of.

    Documents alike enough are in the same size class or in neighbouring ones;
    a class is cut into blocks whose sets fit into a task's memory.
    """
    crowd = crowd.withColumn("class", F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(4 / 3))).cast("int"))
    classes = crowd.groupBy("class").agg(F.count("*").alias("rows"), F.max("n").alias("n")).collect()
    blocks = {r["class"]: -(-r["rows"] // max(64, min(_BLOCK_ROWS, _BLOCK_SHINGLES // r["n"]))) for r in classes}
    known = F.create_map(*[F.lit(x) for pair in (blocks or {-9: 1}).items() for x in pair])
    for name, step in (("smaller", -1), ("same", 0), ("larger", 1)):
        count = F.coalesce(F.element_at(known, F.col("class") + step), F.lit(0))
        crowd = crowd.withColumn(name, F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(F.array().cast("array<int>")))
    tasks = """explode(concat(
        transform(same, j -> struct(concat_ws(' ', class, class, least(own, j), greatest(own, j)) AS task, int(own > j) AS side)),
        transform(larger, j -> struct(concat_ws(' ', class, class + 1, own, j) AS task, 0 AS side)),
        transform(smaller, j -> struct(concat_ws(' ', class - 1, class, j, own) AS task, 1 AS side))))"""
    crowd = crowd.withColumn("own", F.pmod(F.xxhash64("set_id"), F.size("same")).cast("int"))
    return crowd.select("set_id", "shingles", F.expr(tasks).alias("t")).select("set_id", "shingles", "t.*")


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``documents`` (doc_id, text).

    Two documents are linked when their sets of distinct five-word shingles
    have a Jaccard similarity of ``percent`` or more (75 at least);
    ``component_id`` is the smallest doc_id that links lead to. Null and empty
    texts have no shingles and no links. A row without doc_id gets a null
    component and links nothing. Rows that repeat an id stay separate rows;
    if their texts differ, they are treated as different documents.
    """
    if percent < 75:
        raise ValueError("the block bounds hold for a similarity of 75 percent or more")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = _parts(documents)
    marks = _common_marks(documents, parts)
    table = stage(documents.mapInArrow(lambda batches: _rows(batches, marks, percent), _ROW), "shingles")
    known = table.where("set_id is not null and doc_id is not null")
    sets = stage(known.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles")).alias("s")).select("set_id", F.col("s.doc_id"), F.col("s.n_shingles").alias("n")), "distinct-sets")

    columns = known.select("set_id", "n_shingles", "first").mapInArrow(lambda batches: _columns(batches, parts), "part int, columns binary, owners binary, sizes binary")
    met = columns.groupBy("part").applyInArrow(lambda group: _met(group, percent), "a long, b long, n long, m long, shared long")
    met = met.groupBy("a", "b").agg(F.first("n").alias("n"), F.first("m").alias("m"), F.sum("shared").alias("shared"))
    met = stage(met.mapInArrow(lambda batches: _possible(batches, percent), "a long, b long"), "pairs")
    pairs, crowd = met.where("b is not null"), sets.join(met.where("b is null").select(F.col("a").alias("set_id")), "set_id").select("set_id", "n")

    needed = met.select(F.explode(F.array("a", "b")).alias("set_id")).where("set_id is not null").distinct()
    needed = stage(sets.join(needed, "set_id", "left_semi").select("doc_id").distinct(), "needed")
    whole = documents.join(needed, "doc_id", "left_semi").mapInArrow(lambda batches: _whole_sets(batches, marks), "set_id long, shingles binary")
    whole = stage(whole, "sets")
    met = pairs.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b").select("a", "b", "x", "y")
    links = met.mapInArrow(lambda batches: _similar(batches, percent), "a long, b long")
    blocks = _in_blocks(crowd.join(whole, "set_id"))
    links = links.unionByName(blocks.groupBy("task").applyInArrow(lambda group: _crowd_links(group, percent), "a long, b long"))
    groups = connected_components(links).toDF("set_id", "group")

    member = stage(table.join(groups, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("group", "set_id").alias("group")), "members")
    first = member.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    return member.join(first, "group", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def one_of_each_group(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``documents`` without near duplicates: each group's smallest doc_id stays.

    Of rows that repeat an id, one stays: that with the longest text, then the
    smallest. Rows without an id all stay.
    """
    found = near_duplicates(documents, percent)
    extra = stage(
        found.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("component")).where("rows > 1 or component <> doc_id"),
        "extra",
    )
    once = documents.join(extra, "doc_id", "left_anti")
    repeated = documents.join(extra.where("component = doc_id").select("doc_id"), "doc_id", "left_semi")
    best = F.struct(F.length("text").alias("length"), F.struct("*").alias("row"))
    repeated = repeated.groupBy("doc_id").agg(F.max(best).alias("best")).select("best.row.*")
    return once.select(*documents.columns).unionByName(repeated.select(*documents.columns))

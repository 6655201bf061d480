"""Near-duplicate embeddings by product quantisation.

Vectors are put into coarse inverted lists by their nearest centre; the rest
to that centre is coded by the nearest of 256 patterns in each of up to eight
subspaces. Distances from a whole query vector to coded vectors are sums of
table entries (asymmetric distances). Each list also stores how far off its
codes are, which turns a distance to a code into a sure lower bound: what lies
beyond is no near duplicate, everything else is compared exactly. Lists are
probed unless the centres' distances prove that they hold no partner. So the
index only saves work and loses no link.

Centres and patterns are fitted on up to about ``SAMPLE`` vectors. Exact
copies are one row with a count. Lists of one label meet in pairs of blocks of
about ``BLOCK`` rows, so a label that holds most rows is many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.common import stage
from visitflow.llm.components import connected_components, local_forest
from visitflow.llm.vectors import centres, matrix, nearest, one_row_per_id, sample_matrix

SAMPLE, BLOCK, PATTERNS, MAX_LISTS = 16_384, 2_048, 256, 1_024
_SLACK = 1e-6


class Quantizer:
    """Coarse centres and, for the rests to them, patterns in each subspace."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.coarse = centres(sample, lists)
        rest = sample - self.coarse[nearest(sample, self.coarse)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(8, sample.shape[1]))
        self.books = [centres(rest[:, p], PATTERNS, rounds=4) for p in self.parts]

    def encode(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """List, codes, error of the codes and distance to the centre of each row."""
        own = nearest(data, self.coarse)
        rest = data - self.coarse[own]
        codes = np.stack([nearest(rest[:, p], b) for p, b in zip(self.parts, self.books, strict=True)], axis=1)
        error = rest - np.concatenate([b[codes[:, m]] for m, b in enumerate(self.books)], axis=1)
        return own, codes.astype(np.uint8), np.sqrt((error**2).sum(1)), np.sqrt((rest**2).sum(1))

    def distances(self, queries: np.ndarray, own: int, codes: np.ndarray) -> np.ndarray:
        """Asymmetric distances from queries to the coded vectors of one list."""
        rest = queries - self.coarse[own]
        total = np.zeros((len(queries), len(codes)), np.float32)
        for m, (p, book) in enumerate(zip(self.parts, self.books, strict=True)):
            table = (rest[:, p] ** 2).sum(1)[:, None] - 2 * rest[:, p] @ book.T + (book**2).sum(1)
            total += table.astype(np.float32)[:, codes[:, m]]
        return np.sqrt(np.maximum(total, 0))


def _encoded(batches: Iterator[pa.RecordBatch], quantizer: Quantizer) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            own, codes, error, far = quantizer.encode(matrix(batch.column("vector")))
            new = [pa.array(own, pa.int32()), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error), pa.array(far)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "list", "codes", "error", "far"])


def _block_links(group: pa.Table, single: bool, quantizer: Quantizer, cosine: float) -> pa.Table:
    """Links within a ``single`` block, or between two, of which one may be empty.

    (a, null, n) for the number of vectors that a links to; (a, b, 0) for links that connect the block."""
    ids, side, copies, own, error = (group.column(c).to_numpy() for c in ("vec_id", "side", "copies", "list", "error"))
    data = matrix(group.column("vector"))
    codes = np.frombuffer(b"".join(group.column("codes").to_pylist()), np.uint8).reshape(len(ids), -1)
    within = np.sqrt(2 - 2 * cosine) + _SLACK
    queries = np.flatnonzero(side == 0)
    stored = queries if single else np.flatnonzero(side == 1)
    links, a, b = np.zeros(len(ids), np.int64), [], []
    for one in np.unique(own[stored]):
        there = stored[own[stored] == one]
        for i in range(0, len(queries), 256):
            q = queries[i : i + 256]
            x, y = np.nonzero(quantizer.distances(data[q], one, codes[there]) <= within + error[there])
            x, y = q[x], there[y]
            for j in range(0, len(x), 200_000):
                p, r = x[j : j + 200_000], y[j : j + 200_000]
                near = (np.einsum("ij,ij->i", data[p], data[r]) >= cosine) & (p != r)
                p, r = p[near], r[near]
                np.add.at(links, p, copies[r])
                if not single:
                    np.add.at(links, r, copies[p])
                low, high = local_forest(ids[p], ids[r])
                a.append(low)
                b.append(high)
    a, b = local_forest(np.concatenate([*a, ids[:0]]), np.concatenate([*b, ids[:0]]))
    some = np.flatnonzero(links)
    return pa.table(
        {
            "a": pa.array(np.concatenate([ids[some], a]), pa.int64()),
            "b": pa.array([*[None] * len(some), *b.tolist()], pa.int64()),
            "n": pa.array(np.concatenate([links[some], np.zeros(len(a), np.int64)]), pa.int64()),
        }
    )


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each vector of (vec_id, embedding, label).

    Vectors with equal labels link when their cosine is ``cosine`` or more;
    ``component_id`` is the smallest vec_id that links lead to, and ``kept``
    marks it. A vector without label, or that is null, zero or not finite,
    links with nothing. Rows that repeat a vec_id are one vector; one without
    vec_id has a null component and is kept.
    """
    rows = one_row_per_id(embeddings, label="label")
    # Cosine doesn't depend on length; dividing by the largest component first keeps squares in range.
    top = F.array_max(F.transform("vector", F.abs))
    scaled = F.transform("vector", lambda x: x / F.col("top"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = rows.where("ok").withColumn("top", top).withColumn("vector", scaled).withColumn("norm", norm)
    unit = stage(unit.select("vec_id", "label", F.transform("vector", lambda x: x / F.col("norm") + 0.0).alias("vector")), "unit-vectors")
    distinct = stage(unit.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    total = distinct.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    quantizer = Quantizer(sample_matrix(distinct, "vector", SAMPLE), int(min(MAX_LISTS, max(1, total // (16 * BLOCK)))))
    coded = distinct.mapInArrow(
        lambda batches: _encoded(batches, quantizer),
        "label string, vector array<double>, vec_id long, copies long, list int, codes binary, error double, far double",
    )
    coded = stage(coded, "codes")

    # Two lists can hold a link unless their centres lie further apart than both reach.
    reach = {r["list"]: r["far"] for r in coded.groupBy("list").agg(F.max("far").alias("far")).collect()}
    gap = np.sqrt(((quantizer.coarse[:, None] - quantizer.coarse[None]) ** 2).sum(2))
    within = np.sqrt(2 - 2 * cosine) + _SLACK
    probes = coded.sparkSession.createDataFrame([(i, j) for i in reach for j in reach if gap[i, j] <= reach[i] + reach[j] + within], "list int, probe int")
    parts = coded.groupBy("label", "list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    parts = stage(parts, "list-parts")
    near = probes.join(parts.select("label", F.col("list").alias("probe"), F.col("parts").alias("p")), "probe")
    near = near.groupBy("label", "list").agg(F.collect_list(F.struct("probe", "p")).alias("near"))
    placed = coded.join(parts.join(near, ["label", "list"]), ["label", "list"])
    placed = placed.withColumn("own", F.format_string("%06d.%06d", "list", F.pmod(F.xxhash64("vec_id"), "parts")))
    others = F.expr("explode(flatten(transform(near, x -> transform(sequence(0, x.p - 1), j -> format_string('%06d.%06d', x.probe, j)))))")
    tasks = placed.select("vec_id", "copies", "vector", "list", "codes", "error", "label", "own", others.alias("other"))
    tasks = tasks.select(
        "vec_id", "copies", "vector", "list", "codes", "error", "label",
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side"),
    )
    blocks = tasks.groupBy("label", "low", "high")
    links = blocks.applyInArrow(lambda key, group: _block_links(group, key[1].equals(key[2]), quantizer, cosine), "a long, b long, n long")
    found = stage(links, "vector-links")

    groups = connected_components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("links"))
    firsts = distinct.select("label", "vector", F.col("vec_id").alias("first"), "copies").join(counts, "first", "left")
    firsts = firsts.join(groups.toDF("first", "component"), "first", "left")
    firsts = firsts.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("component"))
    each = unit.join(firsts, ["label", "vector"]).select("vec_id", "links", "component")
    out = rows.select("vec_id").join(each, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))

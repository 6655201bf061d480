"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree halves the vectors again and again at the median of a random
projection, until a leaf holds about ``LEAF`` of them. A query walks all trees
with one priority queue, best first: the key of a branch is the largest margin
by which the query lies on the other side of the planes above it. The members
of the first leaves that leave the queue are compared by exact inner products.
A query is first compared with a sample; what is further away than the k-th
neighbour there isn't passed on, so a leaf gives out few members or none.

How many leaves a query searches is measured when the forest is built: as many
as it takes to find ``RECALL`` of the true neighbours in a sample. Vectors in
clusters need few of them, vectors without any structure a large share.

Planes are fitted on up to about ``SAMPLE`` vectors; every vector is indexed.
The largest inner product is the smallest angle only among vectors of equal
length. So vectors of similar length have a forest of their own, in which one
more component makes up for what their lengths still differ.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.common import stage
from visitflow.llm.vectors import matrix, one_row_per_id

SAMPLE, TREES, LEAF = 16_384, 6, 1_600
RECALL, TRIALS = 0.95, 200
#: Sample vectors that a leaf needs for its planes to mean anything.
_FITTED = 16
#: Stored vectors and queries that a task compares at once.
BLOCK, QUERIES = 8_192, 2_048


def sample_rows(rows: DataFrame, total: int, wanted: int) -> pa.Table:
    """(vec_id, vector) of up to about ``wanted`` rows, chosen by a hash of their id."""
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003))
    return rows.where(place <= min(1.0, wanted / total) * 1_000_003).select("vec_id", "vector").limit(2 * wanted).toArrow()


class Forest:
    """Planes of all trees over vectors of similar length.

    Node i of a tree has the children 2i + 1 and 2i + 2. ``rows`` is how many
    vectors the forest will hold, ``length`` that of the longest.
    """

    def __init__(self, sample: np.ndarray, rows: int, length: float, k: int, trees: int = TREES, seed: int = 11):
        deepest = max(0, int(math.log2(max(len(sample), 1) / _FITTED)))
        self.depth = min(deepest, max(0, math.ceil(math.log2(max(rows, 1) / LEAF))))
        trees = trees if self.depth else 1
        self.length, self.inner = length, 2**self.depth - 1
        data, rng = self._lifted(sample), np.random.default_rng(seed)
        self.planes = rng.normal(size=(trees, self.inner, data.shape[1]))
        self.planes /= np.linalg.norm(self.planes, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, self.inner))
        for tree in range(trees):
            self._split(tree, 0, data)
        self.searched = self._measure(sample, max(1, round(k * len(sample) / max(rows, 1))), rng)

    @property
    def leaf_count(self) -> int:
        return len(self.planes) * (self.inner + 1)

    def _lifted(self, data: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.length**2 - (data**2).sum(1), 0)
        return np.concatenate([data, np.sqrt(rest)[:, None]], axis=1)

    def _split(self, tree: int, node: int, data: np.ndarray) -> None:
        if node < self.inner and len(data):
            at = data @ self.planes[tree, node]
            self.cuts[tree, node] = np.median(at)
            self._split(tree, 2 * node + 1, data[at <= self.cuts[tree, node]])
            self._split(tree, 2 * node + 2, data[at > self.cuts[tree, node]])

    def _measure(self, sample: np.ndarray, k: int, rng: np.random.Generator) -> int:
        """The leaves that sample queries have to search for ``RECALL`` of their k true neighbours."""
        if not self.inner or len(sample) <= k + 1:
            return self.leaf_count
        trials = rng.permutation(len(sample))[:TRIALS]
        scores = sample[trials] @ sample.T
        scores[np.arange(len(trials)), trials] = -np.inf
        true = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        leaves, place, found = self.leaves(sample), np.empty(self.leaf_count, int), []
        for order, near in zip(self.probes(sample[trials], self.leaf_count), true, strict=True):
            place[order] = np.arange(self.leaf_count)
            found.append(place[leaves[near]].min(axis=1))
        return int(np.quantile(np.concatenate(found), RECALL, method="higher")) + 1

    def leaves(self, data: np.ndarray) -> np.ndarray:
        """For each row its leaf in every tree, numbered over all trees."""
        data, rows, found = self._lifted(data), np.arange(len(data)), []
        for tree, (planes, cuts) in enumerate(zip(self.planes, self.cuts, strict=True)):
            node = np.zeros(len(data), int)
            above = data @ planes.T > cuts
            for _ in range(self.depth):
                node = 2 * node + 1 + above[rows, node]
            found.append(node - self.inner + tree * (self.inner + 1))
        return np.stack(found, axis=1)

    def probes(self, queries: np.ndarray, count: int | None = None) -> list[list[int]]:
        """For each query the leaves to search, best first."""
        own = np.linalg.norm(queries, axis=1, keepdims=True)
        flat = np.concatenate([queries * (self.length / own), np.zeros((len(queries), 1))], axis=1)
        margins = np.einsum("qd,tnd->qtn", flat, self.planes, optimize=True) - self.cuts
        return [self._walk(m.tolist(), count or self.searched) for m in margins]

    def _walk(self, margins: list[list[float]], count: int) -> list[int]:
        queue, found = [(-np.inf, tree, 0) for tree in range(len(margins))], []
        while queue and len(found) < count:
            key, tree, node = heapq.heappop(queue)
            while node < self.inner:
                margin = margins[tree][node]
                near, far = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(key, abs(margin)), tree, far))
                node = near
            found.append(node - self.inner + tree * (self.inner + 1))
        return found


def _nearest(queries: np.ndarray, members: np.ndarray, ids: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, member, exact inner product) of each query's ``k`` best members, as far as they reach its ``least``."""
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    scores = queries @ members.T
    if len(ids) > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    i, j = np.nonzero(scores >= (least - 1e-9 * (1 + np.abs(least)))[:, None])
    begins = np.searchsorted(i, np.arange(len(queries) + 1))
    first = 0
    while first < len(queries):
        # As many queries at once as have 100,000 pairs, or one.
        last = max(first + 1, int(np.searchsorted(begins, begins[first] + 100_000, "right")) - 1)
        x, y = i[begins[first] : begins[last]], j[begins[first] : begins[last]]
        exact = np.concatenate([np.einsum("ij,ij->i", queries[x[c : c + 100_000]], members[y[c : c + 100_000]]) for c in range(0, len(x), 100_000)] or [np.empty(0)])
        order = np.lexsort((ids[y], -exact, x))
        x, y, exact = x[order], y[order], exact[order]
        best = np.arange(len(x)) - np.searchsorted(x, x) < k
        found.append((x[best], y[best], exact[best]))
        first = last
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _started(batches: Iterator[pa.RecordBatch], ids: np.ndarray, sample: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Queries with their ``k`` nearest members of the sample and the score of the last one."""
    for batch in batches:
        for begin in range(0, batch.num_rows, 256):
            part = batch.slice(begin, 256)
            i, j, score = _nearest(matrix(part.column("vector")), sample, ids, np.full(part.num_rows, -1e300), k)
            ends = np.searchsorted(i, np.arange(part.num_rows + 1))
            near = [[{"vec_id": a, "score": b} for a, b in zip(ids[j[x:y]].tolist(), score[x:y].tolist(), strict=True)] for x, y in zip(ends, ends[1:], strict=False)]
            least = [n[-1]["score"] if len(n) == k else -1e300 for n in near]
            columns = [part.column("vec_id"), part.column("vector"), pa.array(least, pa.float64()), pa.array(near, pa.list_(pa.struct({"vec_id": pa.int64(), "score": pa.float64()})))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "least", "near"])


def _routed(batches: Iterator[pa.RecordBatch], forests: dict[int, Forest], search: bool) -> Iterator[pa.RecordBatch]:
    """Rows with their band and leaves: queries for every band, stored vectors for their own."""
    for batch in batches:
        for band, forest in forests.items():
            own = batch if search else batch.filter(pa.array(batch.column("band").to_numpy() == band))
            for begin in range(0, own.num_rows, 512):
                part = own.slice(begin, 512)
                data = matrix(part.column("vector"))
                leaves = forest.probes(data) if search else forest.leaves(data).tolist()
                columns = [pa.array(np.full(len(data), band, np.int32)), *(part.column(c) for c in ("vec_id", "vector", "least")), pa.array(leaves, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["band", "vec_id", "vector", "least", "leaves"])


def _search(stored: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The members of one leaf block that may be among a query's ``k`` nearest."""
    found: list[tuple] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if stored.num_rows and queries.num_rows:
        ids, members = stored.column("vec_id").to_numpy(), matrix(stored.column("vector"))
        for begin in range(0, queries.num_rows, 512):
            part = queries.slice(begin, 512)
            i, j, score = _nearest(matrix(part.column("vector")), members, ids, part.column("least").to_numpy(), k)
            found.append((part.column("vec_id").to_numpy()[i], ids[j], score))
    return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])


def _blocks(stored: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of every leaf in blocks: each block of vectors meets each block of queries."""
    leaf = ["band", "leaf"]
    sizes = [df.groupBy(*leaf).agg(F.ceil(F.count("*") / size).cast("int").alias(name)) for df, size, name in ((stored, BLOCK, "parts"), (queries, QUERIES, "query_parts"))]
    sizes = stage(sizes[0].join(sizes[1], leaf), "leaf-parts")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), own).cast("int").alias(own[:-1])
        return df.join(sizes, leaf).select(*leaf, "vec_id", "vector", "least", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1]))

    return dealt(stored, "parts", "query_parts"), dealt(queries, "query_parts", "parts")


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row its ``k`` largest inner products.

    ``embeddings`` has (vec_id, embedding); ``is_query`` is a condition on
    vec_id. A query is compared with all rows but its own. Ties go to the
    smaller vec_id. Vectors that are null, zero or not finite, and rows without
    vec_id, take no part; rows that repeat a vec_id count once. With ``k``
    candidates or fewer, all are returned.
    """
    # Equal vectors are one: of their ids, only the smallest can be among the nearest, and one more for the query itself.
    wanted = k + 1
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = one_row_per_id(embeddings).where("ok").select("vec_id", F.transform("vector", lambda x: x + 0.0).alias("vector"))
    equal = Window.partitionBy("vector").orderBy("vec_id")
    copies = stage(
        rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= wanted).select("copy", "vec_id", F.first("vec_id").over(equal).alias("first"), "vector"),
        "distinct-vectors",
    )
    every, rows = rows, copies.where("copy = 1").select("vec_id", "vector", length.alias("length"))
    # Lengths in a band differ by a factor of two at most.
    rows = stage(rows.withColumn("band", F.floor(F.log2("length")).cast("int")), "candidates")
    bands = rows.groupBy("band").agg(F.count("*").alias("n"), F.max("length").alias("length"), F.max(F.size("vector")).alias("size")).orderBy("band").collect()
    if not bands:
        return every.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    forests, ids, samples = {}, [], []
    for b in bands:
        own = sample_rows(rows.where(F.col("band") == b["band"]), b["n"], max(1_024, SAMPLE // len(bands)))
        ids.append(own.column("vec_id").to_numpy())
        samples.append(matrix(own.column("vector")) if own.num_rows else np.empty((0, b["size"])))
        forests[b["band"]] = Forest(samples[-1], b["n"], b["length"], k)
    ids, sample = np.concatenate(ids), np.concatenate(samples)

    started = every.where(is_query).mapInArrow(
        lambda batches: _started(batches, ids, sample, wanted), "vec_id long, vector array<double>, least double, near array<struct<vec_id:long,score:double>>"
    )
    started = stage(started, "queries")
    stored = rows.select("band", "vec_id", "vector", F.lit(0.0).alias("least"))

    def by_leaf(df: DataFrame, search: bool) -> DataFrame:
        found = df.mapInArrow(lambda batches: _routed(batches, forests, search), "band int, vec_id long, vector array<double>, least double, leaves array<int>")
        return stage(found, "routed").withColumn("leaf", F.explode("leaves"))

    stored, queries = _blocks(by_leaf(stored, search=False), by_leaf(started.drop("near"), search=True))
    block = ["band", "leaf", "part", "query_part"]
    found = stored.groupBy(*block).cogroup(queries.groupBy(*block)).applyInArrow(lambda a, b: _search(a, b, wanted), "query_id long, vec_id long, score double")
    found = found.unionByName(started.select(F.col("vec_id").alias("query_id"), F.inline("near")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(df: DataFrame, count: int) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    # Several trees may have found the same vector.
    once = best(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), wanted)
    each = once.select("query_id", F.col("vec_id").alias("first"), "score").join(copies.select("first", "vec_id"), "first")
    return best(each.where("query_id <> vec_id"), k).select("query_id", "rank", "vec_id", "score")

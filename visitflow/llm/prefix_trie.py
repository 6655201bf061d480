"""The tree of shared beginnings of conversations, with totals for every branch.

A node is a distinct sequence of first turns, named by a digest that goes on
from its parent's. Branch totals come from a centroid decomposition of the
forest of parent edges: the node that halves a component is taken out, the
component's total below it is added to all nodes on the path from there to the
component's top, and what falls apart is decomposed in turn. So every node gets
its total from a number of additions that grows with the logarithm of the
forest, however deep or wide that is.

The forest is cut into pieces that fit a task before. How much lies below a
node is known beforehand, as the turns that its conversations still have are
at least as many. Branches up to a limit are pieces; what is left above them is
a much smaller forest, into which their totals go, and is cut again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.common import stage
from visitflow.llm.conversations import by_first, in_batches, in_order, rows_of, turn_rows

#: Turns that a piece of the forest may have.
PIECE = 20_000
_PATHS = "conv_id long, depth long, node binary, parent binary, chars long, left long"
_ROOT = b""


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's nodes from the root on; ``left`` counts the turns from a node to the end."""
    for conv_id, own in by_first(batches):
        turns = [(role, digest, chars) for _, role, digest, chars, present in own if present]
        node = _ROOT
        yield conv_id, 0, node, None, 0, len(turns) + 1
        for depth, (role, digest, chars) in enumerate(turns, 1):
            parent = node
            node = hashlib.blake2b(parent + digest + role.encode("utf-8", "surrogatepass"), digest_size=16).digest()
            yield conv_id, depth, node, parent, chars, len(turns) - depth + 1


def branch_totals(parents: Sequence[int], values: Sequence[Sequence[int]]) -> list[list[int]]:
    """For each node of a forest the sums of ``values`` over its branch, itself included.

    ``parents`` gives each node's parent, which comes before it, or -1.
    """
    count, totals = len(parents), [list(v) for v in values]
    parents, gone = list(parents), [False] * len(parents)
    top = list(range(count))
    left = count
    while left:
        for v in range(count):
            if not gone[v]:
                top[v] = top[parents[v]] if parents[v] >= 0 and not gone[parents[v]] else v
        size, below = [not x for x in gone], [list(v) for v in values]
        for v in range(count - 1, -1, -1):
            if not gone[v] and top[v] != v:
                size[parents[v]] += size[v]
                below[parents[v]] = [a + b for a, b in zip(below[parents[v]], below[v], strict=True)]
        # The deepest node with half of its component below it; deeper nodes come later.
        centroids: dict[int, int] = {}
        for v in range(count):
            if not gone[v] and 2 * size[v] >= size[top[v]] and (top[v] not in centroids or parents[v] == centroids[top[v]]):
                centroids[top[v]] = v
        for first, centroid in centroids.items():
            own = [a - b for a, b in zip(below[centroid], values[centroid], strict=True)]
            totals[centroid] = [a + b for a, b in zip(totals[centroid], own, strict=True)]
            v = centroid
            while v != first:
                v = parents[v]
                totals[v] = [a + b for a, b in zip(totals[v], below[centroid], strict=True)]
            gone[centroid] = True
            left -= 1
    return totals


def _piece_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Branch totals of whole pieces; small ones are worked out together."""
    held: list[tuple] = []

    def totals() -> Iterator[tuple]:
        place = {row[1]: i for i, row in enumerate(held)}
        sums = branch_totals([place.get(row[2], -1) for row in held], [row[4:] for row in held])
        for (piece, node, parent, *_), found in zip(held, sums, strict=True):
            yield node, parent if piece == node else None, *found

    for row in rows_of(batches):
        if held and len(held) >= PIECE // 4 and row[0] != held[-1][0]:
            yield from totals()
            held = []
        held.append(row)
    if held:
        yield from totals()


def _subtree_totals(paths: DataFrame, nodes: DataFrame, piece: int) -> DataFrame:
    """(node, leaves, saved): the totals of each node's branch.

    ``paths`` has the (conv_id, depth, node, left) of conversations that reach
    every node, ``nodes`` each node's (node, parent, depth, weight, leaves, saved).
    """
    found = []
    schema = pa.schema([("node", pa.binary()), ("above", pa.binary()), ("leaves", pa.int64()), ("saved", pa.int64())])
    while True:
        large = nodes.where(F.col("weight") > piece).select("node", F.lit(True).alias("large"))
        marked = paths.join(large, "node", "left")
        whole = Window.partitionBy("conv_id")
        small = F.when(F.col("large").isNull(), F.col("node"))
        marked = marked.withColumn("piece", F.min_by(small, F.when(small.isNotNull(), F.col("depth"))).over(whole))
        marked = stage(marked.withColumn("end", F.max(F.when(F.col("large"), F.col("depth"))).over(whole)), "trie-paths")
        pieces = marked.where("large is null").groupBy("node").agg(F.min("piece").alias("piece"))
        rows = nodes.join(pieces, "node").select("piece", "node", "parent", "depth", "leaves", "saved")
        rows = rows.repartition("piece").sortWithinPartitions("piece", "depth")
        sums = stage(rows.mapInArrow(lambda b: in_batches(_piece_totals(b), schema), "node binary, above binary, leaves long, saved long"), "trie-totals")
        found.append(sums.select("node", "leaves", "saved"))
        # One conversation for each end of what is left has all of its nodes.
        ends = marked.where("large and depth = end").groupBy("node").agg(F.min("conv_id").alias("conv_id")).select("conv_id")
        rest = marked.where("large").join(ends, "conv_id", "left_semi")
        paths = stage(rest.select("conv_id", "depth", "node", (F.col("end") - F.col("depth") + 1).alias("left")), "trie-rest")
        if paths.isEmpty():
            break
        carried = sums.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
        weights = paths.groupBy("node").agg(F.sum("left").alias("weight"))
        nodes = nodes.drop("weight").join(weights, "node").join(carried, "node", "left").select(
            "node", "parent", "depth", "weight",
            (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved"),
        )
        nodes = stage(nodes, "trie-nodes")
    total = found[0]
    for more in found[1:]:
        total = total.unionByName(more)
    return total


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, piece: int = PIECE) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of shared beginnings, and the node at which each conversation ends.

    ``turns`` has (conv_id, turn, role, text); ``conversations`` may add ids
    without turns, which end at the root. Nodes: node and parent (digests; the
    root's is empty); conv_id, the smallest conversation that begins so; depth;
    parent_conv_id; n_convs, conversations that begin so; n_children; n_leaves,
    nodes without children in the branch; saved_tokens, the characters of the
    branch that conversations share with an earlier one. Ends: (conv_id, node).

    Null roles and texts count as empty, rows without conv_id for nothing;
    turns with the same number are ordered by role, then text. Without
    conversations there is no node.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("chars", pa.int64()), ("left", pa.int64())])
    rows = in_order(turn_rows(turns, conversations)).select("conv_id", "role", "digest", "chars", "present")
    paths = stage(rows.mapInArrow(lambda b: in_batches(_paths(b), schema), _PATHS), "trie-paths")
    nodes = paths.groupBy("node").agg(
        F.min("parent").alias("parent"),
        F.min("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.sum("left").alias("weight"),
        (F.max("left") == 1).cast("long").alias("leaves"),
        ((F.count("*") - 1) * F.max("chars")).alias("saved"),
    )
    nodes = stage(nodes, "trie-nodes")
    totals = _subtree_totals(paths.select("conv_id", "depth", "node", "left"), nodes.select("node", "parent", "depth", "weight", "leaves", "saved"), piece)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = nodes.select("node", "parent", "conv_id", "depth", "n_convs").join(above, "parent", "left").join(children, "node", "left").join(totals, "node")
    tree = tree.select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
    )
    return tree, paths.where("left = 1").select("conv_id", "node")

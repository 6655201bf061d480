"""Mixing the documents of several sources to target weights by Poisson replication.

Each source gets a repetition rate: the documents wanted of it for each one it
has. Every document is taken as often as a Poisson number with that mean says.
The number is the inverse of the distribution at a hash of the document and a
seed, so it needs no order, no exchange between tasks and no state, and a
rerun gives the same mixture. The copies are then shuffled over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.common import stage


def poisson_steps(rate: float) -> list[float]:
    """The distribution function at 0, 1, 2, ... up to where doubles can't tell it from 1."""
    spread = math.ceil(rate + 10 * math.sqrt(rate) + 20)
    steps, total = [], 0.0
    for k in range(spread):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate > 0 else float(k == 0)
        steps.append(min(total, 1.0))
    return steps


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5, size: float = 1.0, seed: int = 0) -> DataFrame:
    """``documents`` with each row repeated or left out so that sources get their target shares.

    ``weights`` gives shares by source; sources that it doesn't name get none.
    Without it, a source's share follows its number of documents to the power
    ``power``, which lifts small sources. The mixture has about ``size`` times
    as many rows as ``documents``. A null source is a source of its own, which
    ``weights`` names None. Identical rows are repeated equally often. Other
    columns, also with clashing names, stay.
    """
    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    counts = documents.groupBy(key.alias("_of")).agg(F.count("*").alias("_n"))
    if weights is None:
        counts = counts.withColumn("_w", F.pow("_n", F.lit(power)))
    else:
        named = documents.sparkSession.createDataFrame([("" if s is None else f"={s}", float(w)) for s, w in weights.items()] or [("", 0.0)], "_of string, _w double")
        counts = counts.join(named, "_of")
    counts = stage(counts, "source-weights")
    total = counts.agg(F.sum("_w").alias("w"), F.sum("_n").alias("n")).first()
    if not total["w"]:
        return documents.limit(0)
    wanted = size * (documents.count() if weights is not None else total["n"])
    rates = counts.select("_of", (F.col("_w") / total["w"] * wanted / F.col("_n")).alias("_rate"))

    def with_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = pa.array(map(poisson_steps, batch.column("_rate").to_pylist()), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("_of"), steps], names=["_of", "_steps"])

    rates = stage(rates.mapInArrow(with_steps, "_of string, _steps array<double>"), "source-rates")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(2.0**53)
    times = F.size(F.filter("_steps", lambda x: x <= F.col("_place")))
    rows = documents.select(F.struct("*").alias("row"), key.alias("_of"), place.alias("_place"))
    copies = rows.join(rates, "_of").withColumn("_times", times).where("_times > 0")
    copies = copies.select("row", "_place", F.explode(F.sequence(F.lit(1), "_times")).alias("_copy"))
    order = F.xxhash64(F.lit(seed + 1), "_place", "_copy")
    return copies.select("row", order.alias("_order")).repartition("_order").sortWithinPartitions("_order").select("row.*")

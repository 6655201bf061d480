"""Shared pieces of the corpus operators: intermediate tables, samples, batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows and characters of text that a task works on at once.
SLICE_ROWS, SLICE_CHARS = 256, 4_000_000


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share for intermediate data.

    That is ``spark.checkpoint.dir``; a session without one (a test, a laptop)
    gets a folder inside its warehouse.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read from there.

    Later jobs start from the files, so losing an executor repeats only the
    job that it worked on, and Spark knows the table's true size.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """Whether a document is kept from training: CRC-32 of its id's text, by remainder."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds == 0, F.lit(False))


def bounded_sample(df: DataFrame, by: str, text: str, rows: int, chars: int) -> DataFrame:
    """About ``rows`` rows and at most about ``chars`` characters for each value of ``by``.

    Rows are chosen by a hash of their text, so a rerun takes the same ones and
    copies are taken or left together. Both bounds hold at any input size.
    """
    sizes = df.groupBy(by).agg(F.count("*").alias("n"), F.sum(F.length(text)).alias("c")).collect()
    share = {r[by]: min(1.0, rows / max(r["n"], 1), chars / max(r["c"] or 1, 1)) for r in sizes if r[by] is not None}
    if not share:
        return df.limit(0)
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    place = F.pmod(F.xxhash64(text), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return df.where(F.col(by).isNotNull() & (place < F.element_at(shares, F.col(by))))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into short runs of rows, so that a task's memory follows one run."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        begin = size = 0
        for i, n in enumerate(lengths):
            if i > begin and (i - begin >= SLICE_ROWS or size + n > SLICE_CHARS):
                yield batch.slice(begin, i - begin)
                begin, size = i, 0
            size += n
        yield batch.slice(begin)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int = 3_000, chars: int = 200_000) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels to fit a classifier on: about ``rows`` training documents of each label.

    Held-out documents and, for the driver's memory, those of more than
    ``chars`` characters are not among them. Documents are chosen by a hash of
    their id, so the choice is the same in every run and at every size.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    known = known.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    share = {r["label"]: rows / r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    known = known.where(place < F.when(F.col("label") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0)))
    texts = documents.select("doc_id", "text").where(F.length("text") <= chars)
    found = texts.join(F.broadcast(known), "doc_id").orderBy("doc_id", "text").select("text", "label").toArrow()
    return found.column("text").to_pylist(), found.column("label").to_pylist()


class Memo(dict):
    """Values of a function by word, kept for the words that a task meets again."""

    def __init__(self, make: Callable, limit: int = 400_000, longest: int = 64):
        self.make, self.limit, self.longest = make, limit, longest

    def __missing__(self, word: str):
        value = self.make(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def score_texts(df: DataFrame, text: str, schema: str, make_scorer: Callable[[], Callable[[list[str]], list]]) -> DataFrame:
    """``df`` without its text, with the columns of ``schema`` that a scorer gives for each text.

    ``make_scorer`` runs once in a task and returns a function from a list of
    texts (null: empty) to one list of values for each new column. A column
    that already has a new one's name is replaced.
    """
    new = [x.split()[0] for x in schema.split(", ")]
    kept = [f for f in df.schema.fields if f.name.lower() not in (text.lower(), *new)]
    names = [f.name for f in kept]
    out = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make_scorer()
        for part in slices(batches, text):
            values = score([t or "" for t in part.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *(pa.array(v) for v in values)], names=[*names, *new])

    return df.mapInArrow(run, out)


def keep_texts(df: DataFrame, text: str, make_scorer: Callable[[], Callable[[list[str]], list]], accept: Callable[[float], bool]) -> DataFrame:
    """The rows of ``df``, with all columns, whose text gets a score that ``accept`` holds for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make_scorer()
        for part in slices(batches, text):
            (values,) = score([t or "" for t in part.column(text).to_pylist()])
            yield part.filter(pa.array([accept(v) for v in values], pa.bool_()))

    return df.mapInArrow(run, df.schema)

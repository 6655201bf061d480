"""A corpus cleaned, deduplicated, mixed and packed for training, stage by stage.

Each stage takes (spark, docs, folder), works on all documents that the one
before kept, and is written to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.llm.common import keep_texts, stage
from visitflow.llm.mixing import mix_sources
from visitflow.llm.ngram_join import one_of_each_group
from visitflow.llm.packing import pack_documents
from visitflow.llm.quality import fit_quality
from visitflow.llm.queries import GOOD_FROM, TOXIC_FROM, read_table, tokenizer
from visitflow.llm.toxicity import fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose toxicity score is below the limit."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return keep_texts(docs, "text", model.scorer, lambda score: score < TOXIC_FROM)


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose quality score reaches the limit."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return keep_texts(docs, "text", lambda: model.score, lambda score: score >= GOOD_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents repeated or left out to give small sources more weight."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's tokens with their places in sequences of 1024."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the result is the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs

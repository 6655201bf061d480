"""Every corpus operator applied to the tables of a folder, with production settings.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.common import held_out, new_folder
from visitflow.llm.language_id import identify_languages
from visitflow.llm.mixing import mix_sources
from visitflow.llm.nearest_vectors import nearest_vectors
from visitflow.llm.ngram_join import near_duplicates
from visitflow.llm.packing import pack_documents
from visitflow.llm.quality import score_quality
from visitflow.llm.token_counts import count_tokens
from visitflow.llm.toxicity import score_toxicity
from visitflow.llm.training_order import write_training_order
from visitflow.llm.url_filter import judge_urls
from visitflow.llm.vector_dedup import near_duplicate_vectors

#: Scores from which on a document counts as good, and as toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.5
#: Which pages may be used: host, start of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(documents, ~held_out("doc_id"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the largest inner product."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_in_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as shuffled token sequences in binary files, and where each sequence is."""
    return write_training_order(read_table(spark, folder, "documents"), new_folder(spark, "training"), tokenizer("byte_bpe_50k.json"), key=20240301)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def documents_mixed_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """A mixture in which small sources weigh more than their size."""
    return mix_sources(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = score_quality(documents, documents, read_table(spark, folder, "labels"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = score_toxicity(documents, documents, read_table(spark, folder, "labels"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), keep_ids=False)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document."""
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer("piece_bpe_32k.model"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the url rules allow, with the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")

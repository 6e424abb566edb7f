"""The corpus jobs over a folder of tables, each with its production settings.

Every job takes a session and the folder that holds ``documents``, ``labels``,
``benchmark`` and ``embeddings`` as Parquet, and returns one row per document,
vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.decontaminate import search_benchmark
from tallyflow.llm.embeddings import near_duplicate_vectors
from tallyflow.llm.language import learn_profiles, predict_language
from tallyflow.llm.lines import deduplicate_lines
from tallyflow.llm.packing import pack_documents
from tallyflow.llm.pii import find_personal_data
from tallyflow.llm.quality import Network, score_documents, train_classifier
from tallyflow.llm.records import read_records, record_digests, write_records
from tallyflow.llm.simhash import near_duplicates
from tallyflow.llm.whitening import whiten
from tallyflow.session import fresh_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which classifiers never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and report what the files hold."""
    folder = fresh_dir(spark, "records")
    write_records(read(spark, data_dir, "documents"), folder, tokenizer_file())
    return record_digests(read_records(spark, folder))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by fingerprints of four-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle=4, distance=4)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"), cosine=0.9)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier one."""
    return deduplicate_lines(read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_file(), capacity=2048)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the benchmark, with a digest of the items."""
    found = search_benchmark(read(spark, data_dir, "documents").select("doc_id", "text"),
                             read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated", "spans")


def quality_network(docs: DataFrame, labels: DataFrame) -> Network:
    """The quality network, fitted to labels outside the held-out fifth."""
    return train_classifier(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    network = quality_network(docs, read(spark, data_dir, "labels"))
    return score_documents(docs, network, threshold=0.3).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, disguised or not."""
    return find_personal_data(read(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fixed quarter of them is not learned from."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return predict_language(docs, learn_profiles(docs.where(~apart))).select(
        "doc_id", apart.alias("held_out"), "lang_pred", "score")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whiten(read(spark, data_dir, "embeddings"), fresh_dir(spark, "whitened"), components=32)

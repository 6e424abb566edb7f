"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack it.

``run`` applies the stages to ``documents`` in order.  Each stage's result is
written to the shared folder and read again, so a lost executor costs the work
of one stage at most.  All stages but the last return the columns they were
given; the last returns one row per packed piece, with its token ids and its
place in a training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import jobs
from tallyflow.llm.decontaminate import search_benchmark
from tallyflow.llm.lines import deduplicate_lines
from tallyflow.llm.packing import pack_documents
from tallyflow.llm.quality import score_documents
from tallyflow.llm.simhash import near_duplicates
from tallyflow.session import fresh_dir


def _kept_whole(docs: DataFrame) -> DataFrame:
    """What operators read, with each whole row beside it, out of reach of the columns they add."""
    return docs.select("doc_id", "text", F.struct("*").alias("__row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    network = jobs.quality_network(docs, jobs.read(spark, data_dir, "labels"))
    return score_documents(_kept_whole(docs), network, threshold=0.3).where("predicted = 1").select("__row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier one, and documents with nothing left."""
    kept = deduplicate_lines(_kept_whole(docs)).where("removed_lines = 0 OR trim(text) <> ''")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(new.get(c, F.col("__row")[c]).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id with another text are documents of their own; of rows
    that repeat both, one stays.  Rows without an id all stay.
    """
    named = docs.where("doc_id IS NOT NULL").withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(named.select(F.col("__key").alias("doc_id"), "text"), shingle=4, distance=4)
    kept = (named.select("doc_id", "__key").distinct()
            .join(groups.select(F.col("doc_id").alias("__key"), "component_id").distinct(), "__key")
            .groupBy("component_id").agg(F.min(F.struct("doc_id", "__key")).alias("least"))
            .select("least.__key"))
    return (named.dropDuplicates(["__key"]).join(kept, "__key", "left_semi").select(docs.columns)
            .unionByName(docs.where("doc_id IS NULL")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = search_benchmark(_kept_whole(docs), jobs.read(spark, data_dir, "benchmark"))
    return found.where("NOT contaminated").select("__row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 2048 tokens, with their token ids."""
    return pack_documents(docs, jobs.tokenizer_file(), capacity=2048, keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    folder = fresh_dir(spark, "corpus")
    docs = jobs.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs

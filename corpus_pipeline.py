"""From a table of documents to token ids for training.

Documents that fail the quality rules go, boilerplate lines are cut, one document of each
near-duplicate class stays, documents with benchmark passages go, and the rest is encoded.
Each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import decontamination, jobs, line_dedup, near_duplicates, piece_encoding, quality_rules
from chainlens.llm.tables import read, store


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs, quality_rules.trusted_ids(read(spark, sf_dir, "labels")))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_dedup.drop_boilerplate(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    pieces = piece_encoding.load(jobs.tokenizer_file("piece_bpe_32k.model"), merges=True)
    return piece_encoding.encode(docs, pieces).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality_rules", good_documents),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", one_of_each),
    ("benchmark_decontamination", without_leaks),
    ("piece_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of every document that all stages keep."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

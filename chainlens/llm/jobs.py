"""The corpus operators bound to a folder of tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import (
    decontamination, importance_sampling, language_id, line_dedup, near_duplicates, piece_encoding,
    quality_classifier, quality_rules, secret_scan, substring_dedup, token_store, vector_search)
from chainlens.llm.tables import read, scratch


def tokenizer_file(name: str) -> bytes:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction for every document; fold 0 of 5 is never learnt from."""
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.score(read(spark, folder, "documents"), labels, _fold(5) != 0)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is never learnt from."""
    found = language_id.identify(read(spark, folder, "documents"), _fold(4) != 2)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the decision to keep or reject, for every document."""
    trusted = quality_rules.trusted_ids(read(spark, folder, "labels"))
    return quality_rules.judge(read(spark, folder, "documents"), trusted)


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are common on its source."""
    docs = read(spark, folder, "documents")
    before = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    cleaned = line_dedup.drop_boilerplate(docs.withColumn("n_lines", before))
    return cleaned.select("doc_id", "text", "n_lines", (F.col("n_lines") - before).alias("n_dropped"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates.classify(read(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and number of edits."""
    return decontamination.find_passages(read(spark, folder, "documents"),
                                         read(spark, folder, "benchmark"))


def repeat_free_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words removed as repeats of earlier ones and a digest of the rest."""
    cleaned = substring_dedup.remove_repeats(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, with a digest of the open ones."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_layers")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into a token store, read it back and digest each document's ids."""
    definition = tokenizer_file("word_bpe_49k.json").decode()
    path = scratch(spark, "token-store")
    token_store.write(read(spark, folder, "documents"), path, definition, end_id=2)
    stored = token_store.read(spark, path)
    return stored.select("doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and a digest of the text that they decode to."""
    pieces = piece_encoding.load(tokenizer_file("piece_bpe_32k.model"), merges=True)
    encoded = piece_encoding.encode(read(spark, folder, "documents"), pieces)
    return piece_encoding.decode(encoded, pieces).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("text", 256).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth id, found among all vectors."""
    vectors = read(spark, folder, "embeddings")
    return vector_search.search(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of every document, and the rank of the tenth drawn as most like the benchmark."""
    drawn = importance_sampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")

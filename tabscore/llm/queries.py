"""The corpus operators over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm import (byte_bpe, decontamination, hidden_markov, language_id, line_dedup,
                          near_duplicates, perplexity, resampling, secret_scan, source_audit,
                          token_count, toxicity)
from tabscore.session import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def remainder(key: str, parts: int) -> Column:
    """Deals keys out evenly, the same way on every run."""
    return F.crc32(F.col(key).cast("string")) % parts


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by repetition rules and language-specific perplexity bands."""
    return perplexity.judge_quality(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier line."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 % of their four-word shingles, directly or over others."""
    return near_duplicates.group_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4, percent=85)


def likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a hidden Markov model trained on four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder("doc_id", 5) == 1
    scores = hidden_markov.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode it again, and digest both results.

    The vocabulary is read from the folder that TOKENIZER_DIR names.
    """
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(docs, tokens, decoded="decoded")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the credentials in every document."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["kind"] != "entropy")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it holds."""
    return decontamination.find_items(read_table(spark, folder, "documents"),
                                      read_table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, having learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    found = language_id.predict_language(docs, language_id.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, having learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's bytes and tokens, and mark those over a context of 4,096 tokens.

    The vocabulary is read from the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as model:
        docs = read_table(spark, folder, "documents").select("doc_id", "text")
        counted = token_count.count_tokens(docs, model.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the terms of every source with those of its language and its other sources."""
    return source_audit.audit_sources(read_table(spark, folder, "documents"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents, those most like the benchmark's texts."""
    return resampling.resample(read_table(spark, folder, "documents"),
                               read_table(spark, folder, "benchmark"))

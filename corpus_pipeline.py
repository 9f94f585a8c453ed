"""Cleans a text corpus and encodes it for training a language model.

Each stage takes the documents that the one before it kept, and a folder with the other
tables. `run` applies all of them to the folder's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm import byte_bpe, decontamination, line_dedup, near_duplicates, toxicity
from tabscore.llm.queries import VOCABULARY
from tabscore.session import read_table, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from the labels takes for toxic."""
    model = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.remove_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier line, and documents of which nothing is left."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.keep_first_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids, their number, and whether they decode to the text exactly."""
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = byte_bpe.encode_texts(docs, tokens, decoded="decoded")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.withColumns({"n_tokens": F.size("ids"), "exact": F.col("decoded") == text}).drop(
        "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs

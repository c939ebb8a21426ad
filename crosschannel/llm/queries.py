"""The corpus operators applied to the tables of a folder, with the parameters of production runs.

Each function takes (spark, folder) and covers the whole `documents` table. Tokenizer files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosschannel.llm import (
    exact_copies, host_rules, language, license_scan, mixing, packing, ranked_search,
    repeated_passages, rule_ensemble, shingle_join, token_counts, toxicity,
)
from crosschannel.llm.batches import read_table

#: Tokens that a model's context holds, and the scores from which a text counts as toxic or good.
CONTEXT, TOXIC, GOOD = 2048, 0.3, 0.3


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold by its id; one fold is held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a model's context."""
    counts = token_counts.token_counts(read_table(spark, folder, "documents"),
                                       tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources to target weights takes of each document."""
    return mixing.taken_sizes(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    network = language.train(docs, fold(3) != 1)
    return language.identified(docs, network).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those whose texts differ in white space at most."""
    return exact_copies.copy_groups(read_table(spark, folder, "documents"), every_digest=True)


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a similarity of 0.85 or more of their four-word shingles."""
    return shingle_join.similar_documents(read_table(spark, folder, "documents"), width=4, percent=85)


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document, judged with the record of its source."""
    return host_rules.judged(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's tokens in as few full training sequences as possible."""
    return packing.packed(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"),
                          capacity=CONTEXT)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by its nearest labelled examples, from three of four folds."""
    scores = toxicity.scored(read_table(spark, folder, "documents"),
                             read_table(spark, folder, "labels"), fold(4) != 2)
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "nearest")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more that occur earlier."""
    return repeated_passages.without_repeats(read_table(spark, folder, "documents")).drop("kept")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document."""
    return license_scan.scanned(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by rules learned from four of five folds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = rule_ensemble.train(docs, read_table(spark, folder, "labels"), fold(5) != 0)
    return rule_ensemble.scored(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item, which may have leaked into them."""
    return ranked_search.best_documents(read_table(spark, folder, "documents"),
                                        read_table(spark, folder, "benchmark"), k=10)

"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with their columns;
the last returns where each piece of a document goes. `run` applies them to a folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosschannel.llm import exact_copies, language, mixing, packing, queries, shingle_join
from crosschannel.llm.batches import durable, read_table

#: Mean probability below which no language is clear, and the document is dropped.
UNCLEAR = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; a missing `lang` is filled in. Where no document has a
    `lang` to learn from, all stay as they are."""
    network = language.train(docs, F.lit(True))
    if network is None:
        return docs
    told = language.identified(docs, network, carried=tuple(docs.columns))
    clear = told.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= UNCLEAR))
    return clear.select(*(F.coalesce("document.lang", "lang_pred").alias(c) if c == "lang" else f"document.`{c}`"
                          for c in docs.columns))


def no_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts differ in white space at most."""
    return exact_copies.without_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by near-equal sets of five-word shingles."""
    return shingle_join.without_near_copies(docs, width=5, percent=80)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' words as the mix of sources takes them; a document taken twice has two rows."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.packed(docs, queries.tokenizer("byte_bpe_50k.json"), capacity=queries.CONTEXT)


STAGES = [
    ("language identification", known_language),
    ("exact copies", no_exact_copies),
    ("near copies", no_near_copies),
    ("source mixture", weighted_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            docs = durable(docs)
    return docs

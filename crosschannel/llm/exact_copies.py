"""Exact copies of texts, found by progressive refinement in Spark's own functions.

Texts are grouped by length first, then by length and a hash of their beginning; only texts whose
group still has several members are read in full and hashed. Which groups those are is told to the
second read by a table of 64-bit marks whose size is fixed, so no text is shuffled: as the table
fills up, more texts are hashed than need be, and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosschannel.llm.marks import marks_of, with_mark

SPACES = " \t\n\x0b\x0c\r"
#: Characters of a text that its second hash takes.
BEGINNING = 64


def without_spaces(text: Column) -> Column:
    bare = F.coalesce(text, F.lit(""))
    for space in SPACES:
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return bare


def copy_groups(docs: DataFrame, *, every_digest: bool = False, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """A row for each document: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are the same but for ASCII white space; NULL counts as empty. Of
    equal texts the one with the most characters stays, of those the smallest id, whose id is
    keep_id. Rows that repeat an id count as members of their own; the first of them to be the
    group's best is not told from the others, so all rows with that id are kept. text_sha256 (of
    the text without white space) is NULL where no hash was needed, unless `every_digest` asks for
    all. Other columns are ignored; an empty table gives an empty result.
    """
    text = without_spaces(F.col(text_column))
    levels = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         F.length(F.coalesce(text_column, F.lit(""))).alias("chars"),
                         text.alias("bare"))
    levels = levels.withColumns({"length": F.length("bare"),
                                 "beginning": F.xxhash64(F.substring("bare", 1, BEGINNING))})
    by_length = levels.groupBy("length", "beginning").agg(F.count("*").alias("n"))
    crowded = by_length.where("n > 1")
    told = with_mark(levels, marks_of(crowded.select("length", "beginning")), "length", "beginning")
    hashed = told.select(
        "id", "chars", "length", "beginning", "maybe",
        F.when(F.col("maybe") | F.lit(every_digest), F.sha2("bare", 256)).alias("text_sha256"))
    best = F.max_by("id", F.struct("chars", -F.col("id"))).alias("keep_id")
    groups = hashed.where("maybe").groupBy("length", "beginning", "text_sha256").agg(
        F.count("*").alias("group_size"), best).where("group_size > 1").select(
        F.col("text_sha256").alias("digest"), "group_size", "keep_id")
    # Texts without a hash have no group; their key spreads them over all partitions.
    key = F.coalesce("text_sha256", F.concat(F.lit("id "), F.col("id").cast("string")))
    return hashed.withColumn("digest", key).join(groups, "digest", "left").select(
        F.col("id").alias(id_column), F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "id") == F.col("id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, *, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The documents, all columns, without those that copy_groups drops."""
    dropped = copy_groups(docs, id_column=id_column, text_column=text_column).where(
        "not kept").select(F.col(id_column).alias("dropped_id"))
    return docs.join(dropped, docs[id_column] == dropped.dropped_id, "left_anti")

"""Marks of keys in a table whose size is fixed, to sort rows out before they are shuffled.

Each key sets one of MARK_ROWS * 64 bits. A row whose key isn't marked is surely not among the
keys; a marked row may be. As more keys set more bits the table sorts out less, so it may be
broadcast at any scale, and what follows it has to be right for any row that it lets through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosschannel.llm.batches import durable

#: Rows of the table, 64 marks each: 2 MB when full.
MARK_ROWS = 1 << 17


def _spot(*keys: str | Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(MARK_ROWS * 64))


def marks_of(keys: DataFrame) -> DataFrame:
    """The marks of all rows of `keys`, by all its columns."""
    return durable(keys.select(_spot(*keys.columns).alias("spot")).groupBy(
        F.floor(F.col("spot") / 64).alias("mark_row")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(spot % 64 as int))")).alias("marks")))


def with_mark(rows: DataFrame, marks: DataFrame, *keys: str, name: str = "maybe") -> DataFrame:
    """The rows and whether their `keys` (of the same types as in marks_of) may be among the marked."""
    bit = F.expr("coalesce(getbit(marks, cast(spot % 64 as int)), 0) = 1")
    return rows.withColumn("spot", _spot(*keys)).withColumn(
        "mark_row", F.floor(F.col("spot") / 64)).join(
        F.broadcast(marks), "mark_row", "left").withColumn(name, bit).drop(
        "spot", "mark_row", "marks")

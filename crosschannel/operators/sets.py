"""Unions and de-duplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates stay. Needs no shuffle."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates over all columns removed; merged map-side before the shuffle."""
    return df.distinct()

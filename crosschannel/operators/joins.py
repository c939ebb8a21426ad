"""Joins that keep each client's data apart.

Raw tables hold many clients; a key only identifies a dimension row within one client, so every
join is on ``client_id`` plus the key. The physical strategy is left to Spark: a dimension whose
estimated size is under the broadcast threshold is broadcast (adaptive execution re-checks the real
size at run time), anything larger is sort-merge joined, and adaptive skew handling splits a hot
fact-side key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLIENT = "client_id"
# Number of partitions that fact rows with a NULL join key are spread over. A NULL key never
# matches, but a plain shuffle join would still send every such row to the one partition that
# NULL hashes to.
NULL_KEY_SPREAD = 1024


def left_join_within_client(left: DataFrame, right: DataFrame, key: str,
                            nullable: bool = False) -> DataFrame:
    """``left LEFT JOIN right USING (client_id, key)``; every matching right row yields a row.

    Both sides must name the key ``key``; the output carries the left side's key. With
    ``nullable=True`` left rows whose key is NULL are given a key that matches nothing and is
    spread over many partitions, so a mass of unmatched NULL keys cannot pile up in one task.
    """
    if not nullable:
        return left.join(right, [CLIENT, key], "left")
    spread = "__join_key"
    is_null = "__key_is_null"
    lcols = [c for c in left.columns]
    salted = left.withColumns({
        is_null: F.col(key).isNull(),
        spread: F.coalesce(F.col(key),
                           F.pmod(F.xxhash64(*[F.col(c) for c in lcols]), F.lit(NULL_KEY_SPREAD))
                           .cast("string")),
    })
    r = right.withColumnRenamed(key, spread).withColumn(is_null, F.lit(False))
    joined = salted.join(r, [CLIENT, spread, is_null], "left")
    return joined.drop(spread, is_null)


def not_in_within_client(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is NOT IN the same client's ``keys``, with SQL's NULL-aware meaning.

    For each client: if any of its ``keys`` is NULL, no row survives; a row with a NULL key survives
    only when the client has no keys at all; otherwise a row survives when its key is absent from
    the client's keys. Built from two equi-joins on pre-aggregated keys, so nothing is broadcast
    unless Spark finds it small enough, and a hot key is merged map-side before the shuffle.
    """
    # Both uses read the same shuffled keys, so neither may filter them: NULL keys are counted here
    # and matched below.
    distinct_keys = keys.select(CLIENT, key).distinct()
    per_client = distinct_keys.groupBy(CLIENT).agg(
        (F.count(F.lit(1)) > F.count(key)).alias("__has_null_key"))
    present = distinct_keys.select(F.col(CLIENT).alias("__client"), F.col(key).alias("__key"),
                                   F.lit(True).alias("__key_present"))
    flagged = (rows.join(per_client, [CLIENT], "left")
               .join(present, (F.col(CLIENT) == F.col("__client"))
                     & F.col(key).eqNullSafe(F.col("__key")), "left"))
    client_has_keys = F.col("__has_null_key").isNotNull()
    keep = (~client_has_keys) | (
        (~F.col("__has_null_key")) & F.col(key).isNotNull() & F.col("__key_present").isNull())
    return flagged.where(keep).select(*rows.columns)

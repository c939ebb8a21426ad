"""Client source settings: which channels each client has, as freely spelled by whoever set them.

A source name is normalised by lower-casing it and turning ``-`` into ``_``, nothing else, so
``Google-Ads`` and ``google_ads`` are one source while `` google_ads`` (leading space) is unknown.
Only ``facebook_ads``, ``google_ads`` and ``linkedin_ads`` can be built; a client listing any other
name cannot be built at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosschannel.functions.text import KNOWN_SOURCES, normalised_source
from crosschannel.sources.raw import RawTables
from crosschannel.sources.tables import replace_table


def normalize_client_sources(connections: DataFrame) -> DataFrame:
    """One row per client and distinct normalised source name, with whether it can be built.

    ``connections`` counts the client's settings rows under that name; ``buildable`` is false on
    every row of a client that lists any unknown name.
    """
    named = connections.select("client_id", normalised_source("source_type").alias("source_name"))
    known = F.coalesce(F.col("source_name").isin(*KNOWN_SOURCES), F.lit(False))
    per_source = (named.groupBy("client_id", "source_name")
                  .agg(F.count(F.lit(1)).alias("connections"))
                  .withColumn("known", known))
    per_client = per_source.groupBy("client_id").agg(F.min("known").alias("buildable"))
    return (per_source.join(per_client, "client_id")
            .select("client_id", "source_name", "known", "connections", "buildable"))


SETTINGS = ["client_id", "client_name", "company_name", "source_type", "connection_id"]


def merged_client_sources(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The stored settings with the new rows of ``incoming`` that they lack.

    New rows' source names are normalised; stored rows stay as they are, repeats included. A row
    equal to a stored one, or sent twice, is added once at most, so merging the same rows again
    changes nothing.
    """
    new = incoming.withColumn("source_type", normalised_source("source_type")).select(*SETTINGS)
    stored = stored.select(*SETTINGS)
    return stored.unionByName(new.subtract(stored))


def upsert_client_sources(stored: DataFrame, incoming: DataFrame, database: str,
                          name: str = "source_connections") -> DataFrame:
    """Merge ``incoming`` into ``stored`` and replace the settings table ``database.name`` with the
    result, which is returned. The table changes in one step: if the merge fails, it stays as it was.
    """
    return replace_table(merged_client_sources(stored, incoming), database, name)


# Folder-level entry points: raw tables of every client under ``raw_dir``.

def run_normalize_client_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    return normalize_client_sources(RawTables(spark, raw_dir)("source_connections",
                                                                ["client_id", "source_type"]))


def run_upsert_client_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the settings sent in since (``source_updates``) into the stored ones."""
    stored = RawTables(spark, raw_dir)("source_connections", SETTINGS)
    incoming = spark.read.parquet(f"{raw_dir}/source_updates.parquet")
    return upsert_client_sources(stored, incoming, "client_settings")


# Reference SQL over the raw tables, for tests.

NORMALIZE_CLIENT_SOURCES_SQL = f"""
WITH s AS (
    SELECT client_id, replace(lower(source_type), '-', '_') AS source_name, COUNT(*) AS connections
    FROM source_connections GROUP BY ALL
), k AS (
    SELECT *, COALESCE(source_name IN {tuple(KNOWN_SOURCES)}, false) AS known FROM s
)
SELECT client_id, source_name, known, connections,
       bool_and(known) OVER (PARTITION BY client_id) AS buildable
FROM k"""

UPSERT_CLIENT_SOURCES_SQL = """
SELECT client_id, client_name, company_name, source_type, connection_id FROM source_connections
UNION ALL
(SELECT client_id, client_name, company_name, replace(lower(source_type), '-', '_') AS source_type,
        connection_id
 FROM source_updates
 EXCEPT
 SELECT client_id, client_name, company_name, source_type, connection_id
 FROM source_connections)"""

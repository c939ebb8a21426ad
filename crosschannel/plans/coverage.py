"""What the client settings cover of the landed data, and what new data changes in the combined table."""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosschannel.functions.text import KNOWN_SOURCES
from crosschannel.operators import union_all
from crosschannel.plans import combined, reports
from crosschannel.plans.settings import NORMALIZE_CLIENT_SOURCES_SQL, normalize_client_sources
from crosschannel.sources.raw import RawTables
from crosschannel.sources.schemas import FACT_TABLES

SOURCE_OF = {label: name for name, label in reports.CHANNEL_LABELS.items()}


def connection_coverage(raw) -> DataFrame:
    """Per client and known source: whether the settings list it, whether it is built, what landed.

    Rows that landed for a source that isn't built are data that the client never sees. A client
    whose settings name any unknown source isn't built at all.
    """
    settings = (normalize_client_sources(raw("source_connections", ["client_id", "source_type"]))
                .where("known").select("client_id", "source_name", F.lit(True).alias("listed"),
                                       F.col("buildable").alias("built")))
    landed = [raw(table, ["client_id", "_extracted_at"]).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("_extracted_at").alias("landed_at")).withColumns({
            "source_name": F.lit(SOURCE_OF[spec["channel"]]), "spend": F.lit(None).cast("double")})
        for table, spec in FACT_TABLES.items()]
    spent = [rows.groupBy("client_id").agg(F.sum("spend").alias("spend")).select(
        "client_id", F.lit(0).cast("bigint").alias("rows"), F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(SOURCE_OF[channel]).alias("source_name"), "spend")
        for channel, rows in reports.raw_spend_rows(raw)]
    totals = union_all([*landed, *spent]).groupBy("client_id", "source_name").agg(
        F.sum("rows").alias("landed_rows"), F.max("landed_at").alias("last_landed_at"),
        F.sum("spend").alias("raw_spend"))
    return (settings.join(totals, ["client_id", "source_name"], "full")
            .select("client_id", "source_name", F.coalesce("listed", F.lit(False)).alias("listed"),
                    F.coalesce("built", F.lit(False)).alias("built"),
                    F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"), "last_landed_at",
                    F.coalesce("raw_spend", F.lit(0.0)).alias("raw_spend")))


def week_before_last_report(raw) -> datetime:
    """00:00 UTC seven days before the latest report date of any fact table."""
    last = union_all([raw(table, [spec["date"]]).agg(F.max(spec["date"]).alias("date"))
                      for table, spec in FACT_TABLES.items()]).agg(F.max("date")).first()[0]
    return datetime.combine(last - timedelta(days=7), time(), timezone.utc)


def combined_table_changes(raw: RawTables, since) -> DataFrame:
    """Rows of the combined table that data landed after ``since`` adds (``change`` above 0) or removes.

    Both states are counted together in one grouping of whole rows, in which NULL equals NULL; what is
    the same in both cancels out. A copy of the old table stays current by applying the changes.
    """
    before = combined.all_channels_from(raw.landed_by(since)).withColumn("copies", F.lit(-1))
    after = combined.all_channels_from(raw).withColumn("copies", F.lit(1))
    return (after.unionByName(before).groupBy(*combined.COLUMNS).agg(F.sum("copies").alias("change"))
            .where("change != 0"))


# Folder-level entry points: raw tables of every client under ``raw_dir``.

def run_connection_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return connection_coverage(RawTables(spark, raw_dir))


def run_combined_table_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return combined_table_changes(raw, week_before_last_report(raw))


# Reference SQL over the raw tables, for tests.

_SOURCE_SQL = "CASE channel " + " ".join(f"WHEN '{c}' THEN '{s}'" for c, s in SOURCE_OF.items()) + " END"

CONNECTION_COVERAGE_SQL = f"""
WITH settings AS (SELECT client_id, source_name, buildable FROM ({NORMALIZE_CLIENT_SOURCES_SQL}) n
                  WHERE source_name IN {tuple(KNOWN_SOURCES)}),
landed AS (
    SELECT client_id, {_SOURCE_SQL} AS source_name, COUNT(*) AS landed_rows, MAX(_extracted_at) AS last_landed_at
    FROM ({" UNION ALL ".join(f"SELECT client_id, '{s['channel']}' AS channel, _extracted_at FROM {t}"
                              for t, s in FACT_TABLES.items())}) f GROUP BY ALL
), spent AS (SELECT client_id, {_SOURCE_SQL} AS source_name, SUM(spend) AS raw_spend
             FROM ({reports.RAW_SPEND_ROWS_SQL}) r GROUP BY ALL)
SELECT client_id, source_name, s.buildable IS NOT NULL AS listed, COALESCE(s.buildable, false) AS built,
       COALESCE(landed_rows, 0) AS landed_rows, last_landed_at, COALESCE(raw_spend, 0) AS raw_spend
FROM settings s FULL JOIN landed USING (client_id, source_name) LEFT JOIN spent USING (client_id, source_name)"""

"""Checks on the landed raw data: schemas, orphan keys, repeated keys, repeats and lateness.

These explain why a report looks the way it does before or after a build: a missing column stops
a build, an orphan key leaves report columns NULL, a repeated dimension key multiplies report
rows, a repeated fact row is counted twice, and a late row changes an old day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosschannel.functions.json import json_scalar
from crosschannel.functions.sqltext import after_sql, json_scalar_sql, valid_json_sql
from crosschannel.functions.text import CAMPAIGN_GROUP_URN, CAMPAIGN_URN, is_table_name_part, urn_id
from crosschannel.operators import union_all
from crosschannel.plans import facebook, google, linkedin
from crosschannel.sources.raw import RawTables, readable_as
from crosschannel.sources.schemas import FACT_TABLES, LANDED, RAW_TABLES, REPORT_COLUMNS

SCHEMA_PROBLEMS = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("problem", T.StringType()), T.StructField("declared_type", T.StringType()),
    T.StructField("found_type", T.StringType()),
])


def schema_problems(table: str, stored: T.StructType) -> list[tuple]:
    """Problems of one stored raw-table schema against the columns the reports read."""
    declared = {c.lower(): LANDED[table][c] for c in REPORT_COLUMNS[table]}
    found = {f.name.lower(): f for f in stored.fields}
    rows = []
    for key, field in declared.items():
        if key not in found:
            rows.append((table, field.name, "missing", field.dataType.simpleString(), None))
        elif not readable_as(found[key].dataType, field.dataType):
            rows.append((table, field.name, "type", field.dataType.simpleString(),
                         found[key].dataType.simpleString()))
    for key, field in found.items():
        if key not in declared:
            rows.append((table, field.name, "extra", None, field.dataType.simpleString()))
    return rows


def raw_schema_check(spark: SparkSession, raw: RawTables) -> DataFrame:
    """One row per schema problem over the ten raw tables; no row means they can be built.

    Only the stored schemas are read (Parquet footers), never the rows.
    """
    rows = [r for t in RAW_TABLES for r in schema_problems(t, raw.stored(t).schema)]
    return spark.createDataFrame(rows, SCHEMA_PROBLEMS)


# --- orphan keys ---------------------------------------------------------------------------

def _orphans(link: str, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Per client: the rows of the first table (client_id, key) and those without a match in the
    second; a NULL key has none."""
    found = keys.toDF("client_id", "key").distinct().withColumn("found", F.lit(True))
    return (rows.toDF("client_id", "key").join(found, ["client_id", "key"], "left")
            .groupBy("client_id")
            .agg(F.count("*").alias("rows"), F.count(F.when(F.col("found").isNull(), 1)).alias("unmatched"))
            .select("client_id", F.lit(link).alias("link"), "rows", "unmatched"))


def unmatched_dimension_keys(raw: RawTables) -> DataFrame:
    """Per client and link, the referring rows and those whose key finds no dimension row.

    Each link is counted over the table that holds its key: insights name ads, ads name creatives,
    analytics rows name creatives, those name campaigns and those groups.
    """
    def keyed(table: str, key: str, value=None) -> DataFrame:
        column = F.col(key).cast("string") if value is None else value(key)
        return raw(table, ["client_id", key]).select("client_id", column)

    return union_all([
        _orphans("fb_ad", keyed("fb_ads_insights", "ad_id"), keyed("fb_ads", "id")),
        _orphans("fb_creative", keyed("fb_ads", "creative", lambda c: json_scalar(c, "$.id")),
                 keyed("fb_ad_creatives", "id")),
        _orphans("google_ad_group", keyed("gads_ad_group_ad_legacy", "ad_group_id"),
                 keyed("gads_ad_groups", "ad_group_id")),
        _orphans("li_creative", keyed("li_ad_creative_analytics", "pivotvalue"),
                 keyed("li_creatives", "id")),
        _orphans("li_campaign", keyed("li_creatives", "campaign", lambda c: urn_id(c, CAMPAIGN_URN)),
                 keyed("li_campaigns", "id")),
        _orphans("li_campaign_group",
                 keyed("li_campaigns", "campaignGroup", lambda c: urn_id(c, CAMPAIGN_GROUP_URN)),
                 keyed("li_campaign_groups", "id")),
    ])


# --- repeated dimension keys -----------------------------------------------------------------

DIMENSION_KEYS = {"fb_ads": "id", "fb_ad_creatives": "id", "gads_ad_groups": "ad_group_id",
                  "li_creatives": "id", "li_campaigns": "id", "li_campaign_groups": "id"}


def repeated_dimension_keys(raw: RawTables) -> DataFrame:
    """Dimension keys listed more than once per client, with their copies and variants.

    ``variants`` counts the distinct rows: 1 means exact repeats, which only duplicate report
    rows; more means the listings disagree and each one carries the full metrics.
    """
    frames = []
    for table, key in DIMENSION_KEYS.items():
        stored = raw.stored(table)
        cols = [F.col(f"`{c}`") for c in stored.columns]
        per_key = (stored.groupBy("client_id", F.col(key).cast("string").alias("key_value"))
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.count_distinct(F.struct(*cols)).alias("variants"))
                   .where(F.col("copies") > 1))
        frames.append(per_key.select(F.lit(table).alias("table_name"), "client_id", "key_value",
                                     "copies", "variants"))
    return union_all(frames)


# --- fact repeats and lateness -----------------------------------------------------------

def raw_repeat_profile(raw: RawTables) -> DataFrame:
    """Per fact table and client: rows, distinct rows and distinct grain values.

    ``rows - distinct_rows`` are exact repeats; ``distinct_rows - distinct_grain`` are
    re-deliveries of a grain with other values. NULL equals NULL in both distinct counts. Rows are
    counted by all their columns, then by grain, then by client: each table is read once, and a hot
    client spreads over many tasks.
    """
    frames = []
    for table, spec in FACT_TABLES.items():
        stored = raw.stored(table)
        per_row = stored.groupBy(*[F.col(f"`{c}`") for c in stored.columns]).agg(
            F.count(F.lit(1)).alias("__copies"))
        per_grain = per_row.groupBy("client_id", *spec["grain"]).agg(
            F.sum("__copies").alias("__copies"), F.count(F.lit(1)).alias("__rows"))
        frames.append(per_grain.groupBy(F.lit(table).alias("table_name"), "client_id").agg(
            F.sum("__copies").alias("rows"), F.sum("__rows").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_grain")))
    return union_all(frames)


def days_late(date_col: str, landed_col: str = "_extracted_at"):
    """Whole UTC days between a row's date and the day it landed; independent of session zone."""
    landed_day = F.floor(F.unix_seconds(F.col(landed_col)) / 86400).cast("int")
    return landed_day - F.unix_date(F.col(date_col))


def source_freshness(raw: RawTables, late_after_days: int = 1) -> DataFrame:
    """Per client and channel: how current the landed data is and how much landed late.

    A row is late when it landed more than ``late_after_days`` whole days after its date (a normal
    sync lands a day's rows the next day). Repeated rows count as often as they landed.
    """
    landed = union_all([
        raw(table, [spec["date"], "_extracted_at", "client_id"]).select(
            "client_id", F.lit(spec["channel"]).alias("channel"), F.col(spec["date"]).alias("date"),
            "_extracted_at", days_late(spec["date"]).alias("lag"))
        for table, spec in FACT_TABLES.items()])
    return landed.groupBy("client_id", "channel").agg(
        F.max("date").alias("last_date"), F.max("_extracted_at").alias("last_extracted_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > late_after_days, True)).alias("late_rows"))


def latest_deliveries(facts: DataFrame, grain: list[str],
                      landed: str = "_extracted_at") -> DataFrame:
    """One row per grain value: the latest delivery, exact repeats and older restatements dropped.

    The latest row is the maximum of (landing time, other columns), so ties between restatements
    landed at the same instant resolve the same way on every run. As an aggregate it merges
    map-side, so a grain value with many deliveries is never gathered into one task whole.
    """
    others = [c for c in facts.columns if c not in grain]
    ordered = [landed] + [c for c in others if c != landed]
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("__latest")
    return (facts.groupBy(*grain).agg(best)
            .select(*[F.col(c) if c in grain else F.col(f"__latest.{c}").alias(c)
                      for c in facts.columns]))


class LatestDeliveries:
    """A raw-table reader whose fact tables hold only the latest delivery of each grain value.

    Dimension tables pass through. Any report built over this reader counts each fact once, as
    its latest restatement, instead of every delivery.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.spark = raw.spark

    def for_client(self, client_id: int) -> LatestDeliveries:
        return LatestDeliveries(self.raw.for_client(client_id))

    def __call__(self, table: str, columns: list[str] | None = None) -> DataFrame:
        if table not in FACT_TABLES:
            return self.raw(table, columns)
        wanted = list(columns or REPORT_COLUMNS[table])
        grain = ["client_id"] + FACT_TABLES[table]["grain"]
        read = list(dict.fromkeys(wanted + grain + ["_extracted_at"]))
        return latest_deliveries(self.raw(table, read), grain).select(*wanted)


def client_table_names(connections: DataFrame) -> DataFrame:
    """Whether each client's name and id make valid raw-table names (letters, digits, ``_``)."""
    pairs = connections.select("client_id", "client_name").distinct()
    prefix = F.concat_ws("_", F.col("client_name"), F.col("client_id").cast("string"))
    return pairs.select("client_id", "client_name", prefix.alias("raw_prefix"),
                        F.coalesce(is_table_name_part(prefix), F.lit(False)).alias("valid"))


# Folder-level entry points: raw tables of every client under ``raw_dir``.

def run_raw_schema_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_schema_check(spark, RawTables(spark, raw_dir))


def run_unmatched_dimension_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return unmatched_dimension_keys(RawTables(spark, raw_dir))


def run_repeated_dimension_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return repeated_dimension_keys(RawTables(spark, raw_dir))


def run_raw_repeat_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_repeat_profile(RawTables(spark, raw_dir))


def run_source_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    return source_freshness(RawTables(spark, raw_dir))


def run_facebook_ads_latest_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    return facebook.facebook_ads_from(LatestDeliveries(RawTables(spark, raw_dir)))


def run_google_ads_latest_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    return google.google_ads_from(LatestDeliveries(RawTables(spark, raw_dir)))


def run_linkedin_ads_latest_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    return linkedin.linkedin_ads_from(LatestDeliveries(RawTables(spark, raw_dir)))


def run_client_table_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    return client_table_names(RawTables(spark, raw_dir)(
        "source_connections", ["client_id", "client_name"]))


# Reference SQL over the raw tables, for tests.

RAW_REPEAT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, r.client_id, r.rows, d.distinct_rows, g.distinct_grain
FROM (SELECT client_id, COUNT(*) AS rows FROM {t} GROUP BY client_id) r
JOIN (SELECT client_id, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {t}) x
      GROUP BY client_id) d ON d.client_id = r.client_id
JOIN (SELECT client_id, COUNT(*) AS distinct_grain
      FROM (SELECT DISTINCT client_id, {', '.join(s['grain'])} FROM {t}) y
      GROUP BY client_id) g ON g.client_id = r.client_id"""
    for t, s in FACT_TABLES.items())

CLIENT_TABLE_NAMES_SQL = """
SELECT client_id, client_name, client_name || '_' || CAST(client_id AS VARCHAR) AS raw_prefix,
       COALESCE(regexp_full_match(client_name || '_' || CAST(client_id AS VARCHAR),
                                  '[A-Za-z0-9_]+'), false) AS valid
FROM (SELECT DISTINCT client_id, client_name FROM source_connections) c"""

REPEATED_DIMENSION_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, client_id, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS copies,
       COUNT(DISTINCT ({', '.join(LANDED[t].fieldNames())})) AS variants
FROM {t}
GROUP BY client_id, CAST({k} AS VARCHAR)
HAVING COUNT(*) > 1"""
    for t, k in DIMENSION_KEYS.items())

_CREATIVE_ID_SQL = json_scalar_sql(valid_json_sql("creative"), "$.id")

_REFERENCES = {
    "fb_ad": ("fb_ads_insights", "ad_id", "fb_ads", "id"),
    "fb_creative": ("fb_ads", _CREATIVE_ID_SQL, "fb_ad_creatives", "id"),
    "google_ad_group": ("gads_ad_group_ad_legacy", "ad_group_id", "gads_ad_groups", "ad_group_id"),
    "li_creative": ("li_ad_creative_analytics", "pivotvalue", "li_creatives", "id"),
    "li_campaign": ("li_creatives", after_sql("campaign", CAMPAIGN_URN), "li_campaigns", "id"),
    "li_campaign_group": ("li_campaigns", after_sql("campaignGroup", CAMPAIGN_GROUP_URN),
                          "li_campaign_groups", "id"),
}
UNMATCHED_DIMENSION_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT r.client_id, '{link}' AS link, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE d.key IS NULL) AS unmatched
FROM (SELECT client_id, CAST({key} AS VARCHAR) AS key FROM {table}) r
LEFT JOIN (SELECT DISTINCT client_id, CAST({other} AS VARCHAR) AS key FROM {dimension}) d
       ON d.client_id = r.client_id AND d.key = r.key
GROUP BY r.client_id"""
    for link, (table, key, dimension, other) in _REFERENCES.items())

SOURCE_FRESHNESS_SQL = f"""
SELECT client_id, channel, max(date) AS last_date, max(_extracted_at) AS last_extracted_at,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE _extracted_at >= CAST(date AS TIMESTAMP) + INTERVAL 2 DAY) AS late_rows
FROM ({" UNION ALL ".join(
    f"SELECT client_id, '{s['channel']}' AS channel, {s['date']} AS date, _extracted_at FROM {t}"
    for t, s in FACT_TABLES.items())}) f
GROUP BY client_id, channel"""

"""Google Ads: the daily report at ad-group grain, with a campaign-level fallback.

Ad rows are summed per day, campaign and ad group and given their ad group's UTM tags. Campaigns
that never appear in the ad rows (Performance Max campaigns have none) are reported from the
campaign table instead, with ``'n/a'`` for the ad-group level, so their spend is not lost and no
campaign is counted at both grains. Inactive rows go, and exact duplicates are removed.

Cost is summed as exact integer micros and divided once, so the result does not depend on the
order rows are added in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosschannel.functions.metrics import micros_to_units
from crosschannel.functions.sqltext import utm_sql
from crosschannel.functions.text import UTM_TAGS, utm_columns
from crosschannel.operators import (
    distinct_rows, filter_active, left_join_within_client, not_in_within_client, pad_columns,
    union_all,
)
from crosschannel.sources.raw import RawTables

TABLES = ("gads_ad_group_ad_legacy", "gads_campaign", "gads_ad_groups")

# Text that fills the ad-group level of campaign-level rows.
NO_AD_GROUP = "n/a"

DAILY_KEYS = ["client_id", "date", "campaign_name", "campaign_id", "ad_group_name", "ad_group_id"]
METRICS = ["spend", "impressions", "interactions", "clicks", "conversions"]
REPORT_COLUMNS = DAILY_KEYS + METRICS + list(UTM_TAGS)


def _sums() -> list:
    return [micros_to_units(F.sum("metrics_cost_micros")).alias("spend"),
            F.sum("metrics_impressions").alias("impressions"),
            F.sum("metrics_interactions").alias("interactions"),
            F.sum("metrics_clicks").alias("clicks"),
            F.sum("metrics_conversions").alias("conversions")]


def cost_units(ad_rows: DataFrame) -> DataFrame:
    """Each ad row's cost in currency units."""
    return ad_rows.select("client_id", "segments_date", "campaign_id", "ad_group_id",
                          F.col("ad_group_ad_ad_id").alias("ad_id"),
                          F.col("metrics_cost_micros").alias("cost_micros"),
                          micros_to_units("metrics_cost_micros").alias("spend"))


def _ad_group_sums(ad_rows: DataFrame) -> DataFrame:
    """Daily ad-group sums with ids still numeric, for joining."""
    return (ad_rows.groupBy("client_id", F.col("segments_date").alias("date"), "campaign_name",
                            "campaign_id", "ad_group_name", "ad_group_id")
            .agg(*_sums()))


def _ids_as_text(df: DataFrame) -> DataFrame:
    return df.withColumns({"campaign_id": F.col("campaign_id").cast("string"),
                           "ad_group_id": F.col("ad_group_id").cast("string")})


def ad_group_daily(ad_rows: DataFrame) -> DataFrame:
    """One row per client, day, campaign and ad group; every ad row counts.

    Sums merge map-side before the shuffle, so an ad group holding a large share of the rows sends
    one partial row per task, not all its rows.
    """
    return _ids_as_text(_ad_group_sums(ad_rows)).select(*DAILY_KEYS, *METRICS)


def ad_group_utm(ad_groups: DataFrame) -> DataFrame:
    """Each ad-group row's UTM tags, taken from its final URL suffix."""
    return ad_groups.select("client_id", "ad_group_id", "ad_group_final_url_suffix",
                            *utm_columns("ad_group_final_url_suffix"))


def _tags(ad_groups: DataFrame) -> DataFrame:
    return ad_groups.select("client_id", "ad_group_id", *utm_columns("ad_group_final_url_suffix"))


def ad_group_tags(ad_rows: DataFrame, ad_groups: DataFrame,
                  distinct_tags: bool = False) -> DataFrame:
    """Ad-group daily sums with each matching ad group's tags; an unmatched group gets NULL tags.

    An ad group listed twice doubles its rows. ``distinct_tags`` first drops repeated (ad group,
    tags) pairs, which is safe only when the result is de-duplicated afterwards.
    """
    return _tag_sums(_ad_group_sums(ad_rows), ad_groups, distinct_tags)


def _tag_sums(sums: DataFrame, ad_groups: DataFrame, distinct_tags: bool) -> DataFrame:
    tags = _tags(ad_groups)
    if distinct_tags:
        tags = tags.distinct()
    joined = left_join_within_client(sums, tags, "ad_group_id")
    return _ids_as_text(joined).select(*REPORT_COLUMNS)


def campaign_utm(campaign_rows: DataFrame) -> DataFrame:
    """UTM tags of each distinct campaign final URL suffix, a NULL suffix included."""
    return (campaign_rows.select("client_id", "campaign_id", "campaign_final_url_suffix").distinct()
            .select("client_id", "campaign_id", "campaign_final_url_suffix",
                    *utm_columns("campaign_final_url_suffix")))


def _campaign_sums(campaign_rows: DataFrame) -> DataFrame:
    """Daily campaign sums by extracted tags, with ``campaign_id`` still numeric."""
    tagged = campaign_rows.select("*", *utm_columns("campaign_final_url_suffix"))
    return (tagged.groupBy("client_id", F.col("segments_date").alias("date"), "campaign_name",
                           "campaign_id", *UTM_TAGS)
            .agg(*_sums()))


def _pad_campaign_level(sums: DataFrame) -> DataFrame:
    padded = pad_columns(sums.withColumn("campaign_id", F.col("campaign_id").cast("string")),
                         {"ad_group_name": NO_AD_GROUP, "ad_group_id": NO_AD_GROUP})
    return padded.select(*REPORT_COLUMNS)


def campaign_daily(campaign_rows: DataFrame) -> DataFrame:
    """Campaign rows summed by client, day, campaign and UTM tags, in the ad-group report's shape.

    Different suffixes with equal tags merge; NULL tags group together.
    """
    return _pad_campaign_level(_campaign_sums(campaign_rows))


def campaigns_without_ads(ad_rows: DataFrame, campaign_rows: DataFrame) -> DataFrame:
    """Campaign daily rows of campaigns with no ad row of the same client, on any day.

    SQL ``NOT IN`` meaning: a NULL campaign id among a client's ad rows removes all of its
    campaign rows. The test ignores dates and activity, so it must run over all dates at once.
    """
    kept = not_in_within_client(_campaign_sums(campaign_rows),
                                ad_rows.select("client_id", "campaign_id"), "campaign_id")
    return _pad_campaign_level(kept)


def union_grains(ad_group_rows: DataFrame, campaign_level_rows: DataFrame) -> DataFrame:
    """Ad-group rows and fallback campaign rows stacked on one shape; repeats kept."""
    return union_all([ad_group_rows.select(*REPORT_COLUMNS),
                      campaign_level_rows.select(*REPORT_COLUMNS)])


def google_ads(ad_rows: DataFrame, campaign_rows: DataFrame, ad_groups: DataFrame) -> DataFrame:
    """The Google report: active ad-group days with tags plus fallback campaign days, distinct.

    The ad table is scanned twice: for the sums, and with two columns for the campaigns that have
    ad rows.
    """
    sums = _ad_group_sums(ad_rows)
    fallback = _pad_campaign_level(not_in_within_client(
        _campaign_sums(campaign_rows), sums.select("client_id", "campaign_id"), "campaign_id"))
    rows = union_grains(_tag_sums(sums, ad_groups, distinct_tags=True), fallback)
    return distinct_rows(filter_active(rows, METRICS))


def google_ads_from(raw) -> DataFrame:
    """:func:`google_ads` over a raw-table reader (``raw(table) -> DataFrame``)."""
    return google_ads(*(raw(t) for t in TABLES))


def fallback_share(report: DataFrame) -> DataFrame:
    """Per client and day, spend reported at ad-group grain and only at campaign grain."""
    fallback = F.col("ad_group_id") == NO_AD_GROUP
    return (report.groupBy("client_id", "date")
            .agg(F.coalesce(F.sum(F.when(~fallback, F.col("spend"))), F.lit(0.0))
                 .alias("ad_group_spend"),
                 F.coalesce(F.sum(F.when(fallback, F.col("spend"))), F.lit(0.0))
                 .alias("campaign_spend"),
                 F.countDistinct(F.when(fallback, F.col("campaign_id")))
                 .alias("fallback_campaigns")))


# Folder-level entry points: raw tables of every client under ``raw_dir``.

def run_google_ads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return google_ads_from(RawTables(spark, raw_dir))


def run_google_cost_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    cols = ["client_id", "segments_date", "campaign_id", "ad_group_id", "ad_group_ad_ad_id",
            "metrics_cost_micros"]
    return cost_units(RawTables(spark, raw_dir)("gads_ad_group_ad_legacy", cols))


def run_google_ad_group_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ad_group_daily(RawTables(spark, raw_dir)("gads_ad_group_ad_legacy"))


def run_google_ad_group_utm(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ad_group_utm(RawTables(spark, raw_dir)("gads_ad_groups"))


def run_google_ad_group_tags(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return ad_group_tags(raw("gads_ad_group_ad_legacy"), raw("gads_ad_groups"))


def run_google_campaign_utm(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_utm(RawTables(spark, raw_dir)("gads_campaign"))


def run_google_campaign_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_daily(RawTables(spark, raw_dir)("gads_campaign"))


def run_google_campaigns_without_ads(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return campaigns_without_ads(raw("gads_ad_group_ad_legacy"), raw("gads_campaign"))


def run_google_union_grains(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    ads, camps, groups = (raw(t) for t in TABLES)
    return union_grains(ad_group_tags(ads, groups), campaigns_without_ads(ads, camps))


def run_google_fallback_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fallback_share(run_google_ads(spark, raw_dir))


# Reference SQL over the raw tables, for tests.

_SUMS_SQL = """
           CAST(CAST(SUM(metrics_cost_micros) AS BIGINT) AS DOUBLE) / 1000000 AS spend,
           CAST(SUM(metrics_impressions) AS BIGINT) AS impressions,
           CAST(SUM(metrics_interactions) AS BIGINT) AS interactions,
           CAST(SUM(metrics_clicks) AS BIGINT) AS clicks,
           CAST(SUM(metrics_conversions) AS DOUBLE) AS conversions"""

_GOOGLE_CTES = f"""
WITH agd AS (
    SELECT client_id, segments_date AS date, campaign_name, campaign_id, ad_group_name,
           ad_group_id, {_SUMS_SQL}
    FROM gads_ad_group_ad_legacy
    GROUP BY client_id, segments_date, campaign_name, campaign_id, ad_group_name, ad_group_id
), tags AS (
    SELECT client_id, ad_group_id, ad_group_final_url_suffix,
           {utm_sql('ad_group_final_url_suffix')}
    FROM gads_ad_groups
), agt AS (
    SELECT d.client_id, d.date, d.campaign_name, CAST(d.campaign_id AS VARCHAR) AS campaign_id,
           d.ad_group_name, CAST(d.ad_group_id AS VARCHAR) AS ad_group_id, d.spend,
           d.impressions, d.interactions, d.clicks, d.conversions,
           t.utm_source, t.utm_medium, t.utm_campaign
    FROM agd d LEFT JOIN tags t ON t.client_id = d.client_id AND t.ad_group_id = d.ad_group_id
), ct AS (
    SELECT *, {utm_sql('campaign_final_url_suffix')} FROM gads_campaign
), cd AS (
    SELECT client_id, segments_date AS date, campaign_name, campaign_id,
           '{NO_AD_GROUP}' AS ad_group_name, '{NO_AD_GROUP}' AS ad_group_id, {_SUMS_SQL},
           utm_source, utm_medium, utm_campaign
    FROM ct
    GROUP BY client_id, segments_date, campaign_name, campaign_id, utm_source, utm_medium,
             utm_campaign
), cwa AS (
    SELECT client_id, date, campaign_name, CAST(campaign_id AS VARCHAR) AS campaign_id,
           ad_group_name, ad_group_id, spend, impressions, interactions, clicks, conversions,
           utm_source, utm_medium, utm_campaign
    FROM cd
    WHERE campaign_id NOT IN (SELECT a.campaign_id FROM gads_ad_group_ad_legacy a
                              WHERE a.client_id = cd.client_id)
), grains AS (
    SELECT * FROM agt UNION ALL SELECT * FROM cwa
)"""

GOOGLE_COST_UNITS_SQL = """
SELECT client_id, segments_date, campaign_id, ad_group_id, ad_group_ad_ad_id AS ad_id,
       metrics_cost_micros AS cost_micros,
       CAST(metrics_cost_micros AS DOUBLE) / 1000000 AS spend
FROM gads_ad_group_ad_legacy"""

GOOGLE_AD_GROUP_DAILY_SQL = _GOOGLE_CTES + """
SELECT client_id, date, campaign_name, CAST(campaign_id AS VARCHAR) AS campaign_id,
       ad_group_name, CAST(ad_group_id AS VARCHAR) AS ad_group_id, spend, impressions,
       interactions, clicks, conversions
FROM agd"""

GOOGLE_AD_GROUP_UTM_SQL = _GOOGLE_CTES + """
SELECT client_id, ad_group_id, ad_group_final_url_suffix, utm_source, utm_medium, utm_campaign
FROM tags"""

GOOGLE_AD_GROUP_TAGS_SQL = _GOOGLE_CTES + """
SELECT * FROM agt"""

GOOGLE_CAMPAIGN_UTM_SQL = f"""
SELECT client_id, campaign_id, campaign_final_url_suffix, {utm_sql('campaign_final_url_suffix')}
FROM (SELECT DISTINCT client_id, campaign_id, campaign_final_url_suffix FROM gads_campaign) c"""

GOOGLE_CAMPAIGN_DAILY_SQL = _GOOGLE_CTES + """
SELECT client_id, date, campaign_name, CAST(campaign_id AS VARCHAR) AS campaign_id,
       ad_group_name, ad_group_id, spend, impressions, interactions, clicks, conversions,
       utm_source, utm_medium, utm_campaign
FROM cd"""

GOOGLE_CAMPAIGNS_WITHOUT_ADS_SQL = _GOOGLE_CTES + """
SELECT * FROM cwa"""

GOOGLE_UNION_GRAINS_SQL = _GOOGLE_CTES + """
SELECT * FROM grains"""

GOOGLE_ADS_SQL = _GOOGLE_CTES + """
SELECT DISTINCT * FROM grains
WHERE spend > 0 OR impressions > 0 OR interactions > 0 OR clicks > 0 OR conversions > 0"""

GOOGLE_FALLBACK_SHARE_SQL = f"""
SELECT client_id, date,
       COALESCE(SUM(CASE WHEN ad_group_id <> '{NO_AD_GROUP}' THEN spend END), 0) AS ad_group_spend,
       COALESCE(SUM(CASE WHEN ad_group_id = '{NO_AD_GROUP}' THEN spend END), 0) AS campaign_spend,
       COUNT(DISTINCT CASE WHEN ad_group_id = '{NO_AD_GROUP}' THEN campaign_id END)
           AS fallback_campaigns
FROM ({GOOGLE_ADS_SQL}) r
GROUP BY client_id, date"""

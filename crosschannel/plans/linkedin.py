"""LinkedIn Ads: daily creative metrics labelled with their campaign hierarchy.

The hierarchy is creative -> campaign -> campaign group. The creative row names its campaign by URN
(``urn:li:sponsoredCampaign:<id>``) and the campaign names its group the same way, so each level's
key is cut out of a URN and compared as text with the next level's numeric id. Every join is a left
join within one client, so a broken link leaves the levels above it NULL, and a dimension listed
twice doubles the rows it matches. No row is filtered or grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosschannel.functions.sqltext import after_sql
from crosschannel.functions.text import CAMPAIGN_GROUP_URN, CAMPAIGN_URN, urn_id
from crosschannel.operators import left_join_within_client, rename_columns
from crosschannel.sources.raw import RawTables

TABLES = ("li_ad_creative_analytics", "li_creatives", "li_campaigns", "li_campaign_groups")


def creative_campaign_ids(creatives: DataFrame) -> DataFrame:
    """Each creative's campaign id, cut out of its campaign URN (NULL if it has none)."""
    return creatives.select("client_id", F.col("id").alias("creative_id"), "campaign",
                            urn_id("campaign", CAMPAIGN_URN).alias("campaign_id"))


def campaign_keys(campaigns: DataFrame) -> DataFrame:
    """Each campaign's id as decimal text and its group id cut out of the group URN."""
    return campaigns.select("client_id", F.col("id").cast("string").alias("campaign_id"),
                            F.col("name").alias("campaign_name"), "campaignGroup",
                            urn_id("campaignGroup", CAMPAIGN_GROUP_URN).alias("campaign_group_id"))


def group_keys(groups: DataFrame) -> DataFrame:
    """Each campaign group's id as decimal text, for joining to URN-derived ids."""
    return groups.select("client_id", F.col("id").cast("string").alias("campaign_group_id"),
                         F.col("name").alias("campaign_group_name"))


def creative_levels(creatives: DataFrame, campaigns: DataFrame, groups: DataFrame) -> DataFrame:
    """Each creative row with its campaign and campaign-group levels.

    The three dimensions are joined to each other first, so the analytics table needs one join,
    on the creative id, and is shuffled once. Each level's key comes only from the level below, so
    this gives the same rows and fan-out as joining the levels to the facts one by one.
    """
    cr = creative_campaign_ids(creatives).select("client_id", "creative_id", "campaign_id")
    cp = campaign_keys(campaigns).select("client_id", "campaign_id", "campaign_name",
                                         "campaign_group_id")
    levels = left_join_within_client(cr, cp, "campaign_id", nullable=True)
    return left_join_within_client(levels, group_keys(groups), "campaign_group_id", nullable=True)


def hierarchy_from_levels(analytics: DataFrame, levels: DataFrame) -> DataFrame:
    """Analytics rows left-joined to precomputed :func:`creative_levels`."""
    facts = rename_columns(analytics, {
        "client_id": "client_id", "date": "start_date", "creative_id": "pivotvalue",
        "spend": "costinusd", "impressions": "impressions", "clicks": "clicks",
        "conversions": "externalWebsiteConversions",
    })
    joined = left_join_within_client(facts, levels, "creative_id")
    return joined.select("client_id", "date", "creative_id", "campaign_id", "campaign_name",
                         "campaign_group_id", "campaign_group_name", "spend", "impressions",
                         "clicks", "conversions")


def creative_hierarchy(analytics: DataFrame, creatives: DataFrame, campaigns: DataFrame,
                       groups: DataFrame) -> DataFrame:
    """Every analytics row with its creative, campaign and campaign-group levels attached.

    ``pivotvalue`` is compared with the creative id as exact text, so a URN-shaped value never
    matches a bare id.
    """
    return hierarchy_from_levels(analytics, creative_levels(creatives, campaigns, groups))


def report_from_levels(analytics: DataFrame, levels: DataFrame) -> DataFrame:
    """The LinkedIn report over analytics rows and precomputed :func:`creative_levels`."""
    return _renamed(hierarchy_from_levels(analytics, levels))


def _renamed(h: DataFrame) -> DataFrame:
    return rename_columns(h, {
        "client_id": "client_id", "date": "date", "campaign_name": "campaign_group_name",
        "adset_name": "campaign_name", "campaign_group_id": "campaign_group_id",
        "campaign_id": "campaign_id", "spend": "spend", "impressions": "impressions",
        "clicks": "clicks", "conversions": "conversions",
    })


def linkedin_ads(analytics: DataFrame, creatives: DataFrame, campaigns: DataFrame,
                 groups: DataFrame) -> DataFrame:
    """The LinkedIn daily report.

    Names shift one level to fit the cross-channel shape: the group's name becomes
    ``campaign_name`` and the campaign's name ``adset_name``. The creative id is not output, so
    equal rows can repeat.
    """
    return report_from_levels(analytics, creative_levels(creatives, campaigns, groups))


def linkedin_ads_from(raw) -> DataFrame:
    """:func:`linkedin_ads` over a raw-table reader (``raw(table) -> DataFrame``)."""
    return linkedin_ads(*(raw(t) for t in TABLES))


def linkedin_group_totals(report: DataFrame) -> DataFrame:
    """Whole-period totals per client and campaign group; unresolved rows form their own group."""
    return (report.groupBy("client_id", "campaign_group_id", "campaign_name")
            .agg(F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
                 F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
                 F.countDistinct("campaign_id").alias("campaigns")))


# Folder-level entry points: raw tables of every client under ``raw_dir``.

def run_linkedin_ads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return linkedin_ads_from(RawTables(spark, raw_dir))


def run_linkedin_creative_campaign_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return creative_campaign_ids(RawTables(spark, raw_dir)("li_creatives"))


def run_linkedin_campaign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_keys(RawTables(spark, raw_dir)("li_campaigns"))


def run_linkedin_group_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return group_keys(RawTables(spark, raw_dir)("li_campaign_groups"))


def run_linkedin_creative_hierarchy(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return creative_hierarchy(*(raw(t) for t in TABLES))


def run_linkedin_group_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return linkedin_group_totals(run_linkedin_ads(spark, raw_dir))


# Reference SQL over the raw tables, for tests.

_LINKEDIN_HIERARCHY_CTES = f"""
WITH cr AS (
    SELECT client_id, id AS creative_id, campaign,
           {after_sql('campaign', CAMPAIGN_URN)} AS campaign_id
    FROM li_creatives
), cp AS (
    SELECT client_id, CAST(id AS VARCHAR) AS campaign_id, name AS campaign_name, campaignGroup,
           {after_sql('campaignGroup', CAMPAIGN_GROUP_URN)} AS campaign_group_id
    FROM li_campaigns
), gr AS (
    SELECT client_id, CAST(id AS VARCHAR) AS campaign_group_id, name AS campaign_group_name
    FROM li_campaign_groups
), h AS (
    SELECT a.client_id, a.start_date AS date, a.pivotvalue AS creative_id, cr.campaign_id,
           cp.campaign_name, cp.campaign_group_id, gr.campaign_group_name,
           a.costinusd AS spend, a.impressions, a.clicks,
           a.externalWebsiteConversions AS conversions
    FROM li_ad_creative_analytics a
    LEFT JOIN cr ON cr.client_id = a.client_id AND cr.creative_id = a.pivotvalue
    LEFT JOIN cp ON cp.client_id = a.client_id AND cp.campaign_id = cr.campaign_id
    LEFT JOIN gr ON gr.client_id = a.client_id AND gr.campaign_group_id = cp.campaign_group_id
)"""

LINKEDIN_CREATIVE_CAMPAIGN_IDS_SQL = _LINKEDIN_HIERARCHY_CTES + """
SELECT client_id, creative_id, campaign, campaign_id FROM cr"""

LINKEDIN_CAMPAIGN_KEYS_SQL = _LINKEDIN_HIERARCHY_CTES + """
SELECT client_id, campaign_id, campaign_name, campaignGroup, campaign_group_id FROM cp"""

LINKEDIN_GROUP_KEYS_SQL = _LINKEDIN_HIERARCHY_CTES + """
SELECT client_id, campaign_group_id, campaign_group_name FROM gr"""

LINKEDIN_CREATIVE_HIERARCHY_SQL = _LINKEDIN_HIERARCHY_CTES + """
SELECT * FROM h"""

LINKEDIN_ADS_SQL = _LINKEDIN_HIERARCHY_CTES + """
SELECT client_id, date, campaign_group_name AS campaign_name, campaign_name AS adset_name,
       campaign_group_id, campaign_id, spend, impressions, clicks, conversions
FROM h"""

LINKEDIN_GROUP_TOTALS_SQL = f"""
SELECT client_id, campaign_group_id, campaign_name, SUM(spend) AS spend,
       CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
       CAST(SUM(conversions) AS BIGINT) AS conversions,
       COUNT(DISTINCT campaign_id) AS campaigns
FROM ({LINKEDIN_ADS_SQL}) r
GROUP BY client_id, campaign_group_id, campaign_name"""

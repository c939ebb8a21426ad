"""The cross-channel table: the three channel reports conformed to 14 common columns and stacked.

Levels a channel lacks are padded with text, not NULL: Google and LinkedIn have no ad level
(``'N/A'``), and LinkedIn has no UTM tags (``''``). LinkedIn's ids shift one level so each matches
its name: the group id becomes ``campaign_id`` and the campaign id ``adset_id``. There is no
channel column, so ids of different platforms can collide, and spend is in each platform's own
currency. Stacking is a union, which needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosschannel.operators import rename_columns, union_all
from crosschannel.plans import facebook, google, linkedin
from crosschannel.sources.raw import RawTables

# Text for a level the channel does not have, and for tags it does not carry.
NO_AD = "N/A"
NO_TAG = ""

COLUMNS = ["client_id", "date", "campaign_name", "adset_name", "ad_name", "campaign_id",
           "adset_id", "ad_id", "spend", "impressions", "clicks", "conversions", "utm_source",
           "utm_medium", "utm_campaign"]


def _with_client(df: DataFrame, mapping: dict) -> dict:
    return ({"client_id": "client_id"} if "client_id" in df.columns else {}) | mapping


def conform_facebook(report: DataFrame) -> DataFrame:
    return rename_columns(report, _with_client(report, {
        "date": "date_start", "campaign_name": "campaign_name", "adset_name": "adset_name",
        "ad_name": "ad_name", "campaign_id": "campaign_id", "adset_id": "adset_id",
        "ad_id": "ad_id", "spend": "spend", "impressions": "impressions", "clicks": "clicks",
        "conversions": F.col("conversions").cast("double"), "utm_source": "utm_source",
        "utm_medium": "utm_medium", "utm_campaign": "utm_campaign",
    }))


def conform_google(report: DataFrame) -> DataFrame:
    return rename_columns(report, _with_client(report, {
        "date": "date", "campaign_name": "campaign_name", "adset_name": "ad_group_name",
        "ad_name": F.lit(NO_AD), "campaign_id": "campaign_id", "adset_id": "ad_group_id",
        "ad_id": F.lit(NO_AD), "spend": "spend", "impressions": "impressions", "clicks": "clicks",
        "conversions": "conversions", "utm_source": "utm_source", "utm_medium": "utm_medium",
        "utm_campaign": "utm_campaign",
    }))


def conform_linkedin(report: DataFrame) -> DataFrame:
    return rename_columns(report, _with_client(report, {
        "date": "date", "campaign_name": "campaign_name", "adset_name": "adset_name",
        "ad_name": F.lit(NO_AD), "campaign_id": "campaign_group_id", "adset_id": "campaign_id",
        "ad_id": F.lit(NO_AD), "spend": "spend", "impressions": "impressions", "clicks": "clicks",
        "conversions": F.col("conversions").cast("double"), "utm_source": F.lit(NO_TAG),
        "utm_medium": F.lit(NO_TAG), "utm_campaign": F.lit(NO_TAG),
    }))


CONFORM = {"facebook_ads": conform_facebook, "google_ads": conform_google,
           "linkedin_ads": conform_linkedin}


def all_channels_combined(channels: dict[str, DataFrame]) -> DataFrame:
    """Bag union of the given channel reports (``{'facebook_ads': df, ...}``), each conformed."""
    if not channels:
        raise ValueError("no channel report to combine")
    return union_all([CONFORM[name](df) for name, df in channels.items()])


def all_channels_from(raw) -> DataFrame:
    return all_channels_combined({
        "facebook_ads": facebook.facebook_ads_from(raw),
        "google_ads": google.google_ads_from(raw),
        "linkedin_ads": linkedin.linkedin_ads_from(raw),
    })


# Folder-level entry points: raw tables of every client under ``raw_dir``.

def run_all_channels_combined(spark: SparkSession, raw_dir: str) -> DataFrame:
    return all_channels_from(RawTables(spark, raw_dir))


def run_conform_facebook_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return conform_facebook(facebook.run_facebook_ads(spark, raw_dir))


def run_conform_google_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return conform_google(google.run_google_ads(spark, raw_dir))


def run_conform_linkedin_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return conform_linkedin(linkedin.run_linkedin_ads(spark, raw_dir))


# Reference SQL over the raw tables, for tests.

def _conform_sql(channel: str, report_sql: str) -> str:
    cols = {
        "facebook_ads": ("date_start", "campaign_name", "adset_name", "ad_name", "campaign_id",
                         "adset_id", "ad_id", "utm_source", "utm_medium", "utm_campaign"),
        "google_ads": ("date", "campaign_name", "ad_group_name", f"'{NO_AD}'", "campaign_id",
                       "ad_group_id", f"'{NO_AD}'", "utm_source", "utm_medium", "utm_campaign"),
        "linkedin_ads": ("date", "campaign_name", "adset_name", f"'{NO_AD}'",
                         "campaign_group_id", "campaign_id", f"'{NO_AD}'", f"'{NO_TAG}'",
                         f"'{NO_TAG}'", f"'{NO_TAG}'"),
    }[channel]
    d, cn, an, adn, ci, ai, adi, us, um, uc = cols
    return f"""
SELECT client_id, {d} AS date, {cn} AS campaign_name, {an} AS adset_name, {adn} AS ad_name,
       {ci} AS campaign_id, {ai} AS adset_id, {adi} AS ad_id, spend, impressions, clicks,
       CAST(conversions AS DOUBLE) AS conversions, {us} AS utm_source, {um} AS utm_medium,
       {uc} AS utm_campaign
FROM ({report_sql}) r"""


CONFORM_FACEBOOK_CHANNEL_SQL = _conform_sql("facebook_ads", facebook.FACEBOOK_ADS_SQL)
CONFORM_GOOGLE_CHANNEL_SQL = _conform_sql("google_ads", google.GOOGLE_ADS_SQL)
CONFORM_LINKEDIN_CHANNEL_SQL = _conform_sql("linkedin_ads", linkedin.LINKEDIN_ADS_SQL)

ALL_CHANNELS_COMBINED_SQL = (CONFORM_FACEBOOK_CHANNEL_SQL + "\nUNION ALL"
                             + CONFORM_GOOGLE_CHANNEL_SQL + "\nUNION ALL"
                             + CONFORM_LINKEDIN_CHANNEL_SQL)

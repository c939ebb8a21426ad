"""Facebook ads along time: the version of an ad in force on a day, and ads active over any span.

An ad that was renamed or given another creative is listed once for each version. Joined as they
are, those listings repeat every metric of the ad and put today's name on last year's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosschannel.functions.json import json_scalar
from crosschannel.functions.sqltext import json_scalar_sql, valid_json_sql
from crosschannel.plans import facebook
from crosschannel.sources.raw import RawTables
from crosschannel.sources.tables import replace_table

INSIGHT_COLUMNS = ["client_id", "date_start", "ad_id", "ad_name", "spend", "impressions", "clicks"]
AD_COLUMNS = ["client_id", "id", "name", "creative", "status", "updated_time"]
#: Registers of a day's summary as a power of two: a standard error of 1.6%.
SUMMARY_SIZE = 12
SPANS = (7, 28, 90)


def insights_as_of_day(insights: DataFrame, ads: DataFrame) -> DataFrame:
    """Every insight row with the one version of its ad that was in force at the end of its day.

    An ad's versions are few; they are gathered into one sorted list per ad, so the facts take part
    in one equality join, which neither repeats nor drops a row, and each picks the last version
    before midnight UTC. Versions of the same time rank by name, creative and status.
    """
    versions = (ads.groupBy("client_id", F.col("id").alias("ad_id"))
                .agg(F.sort_array(F.collect_set(F.struct("updated_time", "name", "creative", "status")))
                     .alias("versions")))
    midnight = F.timestamp_seconds((F.unix_date("date_start") + 1).cast("long") * 86_400)
    earlier = F.filter("versions", lambda v: v.updated_time < midnight)
    return (insights.select(*INSIGHT_COLUMNS).join(versions, ["client_id", "ad_id"], "left")
            .withColumn("version", F.try_element_at(earlier, F.lit(-1)))
            .select(*INSIGHT_COLUMNS, F.col("version.updated_time").alias("version_time"),
                    F.col("version.name").alias("version_name"), F.col("version.status").alias("version_status"),
                    json_scalar("version.creative", "$.id").alias("version_creative_id")))


def daily_ad_summaries(ads_report: DataFrame) -> DataFrame:
    """A summary of the distinct ads of each client and day, which merges with those of other days."""
    return (ads_report.groupBy("client_id", F.col("date_start").alias("date"))
            .agg(F.hll_sketch_agg("ad_id", F.lit(SUMMARY_SIZE)).alias("ads")))


def ads_in_span(summaries: DataFrame, first, last) -> DataFrame:
    """The number of different ads per client from day ``first`` to day ``last``, from summaries alone."""
    return (summaries.where(F.col("date").between(first, last)).groupBy("client_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("ads")).alias("ads")))


def trailing_ads(summaries: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """For each client and day, the different ads of the last so many calendar days (``ads_<days>``)."""
    days = Window.partitionBy("client_id").orderBy(F.unix_date("date"))
    return summaries.select("client_id", "date", *(
        F.hll_sketch_estimate(F.hll_union_agg("ads").over(days.rangeBetween(1 - n, 0))).alias(f"ads_{n}")
        for n in spans))


# Folder-level entry points: raw tables of every client under ``raw_dir``.

def run_facebook_insights_as_of_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return insights_as_of_day(raw("fb_ads_insights", INSIGHT_COLUMNS), raw("fb_ads", AD_COLUMNS))


def run_active_ads_any_span(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the daily summaries of all clients, then answers the usual spans from the stored table."""
    summaries = daily_ad_summaries(facebook.run_facebook_ads(spark, raw_dir))
    return trailing_ads(replace_table(summaries, "crosschannel_summaries", "daily_ads"))


# Reference SQL over the raw tables, for tests.

FACEBOOK_INSIGHTS_AS_OF_DAY_SQL = f"""
SELECT client_id, date_start, ad_id, ad_name, spend, impressions, clicks, v.updated_time AS version_time,
       v.name AS version_name, v.status AS version_status,
       {json_scalar_sql(valid_json_sql("v.creative"), "$.id")} AS version_creative_id
FROM fb_ads_insights i LEFT JOIN LATERAL (
    SELECT updated_time, name, creative, status FROM fb_ads a
    WHERE a.client_id = i.client_id AND a.id = i.ad_id
      AND a.updated_time < CAST(i.date_start + 1 AS TIMESTAMP)
    ORDER BY updated_time DESC, name DESC NULLS LAST, creative DESC NULLS LAST, status DESC NULLS LAST
    LIMIT 1) v ON true"""

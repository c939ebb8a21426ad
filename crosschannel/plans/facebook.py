"""Facebook Ads: the ad-level daily report.

Every insight row gets its conversion total (the integer sum of the ``value`` of every element of
its ``conversions`` JSON array, whatever the action type), then the ad it belongs to, then that ad's
creative, whose ``url_tags`` give the UTM tags. Rows with no activity are dropped. There is no
grouping and no de-duplication: a repeated insight row repeats, and an ad listed twice doubles its
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosschannel.functions.json import (
    is_long_text, json_array, json_scalar, scalar_text, strict_long, value_total,
)
from crosschannel.functions.metrics import month_start
from crosschannel.functions.sqltext import json_scalar_sql, utm_sql, valid_json_sql
from crosschannel.functions.text import utm_columns
from crosschannel.operators import filter_active, left_join_within_client
from crosschannel.sources.raw import RawTables
from crosschannel.sources.schemas import REPORT_COLUMNS as RAW_COLUMNS

TABLES = ("fb_ads_insights", "fb_ads", "fb_ad_creatives")

INSIGHT_COLUMNS = ["client_id", "date_start", "campaign_name", "adset_name", "ad_name",
                   "campaign_id", "adset_id", "ad_id", "spend", "impressions", "clicks"]
CREATIVE_COLUMNS = ["thumbnail_data_url", "body", "title", "thumbnail_url", "creative_name",
                    "utm_source", "utm_medium", "utm_campaign"]
REPORT_COLUMNS = INSIGHT_COLUMNS + ["conversions", "creative_id"] + CREATIVE_COLUMNS
ACTIVITY = ["spend", "impressions", "clicks", "conversions"]


def ad_creative_ids(ads: DataFrame) -> DataFrame:
    """Each ad's creative id: the scalar at ``$.id`` of its ``creative`` JSON text."""
    return ads.select("client_id", F.col("id").alias("ad_id"),
                      json_scalar("creative", "$.id").alias("creative_id"))


def creative_utm(creatives: DataFrame) -> DataFrame:
    """Each creative's UTM tags, taken from its ``url_tags`` query string."""
    return creatives.select(F.col("id").alias("creative_id"), "client_id", "url_tags",
                            *utm_columns("url_tags"))


def conversion_elements(insights: DataFrame) -> DataFrame:
    """One row per element of each insight row's ``conversions`` array, with its position."""
    exploded = insights.select(
        "client_id", "date_start", "ad_id",
        F.posexplode(json_array("conversions")).alias("position", "element"))
    return exploded.select("client_id", "date_start", "ad_id", "position",
                           scalar_text(F.col("element"), "$.action_type").alias("action_type"),
                           scalar_text(F.col("element"), "$.value").alias("value"))


def conversion_values(insights: DataFrame) -> DataFrame:
    """Each non-NULL element value read strictly as a 64-bit integer; a non-integer fails."""
    el = conversion_elements(insights).where(F.col("value").isNotNull())
    return el.select("client_id", "date_start", "ad_id", "position",
                     strict_long(F.col("value")).alias("value_count"))


def conversions_by_action(insights: DataFrame) -> DataFrame:
    """Each campaign's monthly conversions per action type, and the elements behind them.

    Elements without a usable value count as elements only; a value that is not an integer fails,
    as in the report, whose totals these conversions add up to.
    """
    elements = insights.select(
        "client_id", month_start("date_start").alias("month"), "campaign_id",
        F.explode(json_array("conversions")).alias("element"))
    return (elements.select("client_id", "month", "campaign_id",
                            scalar_text(F.col("element"), "$.action_type").alias("action_type"),
                            strict_long(scalar_text(F.col("element"), "$.value")).alias("value"))
            .groupBy("client_id", "month", "campaign_id", "action_type")
            .agg(F.count(F.lit(1)).alias("elements"),
                 F.coalesce(F.sum("value"), F.lit(0).cast("bigint")).alias("conversions")))


def conversion_totals(insights: DataFrame) -> DataFrame:
    """Each insight row's conversion total; 0 when it has no usable value."""
    return insights.select(
        "client_id", "date_start", "ad_id", F.col("conversions").alias("conversions_json"),
        value_total("conversions").alias("conversions"))


def conversion_check(insights: DataFrame) -> DataFrame:
    """Insight rows holding a conversion value that would make the report fail, and those values.

    This check never fails itself; an empty result means the report cannot fail on conversions.
    """
    values = F.transform(json_array("conversions"), lambda x: scalar_text(x, "$.value"))
    bad = F.filter(values, lambda v: v.isNotNull() & ~is_long_text(v))
    return (insights.select("client_id", "date_start", "ad_id", "_extracted_at",
                            F.col("conversions").alias("conversions_json"), bad.alias("bad_values"))
            .where(F.size("bad_values") > 0))


def with_conversion_totals(insights: DataFrame) -> DataFrame:
    """Insight columns with ``conversions`` replaced by the row's conversion total."""
    return insights.select(*INSIGHT_COLUMNS, value_total("conversions").alias("conversions"))


def active_insights(insights: DataFrame) -> DataFrame:
    """Insight rows with any activity, with their conversion totals."""
    return filter_active(with_conversion_totals(insights), ACTIVITY)


def creative_attributes(ads: DataFrame, creatives: DataFrame) -> DataFrame:
    """Each ad row with its creative's fields and UTM tags (NULLs when no creative matches).

    Both sides are dimensions, so this join is small; the fact table then needs one join, on the
    ad id, instead of two, and is shuffled once. Repeated ad or creative rows fan out here exactly
    as they would after the fact join.
    """
    ad = ad_creative_ids(ads)
    cr = creatives.select("client_id", F.col("id").alias("creative_id"), "thumbnail_data_url",
                          "body", "title", "thumbnail_url", F.col("name").alias("creative_name"),
                          *utm_columns("url_tags"))
    return left_join_within_client(ad, cr, "creative_id", nullable=True)


def with_creative_attributes(insights: DataFrame, attributes: DataFrame) -> DataFrame:
    """Insight rows with conversion totals, left-joined to :func:`creative_attributes`."""
    joined = left_join_within_client(with_conversion_totals(insights), attributes, "ad_id")
    return joined.select(*REPORT_COLUMNS)


def insights_with_creatives(insights: DataFrame, ads: DataFrame,
                            creatives: DataFrame) -> DataFrame:
    """Every insight row with its ad's creative fields and UTM tags, before the activity filter.

    Insight values win over the ad's own name and ids; a missing ad or creative leaves NULLs, and
    the creative id read from the ad stays even when no creative matches.
    """
    return with_creative_attributes(insights, creative_attributes(ads, creatives))


def report_from_attributes(insights: DataFrame, attributes: DataFrame) -> DataFrame:
    """The Facebook report over insight rows and precomputed :func:`creative_attributes`."""
    return filter_active(with_creative_attributes(insights, attributes), ACTIVITY)


def facebook_ads(insights: DataFrame, ads: DataFrame, creatives: DataFrame) -> DataFrame:
    """The Facebook report: active insight rows with conversion total, creative and UTM tags.

    The activity test only reads insight columns, so Spark applies it before the join.
    """
    return report_from_attributes(insights, creative_attributes(ads, creatives))


def facebook_ads_from(raw) -> DataFrame:
    """:func:`facebook_ads` over a raw-table reader (``raw(table) -> DataFrame``)."""
    return facebook_ads(*(raw(t) for t in TABLES))


def creative_performance(report: DataFrame) -> DataFrame:
    """Whole-period totals per client and creative, with distinct ads and active days."""
    return (report.groupBy("client_id", "creative_id", "creative_name")
            .agg(F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
                 F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
                 F.countDistinct("ad_id").alias("ads"),
                 F.countDistinct("date_start").alias("days")))


def approx_distinct_ads(report: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ads per client and month (HyperLogLog++), with the exact row count.

    Sketches merge map-side, so a client holding most rows never sends them all to one task.
    """
    return (report.groupBy("client_id", month_start("date_start").alias("month"))
            .agg(F.approx_count_distinct("ad_id", rsd).alias("ads_estimate"),
                 F.count(F.lit(1)).alias("rows")))


# Folder-level entry points: raw tables of every client under ``raw_dir``.

def _insights(spark: SparkSession, raw_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    columns = RAW_COLUMNS["fb_ads_insights"] + list(extra)
    return RawTables(spark, raw_dir)("fb_ads_insights", columns)


def run_facebook_ads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return facebook_ads_from(RawTables(spark, raw_dir))


def run_facebook_ad_creative_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ad_creative_ids(RawTables(spark, raw_dir)("fb_ads"))


def run_facebook_creative_utm(spark: SparkSession, raw_dir: str) -> DataFrame:
    return creative_utm(RawTables(spark, raw_dir)("fb_ad_creatives"))


def run_facebook_conversion_elements(spark: SparkSession, raw_dir: str) -> DataFrame:
    return conversion_elements(_insights(spark, raw_dir))


def run_facebook_conversion_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    return conversion_values(_insights(spark, raw_dir))


def run_facebook_conversion_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return conversion_totals(_insights(spark, raw_dir))


def run_facebook_conversions_by_action(spark: SparkSession, raw_dir: str) -> DataFrame:
    return conversions_by_action(_insights(spark, raw_dir))


def run_facebook_conversion_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return conversion_check(_insights(spark, raw_dir, ("_extracted_at",)))


def run_facebook_active_insights(spark: SparkSession, raw_dir: str) -> DataFrame:
    return active_insights(_insights(spark, raw_dir))


def run_facebook_insights_with_creatives(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return insights_with_creatives(*(raw(t) for t in TABLES))


def run_facebook_creative_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return creative_performance(run_facebook_ads(spark, raw_dir))


def run_approx_distinct_ads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_distinct_ads(run_facebook_ads(spark, raw_dir))


# Reference SQL over the raw tables, for tests.

_CONVERSION_TOTAL_SQL = (
    "CAST(COALESCE(list_sum(list_transform(json_extract(CASE WHEN json_type(conv_json) = 'ARRAY' "
    "THEN conv_json ELSE '[]' END, '$[*]'), lambda x: CASE WHEN json_type(x, '$.value') "
    "NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN CAST(json_extract_string(x, '$.value') AS BIGINT) "
    "END)), 0) AS BIGINT)")

_FACEBOOK_CTES = f"""
WITH ins0 AS (
    SELECT *, {valid_json_sql('conversions')} AS conv_json FROM fb_ads_insights
), ins AS (
    SELECT client_id, date_start, campaign_name, adset_name, ad_name, campaign_id, adset_id,
           ad_id, spend, impressions, clicks, conversions AS conversions_json,
           {_CONVERSION_TOTAL_SQL} AS conversions, conv_json
    FROM ins0
), ads AS (
    SELECT client_id, id AS ad_id, {json_scalar_sql('creative_json', '$.id')} AS creative_id
    FROM (SELECT *, {valid_json_sql('creative')} AS creative_json FROM fb_ads) a
), cr AS (
    SELECT client_id, id AS creative_id, url_tags, thumbnail_data_url, body, title, thumbnail_url,
           name AS creative_name, {utm_sql('url_tags')}
    FROM fb_ad_creatives
), elements AS (
    SELECT client_id, date_start, ad_id,
           CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS position, unnest(els) AS element
    FROM (SELECT client_id, date_start, ad_id,
                 json_extract(conv_json, '$[*]') AS els
          FROM ins WHERE json_type(conv_json) = 'ARRAY') e
), wide AS (
    SELECT i.client_id, i.date_start, i.campaign_name, i.adset_name, i.ad_name, i.campaign_id,
           i.adset_id, i.ad_id, i.spend, i.impressions, i.clicks, i.conversions, a.creative_id,
           cr.thumbnail_data_url, cr.body, cr.title, cr.thumbnail_url, cr.creative_name,
           cr.utm_source, cr.utm_medium, cr.utm_campaign
    FROM ins i
    LEFT JOIN ads a ON a.client_id = i.client_id AND a.ad_id = i.ad_id
    LEFT JOIN cr ON cr.client_id = i.client_id AND cr.creative_id = a.creative_id
)"""

_ACTIVE_SQL = "spend > 0 OR impressions > 0 OR clicks > 0 OR conversions > 0"

FACEBOOK_AD_CREATIVE_IDS_SQL = _FACEBOOK_CTES + """
SELECT client_id, ad_id, creative_id FROM ads"""

FACEBOOK_CREATIVE_UTM_SQL = _FACEBOOK_CTES + """
SELECT creative_id, client_id, url_tags, utm_source, utm_medium, utm_campaign FROM cr"""

FACEBOOK_CONVERSION_ELEMENTS_SQL = _FACEBOOK_CTES + f"""
SELECT client_id, date_start, ad_id, position,
       {json_scalar_sql('element', '$.action_type')} AS action_type,
       {json_scalar_sql('element', '$.value')} AS value
FROM elements"""

FACEBOOK_CONVERSION_VALUES_SQL = f"""
SELECT client_id, date_start, ad_id, position, CAST(value AS BIGINT) AS value_count
FROM ({FACEBOOK_CONVERSION_ELEMENTS_SQL}) e
WHERE value IS NOT NULL"""

FACEBOOK_CONVERSIONS_BY_ACTION_SQL = _FACEBOOK_CTES + f"""
SELECT client_id, month, campaign_id, {json_scalar_sql('element', '$.action_type')} AS action_type,
       COUNT(*) AS elements,
       CAST(COALESCE(SUM(CAST({json_scalar_sql('element', '$.value')} AS BIGINT)), 0) AS BIGINT) AS conversions
FROM (SELECT client_id, CAST(date_trunc('month', date_start) AS DATE) AS month, campaign_id,
             unnest(json_extract(conv_json, '$[*]')) AS element
      FROM ins WHERE json_type(conv_json) = 'ARRAY') e
GROUP BY ALL"""

FACEBOOK_CONVERSION_TOTALS_SQL = _FACEBOOK_CTES + """
SELECT client_id, date_start, ad_id, conversions_json, conversions FROM ins"""

FACEBOOK_ACTIVE_INSIGHTS_SQL = _FACEBOOK_CTES + f"""
SELECT client_id, date_start, campaign_name, adset_name, ad_name, campaign_id, adset_id, ad_id,
       spend, impressions, clicks, conversions
FROM ins WHERE {_ACTIVE_SQL}"""

FACEBOOK_INSIGHTS_WITH_CREATIVES_SQL = _FACEBOOK_CTES + """
SELECT * FROM wide"""

FACEBOOK_ADS_SQL = _FACEBOOK_CTES + f"""
SELECT * FROM wide WHERE {_ACTIVE_SQL}"""

FACEBOOK_CREATIVE_PERFORMANCE_SQL = f"""
SELECT client_id, creative_id, creative_name, SUM(spend) AS spend,
       CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
       CAST(SUM(conversions) AS BIGINT) AS conversions, COUNT(DISTINCT ad_id) AS ads,
       COUNT(DISTINCT date_start) AS days
FROM ({FACEBOOK_ADS_SQL}) r
GROUP BY client_id, creative_id, creative_name"""

FACEBOOK_CONVERSION_CHECK_SQL = f"""
WITH rows AS (
    SELECT row_number() OVER () AS row_id, client_id, date_start, ad_id, _extracted_at,
           conversions AS conversions_json, {valid_json_sql('conversions')} AS conv_json
    FROM fb_ads_insights
), elements AS (
    SELECT row_id, generate_subscripts(els, 1) AS position, unnest(els) AS element
    FROM (SELECT row_id, json_extract(conv_json, '$[*]') AS els FROM rows
          WHERE json_type(conv_json) = 'ARRAY') e
), bad AS (
    SELECT row_id, list(value ORDER BY position) AS bad_values
    FROM (SELECT row_id, position, {json_scalar_sql('element', '$.value')} AS value
          FROM elements) v
    WHERE value IS NOT NULL
      AND NOT (regexp_full_match(value, '\\s*[+-]?[0-9]+\\s*')
               AND TRY_CAST(trim(value) AS BIGINT) IS NOT NULL)
    GROUP BY row_id
)
SELECT r.client_id, r.date_start, r.ad_id, r._extracted_at, r.conversions_json, b.bad_values
FROM rows r JOIN bad b ON b.row_id = r.row_id"""

"""Declared schemas of the landed raw tables and of the report tables.

Each raw table is landed by a connector sync for many clients at once; ``client_id`` says whose
connection landed a row. Two column sets matter per table:

* ``LANDED`` is the full schema a sync writes. Ingest jobs enforce it on landed files.
* ``REPORT_COLUMNS`` are the columns the channel reports read, with the types they read them as.
  A raw table lacking one of them cannot be built, and the scan fails naming it. Anything else in
  the stored table is an extra column and is ignored by the reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
DT = T.DateType()
TS = T.TimestampType()


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LANDED: dict[str, T.StructType] = {
    "source_connections": _struct([
        ("client_id", L), ("client_name", S), ("company_name", S), ("source_type", S),
        ("connection_id", S),
    ]),
    "fb_ads_insights": _struct([
        ("date_start", DT), ("campaign_name", S), ("adset_name", S), ("ad_name", S),
        ("campaign_id", S), ("adset_id", S), ("ad_id", S), ("spend", D), ("impressions", L),
        ("clicks", L), ("conversions", S), ("account_id", S), ("client_id", L),
        ("_extracted_at", TS),
    ]),
    "fb_ads": _struct([
        ("id", S), ("name", S), ("adset_id", S), ("campaign_id", S), ("creative", S),
        ("status", S), ("account_id", S), ("client_id", L), ("updated_time", TS),
    ]),
    "fb_ad_creatives": _struct([
        ("id", S), ("name", S), ("title", S), ("body", S), ("thumbnail_url", S),
        ("thumbnail_data_url", S), ("url_tags", S), ("account_id", S), ("client_id", L),
    ]),
    "gads_ad_group_ad_legacy": _struct([
        ("segments_date", DT), ("campaign_name", S), ("campaign_id", L), ("ad_group_name", S),
        ("ad_group_id", L), ("metrics_cost_micros", L), ("metrics_impressions", L),
        ("metrics_interactions", L), ("metrics_clicks", L), ("metrics_conversions", D),
        ("ad_group_ad_ad_id", L), ("segments_ad_network_type", S), ("customer_id", L),
        ("client_id", L), ("_extracted_at", TS),
    ]),
    "gads_campaign": _struct([
        ("segments_date", DT), ("campaign_name", S), ("campaign_id", L),
        ("campaign_final_url_suffix", S), ("metrics_cost_micros", L), ("metrics_impressions", L),
        ("metrics_interactions", L), ("metrics_clicks", L), ("metrics_conversions", D),
        ("campaign_advertising_channel_type", S), ("segments_ad_network_type", S),
        ("customer_id", L), ("client_id", L), ("_extracted_at", TS),
    ]),
    "gads_ad_groups": _struct([
        ("ad_group_id", L), ("ad_group_name", S), ("ad_group_final_url_suffix", S),
        ("campaign_id", L), ("ad_group_status", S), ("customer_id", L), ("client_id", L),
    ]),
    "li_ad_creative_analytics": _struct([
        ("start_date", DT), ("pivotvalue", S), ("costinusd", D), ("impressions", L),
        ("clicks", L), ("externalWebsiteConversions", L), ("pivot", S), ("client_id", L),
        ("_extracted_at", TS),
    ]),
    "li_creatives": _struct([
        ("id", S), ("campaign", S), ("intendedStatus", S), ("createdAt", TS), ("client_id", L),
    ]),
    "li_campaigns": _struct([
        ("id", L), ("name", S), ("campaignGroup", S), ("status", S), ("account_id", L),
        ("client_id", L),
    ]),
    "li_campaign_groups": _struct([
        ("id", L), ("name", S), ("status", S), ("account_id", L), ("client_id", L),
    ]),
}

# The columns each channel report reads from a raw table, and the type it reads them as.
REPORT_COLUMNS: dict[str, list[str]] = {
    "fb_ads_insights": ["date_start", "campaign_name", "adset_name", "ad_name", "campaign_id",
                        "adset_id", "ad_id", "spend", "impressions", "clicks", "conversions",
                        "client_id"],
    "fb_ads": ["id", "name", "adset_id", "campaign_id", "creative", "client_id"],
    "fb_ad_creatives": ["id", "name", "title", "body", "thumbnail_url", "thumbnail_data_url",
                        "url_tags", "client_id"],
    "gads_ad_group_ad_legacy": ["segments_date", "campaign_name", "campaign_id", "ad_group_name",
                                "ad_group_id", "metrics_cost_micros", "metrics_impressions",
                                "metrics_interactions", "metrics_clicks", "metrics_conversions",
                                "client_id"],
    "gads_campaign": ["segments_date", "campaign_name", "campaign_id", "campaign_final_url_suffix",
                      "metrics_cost_micros", "metrics_impressions", "metrics_interactions",
                      "metrics_clicks", "metrics_conversions", "client_id"],
    "gads_ad_groups": ["ad_group_id", "ad_group_final_url_suffix", "client_id"],
    "li_ad_creative_analytics": ["start_date", "pivotvalue", "costinusd", "impressions", "clicks",
                                 "externalWebsiteConversions", "client_id"],
    "li_creatives": ["id", "campaign", "client_id"],
    "li_campaigns": ["id", "name", "campaignGroup", "client_id"],
    "li_campaign_groups": ["id", "name", "client_id"],
}

RAW_TABLES = list(REPORT_COLUMNS)

# Fact tables, their landing time column and the grain a row is meant to be unique on.
FACT_TABLES: dict[str, dict] = {
    "fb_ads_insights": {"date": "date_start", "grain": ["date_start", "ad_id"],
                        "channel": "facebook"},
    "gads_ad_group_ad_legacy": {"date": "segments_date",
                                "grain": ["segments_date", "ad_group_ad_ad_id",
                                          "segments_ad_network_type"],
                                "channel": "google"},
    "gads_campaign": {"date": "segments_date",
                      "grain": ["segments_date", "campaign_id", "segments_ad_network_type"],
                      "channel": "google"},
    "li_ad_creative_analytics": {"date": "start_date", "grain": ["start_date", "pivotvalue"],
                                 "channel": "linkedin"},
}


def report_type(table: str, column: str) -> T.DataType:
    """Type a report reads ``column`` of ``table`` as."""
    return LANDED[table][column].dataType


def report_schema(table: str) -> T.StructType:
    return T.StructType([LANDED[table][c] for c in REPORT_COLUMNS[table]])


_SIMPLE_TYPES = {"string": S, "bigint": L, "double": D, "date": DT, "timestamp": TS,
                 "boolean": T.BooleanType(), "int": T.IntegerType()}


def _ddl(text: str) -> T.StructType:
    """A flat schema from ``"name type, ..."`` text, without needing a Spark session."""
    return _struct([(n, _SIMPLE_TYPES[t]) for n, t in
                    (field.split() for field in text.split(","))])


# Report tables, in column order, with the client column first.
FACEBOOK_ADS = _ddl(
    "client_id bigint, date_start date, campaign_name string, adset_name string, ad_name string, "
    "campaign_id string, adset_id string, ad_id string, spend double, impressions bigint, "
    "clicks bigint, conversions bigint, creative_id string, thumbnail_data_url string, "
    "body string, title string, thumbnail_url string, creative_name string, utm_source string, "
    "utm_medium string, utm_campaign string")
GOOGLE_ADS = _ddl(
    "client_id bigint, date date, campaign_name string, campaign_id string, ad_group_name string, "
    "ad_group_id string, spend double, impressions bigint, interactions bigint, clicks bigint, "
    "conversions double, utm_source string, utm_medium string, utm_campaign string")
LINKEDIN_ADS = _ddl(
    "client_id bigint, date date, campaign_name string, adset_name string, "
    "campaign_group_id string, campaign_id string, spend double, impressions bigint, "
    "clicks bigint, conversions bigint")
ALL_CHANNELS = _ddl(
    "client_id bigint, date date, campaign_name string, adset_name string, ad_name string, "
    "campaign_id string, adset_id string, ad_id string, spend double, impressions bigint, "
    "clicks bigint, conversions double, utm_source string, utm_medium string, "
    "utm_campaign string")

CHANNEL_SCHEMAS = {
    "facebook_ads": FACEBOOK_ADS,
    "google_ads": GOOGLE_ADS,
    "linkedin_ads": LINKEDIN_ADS,
    "all_channels_combined": ALL_CHANNELS,
}

# Date column of each stored channel table.
CHANNEL_DATE = {"facebook_ads": "date_start", "google_ads": "date", "linkedin_ads": "date",
                "all_channels_combined": "date"}


def without_client(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "client_id"])

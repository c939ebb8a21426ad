"""Small hand-worked cases for each channel report and the combined table.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from crosschannel.plans import combined, facebook, google, linkedin
from tests.support import assert_same_bag, spark_rows

D = dt.date.fromisoformat


def typed(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def fb_inputs(spark):
    ins = typed(spark, "date_start date, campaign_name string, adset_name string, ad_name string, "
                "campaign_id string, adset_id string, ad_id string, spend double, impressions bigint, "
                "clicks bigint, conversions string, client_id bigint", [
        (D("2024-01-01"), "C", "S", "One", "c1", "s1", "a1", 10.5, 100, 4,
         '[{"value":"2"},{"action_type":"lead"},{"value":3}]', 1),
        (D("2024-01-02"), "C", "S", "One", "c1", "s1", "a1", 0.0, 0, 0, "[]", 1),
        (D("2024-01-03"), "C", "S", "One", "c1", "s1", "a1", None, None, None, None, 1),
        (D("2024-01-01"), "C", "S", "Two", "c1", "s1", "a2", 0.0, 0, 0, '[{"value":"1"}]', 1),
        (D("2024-01-01"), "C", "S", "Three", "c1", "s1", "a3", None, 7, 0, None, 1),
        (D("2024-01-01"), "C", "S", "Orphan", "c1", "s1", "a9", -1.0, 0, 2, None, 1),
    ])
    ads = typed(spark, "id string, name string, adset_id string, campaign_id string, creative string, "
                "client_id bigint", [
        ("a1", "Renamed", "s1", "c1", '{"id":"k1"}', 1),
        ("a2", "Two", "s1", "c1", '{"id":"k2"}', 1),
        ("a3", "Three", "s1", "c1", '{"id":{"x":1}}', 1),
    ])
    creatives = typed(spark, "id string, name string, title string, body string, thumbnail_url string, "
                      "thumbnail_data_url string, url_tags string, client_id bigint", [
        ("k1", "Hero", "title1", "body1", "url1", "data1",
         "utm_source=fb&utm_medium=cpc&utm_campaign=new%20year", 1),
        ("k2", "Promo", "title2", "body2", "url2", "data2",
         "x_utm_source=first&utm_source=second&utm_medium=", 1),
    ])
    return ins, ads, creatives


FB_EXPECTED = [
    (1, D("2024-01-01"), "C", "S", "One", "c1", "s1", "a1", 10.5, 100, 4, 5, "k1", "data1", "body1",
     "title1", "url1", "Hero", "fb", "cpc", "new%20year"),
    (1, D("2024-01-01"), "C", "S", "Two", "c1", "s1", "a2", 0.0, 0, 0, 1, "k2", "data2", "body2",
     "title2", "url2", "Promo", "first", "", None),
    (1, D("2024-01-01"), "C", "S", "Three", "c1", "s1", "a3", None, 7, 0, 0) + (None,) * 9,
    (1, D("2024-01-01"), "C", "S", "Orphan", "c1", "s1", "a9", -1.0, 0, 2, 0) + (None,) * 9,
]


def test_facebook_golden(spark, fb_inputs):
    out = facebook.facebook_ads(*fb_inputs)
    assert out.columns == facebook.REPORT_COLUMNS
    assert_same_bag(spark_rows(out), FB_EXPECTED, "facebook")


def test_facebook_other_client_never_matches(spark, fb_inputs):
    ins, ads, creatives = fb_inputs
    from pyspark.sql import functions as F
    ads2 = ads.withColumn("client_id", F.lit(2).cast("bigint"))
    out = facebook.facebook_ads(ins, ads2, creatives)
    assert all(r.creative_id is None for r in out.collect())


@pytest.fixture()
def google_inputs(spark):
    ad_rows = typed(spark, "segments_date date, campaign_name string, campaign_id bigint, "
                    "ad_group_name string, ad_group_id bigint, metrics_cost_micros bigint, "
                    "metrics_impressions bigint, metrics_interactions bigint, metrics_clicks bigint, "
                    "metrics_conversions double, client_id bigint", [
        (D("2024-01-01"), "Search", 1, "G10", 10, 100000, 10, 2, 1, 0.5, 1),
        (D("2024-01-01"), "Search", 1, "G10", 10, 200000, 20, 3, 2, 0.25, 1),
        (D("2024-01-01"), "Search", 1, "G11", 11, 2000000, 5, 1, 1, 0.0, 1),
        (D("2024-01-01"), "Search", 1, "G12", 12, 0, 0, 1, 0, None, 1),
        (D("2024-01-01"), "Idle", 3, "G30", 30, 0, 0, 0, 0, 0.0, 1),
    ])
    campaign_rows = typed(spark, "segments_date date, campaign_name string, campaign_id bigint, "
                          "campaign_final_url_suffix string, metrics_cost_micros bigint, "
                          "metrics_impressions bigint, metrics_interactions bigint, "
                          "metrics_clicks bigint, metrics_conversions double, client_id bigint", [
        (D("2024-01-02"), "Search", 1, "utm_source=g", 9000000, 90, 9, 9, 1.0, 1),
        (D("2024-01-01"), "Max", 2, "utm_source=g&x=1", 1000000, 10, 1, 1, 1.0, 1),
        (D("2024-01-01"), "Max", 2, "x=2&utm_source=g", 500000, 5, 1, 0, 0.5, 1),
        (D("2024-01-01"), "Idle", 3, None, 4000000, 40, 4, 4, 0.0, 1),
    ])
    groups = typed(spark, "ad_group_id bigint, ad_group_final_url_suffix string, client_id bigint", [
        (10, "utm_source=g&utm_medium=cpc&utm_campaign=brand", 1),
        (10, "utm_source=g&utm_medium=cpc&utm_campaign=brand", 1),
        (11, "utm_source=a", 1),
        (11, "utm_source=b", 1),
    ])
    return ad_rows, campaign_rows, groups


GOOGLE_EXPECTED = [
    (1, D("2024-01-01"), "Search", "1", "G10", "10", 0.3, 30, 5, 3, 0.75, "g", "cpc", "brand"),
    (1, D("2024-01-01"), "Search", "1", "G11", "11", 2.0, 5, 1, 1, 0.0, "a", None, None),
    (1, D("2024-01-01"), "Search", "1", "G11", "11", 2.0, 5, 1, 1, 0.0, "b", None, None),
    (1, D("2024-01-01"), "Search", "1", "G12", "12", 0.0, 0, 1, 0, None, None, None, None),
    (1, D("2024-01-01"), "Max", "2", "n/a", "n/a", 1.5, 15, 2, 1, 1.5, "g", None, None),
]


def test_google_golden(spark, google_inputs):
    out = google.google_ads(*google_inputs)
    assert out.columns == google.REPORT_COLUMNS
    rows = spark_rows(out)
    assert_same_bag(rows, GOOGLE_EXPECTED, "google")
    assert [r for r in rows if r[4] == "G10"][0][6] == 0.3  # exact micros sum, divided once


def test_google_null_ad_campaign_removes_every_fallback(spark, google_inputs):
    ad_rows, campaign_rows, groups = google_inputs
    from pyspark.sql import functions as F
    with_null = ad_rows.unionByName(ad_rows.limit(1).withColumn("campaign_id", F.lit(None).cast("bigint")))
    out = google.campaigns_without_ads(with_null, campaign_rows)
    assert out.count() == 0


def test_google_no_ad_rows_keeps_every_campaign_day_even_null_id(spark, google_inputs):
    ad_rows, campaign_rows, groups = google_inputs
    from pyspark.sql import functions as F
    camps = campaign_rows.unionByName(campaign_rows.limit(1).withColumn(
        "campaign_id", F.lit(None).cast("bigint")))
    out = google.campaigns_without_ads(ad_rows.limit(0), camps)
    assert out.count() == camps.select("segments_date", "campaign_name", "campaign_id",
                                       "campaign_final_url_suffix").distinct().count() - 1
    assert out.where("campaign_id IS NULL").count() == 1


@pytest.fixture()
def linkedin_inputs(spark):
    analytics = typed(spark, "start_date date, pivotvalue string, costinusd double, impressions bigint, "
                      "clicks bigint, externalWebsiteConversions bigint, client_id bigint", [
        (D("2024-01-01"), "700", 5.5, 50, 2, 1, 1),
        (D("2024-01-02"), "700", 0.0, 0, 0, None, 1),
        (D("2024-01-01"), "701", 1.0, 10, 1, 0, 1),
        (D("2024-01-01"), "702", 2.0, 20, 0, 0, 1),
        (D("2024-01-01"), "urn:li:sponsoredCreative:700", 3.0, 30, 0, 0, 1),
    ])
    creatives = typed(spark, "id string, campaign string, client_id bigint", [
        ("700", "urn:li:sponsoredCampaign:70", 1), ("701", "urn:li:sponsoredCampaign:71", 1),
        ("702", "urn:li:sponsoredCampaign:79", 1)])
    campaigns = typed(spark, "id bigint, name string, campaignGroup string, client_id bigint", [
        (70, "Camp", "urn:li:sponsoredCampaignGroup:7", 1), (71, "Loose", "bad-urn", 1)])
    groups = typed(spark, "id bigint, name string, client_id bigint", [(7, "Group", 1)])
    return analytics, creatives, campaigns, groups


LINKEDIN_EXPECTED = [
    (1, D("2024-01-01"), "Group", "Camp", "7", "70", 5.5, 50, 2, 1),
    (1, D("2024-01-02"), "Group", "Camp", "7", "70", 0.0, 0, 0, None),
    (1, D("2024-01-01"), None, "Loose", None, "71", 1.0, 10, 1, 0),
    (1, D("2024-01-01"), None, None, None, "79", 2.0, 20, 0, 0),
    (1, D("2024-01-01"), None, None, None, None, 3.0, 30, 0, 0),
]


def test_linkedin_golden(spark, linkedin_inputs):
    out = linkedin.linkedin_ads(*linkedin_inputs)
    assert_same_bag(spark_rows(out), LINKEDIN_EXPECTED, "linkedin")


def test_combined_golden(spark, fb_inputs, google_inputs, linkedin_inputs):
    out = combined.all_channels_combined({
        "facebook_ads": facebook.facebook_ads(*fb_inputs),
        "google_ads": google.google_ads(*google_inputs),
        "linkedin_ads": linkedin.linkedin_ads(*linkedin_inputs),
    })
    rows = out.collect()
    assert len(rows) == 14
    assert abs(sum(r.spend or 0 for r in rows) - 26.8) < 1e-9
    assert sum(r.impressions or 0 for r in rows) == 272
    assert sum(r.clicks or 0 for r in rows) == 15
    assert sum(r.conversions or 0 for r in rows) == 9.25
    first = {(r.ad_name, r.adset_id, r.utm_source) for r in rows}
    assert ("N/A", "10", "g") in first and ("N/A", "70", "") in first
    assert ("One", "s1", "fb") in first


def test_conversion_value_that_is_not_an_integer_fails(spark, fb_inputs):
    ins, ads, creatives = fb_inputs
    from pyspark.sql import functions as F
    bad = ins.limit(1).withColumn("conversions", F.lit('[{"value":"1.5"}]'))
    with pytest.raises(Exception, match="not a 64-bit integer"):
        facebook.facebook_ads(bad, ads, creatives).collect()
    check = facebook.conversion_check(bad.withColumn("_extracted_at", F.current_timestamp()))
    assert [r.bad_values for r in check.collect()] == [["1.5"]]


def test_conversions_malformed_or_lone_object_total_zero(spark, fb_inputs):
    ins = fb_inputs[0]
    from pyspark.sql import functions as F
    odd = (ins.limit(1).withColumn("conversions", F.lit('{"value":"4"}'))
           .unionByName(ins.limit(1).withColumn("conversions", F.lit('[{"value":"4"'))))
    assert [r.conversions for r in facebook.conversion_totals(odd).collect()] == [0, 0]


def test_tag_rules(spark):
    from crosschannel.functions.text import utm_columns
    df = spark.createDataFrame([(s,) for s in [
        "utm_source=fb&utm_medium=", "x_utm_source=first&utm_source=second", "UTM_SOURCE=a",
        " utm_source = fb", "utm_campaign=a%20b#frag", None]], "t string")
    got = [tuple(r) for r in df.select(*utm_columns("t")).collect()]
    assert got == [("fb", "", None), ("first", None, None), (None, None, None),
                   (None, None, None), (None, None, "a%20b#frag"), (None, None, None)]


def test_creative_id_rules(spark):
    from crosschannel.functions.json import json_scalar
    df = spark.createDataFrame([(s,) for s in [
        '{"id":"k1"}', '{"id":120210008000000278}', '{"id":{"value":"1"}}', '{"id":[1]}',
        '{"id":null}', "{}", '{"id":"12', None, '["id"]']], "c string")
    got = [r[0] for r in df.select(json_scalar("c", "$.id")).collect()]
    assert got == ["k1", "120210008000000278", None, None, None, None, None, None, None]


def test_urn_rules(spark):
    from crosschannel.functions.text import CAMPAIGN_GROUP_URN, urn_id
    df = spark.createDataFrame([(s,) for s in [
        "urn:li:sponsoredCampaignGroup:5", "urn:li:sponsoredcampaigngroup:5", "bad-urn",
        "urn:li:sponsoredCampaignGroup:5 ", None]], "c string")
    got = [r[0] for r in df.select(urn_id("c", CAMPAIGN_GROUP_URN)).collect()]
    assert got == ["5", None, None, "5 ", None]


def test_dimension_listed_twice_doubles_its_fact_rows(spark, fb_inputs, linkedin_inputs):
    ins, ads, creatives = fb_inputs
    once = facebook.facebook_ads(ins, ads, creatives).where("ad_id = 'a1'").count()
    twice = facebook.facebook_ads(ins, ads.unionByName(ads.where("id = 'a1'")), creatives)
    assert twice.where("ad_id = 'a1'").count() == 2 * once
    analytics, li_creatives, campaigns, groups = linkedin_inputs
    base = linkedin.linkedin_ads(analytics, li_creatives, campaigns, groups)
    doubled = linkedin.linkedin_ads(analytics, li_creatives.unionByName(
        li_creatives.where("id = '700'")), campaigns, groups)
    assert doubled.count() == base.count() + analytics.where("pivotvalue = '700'").count()


def test_table_name_parts(spark):
    from crosschannel.functions.text import is_table_name_part
    names = ["acme_42", "Acme_42", "a b_1", "a-b_1", "acme_42\n", "ünï_1", ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(is_table_name_part("n")).collect()] == [
        True, True, False, False, False, False, False]


def test_conversion_check_lists_bad_values_in_order(spark):
    # Made-up insight rows for the test.
    rows = [("a", '[{"value":"1.5"},{"value":"2"},{"value":"abc"}]'),
            ("b", '[{"value":" 12 "},{"value":3}]'),
            ("c", '[{"value":"9223372036854775808"}]'),
            ("d", '{"value":"x"}'), ("e", '[{"value":{"n":"1.5"}}]'), ("f", None)]
    df = spark.createDataFrame(
        [(1, D("2024-01-01"), ad, dt.datetime(2024, 1, 2), c) for ad, c in rows],
        "client_id bigint, date_start date, ad_id string, _extracted_at timestamp, "
        "conversions string")
    got = {r.ad_id: r.bad_values for r in facebook.conversion_check(df).collect()}
    assert got == {"a": ["1.5", "abc"], "c": ["9223372036854775808"]}

"""Hand-worked cases of the summary reports."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from crosschannel.plans import facebook, google, linkedin, quality, reports
from tests.support import assert_same_bag, spark_rows

JAN, FEB = date(2026, 1, 31), date(2026, 2, 1)
COMBINED = ("client_id long, date date, campaign_id string, campaign_name string, utm_source string, "
            "utm_medium string, utm_campaign string, spend double, impressions long, clicks long, conversions double")


@pytest.fixture(scope="module")
def combined(spark):
    return spark.createDataFrame([
        (1, JAN, "a", "A", "g", "", None, 10.0, 100, 5, 2.0), (1, JAN, "a", "A", "g", "", None, 10.0, 100, 5, 2.0),
        (1, FEB, "a", "A", "g", None, None, None, 0, 0, 0.5), (1, FEB, "b", "B", None, None, None, -4.0, 50, 0, 0.0),
        (2, JAN, "a", "A", "g", "", None, None, None, None, None)], COMBINED)


def test_totals_by_day_campaign_and_tag(combined):
    assert_same_bag(spark_rows(reports.client_daily_totals(combined)), [
        (1, JAN, 20.0, 200, 10, 4.0, 2), (1, FEB, -4.0, 50, 0, 0.5, 2), (2, JAN, None, None, None, None, 1)])
    assert_same_bag(spark_rows(reports.campaign_totals(combined)), [
        (1, "a", "A", 20.0, 200, 10, 4.5, JAN, FEB), (1, "b", "B", -4.0, 50, 0, 0.0, FEB, FEB),
        (2, "a", "A", None, None, None, None, JAN, JAN)])
    assert_same_bag(spark_rows(reports.utm_performance(combined)), [
        (1, "g", "", None, 20.0, 200, 10, 4.0, 2), (1, "g", None, None, None, 0, 0, 0.5, 1),
        (1, None, None, None, -4.0, 50, 0, 0.0, 1), (2, "g", "", None, None, None, None, None, 1)])


def test_efficiency_is_of_the_days_sums_and_null_without_a_divisor(combined):
    assert_same_bag([r[1:2] + r[2:3] + r[8:] for r in spark_rows(reports.campaign_efficiency(combined)) if r[0] == 1], [
        (JAN, "a", 0.05, 2.0, 100.0, 5.0), (FEB, "a", None, None, None, None), (FEB, "b", 0.0, None, -80.0, None)])


DAILY = "client_id long, channel string, date date, spend double, impressions long, clicks long, conversions double, rows long"


def test_shares_and_portfolio_of_a_month(spark):
    daily = spark.createDataFrame([
        (1, "google", date(2026, 1, 5), 30.0, 1, 1, 1.0, 1), (1, "google", JAN, 30.0, 1, 1, 1.0, 1),
        (1, "facebook", JAN, 20.0, 2, 1, 0.0, 3), (1, "google", FEB, 5.0, 1, 1, 1.0, 1),
        (2, "google", FEB, 0.0, 1, 0, 0.0, 1)], DAILY)
    january, february = date(2026, 1, 1), FEB
    assert_same_bag(spark_rows(reports.channel_monthly_spend_share(daily)), [
        (1, january, "google", 60.0, 0.75), (1, january, "facebook", 20.0, 0.25), (1, february, "google", 5.0, 1.0),
        (2, february, "google", 0.0, None)])
    assert_same_bag(spark_rows(reports.portfolio_channel_totals(daily)), [
        (january, "google", 1, 60.0, 2, 2, 2.0), (january, "facebook", 1, 20.0, 2, 1, 0.0),
        (february, "google", 2, 5.0, 2, 1, 1.0)])


def test_weeks_are_compared_with_the_calendar_week_before(spark):
    monday = [date(2026, 1, 5), date(2026, 1, 12), date(2026, 1, 26)]
    daily = spark.createDataFrame(
        [(1, "google", date(2026, 1, 11), 7.0, 1, 2, 1.0, 4)]
        + [(1, "google", d, s, 1, 1, 1.0, 1) for d, s in zip(monday, (1.0, 3.0, 9.0), strict=True)], DAILY)
    assert_same_bag(spark_rows(reports.channel_weekly_trend(daily)), [
        (1, "google", monday[0], 8.0, 3, 5, None, None), (1, "google", monday[1], 3.0, 1, 1, 8.0, -5.0),
        (1, "google", monday[2], 9.0, 1, 1, None, None)])


def test_channel_days_keep_channels_apart(spark):
    fb = spark.createDataFrame([(1, JAN, "x", 1.0, 2, 3, 4)],
                               "client_id long, date_start date, campaign_id string, spend double, impressions long, clicks long, conversions long")
    li = fb.withColumnRenamed("date_start", "date")
    labelled = reports.labelled_channels({"facebook_ads": fb, "linkedin_ads": li.union(li)})
    assert_same_bag(spark_rows(reports.channel_daily_totals(labelled)), [
        (1, "facebook", JAN, 1.0, 2, 3, 4.0, 1), (1, "linkedin", JAN, 2.0, 4, 6, 8.0, 2)])


def test_names_that_make_valid_tables(spark):
    settings = spark.createDataFrame([(1, "acme"), (1, "acme"), (2, "Big Co"), (3, "x-y"), (4, "")],
                                     "client_id long, client_name string")
    assert_same_bag(spark_rows(quality.client_table_names(settings)), [
        (1, "acme", "acme_1", True), (2, "Big Co", "Big Co_2", False), (3, "x-y", "x-y_3", False), (4, "", "_4", True)])


def test_linkedin_groups_and_google_fallback(spark):
    li = spark.createDataFrame([
        (1, "G", "g1", "c1", 2.0, 10, 1, None), (1, "G", "g1", "c2", 3.0, 10, 1, 4), (1, None, None, "c3", 1.0, 0, 0, 0)],
        "client_id long, campaign_name string, campaign_group_id string, campaign_id string, spend double, "
        "impressions long, clicks long, conversions long")
    assert_same_bag(spark_rows(linkedin.linkedin_group_totals(li)), [
        (1, "g1", "G", 5.0, 20, 2, 4, 2), (1, None, None, 1.0, 0, 0, 0, 1)])
    ads = spark.createDataFrame([
        (1, JAN, google.NO_AD_GROUP, "p", 3.0), (1, JAN, google.NO_AD_GROUP, "p", 1.0), (1, JAN, "77", "q", 9.0),
        (2, FEB, "5", "r", None)], "client_id long, date date, ad_group_id string, campaign_id string, spend double")
    assert_same_bag(spark_rows(google.fallback_share(ads)), [(1, JAN, 9.0, 4.0, 1), (2, FEB, 0.0, 0.0, 0)])


class MadeUpTables:
    """Raw tables given as frames; tables and columns that a case leaves out are empty."""

    def __init__(self, spark, **tables):
        self.spark, self.tables = spark, tables

    def stored(self, table):
        from crosschannel.sources.schemas import LANDED
        known = self.tables.get(table, self.spark.createDataFrame([], LANDED[table]))
        return known.select(*(F.col(f.name).cast(f.dataType) if f.name in known.columns
                              else F.lit(None).cast(f.dataType).alias(f.name) for f in LANDED[table].fields))

    def __call__(self, table, columns=None):
        rows = self.stored(table)
        return rows.select(*columns) if columns else rows


@pytest.fixture(scope="module")
def landed(spark):
    """One client: an ad row delivered three times, once as it was; a Google campaign with and one without ads."""
    at = [datetime(2026, 2, n, 5) for n in range(1, 6)]
    return MadeUpTables(
        spark,
        fb_ads_insights=spark.createDataFrame(
            [(1, JAN, "a", 2.0, at[0]), (1, JAN, "a", 2.0, at[0]), (1, JAN, "a", 5.0, at[3]), (1, FEB, "a", 0.0, at[1])],
            "client_id long, date_start date, ad_id string, spend double, _extracted_at timestamp"),
        gads_ad_group_ad_legacy=spark.createDataFrame(
            [(1, JAN, 7, 70, 3_000_000, at[0])], "client_id long, segments_date date, campaign_id long, ad_group_id long, "
            "metrics_cost_micros long, _extracted_at timestamp"),
        gads_campaign=spark.createDataFrame(
            [(1, JAN, 7, 3_000_000, at[0]), (1, JAN, 8, 1_500_000, at[4])],
            "client_id long, segments_date date, campaign_id long, metrics_cost_micros long, _extracted_at timestamp"))


def test_raw_and_reported_spend(landed):
    rows = {r.channel: r for r in reports.spend_reconciliation(landed).collect()}
    assert tuple(rows["facebook"])[2:] == (9.0, 9.0, 0.0, 4, 3)  # the row without activity isn't reported
    assert tuple(rows["google"])[2:] == (4.5, 4.5, 0.0, 2, 2)  # the campaign that has ads counts once


def test_repeats_and_lateness(landed):
    repeats = {r.table_name: tuple(r)[2:] for r in quality.raw_repeat_profile(landed).collect()}
    assert repeats["fb_ads_insights"] == (4, 3, 2)
    fresh = {r.channel: tuple(r)[2:] for r in quality.source_freshness(landed).collect()}
    assert fresh["facebook"] == (FEB, datetime(2026, 2, 4, 5), 4, 1)
    assert fresh["google"] == (JAN, datetime(2026, 2, 5, 5), 3, 1)


def test_creative_results_are_summed_per_creative(spark):
    report = spark.createDataFrame([
        (1, "c", "N", "T", "u", "x", JAN, 1.0, 10, 1, 2), (1, "c", "N", "T", "u", "y", FEB, 2.0, None, 1, 0),
        (1, None, None, None, None, "z", JAN, 4.0, 1, 0, 0)],
        "client_id long, creative_id string, creative_name string, title string, thumbnail_url string, ad_id string, "
        "date_start date, spend double, impressions long, clicks long, conversions long")
    rows = {r.creative_id: r for r in facebook.creative_performance(report).collect()}
    assert (rows["c"].spend, rows["c"].impressions, rows["c"].clicks, rows["c"].conversions) == (3.0, 10, 2, 2)
    assert rows[None].spend == 4.0 and len(rows) == 2

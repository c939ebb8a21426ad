"""Each report's DataFrame plan against its reference SQL, over the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from crosschannel.plans import (
    ad_history, campaigns, combined, coverage, facebook, google, linkedin, monitoring, quality, reports, settings, statement,
)
from crosschannel.streaming import alerts
from tests.support import assert_matches_sql

CASES = [
    (linkedin.run_linkedin_creative_campaign_ids, linkedin.LINKEDIN_CREATIVE_CAMPAIGN_IDS_SQL),
    (linkedin.run_linkedin_campaign_keys, linkedin.LINKEDIN_CAMPAIGN_KEYS_SQL),
    (linkedin.run_linkedin_group_keys, linkedin.LINKEDIN_GROUP_KEYS_SQL),
    (linkedin.run_linkedin_creative_hierarchy, linkedin.LINKEDIN_CREATIVE_HIERARCHY_SQL),
    (linkedin.run_linkedin_ads, linkedin.LINKEDIN_ADS_SQL),
    (linkedin.run_linkedin_group_totals, linkedin.LINKEDIN_GROUP_TOTALS_SQL),
    (facebook.run_facebook_ad_creative_ids, facebook.FACEBOOK_AD_CREATIVE_IDS_SQL),
    (facebook.run_facebook_creative_utm, facebook.FACEBOOK_CREATIVE_UTM_SQL),
    (facebook.run_facebook_conversion_elements, facebook.FACEBOOK_CONVERSION_ELEMENTS_SQL),
    (facebook.run_facebook_conversion_values, facebook.FACEBOOK_CONVERSION_VALUES_SQL),
    (facebook.run_facebook_conversion_totals, facebook.FACEBOOK_CONVERSION_TOTALS_SQL),
    (facebook.run_facebook_active_insights, facebook.FACEBOOK_ACTIVE_INSIGHTS_SQL),
    (facebook.run_facebook_conversion_check, facebook.FACEBOOK_CONVERSION_CHECK_SQL),
    (facebook.run_facebook_insights_with_creatives, facebook.FACEBOOK_INSIGHTS_WITH_CREATIVES_SQL),
    (facebook.run_facebook_ads, facebook.FACEBOOK_ADS_SQL),
    (facebook.run_facebook_creative_performance, facebook.FACEBOOK_CREATIVE_PERFORMANCE_SQL),
    (google.run_google_cost_units, google.GOOGLE_COST_UNITS_SQL),
    (google.run_google_ad_group_daily, google.GOOGLE_AD_GROUP_DAILY_SQL),
    (google.run_google_ad_group_utm, google.GOOGLE_AD_GROUP_UTM_SQL),
    (google.run_google_ad_group_tags, google.GOOGLE_AD_GROUP_TAGS_SQL),
    (google.run_google_campaign_utm, google.GOOGLE_CAMPAIGN_UTM_SQL),
    (google.run_google_campaign_daily, google.GOOGLE_CAMPAIGN_DAILY_SQL),
    (google.run_google_campaigns_without_ads, google.GOOGLE_CAMPAIGNS_WITHOUT_ADS_SQL),
    (google.run_google_union_grains, google.GOOGLE_UNION_GRAINS_SQL),
    (google.run_google_ads, google.GOOGLE_ADS_SQL),
    (google.run_google_fallback_share, google.GOOGLE_FALLBACK_SHARE_SQL),
    (combined.run_conform_facebook_channel, combined.CONFORM_FACEBOOK_CHANNEL_SQL),
    (combined.run_conform_google_channel, combined.CONFORM_GOOGLE_CHANNEL_SQL),
    (combined.run_conform_linkedin_channel, combined.CONFORM_LINKEDIN_CHANNEL_SQL),
    (combined.run_all_channels_combined, combined.ALL_CHANNELS_COMBINED_SQL),
    (reports.run_client_daily_totals, reports.CLIENT_DAILY_TOTALS_SQL),
    (reports.run_channel_daily_totals, reports.CHANNEL_DAILY_TOTALS_SQL),
    (reports.run_channel_monthly_spend_share, reports.CHANNEL_MONTHLY_SPEND_SHARE_SQL),
    (reports.run_portfolio_channel_totals, reports.PORTFOLIO_CHANNEL_TOTALS_SQL),
    (reports.run_campaign_totals, reports.CAMPAIGN_TOTALS_SQL),
    (reports.run_top_campaigns_by_spend, reports.TOP_CAMPAIGNS_BY_SPEND_SQL),
    (reports.run_utm_performance, reports.UTM_PERFORMANCE_SQL),
    (reports.run_campaign_efficiency, reports.CAMPAIGN_EFFICIENCY_SQL),
    (reports.run_channel_weekly_trend, reports.CHANNEL_WEEKLY_TREND_SQL),
    (reports.run_spend_reconciliation, reports.SPEND_RECONCILIATION_SQL),
    (quality.run_repeated_dimension_keys, quality.REPEATED_DIMENSION_KEYS_SQL),
    (quality.run_unmatched_dimension_keys, quality.UNMATCHED_DIMENSION_KEYS_SQL),
    (quality.run_source_freshness, quality.SOURCE_FRESHNESS_SQL),
    (quality.run_raw_repeat_profile, quality.RAW_REPEAT_PROFILE_SQL),
    (quality.run_client_table_names, quality.CLIENT_TABLE_NAMES_SQL),
    (monitoring.run_sync_gaps, monitoring.SYNC_GAPS_SQL),
    (monitoring.run_spend_anomalies, monitoring.SPEND_ANOMALIES_SQL),
    (monitoring.run_spend_restatements, monitoring.SPEND_RESTATEMENTS_SQL),
    (ad_history.run_facebook_insights_as_of_day, ad_history.FACEBOOK_INSIGHTS_AS_OF_DAY_SQL),
    (coverage.run_connection_coverage, coverage.CONNECTION_COVERAGE_SQL),
    (campaigns.run_facebook_ad_fatigue, campaigns.FACEBOOK_AD_FATIGUE_SQL),
    (statement.run_spend_statement, statement.SPEND_STATEMENT_SQL),
    (facebook.run_facebook_conversions_by_action, facebook.FACEBOOK_CONVERSIONS_BY_ACTION_SQL),
    (alerts.run_landing_alerts_stream, alerts.LANDING_ALERTS_SQL),
    (settings.run_normalize_client_sources, settings.NORMALIZE_CLIENT_SOURCES_SQL),
    (settings.run_upsert_client_sources, settings.UPSERT_CLIENT_SOURCES_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck001, run, sql):
    assert_matches_sql(run(spark, sf001), duck001, sql, run.__name__)


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, duck_odd, run, sql):
    assert_matches_sql(run(spark, odd_dir), duck_odd, sql, run.__name__)

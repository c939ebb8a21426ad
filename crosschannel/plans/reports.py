"""Cross-channel analytics over the channel reports and the combined table.

Each report is one grouped aggregation whose partial sums merge map-side before the shuffle, so a
client or campaign holding a large share of the rows sends one partial row per task, not its rows.
Spend is added without currency conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosschannel.functions.metrics import micros_to_units, month_start
from crosschannel.operators import union_all
from crosschannel.plans import combined, facebook, google, linkedin
from crosschannel.sources.raw import RawTables

CHANNEL_LABELS = {"facebook_ads": "facebook", "google_ads": "google", "linkedin_ads": "linkedin"}


def _metric_sums() -> list:
    return [F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions")]


def client_daily_totals(all_channels: DataFrame) -> DataFrame:
    """Daily cross-channel totals per client; ``rows`` counts combined rows, duplicates included."""
    return (all_channels.groupBy("client_id", "date")
            .agg(*_metric_sums(), F.count(F.lit(1)).alias("rows")))


def labelled_channels(reports: dict[str, DataFrame]) -> DataFrame:
    """The channel reports stacked with a ``channel`` label on the columns they share."""
    frames = []
    for name, df in reports.items():
        date = "date_start" if name == "facebook_ads" else "date"
        frames.append(df.select("client_id", F.lit(CHANNEL_LABELS[name]).alias("channel"),
                                F.col(date).alias("date"), "campaign_id", "spend", "impressions",
                                "clicks", F.col("conversions").cast("double").alias("conversions")))
    return union_all(frames)


def channel_daily_totals(labelled: DataFrame) -> DataFrame:
    """Daily totals per client and channel."""
    return (labelled.groupBy("client_id", "channel", "date")
            .agg(*_metric_sums(), F.count(F.lit(1)).alias("rows")))


def channel_monthly_spend_share(daily: DataFrame) -> DataFrame:
    """Each channel's share of its client's monthly spend.

    The client-month total is a window over at most three channel rows per client and month, so
    the window's partitions stay small whatever the data size.
    """
    monthly = (daily.groupBy("client_id", month_start("date").alias("month"), "channel")
               .agg(F.sum("spend").alias("spend")))
    total = F.sum("spend").over(Window.partitionBy("client_id", "month"))
    return monthly.select("client_id", "month", "channel", "spend",
                          F.when(total != 0, F.col("spend") / total).alias("share"))


def portfolio_channel_totals(daily: DataFrame) -> DataFrame:
    """Monthly totals across all clients per channel, with the number of active clients."""
    return (daily.groupBy(month_start("date").alias("month"), "channel")
            .agg(F.countDistinct("client_id").alias("clients"), *_metric_sums()))


def campaign_totals(all_channels: DataFrame) -> DataFrame:
    """Whole-period totals per client and campaign, with its first and last day."""
    return (all_channels.groupBy("client_id", "campaign_id", "campaign_name")
            .agg(*_metric_sums(), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def top_campaigns_by_spend(totals: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` campaigns with the highest total spend of each client, ranked 1 to ``k``.

    Campaigns without any spend value are not ranked.

    Ties in spend are broken by campaign id and name so the ranking is stable. Ranking runs in two
    steps so no task sorts all of one client's campaigns: first the top ``k`` within each of
    ``spread`` hash slices of a client's campaigns, then the top ``k`` of those few candidates.
    """
    totals = totals.where(F.col("spend").isNotNull())
    order = [F.col("spend").desc(), F.col("campaign_id").asc_nulls_last(),
             F.col("campaign_name").asc_nulls_last()]
    slice_ = F.pmod(F.xxhash64("campaign_id", "campaign_name"), F.lit(spread))
    candidates = (totals.withColumn("__slice", slice_)
                  .withColumn("__r", F.row_number().over(
                      Window.partitionBy("client_id", "__slice").orderBy(*order)))
                  .where(F.col("__r") <= k).drop("__slice", "__r"))
    ranked = candidates.withColumn("rank", F.row_number().over(
        Window.partitionBy("client_id").orderBy(*order)))
    return (ranked.where(F.col("rank") <= k)
            .select("client_id", "rank", "campaign_id", "campaign_name", "spend"))


def utm_performance(all_channels: DataFrame) -> DataFrame:
    """Totals per client and UTM source, medium and campaign; NULL and '' tags stay apart."""
    return (all_channels.groupBy("client_id", "utm_source", "utm_medium", "utm_campaign")
            .agg(*_metric_sums(), F.count(F.lit(1)).alias("rows")))


def approx_spend_quantiles(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 95th percentile of daily campaign spend per client and channel.

    Spend is first summed per campaign and day; days whose sum is NULL are left out. The quantile
    sketches merge map-side, and their rank error is at most ``1 / accuracy`` of the count.
    """
    daily = (labelled.groupBy("client_id", "channel", "campaign_id", "date")
             .agg(F.sum("spend").alias("spend"))
             .where(F.col("spend").isNotNull()))
    q = F.percentile_approx("spend", [0.5, 0.95], accuracy)
    return (daily.groupBy("client_id", "channel")
            .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
            .select("client_id", "channel", "days", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95")))


def channel_reports_from(raw) -> dict[str, DataFrame]:
    return {"facebook_ads": facebook.facebook_ads_from(raw),
            "google_ads": google.google_ads_from(raw),
            "linkedin_ads": linkedin.linkedin_ads_from(raw)}


def ratio(num, den, scale: float = 1.0):
    """``num / den * scale``; NULL when either is NULL or the denominator is not positive."""
    return F.when(F.col(den) > 0, F.col(num) / F.col(den) * F.lit(scale))


def campaign_efficiency(all_channels: DataFrame) -> DataFrame:
    """Per client, campaign and day: totals and the usual efficiency ratios.

    ``ctr`` = clicks / impressions, ``cpc`` = spend / clicks, ``cpm`` = spend per thousand
    impressions, ``cost_per_conversion`` = spend / conversions; each NULL when its denominator is
    NULL or not positive. Ratios are taken of the day's sums, never averaged.
    """
    daily = (all_channels.groupBy("client_id", "date", "campaign_id", "campaign_name")
             .agg(*_metric_sums()))
    return daily.select("client_id", "date", "campaign_id", "campaign_name", "spend",
                        "impressions", "clicks", "conversions",
                        ratio("clicks", "impressions").alias("ctr"),
                        ratio("spend", "clicks").alias("cpc"),
                        ratio("spend", "impressions", 1000.0).alias("cpm"),
                        ratio("spend", "conversions").alias("cost_per_conversion"))


def channel_weekly_trend(daily: DataFrame) -> DataFrame:
    """Weekly spend and clicks per client and channel, with the change from the week before.

    Weeks start on Monday. ``previous_spend`` is the spend of the calendar week just before, NULL
    when that week had no rows; ``spend_change`` is the difference. The window runs over one
    client and channel's weeks, a few dozen rows a year, whatever the data size.
    """
    weekly = (daily.groupBy("client_id", "channel", F.date_trunc("week", "date").cast("date")
                            .alias("week"))
              .agg(F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"),
                   F.sum("rows").alias("rows")))
    w = Window.partitionBy("client_id", "channel").orderBy("week")
    prev_week = F.lag("week").over(w)
    prev_spend = F.lag("spend").over(w)
    adjacent = F.date_diff(F.col("week"), prev_week) == 7
    return weekly.select("client_id", "channel", "week", "spend", "clicks", "rows",
                         F.when(adjacent, prev_spend).alias("previous_spend"),
                         F.when(adjacent, F.col("spend") - prev_spend).alias("spend_change"))


def raw_spend_rows(raw) -> list[tuple[str, DataFrame]]:
    """Raw fact rows whose ``spend`` a channel's report is made of, with their channel.

    Google's are the ad rows and the campaign rows of campaigns that have none.
    """
    ads, campaigns = raw("gads_ad_group_ad_legacy"), raw("gads_campaign")
    fallback = google.campaigns_without_ads(ads, campaigns).select(
        F.col("client_id").alias("__client"),
        F.col("campaign_id").cast("bigint").alias("__campaign")).distinct()
    # NULL-safe: a client without ad rows keeps its campaign rows without an id.
    alone = campaigns.join(fallback, (F.col("client_id") == F.col("__client"))
                           & F.col("campaign_id").eqNullSafe(F.col("__campaign")), "left_semi")
    cost = micros_to_units("metrics_cost_micros").alias("spend")
    return [("facebook", raw("fb_ads_insights").select("client_id", "spend")),
            ("google", ads.select("client_id", cost)), ("google", alone.select("client_id", cost)),
            ("linkedin", raw("li_ad_creative_analytics").select("client_id", F.col("costinusd").alias("spend")))]


def spend_reconciliation(raw) -> DataFrame:
    """Raw spend against reported spend per client and channel, with the rows behind each sum.

    The difference is what joins that repeat rows, activity filters and de-duplication changed.
    """
    def sums(rows: DataFrame, channel: str, side: str) -> DataFrame:
        return rows.groupBy("client_id").agg(F.sum("spend").alias("spend"), F.count("*").alias("rows")
                                             ).withColumns({"channel": F.lit(channel), "side": F.lit(side)})

    sides = [sums(rows, channel, "raw") for channel, rows in raw_spend_rows(raw)]
    sides += [sums(report, CHANNEL_LABELS[name], "report")
              for name, report in channel_reports_from(raw).items()]

    def total(column: str, side: str):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(column))), F.lit(0))

    return (union_all(sides).groupBy("client_id", "channel")
            .agg(total("spend", "raw").cast("double").alias("raw_spend"),
                 total("spend", "report").cast("double").alias("report_spend"),
                 total("rows", "raw").alias("raw_rows"), total("rows", "report").alias("report_rows"))
            .select("client_id", "channel", "raw_spend", "report_spend",
                    (F.col("report_spend") - F.col("raw_spend")).alias("difference"),
                    "raw_rows", "report_rows"))


# Folder-level entry points: raw tables of every client under ``raw_dir``.

def _labelled(spark: SparkSession, raw_dir: str) -> DataFrame:
    return labelled_channels(channel_reports_from(RawTables(spark, raw_dir)))


def run_client_daily_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return client_daily_totals(combined.run_all_channels_combined(spark, raw_dir))


def run_channel_daily_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return channel_daily_totals(_labelled(spark, raw_dir))


def run_channel_monthly_spend_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return channel_monthly_spend_share(run_channel_daily_totals(spark, raw_dir))


def run_portfolio_channel_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return portfolio_channel_totals(run_channel_daily_totals(spark, raw_dir))


def run_campaign_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_totals(combined.run_all_channels_combined(spark, raw_dir))


def run_top_campaigns_by_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_campaigns_by_spend(run_campaign_totals(spark, raw_dir))


def run_utm_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return utm_performance(combined.run_all_channels_combined(spark, raw_dir))


def run_approx_spend_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_spend_quantiles(_labelled(spark, raw_dir))


def run_campaign_efficiency(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_efficiency(combined.run_all_channels_combined(spark, raw_dir))


def run_channel_weekly_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return channel_weekly_trend(run_channel_daily_totals(spark, raw_dir))


def run_spend_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spend_reconciliation(RawTables(spark, raw_dir))


# Reference SQL over the raw tables, for tests.

_SUMS_SQL = """SUM(spend) AS spend, CAST(SUM(impressions) AS BIGINT) AS impressions,
       CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(conversions) AS DOUBLE) AS conversions"""

CLIENT_DAILY_TOTALS_SQL = f"""
SELECT client_id, date, {_SUMS_SQL}, COUNT(*) AS rows
FROM ({combined.ALL_CHANNELS_COMBINED_SQL}) c
GROUP BY client_id, date"""

_LABELLED_SQL = f"""
SELECT client_id, 'facebook' AS channel, date_start AS date, campaign_id, spend, impressions,
       clicks, CAST(conversions AS DOUBLE) AS conversions FROM ({facebook.FACEBOOK_ADS_SQL}) f
UNION ALL
SELECT client_id, 'google', date, campaign_id, spend, impressions, clicks, conversions
FROM ({google.GOOGLE_ADS_SQL}) g
UNION ALL
SELECT client_id, 'linkedin', date, campaign_id, spend, impressions, clicks,
       CAST(conversions AS DOUBLE) FROM ({linkedin.LINKEDIN_ADS_SQL}) l"""

CHANNEL_DAILY_TOTALS_SQL = f"""
SELECT client_id, channel, date, {_SUMS_SQL}, COUNT(*) AS rows
FROM ({_LABELLED_SQL}) x
GROUP BY client_id, channel, date"""

CHANNEL_MONTHLY_SPEND_SHARE_SQL = f"""
WITH m AS (
    SELECT client_id, CAST(date_trunc('month', date) AS DATE) AS month, channel,
           SUM(spend) AS spend
    FROM ({CHANNEL_DAILY_TOTALS_SQL}) d
    GROUP BY ALL
)
SELECT client_id, month, channel, spend,
       CASE WHEN SUM(spend) OVER (PARTITION BY client_id, month) <> 0
            THEN spend / SUM(spend) OVER (PARTITION BY client_id, month) END AS share
FROM m"""

PORTFOLIO_CHANNEL_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, channel,
       COUNT(DISTINCT client_id) AS clients, {_SUMS_SQL}
FROM ({CHANNEL_DAILY_TOTALS_SQL}) d
GROUP BY ALL"""

CAMPAIGN_TOTALS_SQL = f"""
SELECT client_id, campaign_id, campaign_name, {_SUMS_SQL}, MIN(date) AS first_date,
       MAX(date) AS last_date
FROM ({combined.ALL_CHANNELS_COMBINED_SQL}) c
GROUP BY client_id, campaign_id, campaign_name"""

TOP_CAMPAIGNS_BY_SPEND_SQL = f"""
SELECT client_id, rank, campaign_id, campaign_name, spend
FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY spend DESC NULLS LAST,
                                   campaign_id ASC NULLS LAST,
                                   campaign_name ASC NULLS LAST) AS rank
      FROM ({CAMPAIGN_TOTALS_SQL}) t WHERE spend IS NOT NULL) r
WHERE rank <= 10"""

UTM_PERFORMANCE_SQL = f"""
SELECT client_id, utm_source, utm_medium, utm_campaign, {_SUMS_SQL}, COUNT(*) AS rows
FROM ({combined.ALL_CHANNELS_COMBINED_SQL}) c
GROUP BY client_id, utm_source, utm_medium, utm_campaign"""

CAMPAIGN_EFFICIENCY_SQL = f"""
SELECT client_id, date, campaign_id, campaign_name, spend, impressions, clicks, conversions,
       CASE WHEN impressions > 0 THEN clicks / impressions END AS ctr,
       CASE WHEN clicks > 0 THEN spend / clicks END AS cpc,
       CASE WHEN impressions > 0 THEN spend / impressions * 1000.0 END AS cpm,
       CASE WHEN conversions > 0 THEN spend / conversions END AS cost_per_conversion
FROM (SELECT client_id, date, campaign_id, campaign_name, {_SUMS_SQL}
      FROM ({combined.ALL_CHANNELS_COMBINED_SQL}) c
      GROUP BY client_id, date, campaign_id, campaign_name) d"""

CHANNEL_WEEKLY_TREND_SQL = f"""
WITH w AS (
    SELECT client_id, channel, CAST(date_trunc('week', date) AS DATE) AS week,
           SUM(spend) AS spend, CAST(SUM(clicks) AS BIGINT) AS clicks,
           CAST(SUM(rows) AS BIGINT) AS rows
    FROM ({CHANNEL_DAILY_TOTALS_SQL}) d
    GROUP BY ALL
), l AS (
    SELECT *, lag(week) OVER (PARTITION BY client_id, channel ORDER BY week) AS prev_week,
           lag(spend) OVER (PARTITION BY client_id, channel ORDER BY week) AS prev_spend
    FROM w
)
SELECT client_id, channel, week, spend, clicks, rows,
       CASE WHEN week - prev_week = 7 THEN prev_spend END AS previous_spend,
       CASE WHEN week - prev_week = 7 THEN spend - prev_spend END AS spend_change
FROM l"""

RAW_SPEND_ROWS_SQL = f"""
SELECT client_id, 'facebook' AS channel, true AS is_raw, spend FROM fb_ads_insights
UNION ALL SELECT client_id, 'google', true, CAST(metrics_cost_micros AS DOUBLE) / 1000000
    FROM gads_ad_group_ad_legacy
UNION ALL SELECT c.client_id, 'google', true, CAST(c.metrics_cost_micros AS DOUBLE) / 1000000
    FROM gads_campaign c
    WHERE EXISTS (SELECT 1 FROM ({google.GOOGLE_CAMPAIGNS_WITHOUT_ADS_SQL}) f WHERE f.client_id = c.client_id
                  AND CAST(f.campaign_id AS BIGINT) IS NOT DISTINCT FROM c.campaign_id)
UNION ALL SELECT client_id, 'linkedin', true, costinusd FROM li_ad_creative_analytics"""

SPEND_RECONCILIATION_SQL = f"""
WITH sides AS ({RAW_SPEND_ROWS_SQL}
    UNION ALL SELECT client_id, 'facebook', false, spend FROM ({facebook.FACEBOOK_ADS_SQL}) f
    UNION ALL SELECT client_id, 'google', false, spend FROM ({google.GOOGLE_ADS_SQL}) g
    UNION ALL SELECT client_id, 'linkedin', false, spend FROM ({linkedin.LINKEDIN_ADS_SQL}) l
), sums AS (
    SELECT client_id, channel,
           COALESCE(SUM(spend) FILTER (WHERE is_raw), 0.0) AS raw_spend,
           COALESCE(SUM(spend) FILTER (WHERE NOT is_raw), 0.0) AS report_spend,
           COUNT(*) FILTER (WHERE is_raw) AS raw_rows,
           COUNT(*) FILTER (WHERE NOT is_raw) AS report_rows
    FROM sides GROUP BY client_id, channel
)
SELECT client_id, channel, raw_spend, report_spend, report_spend - raw_spend AS difference,
       raw_rows, report_rows
FROM sums"""

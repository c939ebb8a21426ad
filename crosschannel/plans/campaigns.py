"""How Facebook ads tire as they age, and how much more conversions further spend would bring."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType
from pyspark.sql.window import Window

from crosschannel.functions.metrics import month_start
from crosschannel.operators import union_all
from crosschannel.plans import combined, facebook, reports
from crosschannel.sources.raw import RawTables

#: Exponents tried at first, and the steps in which the best of them is narrowed down.
EXPONENTS, NARROWING = np.linspace(0, 1, 101), 4


def ad_fatigue(ads_report: DataFrame) -> DataFrame:
    """Results of a client's Facebook ads by the month they started in and their age in weeks.

    Rows are reduced to one per ad and day first; an ad's start is then looked up among its own days.
    Every ad has a row in its first week, so the ads of week 0 are all that started.
    """
    sums = [F.sum(c).alias(c) for c in ("spend", "impressions", "clicks")]
    daily = ads_report.groupBy("client_id", "ad_id", "date_start").agg(*sums)
    start = F.min("date_start").over(Window.partitionBy("client_id", "ad_id"))
    weekly = (daily.withColumn("start", start)
              .groupBy("client_id", month_start("start").alias("start_month"),
                       F.floor(F.date_diff("date_start", "start") / 7).alias("week"))
              .agg(F.count_distinct("ad_id").alias("ads"), *sums))
    started = F.max(F.when(F.col("week") == 0, F.col("ads"))).over(Window.partitionBy("client_id", "start_month"))
    return weekly.select("client_id", "start_month", "week", started.alias("started_ads"), "ads", "spend",
                         "impressions", "clicks", reports.ratio("clicks", "impressions").alias("click_rate"),
                         reports.ratio("spend", "clicks").alias("cost_per_click"))


def fitted_response(spend: np.ndarray, conversions: np.ndarray) -> tuple[float, float, float]:
    """The a >= 0 and 0 <= b <= 1 for which a * spend ** b is closest to the conversions, and the sum of
    its squared errors. For a given b the best a is known, so only b is searched."""
    scale = spend.mean()
    logs = np.log(spend / scale)

    def errors(exponents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        curves = np.exp(exponents[:, None] * logs)
        factors = np.maximum(curves @ conversions / (curves * curves).sum(axis=1), 0)
        return ((conversions - factors[:, None] * curves) ** 2).sum(axis=1), factors

    tried, width = EXPONENTS, EXPONENTS[1]
    for _ in range(NARROWING):
        best = tried[np.argmin(errors(tried)[0])]
        tried = np.clip(np.append(np.linspace(best - width, best + width, 21), best), 0, 1)
        width /= 10
    error, factor = errors(tried)
    i = int(np.argmin(error))
    return float(factor[i] / scale ** tried[i]), float(tried[i]), float(error[i])


@F.pandas_udf(ArrayType(DoubleType()))
def _response(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for spend, conversions in batches:
        yield pd.Series([list(fitted_response(np.asarray(x, float), np.asarray(y, float)))
                         for x, y in zip(spend, conversions, strict=True)], dtype=object)


def campaign_spend_response(channels: dict[str, DataFrame], enough: int = 14) -> DataFrame:
    """For each campaign with ``enough`` days of spend, the curve conversions = a * spend ** b.

    ``next_conversions`` is the curve's slope at the average spend: what a further unit of daily spend
    brings. A campaign's days, at most a few hundred a year, are fitted in one piece.
    """
    days = union_all([
        combined.CONFORM[name](report).where("campaign_id IS NOT NULL").select(
            "client_id", F.lit(reports.CHANNEL_LABELS[name]).alias("channel"), "campaign_id", "date", "spend",
            "conversions") for name, report in channels.items()])
    daily = days.groupBy("client_id", "channel", "campaign_id", "date").agg(
        F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions"))
    finite = [F.abs(F.col(c)) < float("inf") for c in ("spend", "conversions")]  # neither NULL, NaN nor infinite
    point = F.struct("date", "spend", "conversions")
    fitted = (daily.where(finite[0] & finite[1] & (F.col("spend") > 0))
              .groupBy("client_id", "channel", "campaign_id")
              .agg(F.count(F.lit(1)).alias("days"), F.avg("spend").alias("average_spend"),
                   F.sort_array(F.collect_list(point)).alias("points"))
              .where(F.col("days") >= enough)
              .withColumn("curve", _response("points.spend", "points.conversions")))
    a, b = F.col("curve")[0], F.col("curve")[1]
    return fitted.select("client_id", "channel", "campaign_id", "days", "average_spend", a.alias("a"), b.alias("b"),
                         F.col("curve")[2].alias("squared_error"),
                         (a * b * F.pow("average_spend", b - 1)).alias("next_conversions"))


# Folder-level entry points: raw tables of every client under ``raw_dir``.

def run_facebook_ad_fatigue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ad_fatigue(facebook.run_facebook_ads(spark, raw_dir))


def run_campaign_spend_response(spark: SparkSession, raw_dir: str) -> DataFrame:
    return campaign_spend_response(reports.channel_reports_from(RawTables(spark, raw_dir)))


# Reference SQL over the raw tables, for tests.

FACEBOOK_AD_FATIGUE_SQL = f"""
WITH aged AS (
    SELECT *, MIN(date_start) OVER (PARTITION BY client_id, ad_id) AS start
    FROM ({facebook.FACEBOOK_ADS_SQL}) f
), weeks AS (
    SELECT client_id, CAST(date_trunc('month', start) AS DATE) AS start_month,
           CAST((date_start - start) // 7 AS BIGINT) AS week, COUNT(DISTINCT ad_id) AS ads, SUM(spend) AS spend,
           CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks
    FROM aged GROUP BY ALL
), started AS (SELECT client_id, CAST(date_trunc('month', start) AS DATE) AS start_month,
                      COUNT(DISTINCT ad_id) AS started_ads FROM aged GROUP BY ALL)
SELECT client_id, start_month, week, started_ads, ads, spend, impressions, clicks,
       CASE WHEN impressions > 0 THEN clicks / impressions END AS click_rate,
       CASE WHEN clicks > 0 THEN spend / clicks END AS cost_per_click
FROM weeks JOIN started USING (client_id, start_month)"""

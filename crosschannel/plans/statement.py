"""Monthly spend per client and channel with subtotals, and the campaigns active at each level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosschannel.functions.metrics import month_start
from crosschannel.operators import union_all
from crosschannel.plans import combined, reports
from crosschannel.sources.raw import RawTables

#: Columns of each level, from single months to everything.
LEVELS = {"month": ["client_id", "channel", "month"], "channel": ["client_id", "channel"],
          "client": ["client_id"], "total": []}


def spend_statement(channels: dict[str, DataFrame]) -> DataFrame:
    """Spend, clicks, conversions and distinct campaigns at each of LEVELS, of the channel reports.

    Rows are summed per campaign and month first, so only those few sums are repeated for the
    levels. A campaign counts once in its channel's row though it ran in several months, which is
    why campaigns can't be added up. Columns that a level doesn't use are NULL.
    """
    rows = union_all([
        combined.CONFORM[name](report).select(
            "client_id", F.lit(reports.CHANNEL_LABELS[name]).alias("channel"),
            month_start("date").alias("month"), "campaign_id", "spend", "clicks", "conversions")
        for name, report in channels.items()])
    sums = [F.sum(c).alias(c) for c in ("spend", "clicks", "conversions")]
    monthly = rows.groupBy(*LEVELS["month"], "campaign_id").agg(*sums).withColumn(
        "campaign", F.when(F.col("campaign_id").isNotNull(), F.struct("client_id", "channel", "campaign_id")))
    level = F.element_at(F.create_map(*(F.lit(x) for i, name in enumerate(LEVELS) for x in (2 ** i - 1, name))),
                         F.grouping_id().cast("int"))
    return (monthly.groupingSets(list(LEVELS.values()), *LEVELS["month"])
            .agg(level.alias("level"), *sums, F.count_distinct("campaign").alias("campaigns"))
            .select("level", *LEVELS["month"], "spend", "clicks", "conversions", "campaigns"))


def run_spend_statement(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spend_statement(reports.channel_reports_from(RawTables(spark, raw_dir)))


# Reference SQL over the raw tables, for tests.

def _level_sql(level: str) -> str:
    used = LEVELS[level]
    columns = ", ".join(c if c in used else f"NULL AS {c}" for c in LEVELS["month"])
    return f"""SELECT '{level}' AS level, {columns}, SUM(spend) AS spend, CAST(SUM(clicks) AS BIGINT) AS clicks,
       SUM(conversions) AS conversions,
       COUNT(DISTINCT CASE WHEN campaign_id IS NOT NULL THEN (client_id, channel, campaign_id) END) AS campaigns
FROM rows_by_month{' GROUP BY ' + ', '.join(used) if used else ''}"""


SPEND_STATEMENT_SQL = f"""
WITH rows_by_month AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM (
        SELECT *, 'facebook' AS channel FROM ({combined.CONFORM_FACEBOOK_CHANNEL_SQL}) f
        UNION ALL SELECT *, 'google' FROM ({combined.CONFORM_GOOGLE_CHANNEL_SQL}) g
        UNION ALL SELECT *, 'linkedin' FROM ({combined.CONFORM_LINKEDIN_CHANNEL_SQL}) l) c
)
""" + "\nUNION ALL\n".join(map(_level_sql, LEVELS))

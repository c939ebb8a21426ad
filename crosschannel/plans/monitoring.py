"""Watching the landed data and the spend in it: missing days, sudden changes and restatements.

All three look along time within one client's channel, which has a few hundred days a year however
many rows it lands; rows are reduced to days, or deliveries to grains, before anything is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosschannel.functions.metrics import micros_to_units, month_start
from crosschannel.operators import union_all
from crosschannel.plans import reports
from crosschannel.sources.raw import RawTables
from crosschannel.sources.schemas import FACT_TABLES

SPEND_COLUMNS = {"fb_ads_insights": "spend", "gads_ad_group_ad_legacy": "metrics_cost_micros",
                 "gads_campaign": "metrics_cost_micros", "li_ad_creative_analytics": "costinusd"}


def missing_days(present: DataFrame) -> DataFrame:
    """Runs of days between the first and the last ``date`` of a client and channel without a row.

    Each present day is compared with the next one, so a gap costs one row however long it is and
    no calendar is needed. Rows without a date are ignored.
    """
    days = present.where("date IS NOT NULL").select("client_id", "channel", "date").distinct()
    following = F.lead("date").over(Window.partitionBy("client_id", "channel").orderBy("date"))
    return (days.withColumn("following", following)
            .where(F.date_diff("following", "date") > 1)
            .select("client_id", "channel", F.date_add("date", 1).alias("first_missing"),
                    F.date_sub("following", 1).alias("last_missing"),
                    (F.date_diff("following", "date") - 1).cast("bigint").alias("days")))


def sync_gaps(raw) -> DataFrame:
    """Days missing from each client's landed channel data (see :func:`missing_days`)."""
    return missing_days(union_all([
        raw(table, ["client_id", spec["date"]]).select(
            "client_id", F.lit(spec["channel"]).alias("channel"), F.col(spec["date"]).alias("date"))
        for table, spec in FACT_TABLES.items()]))


def spend_anomalies(daily: DataFrame, days: int = 28, enough: int = 14, factor: float = 2.0) -> DataFrame:
    """Days on which a client's spend in a channel left the range of the ``days`` calendar days before.

    High: above ``factor`` times the highest spend of those days. Low: below the lowest one divided
    by ``factor``. Days without spend data are left out of the range, and at least ``enough`` days
    must have some. Limits only scale with spend, so the currency doesn't matter.
    """
    before = (Window.partitionBy("client_id", "channel").orderBy(F.unix_date("date"))
              .rangeBetween(-days, -1))
    ranged = daily.where("spend IS NOT NULL").select(
        "client_id", "channel", "date", "spend", F.min("spend").over(before).alias("lowest_spend"),
        F.max("spend").over(before).alias("highest_spend"),
        F.count("spend").over(before).alias("baseline_days"))
    high = (F.col("highest_spend") > 0) & (F.col("spend") > factor * F.col("highest_spend"))
    low = (F.col("lowest_spend") > 0) & (F.col("spend") < F.col("lowest_spend") / factor)
    return (ranged.withColumn("direction", F.when(high, "high").when(low, "low"))
            .where((F.col("baseline_days") >= enough) & F.col("direction").isNotNull()))


def restated_grains(facts: DataFrame, grain: list[str]) -> DataFrame:
    """Each grain's ``spend`` as first and as last delivered (``first_spend``, ``latest_spend``).

    Both come from one aggregation, which merges before the shuffle. Among deliveries that landed
    at the same time the greatest spend counts, and NULL is below any number.
    """
    landed, spend = F.col("_extracted_at"), F.col("spend")
    return facts.groupBy(*grain).agg(
        F.min_by(spend, F.struct(landed, spend.isNull(), -spend)).alias("first_spend"),
        F.max_by(spend, F.struct(landed, spend)).alias("latest_spend"))


def spend_restatements(raw) -> DataFrame:
    """How far spend was restated after its first delivery, per fact table, client and month."""
    frames = []
    for table, spec in FACT_TABLES.items():
        column = SPEND_COLUMNS[table]
        grain = ["client_id", *spec["grain"]]
        rows = raw(table, [*grain, column, "_extracted_at"])
        spend = micros_to_units(column) if column.endswith("micros") else F.col(column)
        grains = restated_grains(rows.withColumn("spend", spend), grain)
        frames.append(grains.groupBy(F.lit(table).alias("table_name"), "client_id",
                                     month_start(spec["date"]).alias("month")).agg(
            F.count(F.lit(1)).alias("grains"),
            F.count_if(~F.col("first_spend").eqNullSafe(F.col("latest_spend"))).alias("restated"),
            F.sum("first_spend").alias("first_spend"), F.sum("latest_spend").alias("latest_spend")))
    return union_all(frames)


# Folder-level entry points: raw tables of every client under ``raw_dir``.

def run_sync_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sync_gaps(RawTables(spark, raw_dir))


def run_spend_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spend_anomalies(reports.run_channel_daily_totals(spark, raw_dir))


def run_spend_restatements(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spend_restatements(RawTables(spark, raw_dir))


# Reference SQL over the raw tables, for tests.

_DAYS_SQL = " UNION ".join(
    f"SELECT client_id, '{s['channel']}' AS channel, {s['date']} AS date FROM {t}"
    for t, s in FACT_TABLES.items())

SYNC_GAPS_SQL = f"""
WITH present AS ({_DAYS_SQL}),
calendar AS (
    SELECT client_id, channel, CAST(unnest(generate_series(
        CAST(MIN(date) AS TIMESTAMP), CAST(MAX(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
    FROM present GROUP BY client_id, channel
), missing AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY client_id, channel ORDER BY date) AS INTEGER) AS run
    FROM (SELECT * FROM calendar EXCEPT SELECT * FROM present) m
)
SELECT client_id, channel, MIN(date) AS first_missing, MAX(date) AS last_missing, COUNT(*) AS days
FROM missing GROUP BY client_id, channel, run"""

SPEND_ANOMALIES_SQL = f"""
WITH daily AS (SELECT * FROM ({reports.CHANNEL_DAILY_TOTALS_SQL}) d WHERE spend IS NOT NULL),
ranged AS (
    SELECT d.client_id, d.channel, d.date, d.spend, MIN(b.spend) AS lowest_spend,
           MAX(b.spend) AS highest_spend, COUNT(*) AS baseline_days
    FROM daily d JOIN daily b ON b.client_id = d.client_id AND b.channel = d.channel
         AND b.date BETWEEN d.date - 28 AND d.date - 1
    GROUP BY ALL
)
SELECT *, CASE WHEN spend > highest_spend THEN 'high' ELSE 'low' END AS direction
FROM ranged
WHERE baseline_days >= 14 AND (highest_spend > 0 AND spend > 2 * highest_spend
                               OR lowest_spend > 0 AND spend < lowest_spend / 2)"""

def _grains_sql(table: str, grain: str) -> str:
    column = SPEND_COLUMNS[table]
    value = f"{column} / 1000000.0" if column.endswith("micros") else column
    same = f"PARTITION BY client_id, {grain} ORDER BY _extracted_at"
    return f"""SELECT DISTINCT client_id, {grain},
       first_value(value) OVER ({same}, value DESC NULLS LAST) AS first_spend,
       first_value(value) OVER ({same} DESC, value DESC NULLS LAST) AS latest_spend
FROM (SELECT client_id, {grain}, _extracted_at, {value} AS value FROM {table}) r"""


SPEND_RESTATEMENTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, client_id, CAST(date_trunc('month', {s['date']}) AS DATE) AS month,
       COUNT(*) AS grains, COUNT(*) FILTER (WHERE first_spend IS DISTINCT FROM latest_spend) AS restated,
       SUM(first_spend) AS first_spend, SUM(latest_spend) AS latest_spend
FROM ({_grains_sql(t, ', '.join(s['grain']))}) g
GROUP BY ALL"""
    for t, s in FACT_TABLES.items())

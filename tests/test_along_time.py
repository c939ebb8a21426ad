"""Hand-worked and brute-force cases for the reports that look along time, and for text families."""

from __future__ import annotations

import itertools
import random
import re
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosschannel.plans import ad_history, forecast, monitoring, reports, statement
from crosschannel.streaming import alerts
from tests.support import assert_same_bag, spark_rows

DAY = date(2026, 1, 1)


def day(n):
    return DAY + timedelta(days=n)


def at(n, hours=0):
    return datetime(2026, 1, 1) + timedelta(days=n, hours=hours)


# --- missing days ------------------------------------------------------------------------------

def test_gaps_lie_between_present_days_only(spark):
    present = [(1, "google", day(n)) for n in (0, 1, 1, 4, 5, 40)] + [(1, "facebook", day(3)), (2, "google", None)]
    got = monitoring.missing_days(spark.createDataFrame(present, "client_id long, channel string, date date"))
    assert_same_bag(spark_rows(got), [(1, "google", day(2), day(3), 2), (1, "google", day(6), day(39), 34)])


def test_present_and_missing_days_add_up(spark, sf001):
    from crosschannel.sources.raw import RawTables
    from crosschannel.sources.schemas import FACT_TABLES
    raw = RawTables(spark, sf001)
    days: dict = {}
    for table, spec in FACT_TABLES.items():
        for r in raw(table, ["client_id", spec["date"]]).distinct().collect():
            days.setdefault((r[0], spec["channel"]), set()).add(r[1])
    missing = {}
    for r in monitoring.sync_gaps(raw).collect():
        missing[r.client_id, r.channel] = missing.get((r.client_id, r.channel), 0) + r.days
    for key, present in days.items():
        assert len(present) + missing.pop(key, 0) == (max(present) - min(present)).days + 1
    assert not missing


# --- sudden changes ------------------------------------------------------------------------------

def test_anomalies_of_a_series_with_holes(spark):
    spend = {n: 10.0 for n in range(0, 40, 2)} | {30: 21.0, 36: 4.0, 38: 42.5, 39: None}
    rows = [(1, "google", day(n), s) for n, s in spend.items()]
    rows += [(2, "google", day(n), 10.0) for n in range(13)] + [(2, "google", day(13), 99.0)]  # too few days
    daily = spark.createDataFrame(rows, "client_id long, channel string, date date, spend double")
    got = monitoring.spend_anomalies(daily)
    assert_same_bag(spark_rows(got), [
        (1, "google", day(30), 21.0, 10.0, 10.0, 14, "high"),
        (1, "google", day(36), 4.0, 10.0, 21.0, 14, "low"),
        (1, "google", day(38), 42.5, 4.0, 21.0, 14, "high")])
    scaled = monitoring.spend_anomalies(daily.withColumn("spend", F.col("spend") * 7))
    assert {(r.date, r.direction) for r in scaled.collect()} == {(r.date, r.direction) for r in got.collect()}


# --- restatements ------------------------------------------------------------------------------

@pytest.mark.parametrize("deliveries, first, latest", [
    ([(1, 5.0), (2, 7.0), (2, 7.0), (3, 6.0)], 5.0, 6.0),
    ([(1, 5.0), (1, 8.0), (1, None)], 8.0, 8.0),
    ([(1, None), (2, 3.0)], None, 3.0),
    ([(1, 3.0), (2, None), (2, -1.0)], 3.0, -1.0),
    ([(1, None)], None, None)])
def test_first_and_latest_delivery(spark, deliveries, first, latest):
    facts = spark.createDataFrame([("g", at(n), s) for n, s in deliveries],
                                  "grain string, _extracted_at timestamp, spend double")
    assert spark_rows(monitoring.restated_grains(facts, ["grain"])) == [("g", first, latest)]


# --- forecast ------------------------------------------------------------------------------

def daily_totals(spark, series):
    rows = [(c, day(n), s) for c, spend in series.items() for n, s in spend.items()]
    return spark.createDataFrame(rows, "client_id long, date date, spend double")


def test_a_weekly_pattern_is_forecast_and_later_spend_changes_nothing(spark):
    week = [10.0, 20.0, 30.0, 40.0, 50.0, 0.0, 5.0]
    series = {1: {n: week[n % 7] for n in range(200)}, 2: {n: 3.0 for n in range(160, 200)},
              3: {n: 1.0 for n in range(180, 200)}, 4: {0: None, 199: 2.0}}
    got = {(r.client_id, r.date): r for r in forecast.client_spend_forecast(daily_totals(spark, series)).collect()}
    assert {c for c, _ in got} == {1, 2, 4} and len(got) == 3 * 28
    for n in range(172, 200):
        assert got[1, day(n)].forecast == got[1, day(n)].actual == week[n % 7]
    assert got[4, day(199)].actual == 2.0 and got[4, day(199)].forecast == 0.0 == got[4, day(180)].actual
    changed = {c: {n: (s if n < 172 else 1e6) for n, s in spend.items()} for c, spend in series.items()}
    again = forecast.client_spend_forecast(daily_totals(spark, changed)).collect()
    assert {(r.client_id, r.date): r.forecast for r in again} == {k: r.forecast for k, r in got.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_the_last_week(spark, sf001, folder):
    path = f"{sf001.rsplit('/', 1)[0]}/{folder}"
    daily = reports.run_client_daily_totals(spark, path).select("client_id", "date", "spend").persist()
    known = {(r.client_id, r.date): r.spend or 0.0 for r in daily.collect()}
    last = max(d for _, d in known) - timedelta(days=28)
    rows = forecast.client_spend_forecast(daily).collect()
    assert {r.client_id for r in rows} == {c for c, d in known if d <= last} and np.isfinite([r.forecast for r in rows]).all()
    plain = [known.get((r.client_id, r.date - timedelta(days=7 * -(-(r.date - last).days // 7))), 0.0) for r in rows]
    assert all(r.actual == pytest.approx(known.get((r.client_id, r.date), 0.0)) for r in rows)
    error = sum(abs(r.forecast - r.actual) for r in rows)
    assert error <= sum(abs(p - r.actual) for p, r in zip(plain, rows, strict=True))


# --- ad versions and ads in a span -----------------------------------------------------------

def test_insights_take_the_version_of_their_day(spark):
    insight = "client_id long, date_start date, ad_id string, ad_name string, spend double, impressions long, clicks long"
    rows = [(1, day(n), ad, "x", 1.0, 2, 3) for n, ad in [(0, "a"), (1, "a"), (1, "a"), (5, "a"), (5, "b")]]
    ads = spark.createDataFrame([
        (1, "a", "old", '{"id":"7"}', "ON", at(1, 23)), (1, "a", "new", '{"id":8}', "ON", at(2)),
        (1, "a", "new", '{"id":8}', "ON", at(2)), (1, "a", "newer", None, None, at(2)),
        (2, "b", "other client", None, "ON", at(0))],
        "client_id long, id string, name string, creative string, status string, updated_time timestamp")
    got = ad_history.insights_as_of_day(spark.createDataFrame(rows, insight), ads)
    assert_same_bag([r[1:3] + r[7:] for r in spark_rows(got)], [
        (day(0), "a", None, None, None, None), (day(1), "a", at(1, 23), "old", "ON", "7"),
        (day(1), "a", at(1, 23), "old", "ON", "7"), (day(5), "a", at(2), "newer", None, None),
        (day(5), "b", None, None, None, None)])


def test_spans_of_days_are_answered_from_summaries(spark):
    rng = random.Random(1)
    rows = [(1, day(n), f"ad{rng.randint(0, 900)}") for n in range(0, 120, 3) for _ in range(40)]
    report = spark.createDataFrame([*rows, *rows[:50], (1, day(0), None)], "client_id long, date_start date, ad_id string")
    summaries = ad_history.daily_ad_summaries(report)

    def exact(first, last):
        return len({ad for _, d, ad in rows if first <= d <= last})

    for r in ad_history.trailing_ads(summaries).collect():
        for days in ad_history.SPANS:
            want = exact(r.date - timedelta(days=days - 1), r.date)
            assert abs(r[f"ads_{days}"] - want) <= 1 + 0.05 * want
    total = ad_history.ads_in_span(summaries, day(10), day(60)).first().ads
    assert abs(total - exact(day(10), day(60))) <= 0.05 * total


# --- statement -------------------------------------------------------------------------------

def test_levels_of_the_statement_add_up_and_campaigns_do_not(spark, sf001):
    rows = statement.run_spend_statement(spark, sf001).collect()
    by = {level: [r for r in rows if r.level == level] for level in statement.LEVELS}
    total, = by["total"]
    for level in ("month", "channel", "client"):
        assert sum(r.spend or 0 for r in by[level]) == pytest.approx(total.spend)
        assert sum(r.clicks or 0 for r in by[level]) == total.clicks
    assert sum(r.campaigns for r in by["channel"]) == total.campaigns < sum(r.campaigns for r in by["month"])


# --- silences ------------------------------------------------------------------------------

def test_alerts_survive_a_restart_and_come_once(spark, tmp_path):
    """Landings arrive in three runs of the stream over the same checkpoint."""
    tables = ["fb_ads_insights", "li_ad_creative_analytics"]
    from crosschannel.sources.schemas import LANDED

    def land(table, number, times):
        rows = spark.createDataFrame([(c, t) for c, t in times], "client_id long, _extracted_at timestamp")
        filled = rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in LANDED[table].fields))
        filled.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}")

    def run():
        alerts.landing_alerts_stream(spark, {t: f"{tmp_path}/{t}" for t in tables}, f"{tmp_path}/sink",
                                     f"{tmp_path}/checkpoint").awaitTermination()
        return sorted(spark_rows(spark.read.schema(alerts.ALERTS).parquet(f"{tmp_path}/sink")))

    land(tables[0], 0, [(1, at(0)), (1, at(1)), (2, at(1))])
    land(tables[1], 0, [(1, at(1))])
    assert run() == []
    land(tables[0], 1, [(2, at(3)), (2, at(5))])
    first = [(1, "facebook", at(1)), (1, "linkedin", at(1))]
    assert run() == first  # client 1 has sent nothing since
    land(tables[0], 2, [(1, at(6)), (2, at(7)), (2, at(9, 1))])
    assert run() == sorted([*first, (1, "facebook", at(6))])
    assert run() == sorted([*first, (1, "facebook", at(6))])


# --- text families -----------------------------------------------------------------------------

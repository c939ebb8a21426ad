"""Spend response, UTM spellings and table changes against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from urllib.parse import unquote_to_bytes

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosschannel.plans import campaigns, combined, coverage, utm_spellings
from crosschannel.sources.raw import RawTables


def test_response_is_as_close_as_a_fine_search(spark):
    rng = np.random.default_rng(3)
    for kind in range(40):
        spend = np.exp(rng.normal(4, 1.5, 60))
        noise = rng.normal(0, 2, 60)
        conversions = [2 * spend ** 0.6 + noise, 0.01 * spend ** 1.7, 50 / spend, np.round(np.abs(noise)), -np.abs(noise),
                       np.zeros(60), np.full(60, 3.0), 5 * (spend > 60) + noise][kind % 8]
        a, b, error = campaigns.fitted_response(spend, conversions)
        assert a >= 0 and 0 <= b <= 1
        assert error == pytest.approx(((conversions - a * spend ** b) ** 2).sum(), abs=1e-6 * (conversions ** 2).sum())
        least = min(((conversions - max(conversions @ c / (c @ c), 0) * c) ** 2).sum()
                    for c in (spend ** x for x in np.linspace(0, 1, 2001)))
        assert error <= 1.001 * least + 1e-6 * (conversions ** 2).sum()


def test_response_of_every_campaign(spark, sf001):
    rows = campaigns.run_campaign_spend_response(spark, sf001).collect()
    assert len(rows) > 20 and len({(r.client_id, r.channel, r.campaign_id) for r in rows}) == len(rows)
    for r in rows:
        assert r.days >= 14 and np.isfinite([r.average_spend, r.a, r.b, r.squared_error, r.next_conversions]).all()
        assert r.next_conversions == pytest.approx(r.a * r.b * r.average_spend ** (r.b - 1))


def plain(value):
    text = value.replace("+", " ")
    if not re.search("%(?![0-9A-Fa-f]{2})", text):
        try:
            text = unquote_to_bytes(text).decode("utf-8")
        except UnicodeDecodeError:
            pass
    return " ".join(text.lower().split())


def test_plain_forms(spark):
    values = ["Google", "google ", "new%20year", "New+Year", "100%", "50%25+off", "a%C3%A9b", "a%C3b%20c", "%zz%20x",
              " Tab\tand  wide　space ", "ÉTÉ", "%EF%BF%BD", "�", "a%2Bb", "%", "x%2", "%20", "%+1", "{{campaign.name}}"]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", utm_spellings.plain_form(F.col("v")).alias("p")).collect()
    assert {r.v: r.p for r in got} == {v: plain(v) for v in values}


def test_spellings_of_the_combined_table(spark, sf001):
    table = combined.run_all_channels_combined(spark, sf001).select("client_id", "spend", *utm_spellings.TAGS).collect()
    used: dict = {}
    for r in table:
        for tag in utm_spellings.TAGS:
            if r[tag]:
                used.setdefault((r.client_id, tag, plain(r[tag])), Counter())[r[tag]] += 1
    want = {k: (len(c), min(c, key=lambda s: (-c[s], s.encode())), sum(c.values())) for k, c in used.items() if len(c) > 1}
    got = {(r.client_id, r.tag, r.value): (r.spellings, r.main_spelling, r.rows)
           for r in utm_spellings.run_utm_spellings(spark, sf001).collect()}
    assert want and got == want


def test_changes_turn_the_old_table_into_the_new_one(spark, sf0001):
    raw = RawTables(spark, sf0001)
    since = coverage.week_before_last_report(raw)

    def rows(df):
        return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                       for r in df.select(*combined.COLUMNS).collect())

    state = rows(combined.all_channels_from(raw.landed_by(since)))
    changes = coverage.combined_table_changes(raw, since).collect()
    assert changes and all(r.change for r in changes)
    for r in changes:
        state[tuple(round(v, 6) if isinstance(v, float) else v for v in r[:-1])] += r.change
    assert {k: n for k, n in state.items() if n} == dict(rows(combined.all_channels_from(raw)))


def test_a_copied_first_week_counts_every_ad(spark):
    rng = random.Random(1)
    rows = [(1, f"ad{a}", f"2026-0{1 + a % 2}-{1 + a % 20 + d:02d}", 1.0, 10, a % 3)
            for a in range(30) for d in sorted({0, *rng.sample(range(9), 3)})]
    report = spark.createDataFrame(rows, "client_id long, ad_id string, d string, spend double, impressions long, clicks long"
                                   ).withColumn("date_start", F.to_date("d"))
    weeks = campaigns.ad_fatigue(report.union(report)).collect()
    assert {(str(r.start_month), r.started_ads) for r in weeks} == {("2026-01-01", 15), ("2026-02-01", 15)}
    assert all(r.ads == r.started_ads for r in weeks if r.week == 0) and {r.week for r in weeks} == {0, 1}

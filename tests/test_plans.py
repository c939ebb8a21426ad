"""Plan properties and invariants of the reports over the sf0.01 tables."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from crosschannel.functions.json import value_total
from crosschannel.plans import combined, facebook, google, linkedin
from crosschannel.sources.raw import RawTables
from tests.support import assert_same_bag, spark_rows


def plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|SinglePartition|RoundRobinPartitioning)",
                          plan_text(df)))


def test_no_python_evaluation_in_reports(spark, sf001):
    for run in (facebook.run_facebook_ads, google.run_google_ads, linkedin.run_linkedin_ads,
                combined.run_all_channels_combined):
        text = plan_text(run(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text, run.__name__


def test_conversion_totals_need_no_shuffle(spark, sf001):
    ins = spark.read.parquet(f"{sf001}/fb_ads_insights.parquet")
    assert exchanges(ins.select(value_total("conversions"))) == 0


def test_combining_adds_no_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = sum(exchanges(run(spark, sf001)) for run in (
            facebook.run_facebook_ads, google.run_google_ads, linkedin.run_linkedin_ads))
        assert exchanges(combined.run_all_channels_combined(spark, sf001)) <= parts
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(linkedin.run_linkedin_ads(spark, sf001))
    assert "pivot:" not in text and "_extracted_at" not in text


def test_combined_rows_and_totals_are_the_sum_of_channels(spark, sf001):
    raw = RawTables(spark, sf001)
    parts = {"facebook_ads": facebook.facebook_ads_from(raw), "google_ads": google.google_ads_from(raw),
             "linkedin_ads": linkedin.linkedin_ads_from(raw)}
    out = combined.all_channels_combined(parts)
    tot = out.agg(F.count(F.lit(1)), F.sum("spend"), F.sum("impressions"), F.sum("clicks")).first()
    expect = [p.agg(F.count(F.lit(1)), F.sum("spend"), F.sum("impressions"), F.sum("clicks")).first()
              for p in parts.values()]
    assert tot[0] == sum(e[0] for e in expect)
    assert abs(tot[1] - sum(e[1] for e in expect)) < 1e-6 * abs(tot[1])
    assert tot[2] == sum(e[2] for e in expect) and tot[3] == sum(e[3] for e in expect)


def test_linkedin_keeps_row_count_with_unique_dimensions(spark, sf001):
    raw = RawTables(spark, sf001)
    unique = {t: raw(t).dropDuplicates(["client_id", "id"]) for t in linkedin.TABLES[1:]}
    out = linkedin.linkedin_ads(raw("li_ad_creative_analytics"), *unique.values())
    assert out.count() == raw("li_ad_creative_analytics").count()


def test_no_campaign_at_both_grains(spark, sf001):
    out = google.run_google_ads(spark, sf001)
    fallback = out.where("ad_group_id = 'n/a'").select("client_id", "campaign_id").distinct()
    ad_level = out.where("ad_group_id <> 'n/a'").select("client_id", "campaign_id").distinct()
    assert fallback.join(ad_level, ["client_id", "campaign_id"]).count() == 0


def test_repartitioned_input_changes_nothing(spark, sf001):
    raw = RawTables(spark, sf001)
    base = facebook.facebook_ads_from(raw)
    shuffled = facebook.facebook_ads(raw("fb_ads_insights").repartition(7, "ad_id"),
                                     raw("fb_ads").repartition(3), raw("fb_ad_creatives"))
    assert_same_bag(spark_rows(shuffled), spark_rows(base), "repartitioned")


def test_skewed_client_gives_same_answer(spark, sf001):
    """One client's facts tripled (a hot key) still report exactly three times its rows."""
    raw = RawTables(spark, sf001)
    ins = raw("fb_ads_insights")
    hot = ins.groupBy("client_id").count().orderBy(F.desc("count")).first().client_id
    tripled = ins.unionByName(ins.where(F.col("client_id") == hot)).unionByName(
        ins.where(F.col("client_id") == hot))
    out = facebook.facebook_ads(tripled, raw("fb_ads"), raw("fb_ad_creatives"))
    once = facebook.facebook_ads_from(raw)
    per_client = {r.client_id: r["count"] for r in once.groupBy("client_id").count().collect()}
    got = {r.client_id: r["count"] for r in out.groupBy("client_id").count().collect()}
    assert got[hot] == 3 * per_client[hot]
    assert all(got[c] == n for c, n in per_client.items() if c != hot)


def test_sort_merge_joins_give_the_same_answers(spark, odd_dir, duck_odd):
    """With broadcasting off every dimension join shuffles, as large dimensions would."""
    from tests.support import assert_matches_sql
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        for run, sql in ((facebook.run_facebook_ads, facebook.FACEBOOK_ADS_SQL),
                         (google.run_google_ads, google.GOOGLE_ADS_SQL),
                         (linkedin.run_linkedin_ads, linkedin.LINKEDIN_ADS_SQL)):
            df = run(spark, odd_dir)
            assert "SortMergeJoin" in plan_text(df)
            assert_matches_sql(df, duck_odd, sql, run.__name__)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_google_report_scans_the_ad_table_twice_at_most(spark, sf001):
    """Also when no join is broadcast: the campaigns with ad rows are read once for both uses."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.maxMetadataStringLength": "2000"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        text = plan_text(google.run_google_ads(spark, sf001))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert 1 <= len(re.findall(r"FileScan .*gads_ad_group_ad_legacy", text)) <= 2


def test_unmatched_keys_match_a_count_by_hand(spark, odd_dir):
    """The ad link's orphan rows equal insight rows with no ad row of the same client."""
    from crosschannel.plans import quality
    raw = RawTables(spark, odd_dir)
    got = {r.client_id: (r.rows, r.unmatched)
           for r in quality.unmatched_dimension_keys(raw).where(
               F.col("link") == "fb_ad").collect()}
    ins = raw("fb_ads_insights", ["client_id", "ad_id"])
    ads = raw("fb_ads", ["client_id", "id"]).withColumnRenamed("id", "ad_id")
    orphans = {r.client_id: r["count"] for r in ins.join(ads, ["client_id", "ad_id"], "left_anti")
               .groupBy("client_id").count().collect()}
    totals = {r.client_id: r["count"] for r in ins.groupBy("client_id").count().collect()}
    assert got == {c: (n, orphans.get(c, 0)) for c, n in totals.items()}


def test_latest_deliveries_match_a_plain_python_version(spark, odd_dir):
    """Latest delivery per grain, against the same rule written in plain Python."""
    from crosschannel.plans import quality
    raw = RawTables(spark, odd_dir)
    cols = ["client_id", "date_start", "ad_id", "spend", "impressions", "clicks", "_extracted_at"]
    facts = raw("fb_ads_insights", cols)
    got = quality.latest_deliveries(facts, ["client_id", "date_start", "ad_id"])

    def order(row):  # NULL sorts lowest, as in Spark's struct ordering
        return tuple((v is not None, v) for v in (row._extracted_at, row.spend, row.impressions,
                                                   row.clicks))

    latest = {}
    for row in facts.collect():
        key = (row.client_id, row.date_start, row.ad_id)
        if key not in latest or order(row) > order(latest[key]):
            latest[key] = row
    assert_same_bag(spark_rows(got), [tuple(r) for r in latest.values()], "latest deliveries")


def test_latest_delivery_report_counts_each_grain_once(spark, sf001):
    from crosschannel.plans import quality
    report = quality.run_linkedin_ads_latest_delivery(spark, sf001)
    raw = RawTables(spark, sf001)
    grains = raw("li_ad_creative_analytics", ["client_id", "start_date", "pivotvalue"]).distinct()
    unique = {t: raw(t).dropDuplicates() for t in linkedin.TABLES[1:]}
    assert report.count() <= linkedin.linkedin_ads(raw("li_ad_creative_analytics"),
                                                   *unique.values()).count()
    assert grains.count() <= report.count()


def test_repeated_keys_count_exact_versions(spark, odd_dir):
    from crosschannel.plans import quality
    raw = RawTables(spark, odd_dir)
    got = {(r.client_id, r.key_value): (r.copies, r.variants) for r in
           quality.repeated_dimension_keys(raw).where("table_name = 'gads_ad_groups'").collect()}
    rows = raw.stored("gads_ad_groups").collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.client_id, str(r.ad_group_id)), []).append(tuple(r))
    expect = {k: (len(v), len(set(v))) for k, v in by_key.items() if len(v) > 1}
    assert got == expect


def test_approx_distinct_ads_within_five_percent(spark, sf001):
    import math
    from crosschannel.functions.metrics import month_start
    report = facebook.run_facebook_ads(spark, sf001)
    approx = {(r.client_id, r.month): (r.ads_estimate, r.rows)
              for r in facebook.approx_distinct_ads(report).collect()}
    exact = {(r.client_id, r.month): (r.ads, r.rows) for r in report.groupBy(
        "client_id", month_start("date_start").alias("month")).agg(
        F.countDistinct("ad_id").alias("ads"), F.count(F.lit(1)).alias("rows")).collect()}
    assert approx.keys() == exact.keys()
    within = sum(abs(approx[k][0] - exact[k][0]) <= math.ceil(0.05 * exact[k][0]) for k in exact)
    assert within >= 0.95 * len(exact)
    assert all(approx[k][1] == exact[k][1] for k in exact)


def test_approx_spend_quantiles_rank_error(spark, sf001):
    import math
    from crosschannel.plans import reports
    labelled = reports._labelled(spark, sf001)
    got = {(r.client_id, r.channel): r for r in reports.approx_spend_quantiles(labelled).collect()}
    daily = (labelled.groupBy("client_id", "channel", "campaign_id", "date")
             .agg(F.sum("spend").alias("spend")).where("spend IS NOT NULL").collect())
    values = {}
    for r in daily:
        values.setdefault((r.client_id, r.channel), []).append(r.spend)
    assert got.keys() == values.keys()
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].days == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[key].p50), (0.95, got[key].p95)):
            # The two computations may add a day's spends in a different order.
            ranks = [i for i, x in enumerate(vals) if math.isclose(x, v, rel_tol=1e-9,
                                                                    abs_tol=1e-9)]
            assert ranks and min(abs(i - q * n) for i in ranks) <= slack + 1, (key, q)

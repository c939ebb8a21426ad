"""Hand-worked cases of the checks and settings, and streams over tables stored as folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crosschannel.plans import facebook, google, linkedin, reports, settings
from crosschannel.sources import ingest
from crosschannel.sources.raw import RawTables
from crosschannel.streaming import channels
from tests.support import assert_same_bag, spark_rows


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables, each fact table stored as a folder of part files."""
    source = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    root = tmp_path_factory.mktemp("folders")
    for name in os.listdir(source):
        table = name.removesuffix(".parquet")
        if table in ("fb_ads_insights", "li_ad_creative_analytics", "gads_ad_group_ad_legacy",
                     "gads_campaign"):
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{root}/{name}")
        elif table.startswith(("fb_", "li_", "gads_", "source_")):
            os.symlink(f"{source}/{name}", f"{root}/{name}")
    return str(root)


@pytest.mark.parametrize("stream, batch", [
    (channels.run_facebook_ads_stream, facebook.run_facebook_ads),
    (channels.run_linkedin_ads_stream, linkedin.run_linkedin_ads),
    (channels.run_google_ads_stream, google.run_google_ads),
])
def test_streams_read_tables_stored_as_folders(spark, folders, stream, batch):
    want = batch(spark, folders)
    assert_same_bag(spark_rows(stream(spark, folders).select(*want.columns)), spark_rows(want))


@pytest.mark.parametrize("run, table", [
    (ingest.run_ingest_fb_ads_insights, "fb_ads_insights"),
    (ingest.run_ingest_gads_ad_group_ad_legacy, "gads_ad_group_ad_legacy"),
    (ingest.run_ingest_li_ad_creative_analytics, "li_ad_creative_analytics"),
])
def test_ingest_reads_tables_stored_as_folders(spark, folders, run, table):
    assert run(spark, folders).count() == RawTables(spark, folders)(table).count() > 0


def test_broken_file_is_quarantined_and_a_restart_needs_its_checkpoint(spark, folders, tmp_path):
    landed = tmp_path / "landed"
    spark.read.parquet(f"{folders}/fb_ads_insights.parquet").coalesce(1).write.parquet(str(landed))
    (landed / "broken.parquet").write_bytes(b"made up for the test: no Parquet file")

    def run(checkpoint):
        ingest.ingest_stream(spark, "fb_ads_insights", str(landed), str(tmp_path / "lake"),
                             str(tmp_path / "bad"), str(tmp_path / checkpoint)).awaitTermination()
        return ingest.read_lake(spark, "fb_ads_insights", str(tmp_path / "lake")).count()

    rows = run("checkpoint")
    assert rows == RawTables(spark, folders)("fb_ads_insights").count()
    assert list((tmp_path / "bad").rglob("*broken.parquet"))
    spark.read.parquet(f"{folders}/fb_ads_insights.parquet").limit(5).coalesce(1).write.mode(
        "append").parquet(str(landed))
    assert run("checkpoint") == rows + 5
    with pytest.raises(ValueError, match="checkpoint"):
        run("another")


def test_settings_merge(spark):
    columns = "client_id long, client_name string, company_name string, source_type string, " \
              "connection_id string"
    old = [(1, "a", "A", "Facebook-Ads", "x"), (1, "a", "A", "google_ads", "y"),
           (1, "a", "A", "google_ads", "y")]
    new = [(1, "a", "A", "GOOGLE-ADS", "y"), (1, "a", "A", "facebook_ads", "x"),
           (2, "b", "B", "tiktok_ads", None), (2, "b", "B", "TikTok-Ads", None)]
    stored, incoming = spark.createDataFrame(old, columns), spark.createDataFrame(new, columns)
    want = [*old, (1, "a", "A", "facebook_ads", "x"), (2, "b", "B", "tiktok_ads", None)]
    merged = settings.upsert_client_sources(stored, incoming, "settings_test")
    assert_same_bag(spark_rows(merged), want)
    again = settings.upsert_client_sources(merged, incoming, "settings_test")
    assert_same_bag(spark_rows(again), want)
    broken = incoming.withColumn("client_name", F.raise_error(F.lit("made up for the test")))
    with pytest.raises(Exception, match="made up"):
        settings.upsert_client_sources(spark.table("settings_test.source_connections"), broken,
                                       "settings_test")
    assert_same_bag(spark_rows(spark.table("settings_test.source_connections")), want)


def test_campaigns_without_spend_are_not_ranked(spark):
    day = dt.date(2026, 1, 1)
    totals = spark.createDataFrame(
        [(1, "b", "n", 2.0, day), (1, "a", "n", 2.0, day), (1, None, None, 2.0, day),
         (1, "c", "n", None, day), (2, "d", "n", None, day)],
        "client_id long, campaign_id string, campaign_name string, spend double, first_date date")
    assert_same_bag(spark_rows(reports.top_campaigns_by_spend(totals)),
                    [(1, 1, "a", "n", 2.0), (1, 2, "b", "n", 2.0), (1, 3, None, None, 2.0)])

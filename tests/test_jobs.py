"""Build jobs, table replacement, incremental refreshes, streams and ingest, on sf0.001 tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crosschannel.plans import combined, facebook, google, jobs, linkedin
from crosschannel.sources import ingest
from crosschannel.sources.raw import RawSchemaError, RawTables
from crosschannel.sources.tables import client_database, read_table, replace_table
from crosschannel.streaming import channels as streams
from tests.support import assert_same_bag, spark_rows


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return RawTables(spark, sf0001)


@pytest.fixture(scope="module")
def client(raw):
    return jobs.busiest_client(raw, "fb_ads_insights")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="crosschannel-test-")


def test_build_twice_same_rows_never_doubled(raw, client):
    first = spark_rows(jobs.build_channel(raw, client, "facebook_ads"))
    second = spark_rows(jobs.build_channel(raw, client, "facebook_ads"))
    expected = spark_rows(jobs.channel_report(raw.for_client(client), "facebook_ads"))
    assert_same_bag(first, expected, "first build")
    assert_same_bag(second, expected, "second build")


def test_failed_rebuild_keeps_previous_table(spark, raw):
    client = jobs.busiest_client(raw, "li_ad_creative_analytics")
    stored = spark_rows(jobs.build_channel(raw, client, "linkedin_ads"))
    failing = jobs.channel_report(raw.for_client(client), "linkedin_ads").withColumn(
        "spend", F.raise_error(F.lit("write fails on purpose")).cast("double"))
    with pytest.raises(Exception, match="write fails on purpose"):
        replace_table(failing, client_database(client), "linkedin_ads")
    assert_same_bag(spark_rows(read_table(spark, client_database(client), "linkedin_ads")),
                    stored, "after failed write")


def test_clients_do_not_touch_each_other(spark, raw):
    a = jobs.busiest_client(raw, "li_ad_creative_analytics")
    others = [r.client_id for r in raw("li_ad_creative_analytics", ["client_id"])
              .select("client_id").distinct().collect() if r.client_id != a]
    b = others[0]
    jobs.build_channel(raw, b, "linkedin_ads")
    before = spark_rows(read_table(spark, client_database(b), "linkedin_ads"))
    jobs.build_channel(raw, a, "linkedin_ads")
    assert_same_bag(spark_rows(read_table(spark, client_database(b), "linkedin_ads")), before, "b")


def test_spelling_variants_build_one_table_and_no_combined(spark, raw, client):
    rows = jobs.build_client(raw, client, ["Google-Ads", "google_ads"]).collect()
    assert [r.table_name for r in rows] == ["google_ads"]


def test_two_sources_combine_those_two(spark, raw, client):
    rows = {r.table_name: r.row_count
            for r in jobs.build_client(raw, client, ["facebook_ads", "LinkedIn-Ads"]).collect()}
    assert set(rows) == {"facebook_ads", "linkedin_ads", "all_channels_combined"}
    assert rows["all_channels_combined"] == rows["facebook_ads"] + rows["linkedin_ads"]


@pytest.mark.parametrize("sources", [[], ["facebook_ads", " google_ads"], ["tiktok_ads"], [""]])
def test_bad_source_lists_fail_before_writing(spark, raw, sources):
    cid = 999_000_001
    with pytest.raises(jobs.SourceError):
        jobs.build_client(raw, cid, sources)
    assert not spark.catalog.databaseExists(client_database(cid))


def test_missing_declared_column_fails_naming_it(spark, sf0001):
    folder = scratch()
    spark.read.parquet(f"{sf0001}/li_creatives.parquet").drop("campaign").write.parquet(
        f"{folder}/li_creatives.parquet")
    with pytest.raises(RawSchemaError, match="campaign"):
        RawTables(spark, folder)("li_creatives")


def test_build_all_clients_isolates_unbuildable_clients(spark, raw):
    from crosschannel.sources.tables import SHARED_DATABASE
    jobs.build_all_clients(raw)
    stored_once = spark.catalog.listTables(SHARED_DATABASE)
    out = jobs.build_all_clients(raw).collect()
    assert len(spark.catalog.listTables(SHARED_DATABASE)) == len(stored_once)
    settings ={r.client_id: r.buildable for r in jobs.normalize_client_sources(
        raw("source_connections", ["client_id", "source_type"])).collect()}
    failed = {r.client_id for r in out if r.failed}
    assert failed == {c for c, ok in settings.items() if not ok}
    for r in out:
        if not r.failed:
            stored = read_table(spark, client_database(r.client_id), r.table_name)
            assert stored.count() == r.row_count
    built = {(r.client_id, r.table_name) for r in out if not r.failed}
    for channel in ("facebook_ads", "google_ads", "linkedin_ads"):
        cid = jobs.busiest_client(raw, jobs.FACT_OF[channel])
        if (cid, channel) in built:
            assert_same_bag(spark_rows(read_table(spark, client_database(cid), channel)),
                            spark_rows(jobs.channel_report(raw.for_client(cid), channel)), channel)
    for cid in sorted({c for c, t in built if t == "all_channels_combined"})[:2]:
        srcs = [t for c, t in built if c == cid and t != "all_channels_combined"]
        expect = combined.all_channels_combined(
            {t: jobs.channel_report(raw.for_client(cid), t) for t in srcs})
        assert_same_bag(spark_rows(read_table(spark, client_database(cid), "all_channels_combined")),
                        spark_rows(expect), "combined")


@pytest.mark.parametrize("channel", ["facebook_ads", "linkedin_ads", "google_ads"])
def test_incremental_refresh_equals_full_rebuild(spark, raw, channel):
    table = jobs.FACT_OF[channel]
    cid = jobs.busiest_client(raw, table)
    since = jobs.previous_run_time(raw, table, cid, days=60)
    files = set(jobs.build_channel(raw.landed_by(since), cid, channel).inputFiles())
    full = spark_rows(jobs.channel_report(raw.for_client(cid), channel))
    for _ in range(2):  # a second refresh changes nothing
        if channel == "google_ads":
            got = jobs.refresh_google_ads(raw, cid, since)
        else:
            got = jobs.upsert_channel_dates(raw, cid, channel, since)
        assert_same_bag(spark_rows(got), full, channel)
        assert files < set(got.inputFiles())  # what was stored is not written again


def test_date_refreshes_keep_to_two_tables(spark):
    """Rows made up for the test; one has no date and is never replaced."""
    from crosschannel.sources import tables
    day = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    schema, db = "date date, n int", client_database(999_000_004)
    replace_table(spark.createDataFrame([(d, 0) for d in [*day, None]], schema), db, "daily")
    want = {None: 0} | dict.fromkeys(day, 0)
    for n, d in enumerate([*day, day[0]], 1):
        want[d] = n
        got = tables.replace_dates(spark.createDataFrame([(d, n)], schema), db, "daily", "date", [d])
        assert {r.date: r.n for r in got.collect()} == want and got.count() == 4
        assert len(tables._versions(spark, db, "daily")) == 2
    emptied = tables.replace_dates(spark.createDataFrame([], schema), db, "daily", "date", [day[1]])
    assert {r.date: r.n for r in emptied.collect()} == {d: n for d, n in want.items() if d != day[1]}


def test_failed_publish_keeps_all_earlier_tables_of_a_client(spark):
    from crosschannel.sources import tables
    db, frame = client_database(999_000_005), spark.createDataFrame([(1, 7)], "client_id long, n int")
    for name in ("a", "b"):
        replace_table(frame, db, name)
    version = tables.write_shared_version(frame.withColumn("n", F.lit(8)), "made_up")
    with pytest.raises(Exception, match="no_such_column"):
        tables.publish_client_slices(spark, db, 1, {
            "a": (version, ["n"]), "new": (version, ["n"]), "b": (version, ["no_such_column"])})
    assert [read_table(spark, db, t).first().n for t in ("a", "b")] == [7, 7]
    assert not tables.table_exists(spark, db, "new")
    tables.publish_client_slices(spark, db, 1, {t: (version, ["n"]) for t in ("a", "b")})
    assert [read_table(spark, db, t).first().n for t in ("a", "b")] == [8, 8]
    assert tables._versions(spark, db, "a") == []


def _split_landing(spark, src: str, table: str, parts: int) -> tuple[str, list[str]]:
    """Copies of one table as ``parts`` landed files, by row hash, in a new folder."""
    folder = scratch()
    df = spark.read.parquet(f"{src}/{table}.parquet")
    names = []
    for i in range(parts):
        name = f"{folder}/part{i}"
        df.where(F.abs(F.xxhash64(*df.columns)) % parts == i).coalesce(1).write.parquet(name)
        names.append(name)
    return folder, names


def test_facebook_stream_restart_no_row_lost_or_twice(spark, raw, sf0001):
    folder, parts = _split_landing(spark, sf0001, "fb_ads_insights", 4)
    landing = scratch()
    base = scratch()
    for i, part in enumerate(parts):
        files = [f for f in os.listdir(part) if f.endswith(".parquet")]
        os.link(os.path.join(part, files[0]), os.path.join(landing, f"f{i}.parquet"))
        if i in (1, 3):
            streams.facebook_ads_stream(raw, landing, f"{base}/sink", f"{base}/ck").awaitTermination()
    got = streams.read_sink(spark, f"{base}/sink", "facebook_ads")
    assert_same_bag(spark_rows(got), spark_rows(facebook.facebook_ads_from(raw)), "stream")


@pytest.mark.parametrize("merge_every", [32, 1])
def test_google_stream_withdraws_fallback_rows(spark, raw, sf0001, monkeypatch, merge_every):
    monkeypatch.setattr(streams, "MERGE_EVERY", merge_every)
    base = scratch()
    landing = {t: scratch() for t in ("gads_ad_group_ad_legacy", "gads_campaign")}
    for t, folder in landing.items():
        for i, part in enumerate(_split_landing(spark, sf0001, t, 2)[1]):
            files = [f for f in os.listdir(part) if f.endswith(".parquet")]
            os.link(os.path.join(part, files[0]), os.path.join(folder, f"f{i}.parquet"))
    streams.google_ads_stream(raw, landing, f"{base}/sink", f"{base}/ck", f"{base}/landed",
                              max_files_per_trigger=1).awaitTermination()
    got = streams.read_sink(spark, f"{base}/sink", "google_ads")
    assert_same_bag(spark_rows(got), spark_rows(google.google_ads_from(raw)), "google stream")


def test_google_stream_writes_few_files_per_client(spark, sf0001):
    sink = streams.run_google_ads_stream(spark, sf0001)
    clients = sink.select("client_id").distinct().count()
    assert clients > 1 and len(sink.inputFiles()) <= 2 * clients


def test_channel_streams_run_side_by_side(spark, monkeypatch):
    """Stand-ins for the streams note when they start, are waited for and are stopped."""
    seen = []

    class Query:
        def __init__(self, channel):
            seen.append(("start", channel))

        def awaitTermination(self):
            seen.append(("wait",))

        def stop(self):
            seen.append(("stop",))

    monkeypatch.setattr(streams, "_STREAMS", {c: lambda s, d, c=c: (Query(c), f"sink of {c}") for c in "abc"})
    monkeypatch.setattr(streams, "all_channels_view", lambda s, sinks: sinks)
    assert streams.run_all_channels_stream(spark, "raw") == {c: f"sink of {c}" for c in "abc"}
    assert seen == [("start", c) for c in "abc"] + [("wait",)] * 3 + [("stop",)] * 3


def test_ingest_quarantines_bad_files(spark, sf0001):
    landing, base = scratch(), scratch()
    good = spark.read.parquet(f"{sf0001}/li_ad_creative_analytics.parquet")
    good.write.parquet(f"{landing}/good")
    good.drop("pivot").write.parquet(f"{landing}/missing")
    good.withColumn("clicks", F.col("clicks").cast("string")).write.parquet(f"{landing}/mistyped")
    landed = scratch()
    for name in ("good", "missing", "mistyped"):
        part = [f for f in os.listdir(f"{landing}/{name}") if f.endswith(".parquet")][0]
        os.link(f"{landing}/{name}/{part}", f"{landed}/{name}.parquet")
    ingest.ingest_stream(spark, "li_ad_creative_analytics", landed, f"{base}/lake",
                         f"{base}/quarantine", f"{base}/ck").awaitTermination()
    lake = ingest.read_lake(spark, "li_ad_creative_analytics", f"{base}/lake")
    assert_same_bag(spark_rows(lake), spark_rows(good), "lake")
    quarantined = spark.read.parquet(f"{base}/quarantine/*/*")
    assert quarantined.count() == 2 * good.count()
    ingest.ingest_stream(spark, "li_ad_creative_analytics", landed, f"{base}/lake",
                         f"{base}/quarantine", f"{base}/ck").awaitTermination()
    assert ingest.read_lake(spark, "li_ad_creative_analytics", f"{base}/lake").count() == good.count()


def test_client_catalog_layout_reads_like_the_shared_tables(spark, raw):
    """Per-client catalog tables named <source>_<client>_<id>_<entity> give the same report."""
    from crosschannel.sources.raw import ENTITY_TABLES, ClientCatalogTables
    cid = jobs.busiest_client(raw, "li_ad_creative_analytics")
    for (source, entity), table in ENTITY_TABLES.items():
        (raw.stored(table).where(F.col("client_id") == cid).drop("client_id")
         .createOrReplaceTempView(f"{source}_acme_{cid}_{entity}"))
    per_client = ClientCatalogTables(spark, "acme", cid)
    assert_same_bag(spark_rows(linkedin.linkedin_ads_from(per_client)),
                    spark_rows(linkedin.linkedin_ads_from(raw.for_client(cid))), "catalog layout")


def test_client_partitioned_layout_prunes_and_gives_the_same_report(spark, raw, sf0001):
    folder = scratch()
    for table in linkedin.TABLES:
        raw.stored(table).write.partitionBy("client_id").parquet(f"{folder}/{table}.parquet")
    cid = jobs.busiest_client(raw, "li_ad_creative_analytics")
    parted = RawTables(spark, folder).for_client(cid)
    report = linkedin.linkedin_ads_from(parted)
    assert_same_bag(spark_rows(report), spark_rows(linkedin.linkedin_ads_from(raw.for_client(cid))),
                    "partitioned layout")
    scan = parted("li_ad_creative_analytics")
    scan.write.format("noop").mode("overwrite").save()
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "(client_id#" in plan and f"= {cid})" in plan and "PartitionFilters" in plan


def test_superseded_versions_are_listed_not_dropped(spark, raw):
    from crosschannel.sources import tables
    cid = jobs.busiest_client(raw, "li_ad_creative_analytics")
    db = client_database(cid)
    jobs.build_channel(raw, cid, "linkedin_ads")
    current = tables.current_version(spark, db, "linkedin_ads")
    assert current is not None
    assert f"{db}.{current}" not in tables.superseded_versions(spark, db, "linkedin_ads")


def test_google_stream_empties_a_client_whose_rows_are_all_withdrawn(spark, raw):
    """Made-up landed files: a fallback campaign day, then an all-zero ad row for that campaign."""
    import datetime as dt
    from crosschannel.sources.schemas import LANDED
    base, ads_dir, camps_dir = scratch(), scratch(), scratch()
    cid, day, at = 777_000_001, dt.date(2026, 1, 5), dt.datetime(2026, 1, 6, 6, 0)
    camp = {"segments_date": day, "campaign_name": "Max", "campaign_id": 9,
            "campaign_final_url_suffix": "utm_source=g", "metrics_cost_micros": 5_000_000,
            "metrics_impressions": 10, "metrics_interactions": 1, "metrics_clicks": 1,
            "metrics_conversions": 0.0, "campaign_advertising_channel_type": "PERFORMANCE_MAX",
            "segments_ad_network_type": "SEARCH", "customer_id": 1, "client_id": cid,
            "_extracted_at": at}
    ad = {"segments_date": day, "campaign_name": "Max", "campaign_id": 9, "ad_group_name": "G",
          "ad_group_id": 90, "metrics_cost_micros": 0, "metrics_impressions": 0,
          "metrics_interactions": 0, "metrics_clicks": 0, "metrics_conversions": 0.0,
          "ad_group_ad_ad_id": 900, "segments_ad_network_type": "SEARCH", "customer_id": 1,
          "client_id": cid, "_extracted_at": at}

    def land(folder, table, row, name):
        spark.createDataFrame([row], LANDED[table]).coalesce(1).write.parquet(f"{folder}/{name}")

    def run():
        landed = {"gads_ad_group_ad_legacy": ads_dir, "gads_campaign": camps_dir}
        streams.google_ads_stream(raw, {t: f"{d}/*" for t, d in landed.items()}, f"{base}/sink",
                                  f"{base}/ck", f"{base}/landed").awaitTermination()
        return streams.read_sink(spark, f"{base}/sink", "google_ads").where(
            F.col("client_id") == cid).count()

    land(camps_dir, "gads_campaign", camp, "c1")
    assert run() == 1
    land(ads_dir, "gads_ad_group_ad_legacy", ad, "a1")
    assert run() == 0


def test_build_source_rejects_unknown_spellings_before_writing(spark, raw):
    cid = 999_000_002
    for name in (" google_ads", "tiktok_ads", "", "bing-ads"):
        with pytest.raises(jobs.SourceError):
            jobs.build_source(raw, cid, name)
    assert not spark.catalog.databaseExists(client_database(cid))
    row = jobs.build_source(raw, cid, "Google-Ads").collect()
    assert [(r.table_name, r.row_count) for r in row] == [("google_ads", 0)]


def test_combine_needs_two_stored_channels(spark, raw):
    cid = 999_000_003
    jobs.build_channel(raw, cid, "linkedin_ads")
    with pytest.raises(jobs.SourceError):
        jobs.combine_channels(spark, cid)
    assert not spark.catalog.tableExists(f"{client_database(cid)}.all_channels_combined")
    jobs.build_channel(raw, cid, "facebook_ads")
    assert jobs.combine_channels(spark, cid).count() == 0


def test_raw_schema_check_names_missing_mistyped_and_extra_columns(spark, sf0001):
    import shutil
    from crosschannel.plans import quality
    from crosschannel.sources.schemas import RAW_TABLES
    folder = scratch()
    for t in RAW_TABLES:
        if t != "li_campaigns":
            shutil.copy(f"{sf0001}/{t}.parquet", f"{folder}/{t}.parquet")
    (spark.read.parquet(f"{sf0001}/li_campaigns.parquet").drop("campaignGroup")
     .withColumn("id", F.col("id").cast("string")).withColumnRenamed("name", "NAME")
     .write.parquet(f"{folder}/li_campaigns.parquet"))
    rows = {(r.column_name, r.problem, r.declared_type, r.found_type)
            for r in quality.raw_schema_check(spark, RawTables(spark, folder)).collect()
            if r.table_name == "li_campaigns"}
    assert ("campaignGroup", "missing", "string", None) in rows
    assert ("id", "type", "bigint", "string") in rows
    assert not any(c.lower() == "name" for c, *_ in rows)
    assert ("status", "extra", None, "string") in rows


def test_ingest_backlog_in_several_batches_lands_each_row_once(spark, sf0001):
    folder, parts = _split_landing(spark, sf0001, "fb_ads_insights", 3)
    landed, base = scratch(), scratch()
    for i, part in enumerate(parts):
        name = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        os.link(os.path.join(part, name), os.path.join(landed, f"f{i}.parquet"))
    ingest.ingest_stream(spark, "fb_ads_insights", landed, f"{base}/lake", f"{base}/quarantine",
                         f"{base}/ck", max_files_per_trigger=1).awaitTermination()
    batches = [d for d in os.listdir(f"{base}/lake") if d.startswith("batch_id=")]
    assert len(batches) == 3
    lake = ingest.read_lake(spark, "fb_ads_insights", f"{base}/lake")
    assert_same_bag(spark_rows(lake), spark_rows(spark.read.parquet(
        f"{sf0001}/fb_ads_insights.parquet")), "backlog")

"""Build jobs: rebuild each client's stored channel tables and its combined table.

Each client has its own output database (:func:`crosschannel.sources.tables.client_database`), and
every table is replaced whole through :func:`crosschannel.sources.tables.replace_table`, so a rerun
never appends and a failed write leaves the previous table readable.

* :func:`build_channel` rebuilds one channel table of one client from its raw rows.
* :func:`build_source` does the same for a freely spelled source name.
* :func:`build_client` builds each distinct source of a client once, then combines them.
* :func:`build_all_clients` builds every client in the source settings. It computes each channel
  report once for all clients and writes it once, partitioned by client; each client's table then
  points at its partition. The raw tables are scanned once per channel, not once per client, and
  per client there is only a catalog change. A client that cannot be built (an unknown source
  name, or a conversion value the Facebook report would fail on) is found before anything is
  written and does not stop or alter any other client.
* :func:`upsert_channel_dates` and :func:`refresh_google_ads` refresh a stored table from rows
  landed since the previous run, replacing it in one atomic change.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosschannel.functions.text import KNOWN_SOURCES, normalise_source_name
from crosschannel.operators import not_in_within_client, union_all
from crosschannel.plans import combined, facebook, google, linkedin
from crosschannel.plans.settings import normalize_client_sources
from crosschannel.sources.raw import RawTables
from crosschannel.sources.schemas import CHANNEL_DATE, CHANNEL_SCHEMAS, without_client
from crosschannel.sources.tables import (
    client_database, publish_client_slices, read_table, replace_dates, replace_table, table_exists,
    write_shared_version,
)

log = logging.getLogger(__name__)

CHANNEL_REPORTS = {
    "facebook_ads": facebook.facebook_ads_from,
    "google_ads": google.google_ads_from,
    "linkedin_ads": linkedin.linkedin_ads_from,
}
COMBINED = "all_channels_combined"
# The fact table whose landing times drive an incremental refresh of each channel.
CHANNEL_FACTS = {"facebook_ads": ("fb_ads_insights", "date_start"),
                 "linkedin_ads": ("li_ad_creative_analytics", "start_date")}

BUILT = T.StructType([T.StructField("table_name", T.StringType()),
                      T.StructField("row_count", T.LongType())])
CLIENT_BUILT = T.StructType([T.StructField("client_id", T.LongType()),
                             T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType()),
                             T.StructField("failed", T.BooleanType())])


class SourceError(ValueError):
    """A source list that cannot be built: empty, or naming an unknown source."""


def known_source(name: str) -> str:
    """The normalised source name; raises :class:`SourceError` if it is not a known channel."""
    norm = normalise_source_name(name if name is not None else "")
    if norm not in KNOWN_SOURCES:
        raise SourceError(f"unknown source {name!r} (normalised {norm!r}); "
                          f"known: {', '.join(KNOWN_SOURCES)}")
    return norm


def distinct_sources(names) -> list[str]:
    """Normalised, de-duplicated, validated source names in first-seen order."""
    names = list(names or [])
    if not names:
        raise SourceError("no source to build")
    out = []
    for n in names:
        k = known_source(n)
        if k not in out:
            out.append(k)
    return out


def channel_report(raw, channel: str) -> DataFrame:
    """A channel report over a raw-table reader, without ``client_id``, in stored column order."""
    cols = [f.name for f in without_client(CHANNEL_SCHEMAS[channel]).fields]
    return CHANNEL_REPORTS[channel](raw).select(*cols)


def _count_row(spark: SparkSession, stored: DataFrame, table: str) -> DataFrame:
    return stored.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "row_count")


def build_channel(raw: RawTables, client_id: int, channel: str) -> DataFrame:
    """Rebuild one client's stored channel table from its raw rows; returns it read back."""
    channel = known_source(channel)
    rows = channel_report(raw.for_client(client_id), channel)
    return replace_table(rows, client_database(client_id), channel)


def build_source(raw: RawTables, client_id: int, source_name: str) -> DataFrame:
    """Rebuild the channel table a freely spelled source name stands for; one summary row."""
    channel = known_source(source_name)
    stored = build_channel(raw, client_id, channel)
    return _count_row(raw.spark, stored, channel)


def combine_channels(spark: SparkSession, client_id: int,
                     channels: list[str] | None = None) -> DataFrame:
    """Write a client's combined table from its stored channel tables; returns it read back.

    Reads the stored channel tables (all that exist, or ``channels``), never the raw tables, and
    raises without writing when fewer than two can be read.
    """
    db = client_database(client_id)
    names = channels or [c for c in KNOWN_SOURCES if table_exists(spark, db, c)]
    if len(names) < 2:
        raise SourceError(f"client {client_id}: {len(names)} channel table(s); need two to combine")
    frames = {c: read_table(spark, db, c) for c in names}
    rows = combined.all_channels_combined(frames)
    return replace_table(rows, db, COMBINED)


def client_sources(raw: RawTables, client_id: int) -> list[str]:
    """A client's source names as its settings rows spell them (a small configuration list)."""
    rows = (raw("source_connections", ["client_id", "source_type"])
            .where(F.col("client_id") == F.lit(client_id).cast("bigint"))
            .select("source_type").collect())
    return [r.source_type for r in rows]


def build_client(raw: RawTables, client_id: int, sources: list[str] | None = None) -> DataFrame:
    """Build each distinct source of one client once, then combine when two or more were built.

    Sources come from the client's settings rows unless given. All names are validated before
    anything is written. Returns one row per table written with its stored row count.
    """
    names = distinct_sources(client_sources(raw, client_id) if sources is None else sources)
    spark = raw.spark
    summary = [_count_row(spark, build_channel(raw, client_id, c), c) for c in names]
    if len(names) >= 2:
        summary.append(_count_row(spark, combine_channels(spark, client_id, names), COMBINED))
    return union_all(summary)


# --- every client at once --------------------------------------------------------------------

def build_all_clients(raw: RawTables, connections: DataFrame | None = None) -> DataFrame:
    """Run the client build for every client in the source settings, isolating failures.

    Each channel report is computed once over every client that lists the channel and written once
    as a client-partitioned version table; each client's stored table then points at its own
    partition, a catalog change per client with no data copied. The combined table is built the
    same way from the channel versions just written. A client that cannot be built is found
    before anything is written and is left out. A client's tables change together: if one cannot be
    published, the error is logged and the client keeps all its earlier tables.

    Returns ``client_id, table_name, row_count, failed``: one row per table written, or one row
    with ``failed`` true and NULLs for a client that could not be built. Clients absent from the
    settings are not built even when raw rows carry their id.
    """
    spark = raw.spark
    settings = normalize_client_sources(
        connections if connections is not None
        else raw("source_connections", ["client_id", "source_type"]))
    # One row per client and source name: a small configuration list, not table data.
    plan: dict[int, list[str]] = {}
    unbuildable: set[int] = set()
    for r in settings.collect():
        if not r.buildable:
            unbuildable.add(r.client_id)
        else:
            plan.setdefault(r.client_id, []).append(r.source_name)
    fb_clients = [c for c, s in plan.items() if "facebook_ads" in s]
    if fb_clients:
        insights = raw("fb_ads_insights", ["client_id", "date_start", "ad_id", "conversions",
                                           "_extracted_at"])
        bad = (facebook.conversion_check(insights.where(F.col("client_id").isin(fb_clients)))
               .select("client_id").distinct().collect())
        for r in bad:
            unbuildable.add(r.client_id)
            plan.pop(r.client_id, None)

    counts: dict[tuple[int, str], int] = {}
    versions: dict[str, str] = {}
    # Each client's tables: the shared version to read and its columns.
    slices: dict[int, dict[str, tuple[str, list[str]]]] = {c: {} for c in plan}

    def add_slices(table: str, version: str, clients: list[int]) -> None:
        _count_clients(spark, version, table, clients, counts)
        cols = [f.name for f in without_client(CHANNEL_SCHEMAS[table]).fields]
        for c in clients:
            slices[c][table] = (version, cols)

    for channel in KNOWN_SOURCES:
        clients = sorted(c for c, s in plan.items() if channel in s)
        if not clients:
            continue
        report = CHANNEL_REPORTS[channel](raw).where(F.col("client_id").isin(clients))
        versions[channel] = write_shared_version(report, channel)
        add_slices(channel, versions[channel], clients)

    combining = {c: [s for s in KNOWN_SOURCES if s in srcs] for c, srcs in plan.items()
                 if len(srcs) >= 2}
    if combining:
        frames = []
        for channel, version in versions.items():
            wanted = [c for c, srcs in combining.items() if channel in srcs]
            if wanted:
                frames.append(combined.CONFORM[channel](
                    spark.table(version).where(F.col("client_id").isin(wanted))))
        add_slices(COMBINED, write_shared_version(union_all(frames), COMBINED), sorted(combining))

    failed: set[int] = set()
    for client, tables in slices.items():
        try:
            publish_client_slices(spark, client_database(client), client, tables)
        except (PySparkException, Py4JJavaError) as error:
            log.error("client %s keeps its earlier tables: %s", client, error)
            failed.add(client)
    rows = [(c, t, n, False) for (c, t), n in sorted(counts.items()) if c not in failed]
    rows += [(c, None, None, True) for c in sorted(unbuildable | failed)]
    return spark.createDataFrame(rows, CLIENT_BUILT)


def _count_clients(spark: SparkSession, version: str, table: str, clients: list[int],
                   counts: dict) -> None:
    """Stored row count per client of a shared version; clients with no rows count 0."""
    for r in spark.table(version).groupBy("client_id").count().collect():
        counts[(r.client_id, table)] = r["count"]
    for c in clients:
        counts.setdefault((c, table), 0)


# --- incremental refresh ---------------------------------------------------------------------

def _touched_dates(raw: RawTables, table: str, date_col: str, since) -> DataFrame:
    return (raw(table, [date_col, "_extracted_at", "client_id"])
            .where(F.col("_extracted_at") > F.lit(since).cast("timestamp"))
            .select(F.col(date_col).alias("date")))


def _refresh_dates(raw: RawTables, client_id: int, channel: str, touched: DataFrame) -> DataFrame:
    """Recompute the dates in ``touched`` over a client's whole input and replace only those.

    The dates go through the driver; a calendar bounds their number.
    """
    dates = [r.date for r in touched.where("date IS NOT NULL").distinct().collect()]
    date_col = CHANNEL_DATE[channel]
    fresh = channel_report(raw.for_client(client_id), channel).where(F.col(date_col).isin(dates))
    return replace_dates(fresh, client_database(client_id), channel, date_col, dates)


def upsert_channel_dates(raw: RawTables, client_id: int, channel: str, since) -> DataFrame:
    """Replace the rows of the dates touched by fact rows landed after ``since``.

    The touched dates are recomputed over the client's whole input; all other stored rows stay, and
    so do their files. A failed run leaves the stored table as it was.
    Valid for the Facebook and LinkedIn reports, whose rows depend only on their own date.
    """
    table, fact_date = CHANNEL_FACTS[channel]
    touched = _touched_dates(raw.for_client(client_id), table, fact_date, since)
    return _refresh_dates(raw, client_id, channel, touched)


def refresh_google_ads(raw: RawTables, client_id: int, since) -> DataFrame:
    """Refresh a client's stored Google report from ad and campaign rows landed after ``since``.

    Rows of every touched date are recomputed over the whole input. A date also counts as touched
    when it has a stored campaign-level row of a campaign that gained its first ad row (the fallback
    test spans all dates), so the result equals a full rebuild.
    """
    rc = raw.for_client(client_id)
    stored = read_table(raw.spark, client_database(client_id), "google_ads")
    ad_keys = rc("gads_ad_group_ad_legacy", ["client_id", "campaign_id"]).select(
        "client_id", F.col("campaign_id").cast("string").alias("campaign_id"))
    campaign_level = stored.where(F.col("ad_group_id") == google.NO_AD_GROUP).select(
        F.lit(client_id).cast("bigint").alias("client_id"), "date", "campaign_id")
    withdrawn = campaign_level.subtract(
        not_in_within_client(campaign_level, ad_keys, "campaign_id"))
    return _refresh_dates(raw, client_id, "google_ads", union_all([
        _touched_dates(rc, "gads_ad_group_ad_legacy", "segments_date", since),
        _touched_dates(rc, "gads_campaign", "segments_date", since),
        withdrawn.select("date")]))


# --- folder-level entry points ---------------------------------------------------------------
#
# Jobs need a client and, for refreshes, the time of the previous run. These entry points take the
# client with the most landed rows of the channel, and a previous run 30 days before the last
# landing, so each runs over real data of the size the tables have.

def busiest_client(raw: RawTables, table: str) -> int:
    """The client with the most rows in ``table`` that is also listed in the source settings."""
    listed = raw("source_connections", ["client_id"]).distinct()
    top = (raw(table, ["client_id"]).join(listed, "client_id", "left_semi")
           .groupBy("client_id").count()
           .orderBy(F.col("count").desc(), F.col("client_id")).first())
    if top is None:
        raise LookupError(f"no listed client has rows in {table}")
    return int(top.client_id)


def previous_run_time(raw: RawTables, table: str, client_id: int, days: int = 30) -> datetime:
    """A previous run ``days`` before the client's last landing in ``table``."""
    last = (raw.for_client(client_id)(table, ["client_id", "_extracted_at"])
            .agg(F.max("_extracted_at")).first()[0])
    return last - timedelta(days=days)


FACT_OF = {"facebook_ads": "fb_ads_insights", "google_ads": "gads_ad_group_ad_legacy",
           "linkedin_ads": "li_ad_creative_analytics"}


def _build_busiest(spark: SparkSession, raw_dir: str, channel: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return build_channel(raw, busiest_client(raw, FACT_OF[channel]), channel)


def run_build_facebook_ads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_busiest(spark, raw_dir, "facebook_ads")


def run_build_google_ads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_busiest(spark, raw_dir, "google_ads")


def run_build_linkedin_ads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_busiest(spark, raw_dir, "linkedin_ads")


def run_build_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The Google table of the busiest Google client, named with a free spelling."""
    raw = RawTables(spark, raw_dir)
    return build_source(raw, busiest_client(raw, FACT_OF["google_ads"]), "Google-Ads")


def run_build_client(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The client build for the busiest client whose listed sources can all be built."""
    raw = RawTables(spark, raw_dir)
    settings = normalize_client_sources(raw("source_connections", ["client_id", "source_type"]))
    buildable = settings.where("buildable").select("client_id").distinct()
    sizes = union_all([raw(t, ["client_id"]) for t in FACT_OF.values()])
    top = (sizes.join(buildable, "client_id", "left_semi").groupBy("client_id").count()
           .orderBy(F.col("count").desc(), F.col("client_id")).first())
    return build_client(raw, int(top.client_id))


def run_build_all_clients(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_all_clients(RawTables(spark, raw_dir))


def run_combine_channels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the busiest client's channel tables, then combine what was stored."""
    raw = RawTables(spark, raw_dir)
    client = busiest_client(raw, FACT_OF["facebook_ads"])
    for channel in KNOWN_SOURCES:
        build_channel(raw, client, channel)
    return combine_channels(spark, client)


def run_read_channel_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the busiest LinkedIn client's table, then read the stored table back."""
    raw = RawTables(spark, raw_dir)
    client = busiest_client(raw, FACT_OF["linkedin_ads"])
    build_channel(raw, client, "linkedin_ads")
    return read_table(spark, client_database(client), "linkedin_ads")


def run_replace_channel_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the busiest Facebook client's table twice; the second replaces the first whole."""
    raw = RawTables(spark, raw_dir)
    client = busiest_client(raw, FACT_OF["facebook_ads"])
    build_channel(raw, client, "facebook_ads")
    return build_channel(raw, client, "facebook_ads")


def _upsert(spark: SparkSession, raw_dir: str, channel: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    table = FACT_OF[channel]
    client = busiest_client(raw, table)
    since = previous_run_time(raw, table, client)
    build_channel(raw.landed_by(since), client, channel)
    if channel == "google_ads":
        return refresh_google_ads(raw, client, since)
    return upsert_channel_dates(raw, client, channel, since)


def run_facebook_ads_upsert_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _upsert(spark, raw_dir, "facebook_ads")


def run_linkedin_ads_upsert_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _upsert(spark, raw_dir, "linkedin_ads")


def run_google_ads_incremental_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _upsert(spark, raw_dir, "google_ads")


def run_scan_raw_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The busiest Facebook client's insight rows with their declared columns and types."""
    raw = RawTables(spark, raw_dir)
    return raw.for_client(busiest_client(raw, "fb_ads_insights"))("fb_ads_insights")


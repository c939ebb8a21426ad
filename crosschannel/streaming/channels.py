"""Keeping the channel reports current while raw fact rows land, with Structured Streaming.

* Facebook and LinkedIn report rows depend only on their own fact row and unchanging dimensions,
  so those reports are stream-static left joins: each landed fact file is read as a stream,
  reported exactly as the batch report does, and appended to a Parquet sink. The file sink's
  commit log and the query checkpoint make every row land once, across restarts.
* The Google report sums rows and withdraws campaign-level rows once a campaign's first ad row
  lands, which an append stream cannot express. Both landed streams are merged into one query.
  Each micro-batch is summed per report group and kept in a landed-sums table, written per batch
  id so a retried batch replaces its own output; then the report of every client the batch touched
  is recomputed from those sums (far fewer rows than landed) and written over that client's
  partition of the sink. Every MERGE_EVERY batches the sums so far are merged into one table, so a
  batch never reads more than that one and the few batches since.
* The cross-channel table is a view conforming and stacking the three sinks, so it is current
  whenever they are.

Lateness plays no part: a late row is reported when it lands, so no watermark drops anything.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crosschannel.plans import combined, facebook, google, linkedin
from crosschannel.session import checkpoint_root
from crosschannel.sources.paths import check_restart, has_entries, landing
from crosschannel.sources.raw import RawTables, conform
from crosschannel.sources.schemas import (
    CHANNEL_SCHEMAS, LANDED, REPORT_COLUMNS, without_client,
)


def landed_stream(spark: SparkSession, landed_dir: str, table: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Files landing under ``landed_dir`` as a stream, read with ``table``'s declared schema."""
    reader = spark.readStream.schema(LANDED[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(landed_dir), table, columns or REPORT_COLUMNS[table])


def _append(report: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    check_restart(report.sparkSession, checkpoint, sink)
    writer = (report.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def facebook_ads_stream(raw: RawTables, landed_dir: str, sink: str, checkpoint: str,
                        file_glob: str | None = None, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the Facebook report of every landing insight row to ``sink``."""
    insights = landed_stream(raw.spark, landed_dir, "fb_ads_insights", file_glob,
                             max_files_per_trigger)
    # The static side is computed once and kept, not re-read and re-parsed every micro-batch.
    attributes = facebook.creative_attributes(raw("fb_ads"), raw("fb_ad_creatives")).persist()
    report = facebook.report_from_attributes(insights, attributes)
    return _append(report, sink, checkpoint, available_now)


def linkedin_ads_stream(raw: RawTables, landed_dir: str, sink: str, checkpoint: str,
                        file_glob: str | None = None, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the LinkedIn report of every landing analytics row to ``sink``."""
    analytics = landed_stream(raw.spark, landed_dir, "li_ad_creative_analytics", file_glob,
                              max_files_per_trigger)
    # The static side is computed once and kept, not re-read every micro-batch.
    levels = linkedin.creative_levels(raw("li_creatives"), raw("li_campaigns"),
                                      raw("li_campaign_groups")).persist()
    report = linkedin.report_from_levels(analytics, levels)
    return _append(report, sink, checkpoint, available_now)


_GOOGLE_FACTS = ("gads_ad_group_ad_legacy", "gads_campaign")
#: Micro-batches of the Google stream after which their sums are merged.
MERGE_EVERY = 32


def google_ads_stream(raw: RawTables, landed_dirs: dict[str, str], sink: str, checkpoint: str,
                      landed_rows: str, file_globs: dict[str, str] | None = None,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a client-partitioned Google report at ``sink`` current from two landing streams.

    ``landed_dirs`` names the landing folder of ``gads_ad_group_ad_legacy`` and of
    ``gads_campaign``; ``landed_rows`` is the folder keeping the sums of all landed rows, by batch.
    Batches that are merged are not read again, and an operator may delete them.
    """
    spark = raw.spark
    check_restart(spark, checkpoint, sink, landed_rows)
    globs = file_globs or {}
    streams = [landed_stream(spark, landed_dirs[t], t, globs.get(t), max_files_per_trigger)
               .withColumn("__table", F.lit(t)) for t in _GOOGLE_FACTS]
    merged = streams[0].unionByName(streams[1], allowMissingColumns=True)
    ad_groups = raw("gads_ad_groups")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        for t in _GOOGLE_FACTS:
            (partial_sums(batch.where(F.col("__table") == t), t)
             .write.mode("overwrite").parquet(f"{landed_rows}/{t}/batch_id={batch_id}"))
        # Broadcast, as rows dealt by client alone would leave a large client to one task.
        touched = F.broadcast(_batch_clients(spark, landed_rows, batch_id))
        kept = {t: landed_sums(spark, landed_rows, t, batch_id) for t in _GOOGLE_FACTS}
        own = {t: sums.join(touched, "client_id", "left_semi") for t, sums in kept.items()}
        report = google.google_ads(own["gads_ad_group_ad_legacy"], own["gads_campaign"],
                                   ad_groups.join(touched, "client_id", "left_semi"))
        before = _files_by_client(spark, sink)
        # Rebalanced by client, so that a client has a few files and not one of every task.
        (report.hint("rebalance", "client_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("client_id").parquet(sink))
        # A touched client whose report is now empty keeps its old files; it gets an empty partition,
        # so none of its withdrawn rows stay behind. These are few clients of one batch.
        old = before and {(int(c),) for f, c in _files_by_client(spark, sink).items() if f in before}
        if old:
            emptied = spark.createDataFrame([*old], "client_id long").join(touched, "client_id", "left_semi")
            columns = without_client(CHANNEL_SCHEMAS["google_ads"])
            for row in emptied.collect():
                (spark.createDataFrame([], columns).write.mode("overwrite")
                 .parquet(f"{sink}/client_id={int(row.client_id)}"))
        if (batch_id + 1) % MERGE_EVERY == 0:
            for t in _GOOGLE_FACTS:
                partial_sums(kept[t], t).write.mode("overwrite").parquet(_merged(landed_rows, t, batch_id))

    writer = merged.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _batch_clients(spark: SparkSession, landed_rows: str, batch_id: int) -> DataFrame:
    """The clients that landed rows in a batch, from its sums."""
    ads, campaigns = (spark.read.schema("client_id long").parquet(f"{landed_rows}/{t}/batch_id={batch_id}")
                      for t in _GOOGLE_FACTS)
    return ads.union(campaigns).distinct()


def _files_by_client(spark: SparkSession, sink: str) -> dict[str, str]:
    """The client of each file of a client-partitioned sink."""
    if not has_entries(spark, sink):
        return {}
    files = read_sink(spark, sink, "google_ads").inputFiles()
    return {f: found[1] for f in files if (found := re.search(r"/client_id=(-?\d+)/[^/]*$", f))}


# What the Google report groups each fact table by before summing; landed rows are kept as sums
# per batch and group, which the report sums again (integer micros stay exact, NULL sums stay NULL).
_GOOGLE_GROUPS = {
    "gads_ad_group_ad_legacy": ["client_id", "segments_date", "campaign_name", "campaign_id",
                                "ad_group_name", "ad_group_id"],
    "gads_campaign": ["client_id", "segments_date", "campaign_name", "campaign_id",
                      "campaign_final_url_suffix"],
}
_GOOGLE_SUMS = ["metrics_cost_micros", "metrics_impressions", "metrics_interactions",
                "metrics_clicks", "metrics_conversions"]


def partial_sums(rows: DataFrame, table: str) -> DataFrame:
    """Landed Google rows summed per report group, in the table's own columns."""
    return (rows.groupBy(*_GOOGLE_GROUPS[table])
            .agg(*[F.sum(c).alias(c) for c in _GOOGLE_SUMS])
            .select(*REPORT_COLUMNS[table]))


def _merged(landed_rows: str, table: str, batch_id: int) -> str:
    return f"{landed_rows}/merged/{table}/upto={batch_id}"


def landed_sums(spark: SparkSession, landed_rows: str, table: str, batch_id: int) -> DataFrame:
    """The sums of all rows landed up to a batch: the last merged ones and those of the batches since."""
    last = batch_id // MERGE_EVERY * MERGE_EVERY - 1
    merged = _merged(landed_rows, table, last)
    batches = spark.read.schema(_with_batch(table)).parquet(f"{landed_rows}/{table}")
    if last < 0 or not has_entries(spark, merged):
        return batches.select(*REPORT_COLUMNS[table])
    columns = T.StructType([LANDED[table][c] for c in REPORT_COLUMNS[table]])
    return batches.where(F.col("batch_id") > last).select(*REPORT_COLUMNS[table]).union(
        spark.read.schema(columns).parquet(merged))


def _with_batch(table: str) -> T.StructType:
    fields = [LANDED[table][c] for c in REPORT_COLUMNS[table]]
    return T.StructType(fields + [T.StructField("batch_id", T.LongType())])


def read_sink(spark: SparkSession, sink: str, channel: str) -> DataFrame:
    """A channel sink with its report columns in order, ``client_id`` first."""
    schema = CHANNEL_SCHEMAS[channel]
    return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())


def all_channels_view(spark: SparkSession, sinks: dict[str, str]) -> DataFrame:
    """The cross-channel table over the channel sinks (``{'facebook_ads': path, ...}``)."""
    return combined.all_channels_combined({c: read_sink(spark, p, c) for c, p in sinks.items()})


# Folder-level entry points. Each treats the table under ``raw_dir`` as the landed files,
# runs the stream until everything landed is processed, and returns the sink. Sinks and
# checkpoints go to a new folder under the session's shared checkpoint folder.

def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/streams/{name}/{uuid.uuid4().hex[:12]}"


def _facebook(spark: SparkSession, raw_dir: str) -> tuple[StreamingQuery, str]:
    base = _run_folder(spark, "facebook_ads")
    raw = RawTables(spark, raw_dir)
    folder, pattern = landing(spark, raw_dir, "fb_ads_insights")
    return facebook_ads_stream(raw, folder, f"{base}/sink", f"{base}/checkpoint",
                               file_glob=pattern), f"{base}/sink"


def _linkedin(spark: SparkSession, raw_dir: str) -> tuple[StreamingQuery, str]:
    base = _run_folder(spark, "linkedin_ads")
    raw = RawTables(spark, raw_dir)
    folder, pattern = landing(spark, raw_dir, "li_ad_creative_analytics")
    return linkedin_ads_stream(raw, folder, f"{base}/sink", f"{base}/checkpoint",
                               file_glob=pattern), f"{base}/sink"


def _google(spark: SparkSession, raw_dir: str) -> tuple[StreamingQuery, str]:
    base = _run_folder(spark, "google_ads")
    raw = RawTables(spark, raw_dir)
    places = {t: landing(spark, raw_dir, t) for t in _GOOGLE_FACTS}
    return google_ads_stream(raw, {t: folder for t, (folder, _) in places.items()}, f"{base}/sink",
                             f"{base}/checkpoint", f"{base}/landed",
                             file_globs={t: name for t, (_, name) in places.items()}), f"{base}/sink"


_STREAMS = {"facebook_ads": _facebook, "google_ads": _google, "linkedin_ads": _linkedin}


def _sinks(spark: SparkSession, raw_dir: str, *channels: str) -> dict[str, str]:
    """The sinks of the channels' streams once all has landed. The streams run side by side, so one
    that waits for a few last tasks or for files to be listed leaves no machine idle."""
    started: dict[str, tuple[StreamingQuery, str]] = {}
    try:
        for channel in channels:
            started[channel] = _STREAMS[channel](spark, raw_dir)
        for query, _ in started.values():
            query.awaitTermination()
    finally:
        for query, _ in started.values():
            query.stop()
    return {channel: sink for channel, (_, sink) in started.items()}


def run_facebook_ads_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_sink(spark, _sinks(spark, raw_dir, "facebook_ads")["facebook_ads"], "facebook_ads")


def run_linkedin_ads_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_sink(spark, _sinks(spark, raw_dir, "linkedin_ads")["linkedin_ads"], "linkedin_ads")


def run_google_ads_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_sink(spark, _sinks(spark, raw_dir, "google_ads")["google_ads"], "google_ads")


def run_all_channels_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    return all_channels_view(spark, _sinks(spark, raw_dir, *_STREAMS))

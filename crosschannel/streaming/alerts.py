"""Alerts for clients whose channel data stops landing, while the silence lasts.

Landings less than the allowed silence apart form one session. Spark closes a session, and writes
it once, as soon as the newest landing of any client shows that the silence has lasted too long; the
silent client need not send anything for that. Sessions still open lie in the stream's checkpoint, so
a restart neither forgets nor repeats an alert.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosschannel.operators import union_all
from crosschannel.session import checkpoint_root
from crosschannel.sources.paths import check_restart, landing
from crosschannel.sources.schemas import FACT_TABLES
from crosschannel.streaming.channels import landed_stream

ALERTS = "client_id bigint, channel string, silent_since timestamp"


def silences(landed: DataFrame, days: int = 3, late_by: str = "0 seconds") -> DataFrame:
    """Each landing of a client's channel (client_id, channel, landed_at) that ``days`` without one follow.

    ``late_by`` is how much later than newer rows a row may still arrive; alerts wait that much
    longer. Rows that arrive later still are ignored.
    """
    session = F.session_window("landed_at", f"{days} days")
    return (landed.withWatermark("landed_at", late_by)
            .groupBy("client_id", "channel", session).agg(F.count(F.lit(1)).alias("landings"))
            .select("client_id", "channel",
                    (F.col("session_window.end") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("silent_since")))


def landing_alerts_stream(spark: SparkSession, landed_dirs: dict[str, str], sink: str, checkpoint: str,
                          file_globs: dict[str, str] | None = None, days: int = 3,
                          late_by: str = "0 seconds", available_now: bool = True) -> StreamingQuery:
    """Append an alert to ``sink`` for each silence in the fact tables landing under ``landed_dirs``.

    ``landed_dirs`` has the landing folder of each fact table. Google's two tables are one channel.
    """
    check_restart(spark, checkpoint, sink)
    globs = file_globs or {}
    landed = union_all([
        landed_stream(spark, folder, table, globs.get(table), columns=["client_id", "_extracted_at"]).select(
            "client_id", F.lit(FACT_TABLES[table]["channel"]).alias("channel"),
            F.col("_extracted_at").alias("landed_at"))
        for table, folder in landed_dirs.items()])
    writer = (silences(landed, days, late_by).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_landing_alerts_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Takes the fact tables under ``raw_dir`` as the landed files and returns all alerts."""
    base = f"{checkpoint_root(spark)}/streams/landing_alerts/{uuid.uuid4().hex[:12]}"
    places = {t: landing(spark, raw_dir, t) for t in FACT_TABLES}
    landing_alerts_stream(spark, {t: folder for t, (folder, _) in places.items()}, f"{base}/sink",
                          f"{base}/checkpoint", {t: name for t, (_, name) in places.items()}).awaitTermination()
    return spark.read.schema(ALERTS).parquet(f"{base}/sink")


# Reference SQL over the raw tables, for tests.

_LANDINGS_SQL = " UNION ALL ".join(
    f"SELECT client_id, '{s['channel']}' AS channel, _extracted_at FROM {t}" for t, s in FACT_TABLES.items())

LANDING_ALERTS_SQL = f"""
WITH landed AS ({_LANDINGS_SQL}),
next AS (
    SELECT client_id, channel, _extracted_at AS silent_since,
           COALESCE(lead(_extracted_at) OVER (PARTITION BY client_id, channel ORDER BY _extracted_at),
                    (SELECT MAX(_extracted_at) FROM landed)) AS until
    FROM landed
)
SELECT client_id, channel, silent_since FROM next WHERE until > silent_since + INTERVAL 3 DAY"""

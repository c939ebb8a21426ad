"""Ingesting landed raw-table files into a lake table, exactly once, quarantining bad files.

New files under a landing folder are picked up as a stream (the ``binaryFile`` source lists them;
their bytes are never loaded by it). For each micro-batch, every new file's schema is checked
against the table's declared columns and types, read from the file footer alone:

* a file with every declared column in its declared type is read with the declared schema (extra
  columns dropped, columns in declared order) and its rows are appended to the lake table;
* a file lacking a declared column or holding one in another type goes whole to the quarantine
  folder, and none of its rows reach the lake;
* a file that is no readable Parquet file goes to the quarantine folder as its bytes.

Each batch writes to its own ``batch_id=<n>`` folder, replacing only that folder, so a batch that
is retried after a failure is written once; the checkpoint makes every file belong to exactly one
batch across restarts.
"""

from __future__ import annotations

import posixpath
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.streaming import StreamingQuery

from crosschannel.session import checkpoint_root
from crosschannel.sources.paths import check_restart, landing
from crosschannel.sources.schemas import LANDED

_LISTING = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])


def file_problems(table: str, found: T.StructType) -> list[str]:
    """What keeps a landed file of ``table`` out of the lake; empty when it can be appended."""
    have = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for f in LANDED[table].fields:
        t = have.get(f.name.lower())
        if t is None:
            problems.append(f"missing {f.name}")
        elif t != f.dataType:
            problems.append(f"{f.name} is {t.simpleString()}, declared {f.dataType.simpleString()}")
    return problems


def _state(spark: SparkSession, table: str, path: str) -> str:
    """``good``, ``bad`` (readable, but not as the table) or ``unreadable``."""
    try:
        return "bad" if file_problems(table, spark.read.parquet(path).schema) else "good"
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_READ_FILE_FOOTER" not in str(error):
            raise  # the store failed, not the file
        return "unreadable"


def ingest_stream(spark: SparkSession, table: str, landed_dir: str, lake_dir: str,
                  quarantine_dir: str, checkpoint: str, file_glob: str = "*.parquet",
                  available_now: bool = True,
                  max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Start ingesting landed Parquet files of ``table`` into ``lake_dir``.

    ``max_files_per_trigger`` bounds each batch's file listing, whose footers are checked several
    at a time; a backlog of many files is taken in several batches. ``checkpoint`` must be the same
    lasting path in every run over the same lake.
    """
    check_restart(spark, checkpoint, lake_dir, quarantine_dir)
    declared = LANDED[table]
    reader = (spark.readStream.format("binaryFile").schema(_LISTING)
              .option("pathGlobFilter", file_glob))
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landed_dir).select("path")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # The new files of this batch: a listing bounded by the trigger, not table rows.
        paths = sorted(r.path for r in batch.collect())
        with ThreadPoolExecutor(16) as pool:
            states = dict(zip(paths, pool.map(lambda p: _state(spark, table, p), paths)))
        good = [p for p in paths if states[p] == "good"]
        bad = [p for p in paths if states[p] != "good"]
        if good:
            (spark.read.schema(declared).parquet(*good)
             .write.mode("overwrite").parquet(f"{lake_dir}/batch_id={batch_id}"))
        for i, p in enumerate(bad):
            name = posixpath.basename(p.rstrip("/"))
            stored = "parquet" if states[p] == "bad" else "binaryFile"
            (spark.read.format(stored).load(p).write.mode("overwrite")
             .parquet(f"{quarantine_dir}/batch_id={batch_id}/{i:05d}_{name}"))

    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_lake(spark: SparkSession, table: str, lake_dir: str) -> DataFrame:
    """The lake table: every accepted row, in declared column order."""
    schema = T.StructType(LANDED[table].fields + [T.StructField("batch_id", T.LongType())])
    try:
        rows = spark.read.schema(schema).parquet(lake_dir)
    except AnalysisException:
        # Nothing was accepted yet, so the lake folder was never written.
        return spark.createDataFrame([], LANDED[table])
    return rows.select(*LANDED[table].fieldNames())


# Folder-level entry points: the table file under ``raw_dir`` is the landed file.

def _ingest(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    base = f"{checkpoint_root(spark)}/ingest/{table}/{uuid.uuid4().hex[:12]}"
    folder, pattern = landing(spark, raw_dir, table)
    ingest_stream(spark, table, folder, f"{base}/lake", f"{base}/quarantine",
                  f"{base}/checkpoint", file_glob=pattern).awaitTermination()
    return read_lake(spark, table, f"{base}/lake")


def run_ingest_fb_ads_insights(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ingest(spark, raw_dir, "fb_ads_insights")


def run_ingest_gads_ad_group_ad_legacy(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ingest(spark, raw_dir, "gads_ad_group_ad_legacy")


def run_ingest_li_ad_creative_analytics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ingest(spark, raw_dir, "li_ad_creative_analytics")

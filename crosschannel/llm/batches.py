"""Helpers for tasks that read text in Arrow batches, and for cutting a job's lineage."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text that a task handles at a time; one longer text is handled alone.
SLICE_BYTES = 1 << 19
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_slices(batches: Iterator[pa.RecordBatch], text: str,
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in slices of at most `limit` bytes of text, with the slice's UTF-8 bytes and offsets.

    A NULL text counts as empty. The bytes of row i are data[offsets[i]:offsets[i + 1]].
    """
    for batch in batches:
        column = pc.fill_null(batch.column(text), "").cast(pa.large_string())
        if not len(column):
            continue
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), len(column))
            yield (batch.slice(first, last - first), data[ends[first]:ends[last]],
                   ends[first:last + 1] - ends[first])
            first = last


def durable(df: DataFrame) -> DataFrame:
    """The rows, written to the shared folder of `spark.checkpoint.dir`, so that a lost executor
    costs no recomputation of what came before. Local sessions without that setting get a folder.

    The shuffle files behind the rows go as soon as the rows are written, as nothing needs them then.
    """
    context, conf = df.sparkSession.sparkContext, df.sparkSession.conf
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    before = conf.get(_CLEANUP, None)
    conf.set(_CLEANUP, "true")
    try:
        rows = df.select("*")  # takes the setting from when it is made
    finally:
        conf.unset(_CLEANUP) if before is None else conf.set(_CLEANUP, before)
    return rows.checkpoint()


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")

"""What lies at a path, in any store that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def is_folder(spark: SparkSession, path: str) -> bool:
    store, place = _store(spark, path)
    return bool(store.exists(place)) and bool(store.getFileStatus(place).isDirectory())


def has_entries(spark: SparkSession, path: str) -> bool:
    """Whether the folder is there and holds anything."""
    store, place = _store(spark, path)
    return bool(store.exists(place)) and len(store.listStatus(place)) > 0


def landing(spark: SparkSession, root: str, table: str) -> tuple[str, str]:
    """The folder to stream ``<root>/<table>.parquet`` from, and the pattern of its files' names.

    A table stored as a folder of part files is that folder; one stored as a single file is picked
    out of the root, as a stream can only watch folders.
    """
    path = f"{root}/{table}.parquet"
    return (path, "*.parquet") if is_folder(spark, path) else (root, f"{table}.parquet")


def check_restart(spark: SparkSession, checkpoint: str, *outputs: str) -> None:
    """Refuse to start a stream anew over what an earlier run of it wrote.

    Without its checkpoint a stream reads every landed file again, so its rows would be repeated
    or, by a sink that knows its batches, skipped.
    """
    if not has_entries(spark, checkpoint):
        for output in outputs:
            if has_entries(spark, output):
                raise ValueError(f"{output} has data but the checkpoint {checkpoint} is empty; "
                                 "restart with the checkpoint of the run that wrote it")

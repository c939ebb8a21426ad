"""Stored report tables: one catalog database per client, replaced whole and safely.

A report table ``<database>.<name>`` is a view over the latest version table
``<database>.<name>__v<stamp>``. Replacing it writes a new version table first and only then
repoints the view, so a write that fails half way leaves the previous rows readable, a rerun never
appends, and the schema is whatever the new rows have. Repointing a view is one catalog change.
:func:`replace_dates` leaves that version as it is and keeps all dates refreshed since in a second
one; the view then reads both.

Superseded versions are dropped only when this process wrote them; versions left by earlier runs
stay in place, and :func:`superseded_versions` lists them for an operator to drop.
"""

from __future__ import annotations

import re
import time
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosschannel.functions.text import normalise_source_name

VERSION_MARK = "__v"
_IDENT = re.compile(r"^[A-Za-z0-9_]+$")
# Version tables this process wrote (database.version), and the views that read each.
_READERS: dict[str, set[str]] = {}


def check_identifier(name: str) -> str:
    if not _IDENT.match(name or ""):
        raise ValueError(f"not a valid table or database name: {name!r}")
    return name


def client_database(client_id: int, prefix: str = "client") -> str:
    """The output database of one client, so clients never overwrite each other's tables."""
    return check_identifier(f"{prefix}_{int(client_id)}")


def _versions(spark: SparkSession, database: str, name: str) -> list[str]:
    stem = (name + VERSION_MARK).lower()
    return sorted(t.name for t in spark.catalog.listTables(database)
                  if t.name.lower().startswith(stem) and t.tableType != "VIEW")


def table_exists(spark: SparkSession, database: str, name: str) -> bool:
    return (spark.catalog.databaseExists(database)
            and spark.catalog.tableExists(f"{database}.{name}"))


def _view_query(spark: SparkSession, view: str) -> str | None:
    """The query of the view ``database.name``, or None if there is no such view."""
    if not spark.catalog.tableExists(view):
        return None
    text = spark.sql(f"DESCRIBE TABLE EXTENDED {view}").where("col_name = 'View Text'").first()
    return text.data_type if text else None


def _point_views(spark: SparkSession, queries: dict[str, str],
                 properties: dict[str, str] | None = None) -> None:
    """Give several views (``database.name``) new queries; if one fails, the others go back.

    Afterwards, version tables that this process wrote and that no view reads any more are dropped.
    """
    before = {view: _view_query(spark, view) for view in queries}
    changed = []
    noted = ", ".join(f"'{key}' = '{value}'" for key, value in (properties or {}).items())
    noted = f"TBLPROPERTIES ({noted}) " if noted else ""
    try:
        for view, query in queries.items():
            spark.sql(f"CREATE OR REPLACE VIEW {view} {noted}AS {query}")
            changed.append(view)
    except Exception:
        for view in changed:
            spark.sql(f"DROP VIEW {view}" if before[view] is None
                      else f"CREATE OR REPLACE VIEW {view} AS {before[view]}")
        raise
    for version, readers in list(_READERS.items()):
        had_readers = bool(readers)
        for view, query in queries.items():
            (readers.add if version in query.lower() else readers.discard)(view.lower())
        if had_readers and not readers:
            spark.sql(f"DROP TABLE IF EXISTS {version}")
            del _READERS[version]


def _write_version(df: DataFrame, database: str, name: str, fmt: str,
                   partition_by: tuple[str, ...] = ()) -> str:
    """Write the rows as a new version table, which no view reads yet; returns its full name."""
    check_identifier(database)
    check_identifier(name)
    df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    stamp = f"{int(time.time() * 1000):015d}_{uuid.uuid4().hex[:8]}"
    version = f"{database}.{name}{VERSION_MARK}{stamp}"
    df.write.format(fmt).partitionBy(*partition_by).saveAsTable(version)
    _READERS[version.lower()] = set()
    return version


def replace_table(df: DataFrame, database: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Create ``database`` if absent and replace table ``name`` with ``df``'s rows and schema.

    Returns the stored table read back.
    """
    version = _write_version(df, database, name, fmt)
    _point_views(df.sparkSession, {f"{database}.{name}": f"SELECT * FROM {version}"})
    return df.sparkSession.table(f"{database}.{name}")


def replace_dates(df: DataFrame, database: str, name: str, date_column: str,
                  dates: list[date], fmt: str = "parquet") -> DataFrame:
    """Replace the rows of ``dates`` in a stored table by ``df``; files of other rows stay as they are.

    The rows of all dates refreshed since the table was last written whole lie in one version of
    their own, which each refresh writes anew; the view reads the other dates from the whole table.
    Both change in one catalog change. Rows without a date are never replaced. Returns the stored
    table read back.
    """
    spark, view = df.sparkSession, f"{database}.{name}"
    stored = read_table(spark, database, name)
    if not dates:
        return stored
    known = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}
    whole = known.get("whole_table") or _view_query(spark, view)
    before = {date.fromisoformat(d) for d in known.get("refreshed_dates", "").split(",") if d}
    kept = stored.where(F.col(date_column).isin(sorted(before - set(dates))))
    version = _write_version(kept.unionByName(df.select(stored.columns)), database, name, fmt)
    every = [d.isoformat() for d in sorted(before | set(dates))]
    listed = ", ".join(f"DATE '{d}'" for d in every)
    _point_views(spark, {view: f"SELECT * FROM ({whole}) WHERE coalesce(`{date_column}` NOT IN ({listed}), true) "
                               f"UNION ALL SELECT * FROM {version}"},
                 {"whole_table": whole, "refreshed_dates": ",".join(every)})
    return spark.table(view)


SHARED_DATABASE = "crosschannel_builds"


def write_shared_version(df: DataFrame, name: str, fmt: str = "parquet") -> str:
    """Write every client's rows of report ``name`` once, as a new version partitioned by client.

    Rows are rebalanced by client: small clients share a task and have one file each, and adaptive
    execution splits a client that holds a large share of the rows. Returns the table's full name.
    """
    return _write_version(df.hint("rebalance", "client_id"), SHARED_DATABASE, name, fmt,
                          ("client_id",))


def publish_client_slices(spark: SparkSession, database: str, client_id: int,
                          tables: dict[str, tuple[str, list[str]]]) -> None:
    """Point a client's tables at its partitions of shared version tables, all or none.

    ``tables`` has the version's full name and the columns by table name. Only the catalog changes
    and no data is copied; reads prune to the client's partition.
    """
    check_identifier(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    queries = {}
    for name, (version, columns) in tables.items():
        cols = ", ".join(f"`{c}`" for c in columns)
        queries[f"{database}.{check_identifier(name)}"] = (
            f"SELECT {cols} FROM {version} WHERE client_id = {int(client_id)}")
    _point_views(spark, queries)


def _current_versions(spark: SparkSession, database: str, name: str) -> list[str]:
    """The version tables that the view ``database.name`` reads, oldest first."""
    query = (_view_query(spark, f"{database}.{name}") or "").lower()
    return [v for v in _versions(spark, database, name) if v.lower() in query]


def current_version(spark: SparkSession, database: str, name: str) -> str | None:
    """The latest version table the view ``database.name`` reads, or None if there is none."""
    return next(reversed(_current_versions(spark, database, name)), None)


def superseded_versions(spark: SparkSession, database: str, name: str) -> list[str]:
    """Version tables of ``name`` that its view no longer reads, for an operator to drop.

    The library itself only drops versions written by the same process; older ones are listed
    here and left in place.
    """
    keep = _current_versions(spark, database, name)
    return [f"{database}.{v}" for v in _versions(spark, database, name) if v not in keep]


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A stored report table; raises if it was never written."""
    if not table_exists(spark, database, name):
        raise LookupError(f"table {database}.{name} does not exist")
    return spark.table(f"{database}.{name}")


def read_channel_table(spark: SparkSession, client_id: int, channel: str) -> DataFrame:
    """A client's stored channel table (``facebook_ads``, ``google_ads`` or ``linkedin_ads``)."""
    return read_table(spark, client_database(client_id), normalise_source_name(channel))

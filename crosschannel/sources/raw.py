"""Reading landed raw tables with their declared columns and types.

Two layouts are supported:

* :class:`RawTables` reads one Parquet dataset per raw table under a root folder, holding every
  client's rows (``<root>/<table>.parquet``); a client's rows are selected by ``client_id``, a
  filter Spark pushes into the Parquet scan.
* :class:`ClientCatalogTables` reads the per-client catalog tables a connector creates, named
  ``<source>_<client_name>_<client_id>_<entity>``.

Either way a table is conformed to its declared schema: names resolve case-insensitively, only the
requested columns are read (so Parquet reads nothing else), each is cast to its declared type,
extra columns are ignored, and a missing or unreadable declared column fails the read, naming it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosschannel.sources.schemas import LANDED, REPORT_COLUMNS


class RawSchemaError(ValueError):
    """A raw table lacks a declared column or stores one in a type it cannot be read as."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def readable_as(found: T.DataType, declared: T.DataType) -> bool:
    """True when values of type ``found`` can be read as ``declared`` without loss."""
    if found == declared or isinstance(found, T.NullType):
        return True
    if isinstance(declared, T.LongType):
        return isinstance(found, _INTEGRAL)
    if isinstance(declared, T.DoubleType):
        return isinstance(found, (T.ByteType, T.ShortType, T.IntegerType, T.FloatType))
    if isinstance(declared, T.StringType):
        return isinstance(found, (*_INTEGRAL, T.StringType))
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.DateType))
    return False


def conform(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Project ``df`` onto declared ``columns`` of ``table`` (its report columns by default)."""
    wanted = list(columns) if columns is not None else REPORT_COLUMNS[table]
    declared = LANDED[table]
    present = {f.name.lower(): f for f in df.schema.fields}
    missing = [c for c in wanted if c.lower() not in present]
    if missing:
        raise RawSchemaError(f"raw table {table} lacks declared column(s): {', '.join(missing)}")
    bad = [f"{c} ({present[c.lower()].dataType.simpleString()}, declared "
           f"{declared[c].dataType.simpleString()})"
           for c in wanted if not readable_as(present[c.lower()].dataType, declared[c].dataType)]
    if bad:
        raise RawSchemaError(f"raw table {table} stores column(s) in an unreadable type: "
                             f"{', '.join(bad)}")
    out = []
    for c in wanted:
        f = present[c.lower()]
        col = F.col(f"`{f.name}`")
        if f.dataType != declared[c].dataType:
            col = col.cast(declared[c].dataType)
        out.append(col.alias(c))
    return df.select(out)


class RawTables:
    """The landed raw tables under one root folder, all clients together.

    ``client_id`` restricts every read to one client's rows; the filter reaches the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str, client_id: int | None = None,
                 fmt: str = "parquet", as_of=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.client_id = client_id
        self.fmt = fmt
        self.as_of = as_of

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.{self.fmt}"

    def stored(self, table: str) -> DataFrame:
        """The table as stored, every column."""
        return self.spark.read.format(self.fmt).load(self.path(table))

    def read(self, table: str, columns: list[str] | None = None) -> DataFrame:
        stored = self.stored(table)
        if self.as_of is not None and "_extracted_at" in LANDED[table].fieldNames():
            conform(stored, table, ["_extracted_at"])
            landed = next(c for c in stored.columns if c.lower() == "_extracted_at")
            stored = stored.where(F.col(f"`{landed}`") <= F.lit(self.as_of).cast("timestamp"))
        df = conform(stored, table, columns)
        if self.client_id is not None:
            df = df.where(F.col("client_id") == F.lit(self.client_id).cast("bigint"))
        return df

    def for_client(self, client_id: int) -> RawTables:
        """The same tables restricted to one client's rows."""
        return RawTables(self.spark, self.root, client_id, self.fmt, self.as_of)

    def landed_by(self, as_of) -> RawTables:
        """The tables as they stood at time ``as_of``: fact rows landed later are left out.

        Dimension tables carry no landing time and are read as they are.
        """
        return RawTables(self.spark, self.root, self.client_id, self.fmt, as_of)

    def __call__(self, table: str, columns: list[str] | None = None) -> DataFrame:
        return self.read(table, columns)


# Raw table of each source and entity, as a connector names them per client.
ENTITY_TABLES = {
    ("facebook_ads", "ads_insights"): "fb_ads_insights",
    ("facebook_ads", "ads"): "fb_ads",
    ("facebook_ads", "ad_creatives"): "fb_ad_creatives",
    ("google_ads", "ad_group_ad_legacy"): "gads_ad_group_ad_legacy",
    ("google_ads", "campaign"): "gads_campaign",
    ("google_ads", "ad_groups"): "gads_ad_groups",
    ("linkedin_ads", "ad_creative_analytics"): "li_ad_creative_analytics",
    ("linkedin_ads", "creatives"): "li_creatives",
    ("linkedin_ads", "campaigns"): "li_campaigns",
    ("linkedin_ads", "campaign_groups"): "li_campaign_groups",
}


class ClientCatalogTables:
    """One client's raw tables as separate catalog tables, ``<source>_<name>_<id>_<entity>``.

    Rows carry no ``client_id`` in this layout; it is added from the argument.
    """

    def __init__(self, spark: SparkSession, client_name: str, client_id: int,
                 database: str | None = None):
        self.spark = spark
        self.client_name = client_name
        self.client_id = client_id
        self.database = database
        self._by_table = {t: (s, e) for (s, e), t in ENTITY_TABLES.items()}

    def table_name(self, table: str) -> str:
        source, entity = self._by_table[table]
        name = f"{source}_{self.client_name}_{self.client_id}_{entity}"
        return f"{self.database}.{name}" if self.database else name

    def read(self, table: str, columns: list[str] | None = None) -> DataFrame:
        df = self.spark.table(self.table_name(table))
        if "client_id" not in [c.lower() for c in df.columns]:
            df = df.withColumn("client_id", F.lit(self.client_id).cast("bigint"))
        return conform(df, table, columns)

    def for_client(self, client_id: int) -> ClientCatalogTables:
        """This layout holds one client only; asking for another client is an error."""
        if int(client_id) != int(self.client_id):
            raise ValueError(f"tables of client {self.client_id} asked for client {client_id}")
        return self

    def __call__(self, table: str, columns: list[str] | None = None) -> DataFrame:
        return self.read(table, columns)


def scan_raw(spark: SparkSession, root: str, table: str, client_id: int | None = None,
             columns: list[str] | None = None) -> DataFrame:
    """Read one raw table with its declared columns and types, optionally one client's rows."""
    return RawTables(spark, root, client_id).read(table, columns)

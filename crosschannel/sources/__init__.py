"""Raw-table sources, report-table sinks and file ingest."""

from crosschannel.sources.raw import ClientCatalogTables, RawSchemaError, RawTables, scan_raw

__all__ = ["ClientCatalogTables", "RawSchemaError", "RawTables", "scan_raw"]

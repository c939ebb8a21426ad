"""SQL text fragments for the reports' reference queries.

The reference queries restate each report in plain SQL over the raw tables (registered as views
under their table names) so tests can check the DataFrame plans against an independent engine.
"""

from __future__ import annotations


def after_sql(column: str, marker: str) -> str:
    """SQL for the text after the first ``marker`` in ``column``, to the end; NULL if absent."""
    return (f"CASE WHEN strpos({column}, '{marker}') > 0 "
            f"THEN substr({column}, strpos({column}, '{marker}') + {len(marker)}) END")


def tag_sql(column: str, tag: str) -> str:
    """SQL for a query-string tag's value, as :func:`crosschannel.functions.text.tag_value`."""
    return f"split_part({after_sql(column, tag + '=')}, '&', 1)"


def utm_sql(column: str) -> str:
    return ", ".join(f"{tag_sql(column, t)} AS {t}"
                     for t in ("utm_source", "utm_medium", "utm_campaign"))


def json_scalar_sql(valid_json: str, path: str) -> str:
    """SQL for a JSON scalar as text; ``valid_json`` must already be NULL unless valid JSON."""
    return (f"CASE WHEN json_type({valid_json}, '{path}') NOT IN ('OBJECT', 'ARRAY', 'NULL') "
            f"THEN json_extract_string({valid_json}, '{path}') END")


def valid_json_sql(column: str) -> str:
    return f"CASE WHEN json_valid({column}) THEN {column} END"

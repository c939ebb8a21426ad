"""JSON column expressions over the text columns a connector lands.

JSON text is parsed into Spark's VARIANT type with ``try_parse_json``, so malformed text gives NULL
instead of an error, integers keep every digit, and no per-row Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosschannel.functions import as_col
from crosschannel.functions.metrics import null_to_zero


def parse(column) -> Column:
    """VARIANT of JSON text; NULL when the text is NULL or not valid JSON."""
    return F.try_parse_json(as_col(column))


def scalar_text(variant: Column, path: str) -> Column:
    """A JSON scalar at ``path`` as text.

    A JSON string gives its unescaped text and a number its digits. NULL when the path is absent or
    holds null, an object or an array.
    """
    at_path = F.try_variant_get(variant, path, "variant")
    kind = F.schema_of_variant(at_path)
    return F.when(~(kind.startswith("OBJECT") | kind.startswith("ARRAY")),
                  F.try_variant_get(at_path, "$", "string"))


def json_scalar(column, path: str) -> Column:
    """:func:`scalar_text` applied to JSON text."""
    return scalar_text(parse(column), path)


def json_array(column) -> Column:
    """The elements of a top-level JSON array, as ``array<variant>``.

    NULL when the text is NULL, not valid JSON or not an array; a lone object is not wrapped.
    """
    return F.try_variant_get(parse(column), "$", "array<variant>")


def strict_long(text: Column) -> Column:
    """Text read as a 64-bit integer: optional sign and decimal digits, surrounding space ignored.

    Any other non-NULL text (``'1.5'``, ``'2e3'``, ``'abc'``, an overflow) raises an error; the
    value is never rounded, dropped or nulled. The check does not depend on the session's ANSI
    setting.
    """
    value = text.try_cast("bigint")
    return (F.when(text.isNull(), F.lit(None).cast("bigint"))
            .when(value.isNull(),
                  F.raise_error(F.concat(F.lit("conversion value is not a 64-bit integer: '"),
                                         text, F.lit("'"))))
            .otherwise(value))


def is_long_text(text: Column) -> Column:
    """True when non-NULL ``text`` is read by :func:`strict_long` without error."""
    return text.try_cast("bigint").isNotNull()


def value_total(column, field: str = "$.value") -> Column:
    """Sum of the integer ``field`` of every element of a JSON array; 0 when there is none.

    Elements whose field is absent, null, an object or an array add nothing. A field that is not
    an integer makes the query fail. Runs as one higher-order expression per row, so there is no
    explode and no shuffle.
    """
    zero = F.lit(0).cast("bigint")
    total = F.aggregate(json_array(column), zero,
                        lambda acc, x: acc + null_to_zero(strict_long(scalar_text(x, field))))
    return null_to_zero(total)
